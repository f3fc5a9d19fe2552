"""Entry points that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a read-only directory containing the feeds and warehouse tables as ``<name>.parquet``.
Plans whose job writes output use a scratch directory and return the written data. Each module has a
companion ``*_sql`` module with equivalent DuckDB queries, and the tests compare their results.
"""
