"""Readers and writers: Parquet tables, CSV files, stored HTML pages and the file system."""
