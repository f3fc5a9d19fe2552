"""Batch and streaming Parquet I/O with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from homeledger.sources import filesystem


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or directories. With no paths, return an empty DataFrame that the optimizer can prune."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.range(0).select().to(schema).limit(0)
    )


def input_position() -> Column:
    """Return a sort key that orders the rows of a file scan by file path, then by position within the file."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )


def build_overwrite_writer(
    frame: DataFrame,
    folders_by: Sequence[str] = (),
    sorted_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrameWriter:
    """Build an overwrite-mode writer that partitions by ``folders_by`` and sorts each file by ``sorted_by``.

    Rebalancing produces a few well-sized files per output partition, at the cost of a shuffle.
    """
    df = frame.hint("rebalance", *folders_by) if folders_by and rebalance else frame
    if sorted_by:
        df = df.sortWithinPartitions(*folders_by, *sorted_by)
    return df.write.mode("overwrite").partitionBy(*folders_by)


def write_parquet(
    frame: DataFrame, path: str, folders_by: Sequence[str] = (), **layout
) -> DataFrame:
    """Write ``frame`` using :func:`build_overwrite_writer` and return a scan of the output."""
    build_overwrite_writer(frame, folders_by, **layout).parquet(path)
    return read_parquet(frame.sparkSession, frame.schema, path).select(*frame.columns)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first, or stream a single file."""
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        directory, _, name = filesystem.qualify_path(spark, path).rpartition("/")
        path = f"{directory}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
