"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

# Directories created by this process, which are therefore safe for it to delete.
_owned_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetching the paths as a single string, "{<path>,<path>}", saves three JVM calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return (
        sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])
        if len(paths)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically via a temporary file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file of a scan, including empty files, from Spark's file index."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).select(uri_to_path("value").alias("file_name"))


def uri_to_path(uri_col: str) -> Column:
    """Convert a column of percent-encoded file URIs to decoded paths."""
    return regexp_replace(
        url_decode(replace(uri_col, lit("+"), lit("%2B"))), r"^(\w+):///", "$1:/"
    )


def make_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent``."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    _owned_folders.add(path)
    return path


def remove_if_own(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if :func:`make_folder` created it in this process."""
    if path not in _owned_folders:
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _owned_folders.remove(path)
    return fs.delete(hadoop_path, True)


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str, exit_stack: ExitStack | None = None
) -> str:
    """Create a directory with :func:`make_folder`, deleted when ``exit_stack`` closes or else on application exit."""
    path = make_folder(spark, parent, prefix)
    if exit_stack:
        exit_stack.callback(remove_if_own, spark, path)
    else:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path
