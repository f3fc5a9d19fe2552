"""Append-only versioned output with idempotent writes, e.g. one version per micro-batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homeledger.sources import filesystem
from homeledger.sources.tables import read_parquet

_COMMIT_MARKER_SUFFIX = ".done"


class VersionedParquetStore:
    """Store one Parquet directory per version. A version is committed and immutable once its marker file exists."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema

    def numbers(self) -> list[int]:
        names = filesystem.list_names(self._spark, f"{self._path}/_markers")
        return sorted(
            int(name.removesuffix(_COMMIT_MARKER_SUFFIX))
            for name in names
            if name.endswith(_COMMIT_MARKER_SUFFIX)
        )

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        selected = self.numbers() if versions is None else versions
        return read_parquet(
            self._spark,
            self._schema,
            *(f"{self._path}/step={version}" for version in selected),
        )

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write a version unless it is already committed, and return a scan of it."""
        marker_path = f"{self._path}/_markers/{version}{_COMMIT_MARKER_SUFFIX}"
        if not filesystem.is_file(self._spark, marker_path):
            df.to(self._schema).write.mode("overwrite").parquet(
                f"{self._path}/step={version}"
            )
            filesystem.write_text_atomically(self._spark, marker_path, "")
        return self.read([version])
