"""Shared streaming components: a checkpointed base job and a Parquet table that supports upserts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from homeledger.operators.dedupe import keep_max_per_key
from homeledger.schemas import BIGINT, prepend_columns
from homeledger.sources.tables import stream_parquet
from homeledger.sources.versions import VersionedParquetStore

# Batch ID of a table's initial snapshot, written before the first micro-batch.
INITIAL_STEP = -1


class StreamJob(ABC):
    """Base class for jobs that stream a directory of Parquet files and checkpoint under their output path.

    Jobs do not set a watermark, because late rows must be processed no matter how late they arrive.
    """

    input_schema: StructType

    def __init__(self, spark: SparkSession, input_path: str, output_path: str):
        self.spark = spark
        self.input_path = input_path
        self.output_path = output_path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink. The sink must be idempotent, as micro-batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, trigger_interval: str | None = None, files_per_trigger: int | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '5 minutes', or in available-now mode if omitted."""
        writer = self.writer(
            stream_parquet(
                self.spark, self.input_schema, self.input_path, files_per_trigger
            )
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_path}/checkpoint"
        ).start()

    def catch_up(self, files_per_trigger: int | None = None) -> DataFrame:
        """Process all input that has arrived since the last run and return the :meth:`result`."""
        self.start(files_per_trigger=files_per_trigger).awaitTermination()
        return self.result()


class KeyedTable:
    """A merge-on-read table on plain Parquet that holds the latest row per key.

    Each micro-batch writes a delta of the rows it changed. Every ``fold_after`` micro-batches the deltas are
    compacted into a full snapshot, so a read merges one snapshot with a bounded number of deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 24,
    ):
        self._copies = VersionedParquetStore(spark, f"{path}/copies", schema)
        self._changes = VersionedParquetStore(
            spark, f"{path}/changes", prepend_columns(schema, changed_in=BIGINT)
        )
        self._key = list(key)
        self._fold_after = fold_after

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot. This is a no-op if the table is already initialized."""
        self._copies.write(INITIAL_STEP, initial_df)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current table, or its state prior to micro-batch ``before``, as needed to replay that batch."""
        snapshot_ids, delta_ids = self._folders(before)
        changed_df = self._changes.read(delta_ids)
        if len(delta_ids) > 1:
            changed_df = keep_max_per_key(changed_df, self._key, ["changed_in"])
        unchanged_df = self._copies.read(snapshot_ids).join(
            self._changes.read(delta_ids), self._key, "left_anti"
        )
        return changed_df.drop("changed_in").unionByName(unchanged_df)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows changed by micro-batch ``batch_id`` and return a scan of the written rows."""
        if batch_id in self._changes.numbers():
            # Force evaluation on replay: Spark only saves a micro-batch's state as its rows are computed.
            updates_df.write.format("noop").mode("overwrite").save()
        written_df = self._changes.write(
            batch_id, updates_df.withColumn("changed_in", lit(batch_id))
        )
        if len(self._folders(batch_id + 1)[1]) >= self._fold_after:
            self._copies.write(batch_id, self.read(batch_id + 1))
        return written_df.drop("changed_in")

    def _folders(self, before: float) -> tuple[list[int], list[int]]:
        snapshot_ids = [
            batch_id for batch_id in self._copies.numbers() if batch_id < before
        ][-1:]
        latest_snapshot_id = max(snapshot_ids, default=INITIAL_STEP)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.numbers()
            if latest_snapshot_id < batch_id < before
        ]
