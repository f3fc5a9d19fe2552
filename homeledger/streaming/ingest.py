"""Streaming jobs that extract, clean and load listings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from homeledger import schemas
from homeledger.execution import (
    broadcast_subset_if_small,
    run_in_parallel,
    materialize,
    scratch_scope,
)
from homeledger.jobs.alerts import refused_batches, warn_about
from homeledger.operators import cards, cleaning
from homeledger.operators.crawls import is_error
from homeledger.schemas import BIGINT, DATE, DOUBLE, TEXT, schema_of
from homeledger.sources import deliveries
from homeledger.sources.pages import parse_pages
from homeledger.sources.tables import read_parquet
from homeledger.sources.versions import VersionedParquetStore
from homeledger.streaming.base import StreamJob
from homeledger.warehouse import arrivals
from homeledger.warehouse.batches import STAGED_FEED
from homeledger.warehouse.loading import load_batches
from homeledger.warehouse.store import Warehouse

QUARANTINED_FILES = schemas.prepend_columns(
    schemas.LISTING_FILES, failure=TEXT, detail=TEXT
)
FILE_RECEIPTS = schema_of(
    file_id=BIGINT,
    accepted=BooleanType(),
    clean_rows=BIGINT,
    first_date=DATE,
    last_date=DATE,
    price_sum=DOUBLE,
)


class PageExtraction(StreamJob):
    """Append listings from successfully fetched pages, deduplicated by page. The state is the set of page IDs."""

    input_schema = schemas.RESULT_PAGES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = cards.listing_records(
            cards.deduplicate_pages(parse_pages(stream.filter(~is_error())))
        )
        return records.writeStream.format("parquet").option(
            "path", f"{self.output_path}/raw"
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, schemas.PAGE_RECORDS, f"{self.output_path}/raw")


def _build_receipts(validation_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    file_stats = clean_df.groupBy("file_id").agg(
        count("*").alias("clean_rows"),
        F.min("listing_date").alias("first_date"),
        F.max("listing_date").alias("last_date"),
        F.sum("price_egp").alias("price_sum"),
    )
    files = validation_df.select("file_id", isnull("failure").alias("accepted"))
    return files.join(file_stats, "file_id", "left").fillna(0, ["clean_rows"])


class FileCleaning(StreamJob):
    """Clean delivered files and quarantine invalid ones. The result has one receipt (status and stats) per file."""

    input_schema = schemas.LISTING_FILES

    def __init__(self, spark: SparkSession, input_path: str, output_path: str):
        super().__init__(spark, input_path, output_path)
        self.clean = VersionedParquetStore(
            spark, f"{output_path}/clean", schemas.CLEAN_FILE_RECORDS
        )
        self.quarantine = VersionedParquetStore(
            spark, f"{output_path}/quarantine", QUARANTINED_FILES
        )
        self.receipts = VersionedParquetStore(
            spark, f"{output_path}/receipts", FILE_RECEIPTS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    @scratch_scope()
    def process(self, files: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_files(deliveries.parse_files(files))
        clean_df, validation_df = run_in_parallel(
            self.spark,
            lambda: self.clean.write(batch_id, cleaned.rows),
            lambda: materialize(cleaned.batches, "files"),
        )
        failed_df = broadcast_subset_if_small(
            validation_df.filter("failure IS NOT NULL").select(
                "file_id", "failure", "detail"
            )
        )
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.write(batch_id, files.join(failed_df, "file_id")),
            lambda: self.receipts.write(
                batch_id, _build_receipts(validation_df, clean_df)
            ),
            lambda: warn_about(
                validation_df.filter("failure IS NOT NULL"), "Files set aside"
            ),
        )

    def result(self) -> DataFrame:
        return self.receipts.read()


class WarehouseLoading(StreamJob):
    """Merge complete clean batches, arriving in date order, into the warehouse at ``output_path``.

    The result is the load log, which records a checksum of each batch's rows so that replaying a micro-batch is
    idempotent. If a batch spans several micro-batches, each part is separately loaded or rejected, and logged.
    """

    input_schema = schemas.STAGED_LISTINGS

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        stored_tables: str | None = None,
    ):
        super().__init__(spark, input_path, output_path)
        self.warehouse = Warehouse(spark, output_path).create(adopt=stored_tables)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    @scratch_scope()
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pending = arrivals.select_pending_batches(
            self.warehouse, batch_df, STAGED_FEED, only_new_rows=True
        )
        load_result = load_batches(
            self.warehouse,
            pending.rows,
            loaded_at=dt.datetime.now(dt.UTC),
            receipts=pending.receipts,
        )
        warn_about(
            refused_batches(load_result.log),
            f"Batches set aside in micro-batch {batch_id}",
        )

    def result(self) -> DataFrame:
        return self.warehouse.load_log()
