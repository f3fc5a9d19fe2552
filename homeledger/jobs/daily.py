"""Daily pipeline: create the warehouse, then extract, clean and load, writing one load log row per batch.

Without ``run_dates``, a run loads all pending batches in one pass. With ``run_dates``, it loads exactly
those dates, even if they were already loaded, and logs dates with no rows as 'empty'.
Pass the result's log to :func:`homeledger.jobs.alerts.require_loaded` to fail on rejected batches.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct

from homeledger.execution import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    create_scratch_dir,
)
from homeledger.functions.dates import utc_day, utc_today
from homeledger.jobs import extract
from homeledger.jobs.alerts import refused_batches, warn_about
from homeledger.operators import cleaning
from homeledger.operators.cleaning import (
    FILE_DEDUPE_ORDER,
    DEFAULT_RULES,
    Cleaned,
    CleaningRules,
)
from homeledger.schemas import RAW_COLUMNS
from homeledger.sources import deliveries
from homeledger.sources.raw import read_raw
from homeledger.sources.tables import write_parquet
from homeledger.warehouse import arrivals
from homeledger.warehouse.batches import (
    DELIVERY_FEED,
    FILE_FEED,
    PAGE_FEED,
    RAW_FEED,
    Feed,
)
from homeledger.warehouse.loading import LoadResult, load_batches
from homeledger.warehouse.store import Warehouse


class DailyRun:
    """A single pipeline run against a warehouse. A new warehouse is seeded from the ``stored_tables`` directory.

    Raw and clean records are written to ``records_path``, or to scratch space if it is not set.
    ``rules`` enables date inference and additional deduplication for all source types.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_path: str,
        run_dates: Sequence[dt.date] = (),
        records_path: str | None = None,
        stored_tables: str | None = None,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_path).create(adopt=stored_tables)
        self.run_dates = sorted(set(run_dates))
        self.records_path = records_path
        self.rules = rules

    @scratch_scope()
    def from_source(self, source: extract.Source) -> LoadResult:
        """Load from stored pages if the source has start URLs, otherwise from its CSV files."""
        return (
            self._from_pages(source)
            if source.start_urls
            else self._from_files(source.files_path)
        )

    @scratch_scope()
    def from_raw(self, raw_path: str, file_format: str = "parquet") -> LoadResult:
        """Load listings from :func:`homeledger.sources.raw.read_raw`, batched by date or by delivery within a date."""
        raw = read_raw(self.spark, raw_path, file_format, *self.run_dates[:1])
        cleaning.require_columns(raw.rows)
        feed = DELIVERY_FEED if "file_id" in raw.rows.columns else RAW_FEED
        checksum_columns = [name for name in RAW_COLUMNS if name in raw.rows.columns]
        if raw.has_own_days:
            dates = self.run_dates
            pending = self._due(raw.rows, feed, checksum_columns)
        else:
            dates = [self._delivery_day()]
            pending = arrivals.select_all_batches(raw.rows, feed, checksum_columns)
        cleaned = cleaning.clean_batches(pending.rows, self.rules).with_refused(
            raw.refused
        )
        return self._load(cleaned, feed, self._days(dates), pending.receipts)

    def _from_pages(self, source: extract.Source) -> LoadResult:
        pages_df = extract.read_pages(self.spark, source.pages_path, source.start_urls)
        fetches_df = pages_df.select(
            "page_id", "crawl_id", utc_day("fetched_at").alias("batch_date")
        ).distinct()
        pending = self._due(fetches_df, PAGE_FEED, ["page_id"])
        receipts_df = materialize(pending.receipts, "receipts")
        batch_dates_df = (
            broadcast_if_small(receipts_df).filter("NOT is_late").select("batch_date")
        )
        if self.run_dates or self.warehouse.manifest().logs:
            # Read entire crawls, because a crawl that spans midnight may stop or fail on the other date.
            crawl_ids_df = materialize(
                pending.rows.select("crawl_id").distinct(), "due-crawls"
            )
            pages_df = pages_df.join(
                broadcast_if_small(crawl_ids_df), "crawl_id", "left_semi"
            )
        records_df = extract.extract_from_pages(
            pages_df, self._records("raw"), write_parquet
        )
        raw_df = records_df.withColumns(
            {
                "batch_date": col("listing_date"),
                "ingest_seq": struct("page_id", "card_index"),
            }
        )
        cleaned = cleaning.clean_batches(
            raw_df.join(batch_dates_df, "batch_date", "left_semi"), self.rules
        )
        expected_dates_df = self._days(self.run_dates) or receipts_df.filter(
            "NOT is_late"
        ).select("batch_date")
        return self._load(cleaned, PAGE_FEED, expected_dates_df, receipts_df)

    def _from_files(self, files_path: str) -> LoadResult:
        if deliveries.is_parquet_path(files_path):
            # Files are immutable, so names are enough for change detection and the content is read only once.
            pending = self._due(
                deliveries.read_deliveries(self.spark, files_path),
                FILE_FEED,
                ["file_name"],
            )
            dates = self.run_dates
            files_df = pending.rows
            receipts_df = pending.receipts
        else:
            dates, receipts_df = [self._delivery_day()], None
            files_df = deliveries.read_deliveries(self.spark, files_path, *dates)
        cleaned = cleaning.clean_files(deliveries.parse_files(files_df), self.rules)
        return self._load(cleaned, FILE_FEED, self._days(dates), receipts_df)

    def _delivery_day(self) -> dt.date:
        if len(self.run_dates) > 1:
            raise ValueError(
                "This input carries no batch date, so it is the delivery of a single run date"
            )
        return self.run_dates[0] if self.run_dates else utc_today()

    def _due(
        self, df: DataFrame, feed: Feed, checksum_columns: Sequence[str]
    ) -> arrivals.PendingBatches:
        if self.run_dates:
            return arrivals.select_all_batches(
                df.filter(col("batch_date").isin(self.run_dates)),
                feed,
                checksum_columns,
            )
        return arrivals.select_pending_batches(
            self.warehouse, df, feed, checksum_columns
        )

    def _days(self, dates: Sequence[dt.date]) -> DataFrame | None:
        return (
            self.spark.range(1).select(explode(lit(list(dates))).alias("batch_date"))
            if dates
            else None
        )

    def _records(self, name: str) -> str:
        return (
            f"{self.records_path or create_scratch_dir(self.spark, 'records')}/{name}"
        )

    def _load(
        self,
        cleaned: Cleaned,
        feed: Feed,
        expected_dates_df: DataFrame | None,
        receipts_df: DataFrame | None,
    ) -> LoadResult:
        batches_df = cleaned.batches
        if expected_dates_df is not None:
            missing_dates_df = expected_dates_df.join(
                batches_df.select("batch_date").distinct(), "batch_date", "left_anti"
            )
            batches_df = batches_df.unionByName(
                missing_dates_df.withColumn("raw_rows", lit(0)),
                allowMissingColumns=True,
            )
        clean_df = write_parquet(
            cleaned.rows, self._records("clean"), sorted_by=FILE_DEDUPE_ORDER
        )
        result = load_batches(
            self.warehouse,
            clean_df,
            feed,
            batches_df,
            dt.datetime.now(dt.UTC),
            receipts_df,
        )
        warn_about(refused_batches(result.log), "Batches not loaded")
        return result
