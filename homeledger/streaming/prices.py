"""Streaming jobs for weekly price aggregates and price change alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnull, lead, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from homeledger import schemas
from homeledger.execution import cached
from homeledger.reports.history import summarize_prices
from homeledger.reports.trends import WEEKLY_GROUP_COLUMNS, weekly_unit_prices
from homeledger.schemas import BIGINT, DATE, DOUBLE, TEXT, schema_of
from homeledger.sources.versions import VersionedParquetStore
from homeledger.streaming.base import KeyedTable, StreamJob
from homeledger.warehouse.model import MONEY, PRICES, Tables

WEEKLY_PRICES = schema_of(
    week_start=DATE,
    city=TEXT,
    property_type=TEXT,
    observations=BIGINT,
    avg_price_per_sqm=MONEY,
)
KNOWN_PRICES = schema_of(source_url=TEXT, listing_date=DATE, price_egp=DOUBLE)
ALERTS = (
    schemas.prepend_columns(KNOWN_PRICES, batch_date=DATE)
    .add("previous_date", DATE)
    .add("previous_price", DOUBLE)
)


class WeeklyUnitPrices(StreamJob):
    """Update the weekly average unit price as price facts arrive. The other ``tables`` are static."""

    input_schema = PRICES.schema

    def __init__(
        self, spark: SparkSession, input_path: str, output_path: str, tables: Tables
    ):
        super().__init__(spark, input_path, output_path)
        self.tables = tables
        self.report = KeyedTable(
            spark, f"{output_path}/report", WEEKLY_PRICES, WEEKLY_GROUP_COLUMNS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        weekly_prices = weekly_unit_prices(self.tables.replacing({PRICES: stream}))
        return weekly_prices.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class PriceAlerts(StreamJob):
    """Append an alert whenever a clean row, arriving in batch order, changes a listing's last known price.

    State is initialized from the latest prices in ``tables``. Rows older than the last known price are ignored.
    """

    input_schema = schemas.STAGED_LISTINGS

    def __init__(
        self, spark: SparkSession, input_path: str, output_path: str, tables: Tables
    ):
        super().__init__(spark, input_path, output_path)
        self.tables = tables
        self.known = KeyedTable(
            spark, f"{output_path}/known", KNOWN_PRICES, ["source_url"]
        )
        self.alerts = VersionedParquetStore(spark, f"{output_path}/alerts", ALERTS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        initial_prices = summarize_prices(self.tables.prices).join(
            self.tables.listings, "listing_id"
        )
        self.known.start_from(
            initial_prices.withColumnRenamed("latest_date", "listing_date")
        )
        return stream.select(
            "batch_date", *KNOWN_PRICES.names
        ).writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        known_prices = self.known.read(before=batch_id).join(
            batch_df, "source_url", "left_semi"
        )
        # Stored prices sort first because their batch date is null. At each row, the last known price is the
        # one with the latest listing date so far, with ties broken by the latest batch.
        listing_window = Window.partitionBy(
            xxhash64("source_url"), "source_url"
        ).orderBy("batch_date")
        price_struct = struct("listing_date", "batch_date", "price_egp")
        price_history = batch_df.unionByName(
            known_prices, allowMissingColumns=True
        ).withColumns(
            {
                "before": F.max(price_struct).over(
                    listing_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "is_last": isnull(lead("batch_date").over(listing_window)),
            }
        )
        with cached(price_history):
            alerts = price_history.filter(
                "listing_date >= before.listing_date AND price_egp != before.price_egp"
            )
            self.alerts.write(
                batch_id,
                alerts.selectExpr(
                    "*",
                    "before.listing_date AS previous_date",
                    "before.price_egp AS previous_price",
                ),
            )
            latest_prices = price_history.filter("is_last").select(
                "source_url", greatest("before", price_struct).alias("known")
            )
            self.known.upsert(latest_prices.select("source_url", "known.*"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
