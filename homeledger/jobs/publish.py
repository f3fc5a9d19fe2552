"""Jobs that publish and refresh warehouse datasets for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, last_day, lit, struct, to_date

from homeledger.execution import broadcast_if_small, materialize
from homeledger.functions.dates import month_label, week_start
from homeledger.reports.trends import weekly_price_per_sqm
from homeledger.schemas import DATE, TEXT, schema_of
from homeledger.sources.tables import read_parquet
from homeledger.sources.versions import VersionedParquetStore
from homeledger.warehouse.model import MONEY, PRICES, Tables
from homeledger.warehouse.store import Warehouse

EXPORT_COLUMNS = (
    "price_history_id",
    "observed_month",
    "observed_date",
    "price_egp",
    "price_per_sqm",
    "source_url",
    "title",
    "city",
    "district",
    "property_type",
    "area_sqm",
    "bedrooms",
    "bathrooms",
)
WEEKLY_REPORT = schema_of(
    week_start=DATE, city=TEXT, property_type=TEXT, avg_price_per_sqm=MONEY
)


def export_price_history(
    tables: Tables, path: str, months: Sequence[str] = ()
) -> DataFrame:
    """Write the denormalized price history partitioned by month, and return the full updated export.

    If ``months`` (yyyy-MM) is given, only those partitions are overwritten.
    """
    export_df = tables.named_prices("left").withColumn(
        "observed_month", month_label("observed_date")
    )
    export_df = export_df.select(*EXPORT_COLUMNS)
    if months:
        # A range filter on the stored column can be pushed down, letting the scan skip files for other months.
        first_month, last_month = (
            to_date(lit(f"{month}-01")) for month in (min(months), max(months))
        )
        export_df = export_df.filter(
            col("observed_date").between(first_month, last_day(last_month))
        )
        export_df = export_df.filter(col("observed_month").isin(*months))
    writer = export_df.hint("rebalance", "observed_month").write.partitionBy(
        "observed_month"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_parquet(export_df.sparkSession, export_df.schema, path).select(
        *EXPORT_COLUMNS
    )


class WeeklyReport:
    """Materialized weekly unit-price report, versioned by the warehouse version it reflects."""

    def __init__(self, warehouse: Warehouse, path: str):
        self._warehouse = warehouse
        self._versions = VersionedParquetStore(warehouse.spark, path, WEEKLY_REPORT)

    def read(self) -> DataFrame:
        return self._versions.read(self._versions.numbers()[-1:])

    def refresh(self) -> DataFrame:
        """Refresh the report to the current warehouse version, recomputing only the weeks that may have changed."""
        report_version = max(self._versions.numbers(), default=None)
        warehouse_version = self._warehouse.manifest().version
        if report_version == warehouse_version:
            return self.read()
        tables = self._warehouse.tables(warehouse_version)
        if report_version is None or not self._warehouse.only_loaded_between(
            report_version, warehouse_version
        ):
            return self._versions.write(warehouse_version, weekly_price_per_sqm(tables))

        # Safe to collect: at most one row per calendar week.
        stale_weeks = [
            week for (week,) in self._stale_weeks(report_version, tables).collect()
        ]
        if not stale_weeks:
            return self._versions.write(warehouse_version, self.read())
        observed_date = col("observed_date")
        prices_df = tables.prices.filter(
            (observed_date >= min(stale_weeks))
            & week_start(observed_date).isin(stale_weeks)
        )
        unchanged_df = self.read().filter(~col("week_start").isin(stale_weeks))
        return self._versions.write(
            warehouse_version,
            unchanged_df.union(
                weekly_price_per_sqm(tables.replacing({PRICES: prices_df}))
            ),
        )

    def _stale_weeks(self, report_version: int, tables: Tables) -> DataFrame:
        """Return the weeks affected by changes since ``report_version``.

        A week is stale if it has newly loaded prices, or prices for a listing whose location or property type changed.
        """
        new_loads_df = self._warehouse.load_log().filter(
            col("version") > report_version
        )
        group_key = struct("location_id", "property_type_id")
        previous_df = self._warehouse.tables(report_version).listings.select(
            "listing_id", group_key.alias("before")
        )
        changed_ids_df = (
            tables.listings.join(previous_df, "listing_id")
            .filter(group_key != col("before"))
            .select("listing_id")
        )
        affected_prices_df = tables.prices.join(
            broadcast_if_small(materialize(changed_ids_df, "moved")),
            "listing_id",
            "left_semi",
        )
        dates_df = affected_prices_df.select("observed_date").union(
            new_loads_df.select(explode("observed_dates"))
        )
        return dates_df.select(week_start("observed_date")).distinct()
