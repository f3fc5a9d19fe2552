"""Prepare clean batches for loading: cast them to storage types and validate each batch."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from homeledger.execution import (
    broadcast_subset_if_small,
    broadcast_if_small,
    materialize,
)
from homeledger.functions.dates import utc_midnight
from homeledger.schemas import CLEAN_COLUMNS, INT
from homeledger.warehouse.model import AREA, MONEY, NULLABLE_COLUMNS

STORAGE_TYPES = {
    "price_egp": MONEY,
    "price_per_sqm": MONEY,
    "area_sqm": AREA,
    "bedrooms": INT,
    "bathrooms": INT,
}
# Smaller magnitudes cannot overflow, so the overflow check skips the slow decimal cast for them.
_MAX_SAFE_VALUE = 10 ** (AREA.precision - AREA.scale) - 1

_NON_NULLABLE_COLUMNS = set(CLEAN_COLUMNS) - NULLABLE_COLUMNS

STATUS_LOADED = "loaded"
# The status of a loaded batch whose input changed after later batches were loaded.
STATUS_LATE = "late"
# The statuses of batches that have clean rows but fail storage validation.
_STORAGE_FAILURE_STATUSES = ("overflow", "missing_value")


@dataclass(frozen=True)
class Feed:
    """A source of batches. The ``batch_key`` columns identify a batch and define the load order."""

    name: str
    batch_key: tuple[str, ...] = ("batch_date",)

    @property
    def batch(self) -> Column:
        """The batch key as a single sortable column."""
        return (
            col(self.batch_key[0])
            if len(self.batch_key) == 1
            else struct(*self.batch_key)
        )


STAGED_FEED = Feed("staged")
RAW_FEED = Feed("raw")
PAGE_FEED = Feed("pages")
FILE_FEED = Feed("files", ("batch_date", "file_id"))
DELIVERY_FEED = Feed("deliveries", ("batch_date", "file_id"))


def cast_to_storage_types(clean_df: DataFrame) -> DataFrame:
    """Cast to storage types, rounding amounts to two decimals (half away from zero) and truncating room counts.

    NaN becomes null. Values that overflow their column also become null and set ``row_fits`` to false.
    """
    cast_columns = {
        name: col(name).try_cast(data_type) for name, data_type in STORAGE_TYPES.items()
    }

    def fits_storage_type(name: str) -> Column:
        return (
            (F.abs(name) < _MAX_SAFE_VALUE)
            | isnotnull(cast_columns[name])
            | isnull(name)
            | isnan(name)
        )

    return clean_df.withColumns(
        {**cast_columns, "row_fits": least(*map(fits_storage_type, cast_columns))}
    )


def validate_batches(
    clean_df: DataFrame, feed: Feed, received_batches: DataFrame | None = None
) -> DataFrame:
    """Return each batch's ``status``: a cleaning failure, 'empty', 'overflow', 'missing_value' or 'loaded'.

    Pass :attr:`homeledger.operators.cleaning.Cleaned.batches` as ``received_batches`` to include batches
    that produced no clean rows. Otherwise, ``clean_df`` is treated as the entire input.
    """
    batch_key = list(feed.batch_key)
    is_complete = least(
        *(isnotnull(name) for name in clean_df.columns if name in _NON_NULLABLE_COLUMNS)
    )
    batches = (
        cast_to_storage_types(clean_df)
        .groupBy(batch_key)
        .agg(
            count("*").alias("clean_rows"),
            bool_and("row_fits").alias("fits"),
            bool_and(is_complete).alias("complete"),
            collect_set("listing_date").alias("dates"),
        )
    )
    if received_batches is None:
        null_string = lit(None).cast("string")
        batches = batches.withColumns(
            {
                "raw_rows": col("clean_rows"),
                "failure": null_string,
                "detail": null_string,
            }
        )
    else:
        batches = received_batches.join(batches, batch_key, "left")
    status = expr(
        f"""CASE WHEN clean_rows IS NULL THEN 'empty' WHEN NOT fits THEN 'overflow'
                 WHEN NOT complete THEN 'missing_value' ELSE '{STATUS_LOADED}' END"""
    )
    is_loaded = col("status") == STATUS_LOADED
    validation_df = batches.withColumn("status", coalesce("failure", status)).select(
        *batch_key,
        *(name for name in batches.columns if name == "file_name"),
        "status",
        "detail",
        "raw_rows",
        when(is_loaded, col("clean_rows")).otherwise(0).alias("loaded_rows"),
        when(is_loaded, sort_array("dates")).alias("observed_dates"),
    )
    return materialize(validation_df, "verdicts")


def get_loadable_rows(
    clean_df: DataFrame,
    validation_df: DataFrame,
    feed: Feed,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Return the rows of accepted batches, cast to storage types, with ``batch`` and ``loaded_at`` columns.

    ``loaded_at`` defaults to midnight UTC on the batch date, so replays are deterministic.
    """
    rejected_batches = broadcast_subset_if_small(
        validation_df.filter(col("status").isin(*_STORAGE_FAILURE_STATUSES)).select(
            *feed.batch_key
        )
    )
    accepted_df = cast_to_storage_types(
        clean_df.join(rejected_batches, list(feed.batch_key), "left_anti")
    )
    return accepted_df.withColumns(
        {
            "batch": feed.batch,
            "loaded_at": lit(loaded_at) if loaded_at else utc_midnight("batch_date"),
        }
    )


def check_storage_casts(clean_df: DataFrame) -> DataFrame:
    """Return clean rows cast to storage types, flagging whether each row fits and its batch passes validation."""
    validation_df = broadcast_if_small(validate_batches(clean_df, STAGED_FEED))
    batches = validation_df.select(
        "batch_date", (col("status") == STATUS_LOADED).alias("batch_fits")
    )
    checked_df = cast_to_storage_types(clean_df).join(batches, "batch_date")
    return checked_df.select(
        "batch_date", "source_url", *STORAGE_TYPES, "row_fits", "batch_fits"
    )
