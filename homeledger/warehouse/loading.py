"""Load clean batches into the warehouse atomically, writing only inserted and updated rows."""

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, when

from homeledger.execution import run_in_parallel, materialize, scratch_scope
from homeledger.warehouse import merge
from homeledger.warehouse.batches import (
    STATUS_LATE,
    STATUS_LOADED,
    STAGED_FEED,
    Feed,
    validate_batches,
    get_loadable_rows,
)
from homeledger.warehouse.model import LISTINGS, PRICES, Table
from homeledger.warehouse.store import LOAD_LOG, Change, Warehouse, get_max_ids

_LATE_BATCH_MESSAGE = (
    "its input changed after later batches were loaded; name its day to load it again"
)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: its load ``log`` entries and the ``prices`` it inserted or updated."""

    log: DataFrame
    prices: DataFrame


def load_batches(
    warehouse: Warehouse,
    clean_df: DataFrame,
    feed: Feed = STAGED_FEED,
    received_batches: DataFrame | None = None,
    loaded_at: dt.datetime | None = None,
    receipts: DataFrame | None = None,
) -> LoadResult:
    """Load clean batches in order, in a single transaction.

    Batches that failed cleaning, are empty or overflow a storage type are logged and skipped; the others
    still load. ``clean_df`` is read several times, so pass a scan of materialized data.
    See :mod:`homeledger.warehouse.batches` for ``received_batches`` and ``loaded_at``, and
    :mod:`homeledger.warehouse.arrivals` for ``receipts``.
    """
    spark = warehouse.spark
    with scratch_scope(), warehouse.change() as change:
        validation_df, last_ids = run_in_parallel(
            spark,
            lambda: validate_batches(clean_df, feed, received_batches),
            change.last_ids,
        )
        log_entries = (
            validation_df
            if receipts is None
            else _add_receipts(validation_df, receipts, feed)
        )
        # Safe to collect to the driver: there is only one value per calendar day.
        (observed_dates,) = (
            validation_df.select(explode("observed_dates").alias("day"))
            .agg(collect_set("day"))
            .first()
        )
        if not observed_dates:
            rejected_entries = log_entries.withColumns(
                dict.fromkeys(("new_listings", "new_facts"), lit(0))
            )
            load_log = (
                warehouse.scan(LOAD_LOG, [])
                if rejected_entries.isEmpty()
                else change.log(feed.name, rejected_entries)
            )
            return LoadResult(load_log, warehouse.scan(PRICES.schema, []))

        source_df = get_loadable_rows(clean_df, validation_df, feed, loaded_at)
        lookups, (listings, prices) = run_in_parallel(
            spark,
            lambda: _load_dimensions(change, source_df, last_ids),
            lambda: _merge_listings_and_prices(
                change, source_df, observed_dates, last_ids
            ),
        )
        load_log, max_ids, *_ = run_in_parallel(
            spark,
            lambda: change.log(
                feed.name, _add_insert_counts(log_entries, feed, listings, prices)
            ),
            lambda: get_max_ids(
                {**dict(zip(merge.LOOKUP_TABLES, lookups)), PRICES: prices}
            ),
            lambda: change.amend(
                LISTINGS, merge.resolve_lookup_ids(listings, *lookups)
            ),
            lambda: change.amend(
                PRICES, prices.sortWithinPartitions("action", "observed_date")
            ),
        )
        change.manifest.last_ids = {
            name: max(last_id, max_ids[name]) for name, last_id in last_ids.items()
        }
        layout = change.manifest.tables[PRICES.name]
        return LoadResult(
            load_log,
            warehouse.scan(
                PRICES.schema, {*layout.rows, *layout.updates} - change.base.folders()
            ),
        )


def _load_dimensions(
    change: Change, source_df: DataFrame, last_ids: dict[str, int]
) -> list[DataFrame]:
    """Insert new locations and property types, and return both lookup tables."""
    lookup_keys = materialize(merge.extract_lookup_keys(source_df), "names")

    def load_dimension(table: Table) -> DataFrame:
        change.amend(
            table,
            merge.build_new_lookup_rows(
                table, change.stored[table], lookup_keys, last_ids[table.name]
            ),
        )
        return change.result(table)

    return run_in_parallel(
        change.warehouse.spark,
        *(partial(load_dimension, table) for table in merge.LOOKUP_TABLES),
    )


def _merge_listings_and_prices(
    change: Change,
    source_df: DataFrame,
    observed_dates: list[dt.date],
    last_ids: dict[str, int],
) -> list[DataFrame]:
    """Return the listings and prices to insert or update. Existing prices are read only for ``observed_dates``."""
    listings = materialize(
        merge.merge_listings(
            change.stored.listings, source_df, last_ids[LISTINGS.name]
        ),
        "listings",
    )
    existing_prices = change.stored.prices.filter(
        f"""observed_date IN ({", ".join(f"DATE '{day}'" for day in sorted(observed_dates))})"""
    )
    return [
        listings,
        materialize(
            merge.merge_prices(
                existing_prices, source_df, listings, last_ids[PRICES.name]
            ),
            "prices",
        ),
    ]


def _add_receipts(
    validation_df: DataFrame, receipts: DataFrame, feed: Feed
) -> DataFrame:
    """Join checksums to the validation results and add a log entry for each late batch."""
    log_entries = validation_df.join(
        receipts.withColumnRenamed("raw_rows", "rows_received"),
        list(feed.batch_key),
        "full",
    )
    late_overrides = {
        "status": STATUS_LATE,
        "detail": _LATE_BATCH_MESSAGE,
        "raw_rows": col("rows_received"),
        "loaded_rows": 0,
    }
    return log_entries.withColumns(
        {
            name: when(col("is_late"), value).otherwise(col(name))
            for name, value in late_overrides.items()
        }
    )


def _add_insert_counts(
    log_entries: DataFrame, feed: Feed, listings: DataFrame, prices: DataFrame
) -> DataFrame:
    inserts = listings.selectExpr(
        "inserted_by AS batch", "1 AS new_listings", "0 AS new_facts"
    )
    inserts = inserts.union(prices.selectExpr("inserted_by", "0", "1"))
    insert_counts = inserts.groupBy("batch").agg(
        *(F.sum(name).alias(name) for name in inserts.columns[1:])
    )
    keyed_entries = log_entries.withColumn(
        "batch", when(col("status") == STATUS_LOADED, feed.batch)
    )
    return keyed_entries.join(insert_counts, "batch", "left").fillna(
        0, inserts.columns[1:]
    )
