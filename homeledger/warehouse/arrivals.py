"""Identify the batches of a feed that still need to be loaded.

The load log stores a checksum of each batch's input. This distinguishes replays, which are skipped, from
rows that arrived after their batch was logged, which are loaded or reported but never silently dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    xxhash64,
)

from homeledger.execution import broadcast_if_small, materialize
from homeledger.warehouse.batches import STATUS_LOADED, Feed
from homeledger.warehouse.store import Warehouse


@dataclass(frozen=True)
class PendingBatches:
    """The ``rows`` to load and the ``receipts`` to log: each batch's key, ``checksum``, row count and ``is_late``."""

    rows: DataFrame
    receipts: DataFrame


def select_all_batches(
    df: DataFrame, feed: Feed, checksum_columns: Sequence[str] = ()
) -> PendingBatches:
    """Return all batches, processed or not, with a checksum over ``checksum_columns`` (default: all columns)."""
    # Sums of 32-bit hashes cannot overflow and, unlike with XOR, duplicate rows do not cancel out.
    row_hash = xxhash64(*(checksum_columns or df.columns))
    checksum = xxhash64(
        count("*"),
        *(F.sum(shiftright(shiftleft(row_hash, bits), 32)) for bits in (0, 32))
    )
    receipts = df.groupBy(*feed.batch_key).agg(
        checksum.alias("checksum"), count("*").alias("raw_rows")
    )
    return PendingBatches(df, receipts.withColumn("is_late", lit(False)))


def select_pending_batches(
    warehouse: Warehouse,
    df: DataFrame,
    feed: Feed,
    checksum_columns: Sequence[str] = (),
    only_new_rows: bool = False,
) -> PendingBatches:
    """Return new or changed batches, meaning those with no load log entry for their key and checksum.

    A loaded batch that has changed is reloaded if it is the feed's latest. Reloading an earlier one would overwrite
    newer data, so it is flagged ``is_late`` and only reported, unless the input contains ``only_new_rows``.
    """
    all_batches = select_all_batches(df, feed, checksum_columns)
    batch_key = list(feed.batch_key)
    if not warehouse.manifest().logs:
        return all_batches
    load_log = warehouse.load_log().filter(col("feed") == feed.name)
    receipts = all_batches.receipts.join(
        load_log, [*batch_key, "checksum"], "left_anti"
    )
    if not only_new_rows:
        loaded_batches = (
            load_log.filter(col("status") == STATUS_LOADED)
            .select(*batch_key, feed.batch.alias("batch"))
            .distinct()
        )
        older_batches = loaded_batches.filter(
            col("batch") < loaded_batches.select(F.max("batch")).scalar()
        )
        receipts = (
            receipts.join(older_batches, batch_key, "left")
            .withColumn("is_late", isnotnull("batch"))
            .drop("batch")
        )
    receipts = materialize(receipts, "receipts")
    return PendingBatches(
        df.join(
            broadcast_if_small(receipts).filter("NOT is_late"), batch_key, "left_semi"
        ),
        receipts,
    )
