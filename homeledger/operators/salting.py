"""Salted joins for attaching group aggregates to skewed data, where one key may hold a third of the rows.

A window or a plain join would process a hot key in a single task. Instead, each row is salted, the
aggregation collects the salts present in each group, and the join uses both key and salt. Single-row
groups are not replicated, while a hot key is spread over about a thousand tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from homeledger.execution import is_small

SALT_COLUMN = "_salt"
SALTS_COLUMN = "_salts"
SALT_COUNT = 1_024

# Spark buffers a window partition of up to this many rows in memory. Each larger one needs its own external sorter.
HOT_KEY_ROW_THRESHOLD = 4_096

# Maximum number of hash slots used to track hot keys, regardless of data size.
CROWD_MARKS = 16_384


def crowded(
    df: DataFrame, key: Sequence[str], most_rows: int = HOT_KEY_ROW_THRESHOLD
) -> Column:
    """Return a non-null predicate on ``key`` that is true for every hot key (one with more than ``most_rows`` rows).

    Rows are counted by key hash, so small groups that collide with a hot key are false positives.
    """
    # Keep the average bucket well below the threshold, so that two medium-sized groups rarely exceed it together.
    num_buckets = 1 + 16 * df.count() // most_rows
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    hot_buckets = (
        df.groupBy(bucket.alias("bucket")).count().filter(col("count") > most_rows)
    )
    (hot_slots,) = hot_buckets.agg(collect_set(col("bucket") % CROWD_MARKS)).first()
    return (bucket % CROWD_MARKS).isin(hot_slots)


def add_salt(df: DataFrame, *row_key: str) -> DataFrame:
    """Add a salt column by hashing ``row_key``, so that it is deterministic across task retries."""
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(*row_key), lit(SALT_COUNT)).cast("short")
    )


def collect_salts() -> Column:
    """Collect a group's distinct salts from :func:`add_salt`, as required by :func:`join_salted`."""
    return collect_set(SALT_COLUMN).alias(SALTS_COLUMN)


def join_salted(
    df: DataFrame, aggregates: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows salted by :func:`add_salt` to their group's aggregate row."""
    return df.join(
        aggregates.withColumn(SALT_COLUMN, explode(SALTS_COLUMN)).drop(SALTS_COLUMN),
        [SALT_COLUMN, *key],
        how,
    )


def join_lookup_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join against a ``lookup`` that is unique on ``key`` and not aggregated from ``df``. Reads ``df`` twice."""
    df = add_salt(df, *row_key)
    lookup_with_salts = df.groupBy(*key).agg(collect_salts()).join(lookup, list(key))
    return join_salted(df, lookup_with_salts, key, how).drop(SALT_COLUMN)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stored lookup table, broadcasting it if it is small and using :func:`join_lookup_salted` otherwise."""
    if is_small(lookup):
        return df.join(broadcast(lookup), list(key), how)
    return join_lookup_salted(df, lookup, key, row_key, how)
