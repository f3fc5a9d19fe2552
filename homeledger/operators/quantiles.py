"""Exact quantiles for groups too large for a single task.

Spark's ``median`` and ``percentile`` collect a group's distinct values in one task's memory, and one
city accounts for a third of the market. This module counts each value and partitions the counts into
narrow log-scale buckets. Only the bucket totals are combined per group, to locate the buckets that
contain the target ranks, and only those buckets are sorted.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    struct,
    when,
    zeroifnull,
)

# A bucket spans values within 0.4% of each other, so all monetary amounts fit in under 10,000 buckets.
BUCKETS_PER_LOG_UNIT = 256
_BUCKET_RESOLUTION = 1e-4


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    as_double = value.cast("double")
    return floor(
        signum(as_double)
        * log1p(F.abs(as_double) / _BUCKET_RESOLUTION)
        * BUCKETS_PER_LOG_UNIT
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_alias: str = "observations",
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, containing their count and a column for each of ``quantiles``.

    Quantile q is linearly interpolated at zero-based position q * (n - 1) of the sorted values.
    Decimal and integer inputs produce exact decimals. ``weight`` is an optional frequency weight column.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, col(value_col).alias("_value"))
        .agg((F.sum(weight) if weight else count("*")).alias("_rows"))
        # Pack the group key into a struct to make the join null-safe.
        .select(
            struct(*group_cols).alias("_group"),
            "_value",
            "_rows",
            zeroifnull(_log_bucket(col("_value"))).alias("_band"),
        )
        .repartition("_group", "_band")
    )
    total = col("_total")
    row_count = col("_rows")
    first_rank = col("_first_rank")
    positions = {
        name: (total - 1) * lit(Decimal(str(q))) for name, q in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (first_rank <= rank) & (rank < first_rank + row_count)

    group_window = Window.partitionBy("_group")
    target_ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )
    target_buckets = (
        value_counts.groupBy("_group", "_band")
        # Ordering by the bucket's minimum value makes both consumers of value_counts read the same columns,
        # so they reuse one shuffle and the input is scanned once.
        .agg(F.sum(row_count).alias("_rows"), F.min("_value").alias("_lowest"))
        .withColumns(
            {
                "_total": F.sum(row_count).over(group_window),
                "_first_rank": F.sum(row_count).over(group_window.orderBy("_lowest"))
                - row_count,
            }
        )
        .filter(exists(target_ranks, contains_rank))
        .select("_group", "_band", "_total", "_first_rank")
    )
    bucket_window = Window.partitionBy("_group", "_band").orderBy("_value")
    ranked = value_counts.join(target_buckets, ["_group", "_band"]).withColumn(
        "_first_rank", first_rank + F.sum(row_count).over(bucket_window) - row_count
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(position)), col("_value")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position % 1)

    return (
        ranked.groupBy("_group")
        .agg(
            F.max(total).alias(count_alias),
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .select("_group.*", count_alias, *quantiles)
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    median_alias: str,
    count_alias: str = "observations",
    weight: str | None = None,
) -> DataFrame:
    """Return the count and the exact median (as a double) for each group."""
    medians = exact_quantiles(
        df, group_cols, value_col, {median_alias: 0.5}, count_alias, weight
    )
    return medians.withColumn(median_alias, col(median_alias).cast("double"))
