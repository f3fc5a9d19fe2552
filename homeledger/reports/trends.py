"""Weekly and monthly price trend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    try_divide,
    unix_date,
    when,
)

from homeledger.execution import materialize
from homeledger.functions.dates import month_start, week_start
from homeledger.functions.numbers import mean_money
from homeledger.operators.quantiles import exact_median
from homeledger.reports.history import add_previous_observation
from homeledger.warehouse.model import Tables

WEEKLY_GROUP_COLUMNS = ("week_start", "city", "property_type")


def weekly_unit_prices(tables: Tables) -> DataFrame:
    """Compute the count, sum and mean of non-null unit prices per week, city and property type.

    ``tables.prices`` may be a streaming DataFrame.
    """
    return (
        tables.named_prices()
        .filter("price_per_sqm IS NOT NULL")
        .withColumn("week_start", week_start("observed_date"))
        .groupBy(*WEEKLY_GROUP_COLUMNS)
        .agg(count("*").alias("observations"), F.sum("price_per_sqm").alias("total"))
        .withColumn("avg_price_per_sqm", mean_money("total", "observations"))
    )


def weekly_price_per_sqm(tables: Tables) -> DataFrame:
    """Return the weekly mean of the stored unit prices (not total price divided by total area)."""
    return (
        weekly_unit_prices(tables)
        .select(*WEEKLY_GROUP_COLUMNS, "avg_price_per_sqm")
        .orderBy(*WEEKLY_GROUP_COLUMNS)
    )


def rolling_price_trend(tables: Tables) -> DataFrame:
    """Compute the weekly mean unit price, the rolling mean over four calendar weeks and the week-over-week ratio."""
    weekly_window = Window.partitionBy("city", "property_type").orderBy(
        unix_date("week_start")
    )
    four_week_window = weekly_window.rangeBetween(-21, 0)
    previous_week_window = weekly_window.rangeBetween(-7, -7)
    four_week_count = F.sum("observations").over(four_week_window)
    return (
        weekly_unit_prices(tables)
        .withColumn("week_avg", col("total").cast("double") / col("observations"))
        .select(
            *WEEKLY_GROUP_COLUMNS,
            "week_avg",
            (
                F.sum("total").over(four_week_window).cast("double") / four_week_count
            ).alias("four_week_avg"),
            four_week_count.alias("four_week_observations"),
            try_divide("week_avg", F.max("week_avg").over(previous_week_window)).alias(
                "week_ratio"
            ),
        )
    )


def weekly_price_cuts(tables: Tables) -> DataFrame:
    """Count price cuts and rises between consecutive observations per week and city, with the median relative cut."""
    price = col("price_egp")
    previous_price = col("previous_price")
    direction = col("direction")
    comparisons_df = (
        add_previous_observation(tables.prices)
        .filter(previous_price > 0)
        .join(tables.with_location(tables.listings), "listing_id")
        .select(
            week_start("observed_date").alias("week_start"),
            "city",
            when(price < previous_price, "cut")
            .when(price > previous_price, "rise")
            .otherwise("none")
            .alias("direction"),
            when(
                price < previous_price,
                (previous_price - price).cast("double") / previous_price,
            )
            .otherwise(0.0)
            .alias("depth"),
        )
    )
    # Include direction in the grouping key to get all three counts and the median in a single pass.
    direction_stats_df = exact_median(
        comparisons_df, ["week_start", "city", "direction"], "depth", "median", "moves"
    )
    return direction_stats_df.groupBy("week_start", "city").agg(
        F.sum("moves").alias("comparisons"),
        F.sum(when(direction == "cut", col("moves")).otherwise(0)).alias("cuts"),
        F.sum(when(direction == "rise", col("moves")).otherwise(0)).alias("rises"),
        F.max(when(direction == "cut", col("median"))).alias("median_cut"),
    )


def month_end_market(tables: Tables) -> DataFrame:
    """Summarize active listings at each month end, counting each once at its latest price as of that date."""
    history_window = Window.partitionBy("listing_id").orderBy("observed_date")
    # Each price is valid until the next observation. Explode it only to the month ends within that period.
    valid_from = greatest("observed_date", "first_seen_date")
    valid_to = least("next_date", date_add("last_seen_date", 1))
    periods_df = (
        tables.prices.withColumn(
            "next_date", lead("observed_date").over(history_window)
        )
        .join(tables.named_listings(), "listing_id")
        .withColumn("first_month", month_start(valid_from))
        .withColumn(
            "month_ends",
            months_between(month_start(valid_to), "first_month").cast("int"),
        )
        .filter("month_ends > 0")
    )
    snapshots_df = periods_df.withColumn(
        "later", explode(sequence(lit(0), col("month_ends") - 1))
    ).withColumn("month_end", last_day(add_months("first_month", "later")))
    group_columns = ["month_end", "city", "property_type"]
    price_counts_df = materialize(
        snapshots_df.groupBy(*group_columns, "price_egp").count(), "month-end-prices"
    )
    total_value = F.sum(col("price_egp") * col("count")).cast("decimal(24,2)")
    medians_df = exact_median(
        price_counts_df,
        group_columns,
        "price_egp",
        "median_price",
        "listings",
        weight="count",
    )
    return medians_df.join(
        price_counts_df.groupBy(group_columns).agg(total_value.alias("total_value")),
        group_columns,
    )
