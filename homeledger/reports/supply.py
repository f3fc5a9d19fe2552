"""Listing inventory and time-on-market reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    percentile,
    product,
    sequence,
    struct,
    when,
)

from homeledger.functions.dates import week_start
from homeledger.warehouse.model import Tables


def _add_days_on_market(listings_df: DataFrame) -> DataFrame:
    """Add ``days`` on market, inclusive of both dates, and drop listings with an invalid date range."""
    return listings_df.withColumn(
        "days", datediff("last_seen_date", "first_seen_date") + 1
    ).filter("days > 0")


def weekly_new_listings(listings_df: DataFrame) -> DataFrame:
    """Count the listings first seen in each week."""
    grouped_by_week = listings_df.groupBy(
        week_start("first_seen_date").alias("week_start")
    )
    return grouped_by_week.agg(count("*").alias("new_listings"))


def weekly_active_inventory(tables: Tables) -> DataFrame:
    """Count active, new and last-seen listings per week and city.

    Inventory is a running total of first-seen minus last-seen events, which avoids exploding each
    listing into one row per week.
    """

    def build_event(date_column: str, arrival_flag: int) -> Column:
        return struct(
            week_start(date_column).alias("week"), lit(arrival_flag).alias("arrives")
        )

    city_window = Window.partitionBy("city").orderBy("week")
    events_df = (
        _add_days_on_market(tables.with_location(tables.listings))
        .select(
            "city",
            inline(
                array(
                    build_event("first_seen_date", 1), build_event("last_seen_date", 0)
                )
            ),
        )
        .groupBy("city", "week")
        .agg(F.sum("arrives").alias("arrived"), F.sum(1 - col("arrives")).alias("left"))
        .withColumns(
            {
                "staying": F.sum(col("arrived") - col("left")).over(city_window),
                "until": coalesce(date_sub(lead("week").over(city_window), 7), "week"),
            }
        )
    )
    is_event_week = col("days_later") == 0
    last_seen_count = when(is_event_week, col("left")).otherwise(0)
    return (
        events_df.withColumn(
            "days_later", explode(sequence(lit(0), datediff("until", "week"), lit(7)))
        )
        .select(
            date_add("week", "days_later").alias("week_start"),
            "city",
            (col("staying") + last_seen_count).alias("active_listings"),
            when(is_event_week, col("arrived")).otherwise(0).alias("new_listings"),
            last_seen_count.alias("last_seen_listings"),
        )
        .filter("active_listings > 0")
    )


def days_on_market(tables: Tables) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum days on market by city and property type."""
    # Pre-aggregate to one row per duration. The date range bounds their number, so Spark's percentile fits in memory.
    duration_counts_df = (
        _add_days_on_market(tables.named_listings())
        .groupBy("city", "property_type", "days")
        .count()
    )
    return duration_counts_df.groupBy("city", "property_type").agg(
        F.sum("count").alias("listings"),
        expr("sum(days * count) / sum(count)").alias("mean_days"),
        percentile("days", 0.5, col("count")).alias("median_days"),
        percentile("days", 0.9, col("count")).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def survival_curve(tables: Tables, max_inactive_days: int = 28) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days on market for each property type.

    A listing has ended if it has not been seen for more than ``max_inactive_days``; the rest are right-censored.
    """
    as_of_date = tables.listings.select(F.max("last_seen_date")).scalar()
    durations_df = (
        _add_days_on_market(tables.with_type(tables.listings))
        .withColumn(
            "has_ended", datediff(as_of_date, "last_seen_date") > max_inactive_days
        )
        .groupBy("property_type", "days")
        .agg(
            count_if("has_ended").alias("ended"),
            count_if(~col("has_ended")).alias("running"),
        )
    )
    type_window = Window.partitionBy("property_type")
    at_risk = F.sum(col("ended") + col("running")).over(
        type_window.orderBy(desc("days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        type_window.orderBy("days")
    )
    return durations_df.withColumn("at_risk", at_risk).select(
        "property_type",
        "days",
        "at_risk",
        "ended",
        "running",
        survival.alias("survival"),
    )
