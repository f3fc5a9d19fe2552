"""Feed monitoring reports that detect data quality issues before they reach the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    equal_null,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from homeledger import schemas
from homeledger.execution import broadcast_if_small, materialize
from homeledger.functions.dates import parse_iso_date
from homeledger.functions.numbers import parse_number
from homeledger.functions.text import has_content
from homeledger.functions.urls import url_key
from homeledger.warehouse.model import Tables

VERSIONED_ATTRIBUTES = (
    "title",
    "city",
    "district",
    "property_type",
    "area_sqm",
    "bedrooms",
    "bathrooms",
)

# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def extract_url_observations(raw_df: DataFrame) -> DataFrame:
    """Return the ``batch_date`` and ``url_key`` of every raw row that has a URL."""
    return raw_df.filter(has_content("source_url")).select(
        "batch_date", url_key("source_url").alias("url_key")
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Count null, blank, unparseable and distinct values per batch and raw field."""
    unpivoted_df = raw_df.unpivot(
        "batch_date", list(schemas.RAW_COLUMNS), "field", "value"
    )
    # Pre-aggregate so that each distinct value is parsed only once.
    value_counts_df = unpivoted_df.groupBy("batch_date", "field", "value").count()
    field = col("field")
    is_blank = ~has_content("value")
    is_unparseable = when(
        field.isin(*schemas.NUMBER_COLUMNS), isnull(parse_number("value"))
    ).when(field == "listing_date", isnull(parse_iso_date("value")))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts_df.groupBy("batch_date", "field").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(isnull("value")).alias("null_values"),
        count_rows_where(is_blank).alias("blank_values"),
        count_rows_where(~is_blank & is_unparseable).alias("unparsed_values"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def approx_distinct_adverts(raw_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct listing counts from daily HyperLogLog sketches."""
    daily_sketches_df = (
        raw_df.withColumn("url_key", url_key("source_url"))
        .groupBy("batch_date")
        .agg(
            count("url_key").alias("sightings"),
            hll_sketch_agg("url_key", SKETCH_PRECISION).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("batch_date"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches_df.select(
        "batch_date",
        "sightings",
        hll_sketch_estimate("sketch").alias("day_adverts"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "week_adverts"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("total_adverts"),
    )


def find_frequent_urls(
    raw_df: DataFrame, min_share: float = 0.0015, merge_lanes: int = 512
) -> DataFrame:
    """Return the URLs estimated to account for at least ``min_share`` of all observations.

    Frequent-item sketches are shuffled instead of URLs, and merged first within ``merge_lanes`` buckets so
    that no single task merges them all. The estimation error is below ``min_share / 4`` of the total count.
    """
    max_items_tracked = round(15 / min_share)
    partial_sketches_df = (
        extract_url_observations(raw_df)
        .withColumn("lane", spark_partition_id() % merge_lanes)
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(url_key, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {round(2 / min_share)})"
    )
    return (
        # Group by a constant so that empty input returns no rows; a global aggregation would raise an error.
        partial_sketches_df.groupBy(lit(True))
        .agg(F.sum("rows").alias("total_sightings"), top_k.alias("top"))
        .select(inline("top").alias("url_key", "sightings"), "total_sightings")
        .filter(col("sightings") >= min_share * col("total_sightings"))
    )


def diff_consecutive_batches(clean_df: DataFrame) -> DataFrame:
    """Return the listings added, removed or repriced between consecutive clean batches."""
    listings_df = materialize(
        clean_df.select(
            "batch_date", lower("source_url").alias("url_key"), "price_egp"
        ),
        "offers",
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy("batch_date")
    batch_dates_df = listings_df.select("batch_date").distinct()
    batch_dates_df = batch_dates_df.withColumns(
        {
            "day_before": lag("batch_date").over(date_window),
            "day_after": lead("batch_date").over(date_window),
        }
    )
    listing_window = Window.partitionBy(xxhash64("url_key"), "url_key").orderBy(
        "batch_date"
    )
    in_previous_batch = lag("batch_date").over(listing_window) == col("day_before")
    compared_df = listings_df.join(
        broadcast_if_small(materialize(batch_dates_df, "days")), "batch_date"
    ).withColumns(
        {
            "price_before": when(
                in_previous_batch, lag("price_egp").over(listing_window)
            ),
            "stays": equal_null(lead("batch_date").over(listing_window), "day_after"),
        }
    )
    # Each row can emit two change events: an addition or repricing in its own batch, and a removal in the next.
    changes = expr(
        """stack(2,
            batch_date, day_before,
            CASE WHEN price_before IS NULL THEN 'appeared' WHEN price_before != price_egp THEN 'repriced' END,
            price_before, price_egp,
            day_after, batch_date, CASE WHEN NOT stays THEN 'vanished' END, price_egp, NULL)"""
    )
    columns = (
        "batch_date",
        "previous_batch_date",
        "change",
        "previous_price",
        "price_egp",
    )
    return (
        compared_df.select("url_key", changes.alias(*columns))
        .filter("change IS NOT NULL AND previous_batch_date IS NOT NULL")
        .select(columns[0], "url_key", *columns[1:])
    )


def profile_late_rows(staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Summarize late-arriving rows and the impact on stored history for each staged batch."""
    listings_df = tables.listings.select("source_url", "listing_id", "first_seen_date")
    prices_df = tables.prices.select(
        "listing_id", col("observed_date").alias("listing_date"), "price_history_id"
    )
    # The inner join drops unknown URLs, whose null listing_id would skew the next join.
    history_impact_df = (
        staged_df.join(listings_df, "source_url")
        .join(prices_df, ["listing_id", "listing_date"], "left")
        .groupBy("batch_date")
        .agg(
            count("price_history_id").alias("overwrites"),
            count_if(col("listing_date") < col("first_seen_date")).alias(
                "before_first_seen"
            ),
        )
    )
    days_late = greatest(datediff("batch_date", "listing_date"), lit(0))
    is_late = col("days_late") > 0
    lateness_df = (
        staged_df.groupBy("batch_date", days_late.alias("days_late"))
        .count()
        .groupBy("batch_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
            F.max("days_late").alias("max_days_late"),
            count_if(is_late).alias("late_dates"),
        )
    )
    return lateness_df.join(history_impact_df, "batch_date", "left").fillna(
        0, ["overwrites", "before_first_seen"]
    )


def build_attribute_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of listing attributes. The warehouse stores only the latest version."""
    listing_window = Window.partitionBy("url_hash", "source_url").orderBy("batch_date")
    attributes = struct(*VERSIONED_ATTRIBUTES)
    return (
        staged_df.withColumn("url_hash", xxhash64("source_url"))
        .withColumn(
            "unchanged", equal_null(lag(attributes).over(listing_window), attributes)
        )
        .filter("NOT unchanged")
        .select(
            "source_url",
            row_number().over(listing_window).alias("version"),
            col("batch_date").alias("valid_from"),
            lead("batch_date").over(listing_window).alias("valid_to"),
            *VERSIONED_ATTRIBUTES,
        )
    )
