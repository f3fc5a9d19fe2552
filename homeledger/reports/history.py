"""Per-listing price history reports."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
)

from homeledger.warehouse.model import Tables


def _listing_history_window() -> WindowSpec:
    return Window.partitionBy("listing_id").orderBy("observed_date")


def summarize_prices(prices_df: DataFrame) -> DataFrame:
    """Aggregate prices to one row per listing, with the latest ``price_egp`` and ``price_per_sqm``.

    Spark's column pruning skips any aggregates that the caller does not use.
    """
    return prices_df.groupBy("listing_id").agg(
        F.max("observed_date").alias("latest_date"),
        max_by("price_egp", "observed_date").alias("price_egp"),
        max_by("price_per_sqm", "observed_date").alias("price_per_sqm"),
        min_by("price_egp", "observed_date").alias("first_price"),
        F.max("price_egp").alias("peak_price"),
        F.sum("price_egp").alias("price_sum"),
        F.sum("price_per_sqm").alias("unit_price_sum"),
        count("*").alias("observations"),
    )


def get_listings_with_area_and_price(tables: Tables) -> DataFrame:
    """Return listings with a positive area and a positive latest price, adding that price as ``price_egp``."""
    latest_prices_df = summarize_prices(tables.prices).select("listing_id", "price_egp")
    return tables.listings.join(latest_prices_df, "listing_id").filter(
        "area_sqm > 0 AND price_egp > 0"
    )


def add_previous_observation(prices_df: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_price`` from the listing's previous observation, if any."""
    history_window = _listing_history_window()
    return prices_df.withColumns(
        {
            "previous_date": lag("observed_date").over(history_window),
            "previous_price": lag("price_egp").over(history_window),
        }
    )


def repriced_listings(tables: Tables) -> DataFrame:
    """Return listings with more than one distinct price, sorted by distinct price count descending."""
    # Repartition by listing_id so that the distinct count and the join need no further shuffle.
    price_ranges_df = (
        tables.prices.repartition("listing_id")
        .groupBy("listing_id")
        .agg(
            count_distinct("price_egp").alias("distinct_prices"),
            F.min("price_egp").alias("lowest_price"),
            F.max("price_egp").alias("highest_price"),
        )
        .filter("distinct_prices > 1")
    )
    return (
        price_ranges_df.join(tables.listings, "listing_id")
        .select(
            "source_url", "title", "distinct_prices", "lowest_price", "highest_price"
        )
        .orderBy(desc("distinct_prices"), "source_url")
    )


def current_asking_prices(tables: Tables) -> DataFrame:
    """Return the latest and first price of each listing that has price history."""
    return (
        summarize_prices(tables.prices)
        .join(tables.named_listings("left"), "listing_id")
        .select(
            "listing_id",
            "source_url",
            "city",
            "district",
            "property_type",
            "latest_date",
            "price_egp",
            "price_per_sqm",
            "first_price",
            "observations",
        )
    )


def price_change_events(prices_df: DataFrame) -> DataFrame:
    """Return observations whose price differs from the listing's previous price."""
    changes_df = add_previous_observation(prices_df).filter(
        "price_egp != previous_price"
    )
    price = col("price_egp")
    return changes_df.select(
        "listing_id",
        "observed_date",
        row_number().over(_listing_history_window()).alias("change_number"),
        "previous_date",
        "previous_price",
        "price_egp",
        (price - col("previous_price")).alias("change_egp"),
        try_divide(price.cast("double"), "previous_price").alias("price_ratio"),
    )


def price_periods(prices_df: DataFrame) -> DataFrame:
    """Collapse each listing's consecutive observations at the same price into validity periods."""
    history_window = _listing_history_window()
    is_period_start = ~equal_null("price_egp", "previous_price")
    return (
        add_previous_observation(prices_df)
        .withColumn(
            "valid_from",
            F.max(when(is_period_start, col("observed_date"))).over(history_window),
        )
        .groupBy("listing_id", "valid_from", "price_egp")
        .agg(
            F.max("observed_date").alias("last_observed"),
            count("*").alias("observations"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("listing_id").orderBy("valid_from")
            ),
        )
        .select(
            "listing_id",
            "valid_from",
            "valid_to",
            "last_observed",
            "price_egp",
            "observations",
        )
    )


def top_price_drops(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return each city's ``top_n`` relative drops from peak price. Drops over 50% are excluded as data entry errors."""
    price_drops_df = (
        summarize_prices(tables.prices)
        .withColumnRenamed("price_egp", "latest_price")
        .filter(
            "latest_price > 0 AND latest_price < peak_price AND latest_price * 2 >= peak_price"
        )
    )
    # Convert to whole cents so that both operands are exact doubles and equal ratios tie in the ranking.
    drop_share = expr(
        "double((peak_price - latest_price) * 100) / double(peak_price * 100)"
    )
    rank_window = Window.partitionBy("city").orderBy(desc("drop_share"), "listing_id")
    return (
        price_drops_df.join(tables.with_location(tables.listings), "listing_id")
        .withColumn("drop_share", drop_share)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "city",
            "position",
            "listing_id",
            "source_url",
            "peak_price",
            "latest_price",
            "drop_share",
        )
    )
