"""Price level reports by location, property type and size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    get,
    isnull,
    lag,
    lit,
    percentile_approx,
    pmod,
    rank,
    struct,
    try_divide,
    when,
    xxhash64,
)

from homeledger.execution import broadcast_if_small, materialize
from homeledger.functions.numbers import mean_money
from homeledger.operators.quantiles import exact_median, exact_quantiles
from homeledger.reports.history import summarize_prices
from homeledger.warehouse.batches import RAW_FEED, validate_batches, get_loadable_rows
from homeledger.warehouse.model import MONEY, Tables

SEGMENT_COLUMNS = ["city", "property_type"]

# Rollup levels and their grouping columns.
ROLLUP_COLUMNS = ("city", "district", "property_type")
ROLLUP_LEVELS = {
    "market": (),
    "city": ROLLUP_COLUMNS[:1],
    "district": ROLLUP_COLUMNS[:2],
    "type": ROLLUP_COLUMNS,
}

BEDROOM_CLASSES = ("1", "2", "3", "4", "5_plus", "other")


def median_price_report(observations_df: DataFrame) -> DataFrame:
    """Return the median ``price_egp`` by ``city`` and ``property_type``, highest first."""
    medians_df = exact_median(
        observations_df, SEGMENT_COLUMNS, "price_egp", "median_price_egp"
    )
    return medians_df.select(
        *SEGMENT_COLUMNS, "median_price_egp", "observations"
    ).orderBy(desc("median_price_egp"), *SEGMENT_COLUMNS)


def median_price_by_city_type(tables: Tables) -> DataFrame:
    """Compute the median asking price over all observations, so frequently observed listings carry more weight."""
    return median_price_report(tables.named_prices())


def median_price_from_batches(clean_df: DataFrame) -> DataFrame:
    """Compute :func:`median_price_by_city_type` directly from clean daily batches, without loading a warehouse."""
    projected_df = materialize(
        clean_df.drop("source_listing_id", "title", "district"), "clean"
    )
    loadable_df = get_loadable_rows(
        projected_df, validate_batches(projected_df, RAW_FEED), RAW_FEED
    )
    # Each listing has at most one row per day, and both windows share a single shuffle by URL.
    listing_window = Window.partitionBy("url_hash", "source_url").orderBy(desc("batch"))
    listing_date_window = Window.partitionBy(
        "url_hash", "source_url", "listing_date"
    ).orderBy(desc("batch"))
    observations_df = (
        loadable_df.withColumn("url_hash", xxhash64("source_url"))
        .withColumns(
            {name: first(name).over(listing_window) for name in SEGMENT_COLUMNS}
        )
        .withColumn("corrected_in", lag("batch").over(listing_date_window))
        .filter("corrected_in IS NULL")
    )
    return median_price_report(observations_df)


def approx_price_quantiles(tables: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate five asking price quantiles per city and property type in a single pass using mergeable sketches."""
    quantiles = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    # The sketch stores doubles, which represent whole cents exactly.
    cents = (col("price_egp") * 100).cast("long")
    approx_quantiles = percentile_approx(
        cents, list(quantiles.values()), round(1 / rank_error)
    )
    segments_df = (
        tables.named_prices()
        .groupBy(SEGMENT_COLUMNS)
        .agg(count("*").alias("observations"), approx_quantiles.alias("cents"))
    )
    quantile_columns = (
        (get("cents", index).cast("decimal(20)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(quantiles)
    )
    return segments_df.select(*SEGMENT_COLUMNS, "observations", *quantile_columns)


def _build_rollup_groups() -> Column:
    """Build an expression that explodes each row into four grouping keys, one per rollup level."""

    def build_group_key(level: str, group_columns: tuple[str, ...]) -> Column:
        fields = (
            col(name) if name in group_columns else lit(None).cast("string").alias(name)
            for name in ROLLUP_COLUMNS
        )
        return struct(lit(level).alias("level"), *fields)

    return explode(
        array(
            *(
                build_group_key(level, group_columns)
                for level, group_columns in ROLLUP_LEVELS.items()
            )
        )
    )


def market_rollup(tables: Tables) -> DataFrame:
    """Compute counts, median price and mean unit price at the market, city, district and property type levels."""
    # Pre-aggregate at the finest grain before exploding. Each listing belongs to one group at that grain,
    # so distinct listing counts are additive too.
    price_counts_df = (
        tables.named_prices().groupBy(*ROLLUP_COLUMNS, "price_egp").count()
    )
    medians_df = exact_median(
        price_counts_df.withColumn("cell", _build_rollup_groups()),
        ["cell"],
        "price_egp",
        "median_price",
        weight="count",
    )
    listing_totals_df = tables.prices.groupBy("listing_id").agg(
        lit(1).alias("listings"),
        F.sum("price_per_sqm").alias("total"),
        count("price_per_sqm").alias("priced"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("listings", "total", "priced")]
    finest_grain_df = (
        listing_totals_df.join(tables.named_listings(), "listing_id")
        .groupBy(*ROLLUP_COLUMNS)
        .agg(*sum_exprs)
    )
    totals_df = (
        finest_grain_df.withColumn("cell", _build_rollup_groups())
        .groupBy("cell")
        .agg(*sum_exprs)
    )
    return medians_df.join(totals_df, "cell").select(
        "cell.*",
        "observations",
        "listings",
        "median_price",
        mean_money("total", "priced").alias("avg_price_per_sqm"),
    )


def district_price_ranking(tables: Tables) -> DataFrame:
    """Rank the districts in each city by the median of their listings' latest unit prices."""
    latest_prices_df = summarize_prices(
        tables.prices.filter("price_per_sqm IS NOT NULL")
    )
    listings_df = latest_prices_df.join(
        tables.with_location(tables.listings), "listing_id"
    )
    # Emit each listing twice: once for its district, and once with a null district for the city-level median.
    exploded_df = listings_df.withColumn(
        "district", explode(array("district", lit(None)))
    )
    medians_df = exact_quantiles(
        exploded_df, ["city", "district"], "price_per_sqm", {"median": 0.5}, "listings"
    )
    city_window = Window.partitionBy("city")
    median = col("median").cast("double")
    return (
        medians_df.withColumn(
            "city_median", F.max(when(isnull("district"), median)).over(city_window)
        )
        .filter("district IS NOT NULL")
        .select(
            "city",
            "district",
            "listings",
            median.alias("district_median"),
            "city_median",
            rank().over(city_window.orderBy(desc("median"))).alias("price_rank"),
            try_divide(median, "city_median").alias("ratio_to_city"),
        )
    )


def price_by_bedrooms(tables: Tables) -> DataFrame:
    """Compute the median latest price by city and property type, pivoted by bedroom count."""
    bedrooms = col("bedrooms")
    bedroom_class = (
        when(bedrooms >= 5, "5_plus")
        .when(bedrooms >= 1, bedrooms.cast("string"))
        .otherwise("other")
    )
    listings_df = (
        summarize_prices(tables.prices)
        .join(tables.named_listings(), "listing_id")
        .withColumn("size", bedroom_class)
    )
    medians_df = exact_median(
        listings_df, [*SEGMENT_COLUMNS, "size"], "price_egp", "median", "listings"
    )
    pivot_columns = (
        F.max(when(col("size") == bedroom_class, col("median"))).alias(
            f"beds_{bedroom_class}"
        )
        for bedroom_class in BEDROOM_CLASSES
    )
    return medians_df.groupBy(SEGMENT_COLUMNS).agg(
        F.sum("listings").alias("listings"), *pivot_columns
    )


def price_band_distribution(tables: Tables, band_width: int = 1_000_000) -> DataFrame:
    """Build a histogram of latest listing prices per city, with each band's share and cumulative share."""
    listings_df = summarize_prices(tables.prices).join(
        tables.with_location(tables.listings), "listing_id"
    )
    band_start = (col("price_egp") - pmod("price_egp", band_width)).cast("long")
    band_counts_df = listings_df.groupBy("city", band_start.alias("band_start")).agg(
        count("*").alias("listings")
    )
    city_window = Window.partitionBy("city")
    city_total = F.sum("listings").over(city_window)
    return band_counts_df.withColumns(
        {
            "share": col("listings") / city_total,
            "cumulative_share": F.sum("listings").over(
                city_window.orderBy("band_start")
            )
            / city_total,
        }
    )


def unit_price_outliers(tables: Tables) -> DataFrame:
    """Return observations with a unit price more than 1.5 * IQR outside the quartiles of their city and type."""
    observations_df = tables.named_prices()
    quartiles_df = exact_quantiles(
        observations_df, SEGMENT_COLUMNS, "price_per_sqm", {"q1": 0.25, "q3": 0.75}
    )
    # Prices are whole cents, so rounding the Tukey fences inward to whole cents does not change the result.
    fences_df = quartiles_df.selectExpr(
        *SEGMENT_COLUMNS,
        "double(q1) AS q1",
        "double(q3) AS q3",
        "CAST(ceil(q1 - 1.5 * (q3 - q1), 2) AS decimal(16,2)) AS lowest",
        "CAST(floor(q3 + 1.5 * (q3 - q1), 2) AS decimal(16,2)) AS highest",
    )
    unit_price = col("price_per_sqm")
    return (
        observations_df.join(
            broadcast_if_small(materialize(fences_df, "fences")), SEGMENT_COLUMNS
        )
        .withColumn(
            "side",
            when(unit_price < col("lowest"), "low").when(
                unit_price > col("highest"), "high"
            ),
        )
        .filter("side IS NOT NULL")
        .select(
            "listing_id",
            "observed_date",
            *SEGMENT_COLUMNS,
            "price_per_sqm",
            "q1",
            "q3",
            "side",
        )
    )
