"""Plans that build market reports from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import cleaning
from homeledger.plans import inputs
from homeledger.reports import history, levels, supply, trends


def median_price_by_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median asking price by city and property type, highest first."""
    return levels.median_price_by_city_type(inputs.tables(spark, data_dir))


def raw_to_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price report directly from the raw feed, without building a warehouse."""
    return levels.median_price_from_batches(
        cleaning.clean_batches(inputs.raw_listings(spark, data_dir)).rows
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles by city and property type."""
    return levels.approx_price_quantiles(inputs.tables(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the price history at four aggregation levels."""
    return levels.market_rollup(inputs.tables(spark, data_dir))


def district_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's districts by median unit price."""
    return levels.district_price_ranking(inputs.tables(spark, data_dir))


def price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median prices by number of bedrooms."""
    return levels.price_by_bedrooms(inputs.tables(spark, data_dir))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's listing distribution by price band, showing the share within a given budget."""
    return levels.price_band_distribution(inputs.tables(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit-price outliers, which may indicate underpriced listings or parsing errors."""
    return levels.unit_price_outliers(inputs.tables(spark, data_dir))


def weekly_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean unit price by city and property type."""
    return trends.weekly_price_per_sqm(inputs.tables(spark, data_dir))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the weekly unit price over a four-week rolling window."""
    return trends.rolling_price_trend(inputs.tables(spark, data_dir))


def weekly_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly frequency and size of price cuts."""
    return trends.weekly_price_cuts(inputs.tables(spark, data_dir))


def month_end_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the market at each month end."""
    return trends.month_end_market(inputs.tables(spark, data_dir))


def repriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with more than one distinct price."""
    return history.repriced_listings(inputs.tables(spark, data_dir))


def current_asking_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and initial price of each listing."""
    return history.current_asking_prices(inputs.tables(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price change."""
    return history.price_change_events(inputs.tables(spark, data_dir).prices)


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's periods of constant price."""
    return history.price_periods(inputs.tables(spark, data_dir).prices)


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest drops from peak price in each city."""
    return history.top_price_drops(inputs.tables(spark, data_dir))


def weekly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings per week."""
    return supply.weekly_new_listings(inputs.tables(spark, data_dir).listings)


def weekly_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and removed listings per city and week."""
    return supply.weekly_active_inventory(inputs.tables(spark, data_dir))


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days listings stay on the market."""
    return supply.days_on_market(inputs.tables(spark, data_dir))


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a listing is still active after a given number of days."""
    return supply.survival_curve(inputs.tables(spark, data_dir))
