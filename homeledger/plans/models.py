"""Plans that match listings and fit models to the warehouse data."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.models import factors, forecast, gaps, indices, segments, valuation
from homeledger.operators import identity
from homeledger.operators.comparables import find_comparables_by_area
from homeledger.operators.near_duplicates import find_near_duplicates
from homeledger.plans import inputs
from homeledger.reports.history import (
    summarize_prices,
    get_listings_with_area_and_price,
)


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate listings that probably refer to the same property."""
    return find_near_duplicates(
        get_listings_with_area_and_price(inputs.tables(spark, data_dir))
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five nearest comparables by area, with their latest prices."""
    tables = inputs.tables(spark, data_dir)
    return find_comparables_by_area(
        tables.listings.join(summarize_prices(tables.prices), "listing_id")
    )


def resolve_property_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a property ID to each listing through entity resolution."""
    tables = inputs.tables(spark, data_dir)
    return identity.resolve_properties(tables.listings, summarize_prices(tables.prices))


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each listing through its reposts to the original listing."""
    tables = inputs.tables(spark, data_dir)
    return identity.relisting_chains(tables.listings, summarize_prices(tables.prices))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per city."""
    return indices.matched_price_index(inputs.tables(spark, data_dir))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly price index per city."""
    return indices.repeat_price_index(inputs.tables(spark, data_dir))


def location_type_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose unit prices into location and property type factors."""
    return factors.location_type_factors(inputs.tables(spark, data_dir))


def asking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the asking price of each listing."""
    return valuation.estimate_asking_prices(inputs.tables(spark, data_dir))


def price_cut_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a listing's initial price is cut within four weeks."""
    return valuation.price_cut_risk(inputs.tables(spark, data_dir))


def infer_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type of each listing."""
    return gaps.infer_property_types(inputs.tables(spark, data_dir))


def estimate_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area of each listing."""
    return gaps.estimate_areas(inputs.tables(spark, data_dir).listings)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight segments by size and price level."""
    return segments.market_segments(inputs.tables(spark, data_dir))


def weekly_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's median unit price for the latest four weeks and the next four."""
    return forecast.weekly_price_forecast(inputs.tables(spark, data_dir))
