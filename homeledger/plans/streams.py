"""Plans that run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.execution import create_scratch_dir
from homeledger.plans import inputs
from homeledger.plans.loading import denormalize_listings
from homeledger.sources.tables import table_path
from homeledger.streaming import adverts, ingest, prices


def _build_stream_job_args(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[SparkSession, str, str]:
    """Build the arguments for a job that streams from ``table`` and writes to a new scratch directory."""
    return spark, table_path(data_dir, table), create_scratch_dir(spark, "stream")


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw listings from successfully fetched pages, processing each page once."""
    return (
        ingest.PageExtraction(*_build_stream_job_args(spark, data_dir, "result_pages"))
        .catch_up()
        .drop("crawl_id")
    )


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered files and return a processing summary for each."""
    return ingest.FileCleaning(
        *_build_stream_job_args(spark, data_dir, "listing_files")
    ).catch_up()


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged batches into the warehouse tables and return the denormalized listings."""
    job = ingest.WarehouseLoading(
        *_build_stream_job_args(spark, data_dir, "staged_listings"),
        stored_tables=data_dir
    )
    job.catch_up()
    return denormalize_listings(
        job.warehouse.tables(), "price_sum", "price_egp AS latest_price"
    )


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid observation of each listing."""
    return adverts.LatestListings(
        *_build_stream_job_args(spark, data_dir, "raw_listings")
    ).catch_up()


def stream_new_listing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct listings and previously unseen listings per day."""
    tables = inputs.tables(spark, data_dir)
    return adverts.NewListingVolume(
        *_build_stream_job_args(spark, data_dir, "raw_listings"), tables
    ).catch_up()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's observations into periods of presence in the feed."""
    return adverts.ListingSpells(
        *_build_stream_job_args(spark, data_dir, "raw_listings")
    ).catch_up()


def stream_weekly_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean unit price incrementally as fact rows arrive."""
    tables = inputs.tables(spark, data_dir)
    return prices.WeeklyUnitPrices(
        *_build_stream_job_args(spark, data_dir, "fact_price_history"), tables
    ).catch_up()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each staged row that changes a listing's last known price."""
    tables = inputs.tables(spark, data_dir)
    return prices.PriceAlerts(
        *_build_stream_job_args(spark, data_dir, "staged_listings"), tables
    ).catch_up()
