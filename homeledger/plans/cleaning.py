"""Plans for feed cleaning and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.execution import create_scratch_dir
from homeledger.jobs import clean
from homeledger.operators import cleaning, dedupe, places
from homeledger.operators.date_formats import with_inferred_dates
from homeledger.plans import inputs
from homeledger.reports import feeds
from homeledger.sources.csv_tables import write_csv
from homeledger.sources.tables import table_path


def clean_listing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every valid daily batch and return the written rows."""
    return clean.clean_batches(
        spark,
        table_path(data_dir, "raw_listings"),
        create_scratch_dir(spark, "clean-batches"),
    )


def clean_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every valid delivered file and return the rows written to CSV."""
    cleaned = clean.clean_files(
        spark,
        table_path(data_dir, "listing_files"),
        create_scratch_dir(spark, "clean-files"),
    )
    return cleaned.drop("batch_date")


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged batches to CSV, partitioned by batch date, and read them back."""
    output_dir = f"{create_scratch_dir(spark, 'hand-over')}/batches"
    return write_csv(
        inputs.staged_listings(spark, data_dir), output_dir, folders_by=["batch_date"]
    )


def rejected_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows with their rejection reasons."""
    rejected = clean.quarantine_rows(
        spark,
        table_path(data_dir, "raw_listings"),
        create_scratch_dir(spark, "quarantine"),
    )
    return rejected.select(
        "ingest_seq", "batch_date", "source_url", "reason", "kept_seq"
    )


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean row counts per batch, with dropped rows broken down by reason."""
    return cleaning.reconciliation(inputs.raw_listings(spark, data_dir))


def dedupe_by_listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each staged batch by source listing id, so that an advert with several URLs counts once."""
    return dedupe.by_listing_id(inputs.staged_listings(spark, data_dir))


def dedupe_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each staged batch by property attributes and price, so that a home with several agents counts once."""
    return dedupe.by_signature(inputs.staged_listings(spark, data_dir))


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date with its batch's inferred format, falling back to the batch date when ``parsed`` is false."""
    return with_inferred_dates(inputs.raw_listings(spark, data_dir)).selectExpr(
        "ingest_seq",
        "batch_date",
        "date_text",
        "date_format",
        "coalesce(listing_date, batch_date) AS listing_date",
        "listing_date IS NOT NULL AS parsed",
    )


def unify_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city and district spelling to its canonical location."""
    return places.unify_spellings(
        inputs.raw_listings(spark, data_dir), inputs.tables(spark, data_dir).locations
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, unparseable and distinct values of each raw field per batch."""
    return feeds.profile_fields(inputs.raw_listings(spark, data_dir))


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the late-arriving rows in each staged batch."""
    return feeds.profile_late_rows(
        inputs.staged_listings(spark, data_dir), inputs.tables(spark, data_dir)
    )


def batch_to_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverts that were added, removed or repriced between consecutive daily batches."""
    return feeds.diff_consecutive_batches(
        cleaning.clean_batches(inputs.raw_listings(spark, data_dir)).rows
    )


def listing_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each listing's attributes from the staged batches."""
    return feeds.build_attribute_history(inputs.staged_listings(spark, data_dir))


def approx_distinct_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, rolling seven-day and cumulative counts of distinct adverts."""
    return feeds.approx_distinct_adverts(inputs.raw_listings(spark, data_dir))


def frequent_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency URLs (promoted adverts) in the raw feed."""
    return feeds.find_frequent_urls(inputs.raw_listings(spark, data_dir))
