"""Plans that turn crawl settings, stored pages and delivered files into raw listings."""

from pyspark.sql import DataFrame, SparkSession

from homeledger import schemas
from homeledger.execution import create_scratch_dir
from homeledger.jobs import extract
from homeledger.operators import cards, crawls
from homeledger.plans import inputs
from homeledger.sources import deliveries
from homeledger.sources.pages import parse_pages
from homeledger.sources.tables import read_parquet, table_path


def plan_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URLs to fetch for each crawl."""
    return extract.plan_crawls(
        spark,
        table_path(data_dir, "crawl_runs"),
        create_scratch_dir(spark, "crawl-plan"),
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a restarted crawl still needs to fetch."""
    pages = read_parquet(
        spark, schemas.RESULT_PAGES, table_path(data_dir, "result_pages")
    )
    return crawls.pages_to_refetch(inputs.crawl_runs(spark, data_dir), pages)


def extract_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link and field text from every listing card on the stored pages."""
    pages = inputs.result_pages(spark, data_dir).select("page_id", "html")
    return cards.explode_cards(cards.deduplicate_pages(parse_pages(pages))).drop(
        "damage"
    )


def extract_from_broken_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cards with browser-style HTML error recovery. ``damage`` is 'cut_off', 'misnested' or null."""
    pages = inputs.result_pages(spark, data_dir).select("page_id", "html")
    return cards.explode_cards(
        cards.deduplicate_pages(parse_pages(pages, imply_ends=True))
    )


def crawl_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page at which pagination ends for each search."""
    return crawls.page_cutoff(inputs.result_pages(spark, data_dir))


def card_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily coverage of each card field. A drop indicates that the site's layout changed."""
    pages = inputs.result_pages(spark, data_dir).select("page_id", "fetched_at", "html")
    return cards.field_coverage(parse_pages(pages))


def extract_listings_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw listings from all stored crawls and return the rows written to CSV."""
    source = extract.Source(
        pages_path=table_path(data_dir, "result_pages"),
        start_urls=[extract.ALL_SEARCHES],
    )
    return extract.extract_listings(
        spark, source, create_scratch_dir(spark, "raw-from-pages")
    )


def extract_listings_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw listings from all readable delivered files and return the rows written to CSV."""
    source = extract.Source(files_path=table_path(data_dir, "listing_files"))
    return extract.extract_listings(
        spark, source, create_scratch_dir(spark, "raw-from-files")
    )


def check_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each delivered file."""
    parsed_parts = deliveries.parse_files(inputs.listing_files(spark, data_dir))
    return deliveries.validate_files(parsed_parts).drop("batch_date", "file_name")
