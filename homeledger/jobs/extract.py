"""Jobs that extract raw listing records from stored pages or delivered files.

Each extraction overwrites two CSV datasets under its output path: ``records`` and ``failures``.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homeledger import schemas
from homeledger.execution import run_in_parallel, scratch_scope, repartition_if_small
from homeledger.functions.dates import utc_today
from homeledger.jobs.alerts import warn_about
from homeledger.operators import crawls
from homeledger.sources import deliveries
from homeledger.sources.csv_tables import write_csv
from homeledger.sources.tables import read_parquet, write_parquet

# Wildcard start URL that selects the pages of all searches.
ALL_SEARCHES = "*"

# Writes a DataFrame to a path and returns a scan of the written data.
Writer = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Source:
    """Listing source configuration: stored pages for ``start_urls`` if any are set, otherwise CSV files."""

    files_path: str | None = None
    pages_path: str | None = None
    start_urls: Sequence[str] = ()

    def __post_init__(self):
        if not (self.pages_path if self.start_urls else self.files_path):
            raise ValueError(
                "Give either start URLs and the path of their stored pages, or the path of CSV files"
            )


def plan_crawls(
    spark: SparkSession, crawl_runs_path: str, output_path: str
) -> DataFrame:
    """Write the table of page URLs to fetch to ``<output_path>/urls``."""
    crawl_runs_df = read_parquet(spark, schemas.CRAWL_RUNS, crawl_runs_path)
    return write_parquet(crawls.page_urls(crawl_runs_df), f"{output_path}/urls")


def plan_crawl(
    spark: SparkSession, start_urls: str, max_pages: int | None, output_path: str
) -> DataFrame:
    """Plan a single crawl from comma-separated start URLs. See :func:`plan_crawls` for the output."""
    crawl_run_df = spark.createDataFrame(
        [(1, utc_today(), start_urls, max_pages)], schemas.CRAWL_RUNS
    )
    return write_parquet(crawls.page_urls(crawl_run_df), f"{output_path}/urls")


def read_pages(
    spark: SparkSession, path: str, start_urls: Sequence[str] = (ALL_SEARCHES,)
) -> DataFrame:
    pages_df = repartition_if_small(
        read_parquet(spark, schemas.RESULT_PAGES, path), "page_id"
    )
    return (
        pages_df
        if ALL_SEARCHES in start_urls
        else pages_df.filter(col("start_url").isin(*start_urls))
    )


def write_records_and_failures(
    records_df: DataFrame,
    failures_df: DataFrame,
    output_path: str,
    warning_message: str,
    write: Writer = write_csv,
) -> DataFrame:
    """Write ``records`` and ``failures`` concurrently, warn about any failures and return the written records."""
    written_df, _ = run_in_parallel(
        records_df.sparkSession,
        lambda: write(records_df, f"{output_path}/records"),
        lambda: warn_about(
            write(failures_df, f"{output_path}/failures"), warning_message
        ),
    )
    return written_df


def extract_from_pages(
    pages_df: DataFrame, output_path: str, write: Writer = write_csv
) -> DataFrame:
    extracted = crawls.extract_listings(pages_df)
    return write_records_and_failures(
        extracted.records,
        extracted.aborted,
        output_path,
        "Crawls aborted by an HTTP error",
        write,
    )


def extract_from_files(files_df: DataFrame, output_path: str) -> DataFrame:
    parsed_df = deliveries.parse_files(files_df)
    unreadable_df = (
        parsed_df.filter("NOT readable").select(*deliveries.FILE_COLUMNS).distinct()
    )
    written_df = write_records_and_failures(
        deliveries.extract_file_records(parsed_df),
        unreadable_df,
        output_path,
        "Unreadable files",
    )
    return written_df.drop("missing_columns")


@scratch_scope()
def extract_listings(
    spark: SparkSession,
    source: Source,
    output_path: str,
    batch_date: dt.date | None = None,
) -> DataFrame:
    """Extract raw records from ``source`` and return the written rows. ``batch_date`` applies to CSV directories."""
    if source.start_urls:
        return extract_from_pages(
            read_pages(spark, source.pages_path, source.start_urls), output_path
        )
    return extract_from_files(
        deliveries.read_deliveries(spark, source.files_path, batch_date), output_path
    )
