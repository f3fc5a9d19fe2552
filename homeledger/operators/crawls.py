"""Plan which pages to fetch and select stored pages for extraction. This module makes no HTTP requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from homeledger.execution import materialize, small_arrow_batches
from homeledger.functions.text import comma_items
from homeledger.functions.urls import page_url, query_pairs, query_template
from homeledger.operators import cards
from homeledger.operators.salting import join_salted, add_salt, collect_salts
from homeledger.sources.pages import parse_pages

DEFAULT_MAX_PAGES = 5
FIRST_ERROR_STATUS = 400

_SEARCH_KEY = ["crawl_id", "start_url"]
_PAGE_KEY = [*_SEARCH_KEY, "page_number"]


@dataclass(frozen=True)
class ExtractionResult:
    """Raw ``records`` from successful crawls, and the failed searches that ``aborted`` the other crawls."""

    records: DataFrame
    aborted: DataFrame


def is_error(status_column: str = "http_status") -> Column:
    return col(status_column) >= FIRST_ERROR_STATUS


def _explode_searches(crawl_runs: DataFrame) -> DataFrame:
    last_page = coalesce("max_pages", lit(DEFAULT_MAX_PAGES))
    return crawl_runs.filter(last_page >= 1).select(
        "crawl_id",
        last_page.alias("last_page"),
        posexplode(comma_items("start_urls")).alias("offset", "start_url"),
    )


def _with_page_numbers(searches: DataFrame) -> DataFrame:
    return searches.withColumn("page_number", explode(sequence(lit(1), "last_page")))


def page_urls(crawl_runs: DataFrame) -> DataFrame:
    """Generate the page URLs for each crawl's start URLs."""
    # One crawl may contain most of the searches, so repartition before building URLs to avoid skew.
    searches = (
        _explode_searches(crawl_runs)
        .repartition("crawl_id", "offset")
        .withColumn("pairs", query_pairs("start_url"))
    )
    pages = _with_page_numbers(
        searches.withColumn("template", query_template(col("pairs")))
    )
    return pages.select(
        "crawl_id",
        (col("offset") + 1).alias("url_index"),
        "page_number",
        "start_url",
        page_url("start_url", col("template"), col("page_number")).alias("page_url"),
    )


def pages_to_refetch(crawl_runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return planned pages that were never fetched, or whose latest fetch failed or was empty."""
    searches = _explode_searches(crawl_runs).drop("offset").distinct()
    has_html = coalesce(col("html") != "", lit(False))
    fetches = pages.groupBy(*_PAGE_KEY).agg(
        count_distinct("page_id").alias("attempts"),
        max_by("http_status", "page_id").alias("last_status"),
        max_by(has_html, "page_id").alias("has_html"),
    )
    reason = when(isnull("attempts"), "missing").when(is_error("last_status"), "error")
    return (
        _with_page_numbers(searches)
        .join(fetches, _PAGE_KEY, "left")
        .withColumn("reason", reason.when(~col("has_html"), "empty"))
        .filter("reason IS NOT NULL")
        .select(
            *_PAGE_KEY,
            "reason",
            zeroifnull("attempts").alias("attempts"),
            "last_status"
        )
    )


def _with_card_counts(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).withColumn("valid_cards", cards.valid_card_count())


def _latest_fetches(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.groupBy(*_PAGE_KEY).agg(
        F.max("page_id").alias("page_id"),
        max_by("http_status", "page_id").alias("http_status"),
        max_by("valid_cards", "page_id").alias("valid_cards"),
    )


def _with_stop_pages(latest_fetches: DataFrame) -> DataFrame:
    """Add ``stop_page``, each search's first page with an error or no valid cards, and flag earlier pages as ``kept``."""
    pages = add_salt(latest_fetches, "page_id")
    candidate_stop_page = when(
        is_error() | (col("valid_cards") == 0), col("page_number")
    )
    stopped_on_error = min_by(is_error(), candidate_stop_page)
    stop_pages = pages.groupBy(*_SEARCH_KEY).agg(
        F.min(candidate_stop_page).alias("stop_page"),
        when(stopped_on_error, "error")
        .when(~stopped_on_error, "no_cards")
        .otherwise("end")
        .alias("stop_reason"),
        collect_salts(),
    )
    return join_salted(pages, stop_pages, _SEARCH_KEY).withColumn(
        "kept", expr("(page_number < stop_page) IS NOT false")
    )


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Return each search's stop page and stop reason, with the page and card counts before the cutoff."""
    with small_arrow_batches(pages.sparkSession):
        latest_fetches = materialize(
            _latest_fetches(_with_card_counts(pages)), "latest-fetches"
        )
    return (
        _with_stop_pages(latest_fetches)
        .groupBy(*_SEARCH_KEY, "stop_page", "stop_reason")
        .agg(
            count("*").alias("stored_pages"),
            count_if("kept").alias("kept_pages"),
            F.sum(expr("if(kept, valid_cards, 0)")).alias("kept_cards"),
        )
    )


def extract_listings(pages: DataFrame) -> ExtractionResult:
    """Extract raw listings from pages before each search's stop page. Stopping on an error aborts the whole crawl.

    The HTML is read once and never shuffled; pages are selected using only their metadata and card counts.
    """
    with small_arrow_batches(pages.sparkSession):
        parsed_pages = materialize(_with_card_counts(pages), "scanned-pages")
    flagged_pages = materialize(
        _with_stop_pages(_latest_fetches(parsed_pages)), "assessed-pages"
    )
    failed_searches = flagged_pages.filter(
        "stop_reason = 'error' AND page_number = stop_page"
    ).select(*_SEARCH_KEY, "stop_page")
    crawl_statuses = flagged_pages.groupBy("crawl_id").agg(
        expr("bool_and(stop_reason != 'error') AS is_sound"), collect_salts()
    )
    valid_page_ids = join_salted(
        flagged_pages.filter("kept"), crawl_statuses.filter("is_sound"), ["crawl_id"]
    ).select("page_id")
    return ExtractionResult(
        cards.listing_records(
            cards.deduplicate_pages(
                parsed_pages.join(valid_page_ids, "page_id", "left_semi")
            )
        ),
        failed_searches,
    )
