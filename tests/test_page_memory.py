"""Test that peak Python memory during parsing does not grow with the page count, using synthetic pages."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, when

from homeledger import execution
from homeledger.operators import cards
from homeledger.plans import extraction, loading
from homeledger.sources.pages import parse_pages
from tests.support import may, midnight, collect_rows, write_tables

TITLE = "Flat" * 25_000
PAGE_COUNT = 300
HTML_BYTES = PAGE_COUNT * len(TITLE)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the result pages of one search, each with one large card. The first page is duplicated."""

    def make_page(page_number: int) -> dict:
        html = f'<div class=listing-card><a href="/offer/{page_number}"></a><h2>{TITLE}</h2><b class=price>100</b></div>'
        response_fields = {
            "fetched_at": midnight(may(1)),
            "http_status": 200,
            "html": html,
        }
        return {
            "page_id": page_number,
            "crawl_id": 1,
            "start_url": "/a",
            "page_number": page_number,
            **response_fields,
        }

    return write_tables(
        tmp_path_factory.mktemp("long-pages"),
        result_pages=map(make_page, [*range(1, PAGE_COUNT + 1), 1]),
    )


@pytest.fixture
def peak_bytes(spark, monkeypatch):
    """Patch ``mapInArrow`` to run as a single task and report its peak Python memory through an accumulator."""
    peak_accumulator = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracemalloc(batches):
            # Arrow imports pandas when it builds its first array, so trigger that before measuring.
            pa.array([0])
            tracemalloc.start()
            yield from func(batches)
            peak_accumulator.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return original_map_in_arrow(df.coalesce(1), run_with_tracemalloc, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return peak_accumulator


def test_card_extraction_does_not_buffer_all_cards_in_large_batch(
    spark, folder, peak_bytes
):
    card_rows = (
        extraction.extract_card_fields(spark, folder)
        .select("page_id", "href", length("title"))
        .collect()
    )
    assert sorted(map(tuple, card_rows)) == [
        (page, f"/offer/{page}", len(TITLE)) for page in range(1, PAGE_COUNT + 1)
    ]
    assert 0 < peak_bytes.value < 1.25 * HTML_BYTES


def test_page_cutoff_uses_bounded_memory(spark, folder, peak_bytes):
    (search,) = collect_rows(extraction.crawl_page_cutoff(spark, folder))
    assert (search["stop_reason"], search["kept_pages"], search["kept_cards"]) == (
        "end",
        PAGE_COUNT,
        PAGE_COUNT,
    )
    assert 0 < peak_bytes.value < HTML_BYTES / 3


def test_listing_extraction_uses_bounded_memory(spark, folder, peak_bytes):
    records = (
        extraction.extract_listings_from_pages(spark, folder)
        .select("page_id", length("title"))
        .collect()
    )
    assert sorted(map(tuple, records)) == [
        (page, len(TITLE)) for page in range(1, PAGE_COUNT + 1)
    ]
    assert 0 < peak_bytes.value < HTML_BYTES / 3


def test_daily_run_uses_bounded_memory(spark, folder, peak_bytes):
    prices = (
        loading.daily_run_from_pages(spark, folder)
        .select("source_url", "price_egp")
        .collect()
    )
    assert sorted(map(tuple, prices)) == sorted(
        (f"/offer/{page}", 100) for page in range(1, PAGE_COUNT + 1)
    )
    assert 0 < peak_bytes.value < HTML_BYTES / 3


def test_task_dedup_cache_evicts_least_recently_seen_pages(spark):
    page_id = when(col("id") % 100 == 0, 0).otherwise(col("id") % 60_000)
    parsed_df = parse_pages(
        spark.range(0, 60_002, 1, 1).select(
            page_id.alias("page_id"), lit("").alias("html")
        )
    )
    assert collect_rows(parsed_df.groupBy("page_id").count().where("count > 1")) == [
        {"page_id": 1, "count": 2}
    ]
    assert cards.deduplicate_pages(parsed_df).count() == 59_401


def test_small_arrow_batches_restores_config_and_respects_session_override(
    spark, request
):
    config_key = execution.ARROW_BATCH_SETTING
    with pytest.raises(RuntimeError), execution.small_arrow_batches(spark):
        raise RuntimeError
    assert spark.conf.get(config_key, None) is None

    request.addfinalizer(lambda: spark.conf.unset(config_key))
    spark.conf.set(config_key, "1000")
    with execution.small_arrow_batches(spark):
        assert spark.conf.get(config_key) == "1000"
    assert spark.conf.get(config_key) == "1000"
