from collections import Counter, defaultdict
from urllib.parse import quote_plus, unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger import schemas
from homeledger.jobs import extract
from homeledger.operators.cards import MONITORED_FIELDS
from homeledger.plans import extraction, loading, streams
from homeledger.sources.pages import FIELD_SELECTORS, parse_page
from tests import awkward_market, one_by_one
from tests.support import (
    assert_same_rows,
    may,
    midnight,
    read_rows,
    collect_rows,
    write_rows,
)

CARD = '<div class="listing-card"><a href="/offer/7">see</a><h2>Flat</h2><b class="price">100</b></div>'


def test_page_urls(spark, data_dir):
    def build_page_url(url: str, page_number: int) -> str:
        base_url, _, fragment = url.partition("#")
        path, _, query = base_url.partition("?")
        params = defaultdict(list)
        for key, _, value in (pair.partition("=") for pair in query.split("&")):
            if value:
                params[unquote_plus(key)].append(unquote_plus(value))
        items = (params | {"page": [f"{page_number}"]}).items()
        encoded_query = "&".join(
            f"{quote_plus(key)}={quote_plus(value)}"
            for key, values in items
            for value in values
        )
        return f"{path}?{encoded_query}" + (fragment and f"#{fragment}")

    expected = [
        {
            "crawl_id": run["crawl_id"],
            "url_index": url_index,
            "page_number": page,
            "start_url": url,
            "page_url": build_page_url(url, page),
        }
        for run in read_rows(data_dir, "crawl_runs")
        for url_index, url in enumerate(
            filter(None, map(str.strip, (run["start_urls"] or "").split(","))), 1
        )
        for page in range(1, 1 + (5 if run["max_pages"] is None else run["max_pages"]))
    ]
    assert_same_rows(extraction.plan_page_urls(spark, data_dir), expected)


def test_card_fields(spark, data_dir):
    expected = [
        card
        for page in one_by_one.read_distinct_pages(data_dir)
        for card in one_by_one.extract_cards(page)
    ]
    assert_same_rows(extraction.extract_card_fields(spark, data_dir), expected)


def test_page_cutoff(spark, data_dir):
    expected = [search for search, _ in one_by_one.iter_search_results(data_dir)]
    assert {search["stop_reason"] for search in expected} == {
        "error",
        "no_cards",
        "end",
    }
    assert_same_rows(extraction.crawl_page_cutoff(spark, data_dir), expected)


def test_listings_from_pages(spark, data_dir):
    assert_same_rows(
        extraction.extract_listings_from_pages(spark, data_dir),
        one_by_one.read_crawled_records(data_dir),
    )


def test_streamed_listings(spark, data_dir):
    pages = [
        page
        for page in one_by_one.read_distinct_pages(data_dir)
        if page["http_status"] < 400
    ]
    records = [
        record for page in pages for record in one_by_one.extract_page_records(page)
    ]
    expected = [
        {name: value for name, value in record.items() if name != "crawl_id"}
        for record in records
    ]
    assert_same_rows(streams.stream_extract_listings(spark, data_dir), expected)


def test_field_coverage(spark, data_dir):
    cards_by_date = defaultdict(list)
    for page in one_by_one.read_distinct_pages(data_dir):
        cards_by_date[page["fetched_at"].date()] += [
            card for card in one_by_one.extract_cards(page) if card["valid"]
        ]
    expected = []
    for field in MONITORED_FIELDS:
        share = None
        for fetch_date, cards in sorted(
            item for item in cards_by_date.items() if item[1]
        ):
            populated_count = sum(bool(card[f"{field}_text"]) for card in cards)
            metrics = {
                "cards": len(cards),
                "found": populated_count,
                "previous_share": share,
                "share": (share := populated_count / len(cards)),
            }
            expected.append({"fetch_date": fetch_date, "field": field, **metrics})
    assert_same_rows(extraction.card_field_coverage(spark, data_dir), expected)


def test_daily_run_from_pages(spark, data_dir):
    records_by_date = defaultdict(list)
    for record in sorted(
        one_by_one.read_crawled_records(data_dir),
        key=lambda row: (row["page_id"], row["card_index"]),
    ):
        records_by_date[record["listing_date"]].append(record)
    batches = (
        one_by_one.clean_batch(records, batch_date)
        for batch_date, records in sorted(records_by_date.items())
    )
    assert_same_rows(
        loading.daily_run_from_pages(spark, data_dir),
        one_by_one.compute_expected_prices(data_dir, batches),
    )


def test_lenient_parsing_flags_truncation_and_preserves_valid_pages(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    recovered_df = extraction.extract_from_broken_markup(spark, input_dir)
    assert_same_rows(
        recovered_df.drop("damage"), extraction.extract_card_fields(spark, input_dir)
    )
    truncated_page_ids = {
        page["page_id"]
        for page in read_rows(input_dir, "result_pages")
        if "</html>" not in (page["html"] or "")
    }
    malformed_cards = collect_rows(recovered_df.filter("damage IS NOT NULL"))
    assert malformed_cards and all(
        card["damage"] == "cut_off" and card["page_id"] in truncated_page_ids
        for card in malformed_cards
    )


# The malformed HTML below is synthetic.
@pytest.mark.parametrize(
    "inside, expected",
    [
        (
            "<ul><li class=price>5<li class=area>90</ul></div>",
            {"price_text": "5", "area_text": "90"},
        ),
        (
            "<p class=price><b>5<p class=area>90</div>",
            {"price_text": "5", "area_text": "90"},
        ),
        (
            "<table><tr><td class=price>5<td>x<tr><td class=area>90</table></div>",
            {"price_text": "5", "area_text": "90"},
        ),
        ("<li class=price>5<ul><li>0</ul></li></div>", {"price_text": "5 0"}),
        (
            "<h2>Flat</h3><b class=price>5</b></div>",
            {"title": "Flat", "price_text": "5"},
        ),
        ("<b class=price><i>5</b>0</i></span></div>", {"price_text": "5"}),
        (
            "<h2>Flat</h2><b class=price>4,2",
            {"title": "Flat", "price_text": "4,2", "damage": "cut_off"},
        ),
        ('<h2>Flat<a href="/offer/1', {"title": "Flat", "damage": "cut_off"}),
        ("<h2>Flat<!-- <b class=price>5</b>", {"title": "Flat", "damage": "cut_off"}),
    ],
)
def test_malformed_html_parsing_matches_browser_recovery(inside, expected):
    assert parse_page(f"<div class=listing-card>{inside}", {}, imply_ends=True) == [
        {"damage": "misnested"} | expected
    ]


HTML_FRAGMENTS = [
    *awkward_market.CARD_TAGS * 3,
    *awkward_market.CARD_PARTS,
    *(
        "</div>",
        "</LI >",
        "</b>",
        "</p>",
        "</br>",
        "<h2>",
        "<h2/>",
        "<!-- <h2> -->",
        "<?note?>",
        " text ",
        "&lt;b&gt;",
    ),
    *("<a href>", '<a\nhref = "/1" href="/2">', "<a href=/x/>", "</a>"),
    *("<img class=listing-card>", "<b title='class=price'>"),
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8).map("".join))
def test_parser_matches_element_tree_reference_on_random_html(html):
    def get_field_values(cards: list[dict]) -> list[list]:
        return [
            [card.get(name) for name in ("href", *FIELD_SELECTORS)] for card in cards
        ]

    assert get_field_values(parse_page(html, {})) == get_field_values(
        one_by_one.extract_cards({"page_id": 1, "html": html})
    )


def test_parses_entire_page_with_many_unclosed_elements():
    (card,) = parse_page(
        "<div class=listing-card>"
        + "<p><b>x</b></i>" * 200_000
        + "<h2>Last</h2></div>",
        {},
    )
    assert card["title"] == "Last"


@pytest.mark.parametrize(
    "href, decoded",
    [
        ("?a=1&copy=2&amp;b=&#51;", "?a=1&copy=2&b=3"),
        ("?a&region;2&notes", "?a&region;2&notes"),
        ("/a&amp b&reg;&amp", "/a& b®&"),
    ],
)
def test_href_preserves_query_params_resembling_html_entities(href, decoded):
    assert parse_page(f'<div class=listing-card><a href="{href}"></a></div>', {}) == [
        {"href": decoded}
    ]


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!-- <h2>x</h2> --!>"])
def test_parses_content_after_abruptly_closed_comment(comment):
    assert parse_page(f"{comment}<div class=listing-card><h2>Flat</h2></div>", {}) == [
        {"title": "Flat"}
    ]


@pytest.mark.parametrize("first, second", [("li", "li"), ("dd", "dt"), ("dt", "dt")])
def test_list_item_with_unclosed_blocks_does_not_capture_sibling_price(first, second):
    # Synthetic HTML with the first card's end tags omitted.
    html = f"<{first} class=listing-card><div><address><p>x<{second} class=listing-card><b class=price>9</b></{second}>"
    assert parse_page(html, {}, imply_ends=True) == [
        {"damage": "misnested"},
        {"price_text": "9"},
    ]


def make_page_row(
    page_id: int, crawl_id: int, start_url: str, status: int = 200, html: str = CARD
) -> dict:
    response_fields = {
        "fetched_at": midnight(may(1)),
        "http_status": status,
        "html": html,
    }
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "start_url": start_url,
        "page_number": 1,
        **response_fields,
    }


def test_extraction_filters_searches_logs_aborts_and_overwrites_output(
    spark, tmp_path, caplog
):
    pages = [
        make_page_row(1, 1, "/a"),
        make_page_row(2, 1, "/b", 503),
        make_page_row(3, 2, "/a"),
        make_page_row(4, 3, "/c", html=""),
    ]
    pages_path = write_rows(tmp_path / "pages.parquet", schemas.RESULT_PAGES, pages)
    output_path = str(tmp_path / "out")

    def run_extraction(*start_urls: str):
        return extract.extract_listings(
            spark,
            extract.Source(pages_path=pages_path, start_urls=start_urls),
            output_path,
        )

    assert [
        row["page_id"] for row in collect_rows(run_extraction(extract.ALL_SEARCHES))
    ] == [3]
    assert "crawl_id=1, start_url=/b" in caplog.text
    assert Counter(row["page_id"] for row in collect_rows(run_extraction("/a"))) == {
        1: 1,
        3: 1,
    }

    assert collect_rows(run_extraction("/c")) == []
    assert (
        spark.read.csv(f"{output_path}/records", header=True).columns
        == schemas.PAGE_RECORDS.names
    )


def test_source_with_start_urls_requires_pages_path():
    with pytest.raises(ValueError, match="start URLs"):
        extract.Source(files_path="files", start_urls=["/a"])
