import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from homeledger.functions import dates, numbers, text, urls
from homeledger.schemas import CLEAN_LISTING, TEXT, TIMESTAMP, schema_of
from homeledger.warehouse.batches import cast_to_storage_types
from tests.support import create_df, may, midnight, collect_rows


def evaluate(spark, column_fn, values, data_type=TEXT) -> list:
    input_df = create_df(
        spark, schema_of(value=data_type), ({"value": value} for value in values)
    )
    return [
        row["result"]
        for row in collect_rows(
            input_df.select(column_fn(col("value")).alias("result"))
        )
    ]


def assert_maps(spark, column_fn, expected: dict, data_type=TEXT) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_clean_name_title_cases_each_letter_sequence(spark):
    expected = {
        "6th of october": "6Th Of October",
        "6TH el-o'n": "6Th El-O'N",
        " new\xa0\n TOWN\u2009": "New Town",
        "élite café_bar 🔥hot $0 a\\b": "Élite Café_Bar 🔥Hot $0 A\\B",
        "شقةflat": "شقةFlat",
        "ΟΔΟΣ ΑΣ-Α": "Οδος Ας-Α",
        "\t": "Unknown",
        None: "Unknown",
    }
    assert_maps(spark, lambda value: text.clean_name(value, "Unknown"), expected)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aAzZéÉßǆǅªⅷя9-'$\\ش🔥\u200b\x00" + text.WHITE_SPACE, max_size=12),
        min_size=100,
    )
)
def test_text_functions_match_python_str_methods(spark, values):
    assert evaluate(spark, text.title_cased, values) == [
        " ".join(value.split()).title() for value in values
    ]
    assert evaluate(spark, text.trimmed, values) == [value.strip() for value in values]


def test_comma_items_are_trimmed_and_never_blank(spark):
    assert_maps(
        spark,
        text.comma_items,
        {"a, b c ,\n,d,": ["a", "b c", "d"], " ,\xa0": [], "": [], None: None},
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid_cases = {"+5.": 5.0, "4.2e6": 4.2e6, " .5\xa0": 0.5, "-1": -1.0, "007": 7.0}
    invalid_values = [
        "4,200",
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "3f",
        "0x1p3",
        "1e999",
        "1 2",
        "١٢",
        ".",
        "e5",
        "",
        None,
    ]
    assert_maps(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_values)
    )


def test_displayed_number_keeps_only_digits_and_dots(spark):
    expected = {
        "EGP 4,200,000": 4.2e6,
        "160 m²": 160,
        "160 m2": 1602,
        "-5": 5,
        "4.2M": 4.2,
        "١٢٣": 123,
        "۵۳ م": 53,
    }
    assert_maps(
        spark,
        numbers.displayed_number,
        expected | dict.fromkeys(["ask", "1.2.3", ".", "9" * 400, "", None]),
    )


def test_parse_iso_date_accepts_only_valid_dates(spark):
    invalid_values = [
        "2026-02-30",
        "2026-5-1",
        "2026",
        "2026-05-01T10:00",
        "01/05/2026",
        "0000-01-01",
        "bad",
        None,
    ]
    assert_maps(
        spark,
        dates.parse_iso_date,
        {" 2026-05-01\n": may(1)} | dict.fromkeys(invalid_values),
    )


def test_day_boundaries_use_utc(spark):
    before_midnight = midnight(may(2)) - dt.timedelta(microseconds=1)
    assert_maps(
        spark,
        dates.utc_day,
        {midnight(may(2)): may(2), before_midnight: may(1)},
        TIMESTAMP,
    )
    assert_maps(
        spark,
        lambda ts: dates.utc_midnight(dates.utc_day(ts)),
        {before_midnight: midnight(may(1))},
        TIMESTAMP,
    )


def test_page_url_rebuilds_query_string(spark):
    expected = {
        "/s": "/s?page=2",
        "/s?page=9&q=&a=1#top": "/s?page=2&a=1#top",
        "/s?a=1&b=2&a=3&flag#": "/s?a=1&a=3&b=2&page=2",
        "/s?Page=1&page=&%70age=4&z=1": "/s?Page=1&page=2&z=1",
        "/s?t=sea*~%20x+y&off=5%&k==&=v": "/s?t=sea%2A~+x+y&off=5%25&k=%3D&=v&page=2",
        "/s?c=m%c3%a9é🔥&bad=%C3": "/s?c=m%C3%A9%C3%A9%F0%9F%94%A5&bad=%EF%BF%BD&page=2",
        "/s?half=%ED%A0%80": f"/s?half={'%EF%BF%BD' * 3}&page=2",
        "/s#a?b=1": "/s?page=2#a?b=1",
    }
    assert_maps(
        spark,
        lambda url: urls.page_url(
            url, urls.query_template(urls.query_pairs(url)), lit(2)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "total, count, mean",
    [("100.00", 20001, "0.00"), ("0.01", 2, "0.01"), ("-0.01", 2, "-0.01")],
)
def test_mean_money_avoids_double_rounding(spark, total, count, mean):
    df = spark.range(1).select(
        lit(Decimal(total)).alias("total"), lit(count).cast("long").alias("count")
    )
    assert df.select(numbers.mean_money("total", "count")).first()[0] == Decimal(mean)


def test_storage_cast_rounds_decimal_representation_half_up(spark):
    rng = Random(1)
    amounts = [
        1.005,
        2.675,
        0.004,
        *(
            float(f"{rng.randrange(10**rng.randrange(1, 15))}5e-3")
            for _ in range(20_000)
        ),
    ]
    cast_df = cast_to_storage_types(
        create_df(spark, CLEAN_LISTING, ({"price_egp": amount} for amount in amounts))
    )
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert [row["price_egp"] for row in collect_rows(cast_df)] == expected
