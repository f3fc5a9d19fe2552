import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from homeledger import schemas
from homeledger.jobs import clean
from homeledger.operators import cleaning, places
from homeledger.operators.date_formats import with_inferred_dates
from homeledger.operators.salting import HOT_KEY_ROW_THRESHOLD
from homeledger.plans import cleaning as plans
from homeledger.reports import feeds
from homeledger.warehouse.model import LOCATIONS
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    create_df,
    may,
    read_rows,
    collect_rows,
    write_rows,
)

BASE_RAW_LISTING = {
    "batch_date": may(9),
    "listing_id": "a-1",
    "title": " flat in new town ",
    "city": "new town",
    "district": " south gate ",
    "property_type": "flat",
    "price_egp": "4200000",
    "area_sqm": "160",
    "bedrooms": "3",
    "bathrooms": "2",
    "listing_date": "2026-05-01",
    "source_url": "/a",
}


def make_raw_rows(*overrides: dict) -> list[dict]:
    return [
        BASE_RAW_LISTING | {"ingest_seq": seq} | override
        for seq, override in enumerate(overrides)
    ]


def raw(spark, *overrides: dict):
    return create_df(spark, schemas.RAW_LISTINGS, make_raw_rows(*overrides))


def collect_cleaned_rows(spark, *overrides: dict) -> list[dict]:
    return collect_rows(cleaning.clean_batches(raw(spark, *overrides)).rows)


def test_keeps_latest_record_and_computes_price_per_sqm(spark):
    (row,) = collect_cleaned_rows(
        spark,
        {"title": "Flat Updated", "price_egp": "4300000", "listing_date": "2026-05-02"},
        {},
    )
    assert (row["title"], row["city"]) == ("Flat Updated", "New Town")
    assert (row["price_egp"], row["price_per_sqm"]) == (4_300_000, 26_875)


@pytest.mark.parametrize(
    "sightings",
    [
        [{}, {"title": "Winner"}],
        [{"title": "Winner"}, {"source_url": "/A"}],
        [{"title": "Winner"}, {"listing_date": "2026-05-05", "price_egp": "0"}],
        [{"title": "Winner", "listing_date": "bad"}, {"listing_date": "2026-05-08"}],
    ],
    ids=["last in input", "greater spelling", "older but sound", "dated by its batch"],
)
def test_deduplication_precedence(spark, sightings):
    assert [row["title"] for row in collect_cleaned_rows(spark, *sightings)] == [
        "Winner"
    ]


def test_missing_columns_are_reported_in_sorted_order(spark):
    missing_columns = (
        "area_sqm, city, district, listing_date, price_egp, property_type, source_url"
    )
    with pytest.raises(
        ValueError, match=f"Missing required columns: {missing_columns}$"
    ):
        cleaning.clean_batches(raw(spark, {}).select("title"))


def test_optional_columns_may_be_absent(spark):
    (row,) = collect_rows(
        cleaning.clean_batches(raw(spark, {}).drop(*schemas.OPTIONAL_COLUMNS)).rows
    )
    assert (
        row["source_listing_id"],
        row["bedrooms"],
        row["bathrooms"],
        row["area_sqm"],
    ) == (None, None, None, 160)


def test_table_without_batch_columns_is_cleaned_as_one_batch_in_file_order(
    spark, tmp_path
):
    path = write_rows(
        tmp_path / "raw.parquet",
        schemas.RAW_LISTING,
        make_raw_rows({}, {"title": "last"}),
    )
    cleaned_df = clean.clean_batches(
        spark, path, str(tmp_path / "out"), batch_date=may(3)
    )
    assert cleaned_df.select("batch_date", "title").collect() == [(may(3), "Last")]


def test_blank_url_fails_batch_even_if_row_would_be_dropped(spark, tmp_path, caplog):
    def clean_and_list_partitions(*overrides: dict) -> list[str]:
        path = write_rows(
            tmp_path / f"raw-{len(overrides)}.parquet",
            schemas.RAW_LISTINGS,
            make_raw_rows(*overrides),
        )
        clean.clean_batches(spark, path, str(tmp_path / "out"))
        return sorted(
            partition.name
            for partition in (tmp_path / "out" / "records").glob("batch_date=*")
        )

    assert clean_and_list_partitions({}, {"batch_date": may(10)}) == [
        "batch_date=2026-05-09",
        "batch_date=2026-05-10",
    ]
    assert clean_and_list_partitions(
        {}, {"batch_date": may(10)}, {"source_url": "\t", "price_egp": "0"}
    ) == ["batch_date=2026-05-10"]
    assert "batch_date=2026-05-09, raw_rows=2, failure=missing_url" in caplog.text
    assert spark.read.parquet(
        f"{tmp_path}/out/records/batch_date=2026-05-10"
    ).columns == list(schemas.CLEAN_COLUMNS)


def test_cleaning_matches_row_by_row_reference_after_repartitioning(spark, data_dir):
    batches = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "raw_listings"), key=lambda row: row["ingest_seq"]
    ):
        batches[row["batch_date"]].append(row)
    expected = [
        row | {"batch_date": day}
        for day, rows in batches.items()
        for row in one_by_one.clean_batch(rows, day)
    ]
    repartitioned_df = spark.read.parquet(
        f"{data_dir}/raw_listings.parquet"
    ).repartition(13)
    assert_same_rows(cleaning.clean_batches(repartitioned_df).rows, expected)


def test_quarantine_preserves_raw_values(spark):
    overrides = ({"source_url": " /a"}, {}, {"area_sqm": "-1"})
    duplicate, _, bad_area = make_raw_rows(*overrides)
    expected = [
        duplicate | {"reason": "duplicate", "kept_seq": 1},
        bad_area | {"reason": "bad_area", "kept_seq": None},
    ]
    assert_same_rows(cleaning.rejected_rows(raw(spark, *overrides)), expected)


def test_quarantine_shuffles_unskewed_listings_once_without_parsed_columns(
    spark, capsys
):
    cleaning.rejected_rows(raw(spark, {}, {}, {"source_url": "/b"})).explain(
        "formatted"
    )
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert shuffle_column_counts == [str(len(schemas.RAW_LISTINGS) + 1)]


@pytest.mark.parametrize("repeats", [1, HOT_KEY_ROW_THRESHOLD + 1])
def test_quarantine_handles_null_keys_and_duplicate_ingest_seq_with_and_without_skew(
    spark, repeats
):
    cases = [
        ({"ingest_seq": 1, "source_url": "/A "}, "duplicate", 2),
        ({"ingest_seq": 2}, None, None),
        ({"ingest_seq": 2, "listing_date": "2026-04-01"}, None, None),
        ({"ingest_seq": 3, "listing_date": "2026-04-01"}, "duplicate", 2),
        ({"ingest_seq": 4, "listing_date": None, "price_egp": None}, "bad_price", None),
        ({"ingest_seq": None}, None, None),
        ({"ingest_seq": 5, "source_url": None}, "missing_url", None),
        ({"ingest_seq": 6, "source_url": " "}, "missing_url", None),
        ({"ingest_seq": 7, "batch_date": None}, None, None),
        ({"ingest_seq": 8, "batch_date": None}, None, None),
        ({"ingest_seq": 9, "batch_date": None, "area_sqm": "0"}, "bad_area", None),
        ({"ingest_seq": 10, "batch_date": may(10)}, None, None),
    ]
    raw_df = raw(spark, *[override for override, _, _ in cases] * repeats)
    expected = [
        BASE_RAW_LISTING | override | {"reason": reason, "kept_seq": kept_seq}
        for override, reason, kept_seq in cases
        if reason
    ]
    assert_same_rows(cleaning.rejected_rows(raw_df), expected * repeats)


def test_quarantine_handles_empty_input(spark):
    assert cleaning.rejected_rows(raw(spark)).collect() == []


def test_quarantine_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rejected_df = cleaning.rejected_rows(raw(session, *[{}] * 20_000))
    partition_sizes = [
        size for _, size in rejected_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) < 4_000


def test_date_format_is_inferred_from_first_parseable_date_per_batch(spark):
    batches = {
        1: {
            None: None,
            "soon": None,
            "25/04/2026": may(-5),
            "03/05/2026": may(3),
            "2026-05-01": None,
        },
        2: {"05/03/2026": may(3), "25/04/2026": None},
        3: {
            " 2026-05-01": may(1),
            "2026-5-2": may(2),
            "2026-02-30": None,
            "2026-05-01T09:30:00": None,
        },
        4: {"2026-05-01T23:30:00": may(1), "2026-05-02T00:10": may(2)},
        5: {"7 May 2026": may(7)},
        6: {"never": None},
    }
    raw_df = raw(
        spark,
        *(
            {"batch_date": may(day), "listing_date": text}
            for day in batches
            for text in batches[day]
        ),
    )
    parsed_df = with_inferred_dates(raw_df)
    actual = {
        (row["batch_date"].day, row["date_text"]): row["listing_date"]
        for row in collect_rows(parsed_df)
    }
    assert actual == {
        (day, text): date for day in batches for text, date in batches[day].items()
    }
    assert cleaning.clean_batches(
        parsed_df.filter("day(batch_date) = 5")
    ).rows.first().listing_date == may(7)


def test_date_inference_keeps_all_rows_and_falls_back_to_batch_date(spark, data_dir):
    rows = collect_rows(plans.infer_date_formats(spark, data_dir))
    assert sorted(row["ingest_seq"] for row in rows) == sorted(
        row["ingest_seq"] for row in read_rows(data_dir, "raw_listings")
    )
    for row in rows:
        try:
            parsed_date = dt.datetime.strptime(
                (row["date_text"] or "").strip(), "%Y-%m-%d"
            ).date()
        except ValueError:
            parsed_date = None
        if row["date_format"] == "yyyy-M-d":
            assert (row["parsed"], row["listing_date"]) == (
                bool(parsed_date),
                parsed_date or row["batch_date"],
            )


def test_unify_spellings_merges_variants_but_not_distinct_places(spark):
    expected = {
        ("Zahvira", "Ravometh"): ("Zahvira", "Ravometh", 1),
        ("Zehvirah", "Ravoometh"): ("Zahvira", "Ravometh", 1),
        ("زهفيرا", "Ravometh"): ("Zahvira", "Ravometh", 1),
        ("Zahvira", "Zone K4"): ("Zahvira", "Zone K4", None),
        ("Zahvira", "Zone K44"): ("Zahvira", "Zone K44", None),
        ("Zahvira", "Bezimbra"): ("Zahvira", "Bezimbra", None),
        ("Zahvira", "Mezimbra"): ("Zahvira", "Mezimbra", None),
        ("El-Qandura", "Ravoometh"): ("El-Qandura", "Ravoometh", None),
        ("Él Kandura", "Unknown"): ("El-Qandura", "Unknown", None),
        ("Maadi", "Unknown"): ("Maadi", "Unknown", None),
        ("Homeyda", "Unknown"): ("Homeyda", "Unknown", None),
    }
    frequent = [("zahvira ", "RAVOMETH"), ("El-Qandura", "Ravoometh")] * 3
    raw_df = raw(
        spark,
        *(
            {"city": city, "district": district}
            for city, district in [*expected, *frequent]
        ),
    )
    locations_df = create_df(
        spark,
        LOCATIONS.schema,
        [{"location_id": 1, "city": "Zahvira", "district": "Ravometh"}],
    )
    unified = places.unify_spellings(raw_df, locations_df).collect()
    assert len(unified) == len(expected)
    assert {
        (row.city, row.district): (
            row.canonical_city,
            row.canonical_district,
            row.canonical_location_id,
        )
        for row in unified
    } == expected


def test_unify_spellings_distinguishes_letters_and_numerals_but_normalizes_articles_scripts_and_typos(
    spark,
):
    frequent = [
        "Zone A",
        "Phase II",
        "Block B",
        "Maadi",
        "Sheikh Zayed",
        "Bezimbra",
        "Marina Park",
    ]
    distinct = [
        "Zone E",
        "Zone H",
        "Zone I",
        "Phase I",
        "Phase III",
        "Block P",
        "Mezimbra",
        *["Marina Pard"] * 9,
    ]
    variants = {"المعادي": "Maadi", "Phsae Ii": "Phase Ii"}
    variants |= dict.fromkeys(["El Sheikh Zayed", "Sheikh Zaye"], "Sheikh Zayed")
    locations = [
        ("Cairp", "Maadi"),
        ("Ciaro", "Maadi"),
        *(("Cairo", name) for name in (*frequent * 12, *distinct, *variants)),
    ]
    raw_df = raw(
        spark, *({"city": city, "district": district} for city, district in locations)
    )
    unified = places.unify_spellings(
        raw_df, create_df(spark, LOCATIONS.schema, [])
    ).collect()
    assert {row.canonical_city for row in unified} == {"Cairo"}
    corrections = {
        row.district: row.canonical_district
        for row in unified
        if row.district != row.canonical_district
    }
    assert corrections == variants


def test_canonical_spellings_map_to_themselves(spark, data_dir):
    rows = collect_rows(plans.unify_place_spellings(spark, data_dir))
    assert sum(row["sightings"] for row in rows) == len(
        read_rows(data_dir, "raw_listings")
    )
    canonical = {row["city"]: row["canonical_city"] for row in rows}
    assert all(canonical[city] == city for city in canonical.values())


def read_batch_url_keys(data_dir: str) -> list[tuple[dt.date, str]]:
    batch_keys = (
        (row["batch_date"], (row["source_url"] or "").strip().lower())
        for row in read_rows(data_dir, "raw_listings")
    )
    return [(day, key) for day, key in batch_keys if key]


def test_approx_distinct_adverts_is_within_tolerance(spark, data_dir):
    batch_keys = read_batch_url_keys(data_dir)
    estimates = collect_rows(plans.approx_distinct_adverts(spark, data_dir))
    assert {row["batch_date"]: row["sightings"] for row in estimates} == Counter(
        day for day, _ in batch_keys
    )
    for row in estimates:
        for column, window_days in {
            "day_adverts": 1,
            "week_adverts": 7,
            "total_adverts": 1000,
        }.items():
            exact = len(
                {
                    key
                    for day, key in batch_keys
                    if 0 <= (row["batch_date"] - day).days < window_days
                }
            )
            assert row[column] == pytest.approx(exact, rel=0.05, abs=3)


def test_approx_distinct_adverts_includes_days_with_only_blank_urls(spark):
    raw_df = raw(spark, {}, {"batch_date": may(10), "source_url": " "})
    assert sorted(feeds.approx_distinct_adverts(raw_df).collect()) == [
        (may(9), 1, 1, 1, 1),
        (may(10), 0, 0, 1, 1),
    ]


def assert_heavy_hitters(actual: list[dict], counts: Counter) -> None:
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= {
        row["url_key"] for row in actual
    }
    for row in actual:
        assert (
            row["total_sightings"] == total and counts[row["url_key"]] >= 0.001 * total
        )
        assert abs(row["sightings"] - counts[row["url_key"]]) <= 0.001 * total


def test_frequent_urls(spark, data_dir):
    assert_heavy_hitters(
        collect_rows(plans.frequent_listing_urls(spark, data_dir)),
        Counter(key for _, key in read_batch_url_keys(data_dir)),
    )


def test_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {f"/rare/{n}": 1 for n in range(150_000)}
        | {f"/hot/{n}": 20 * n for n in range(1, 40)}
    )
    raw_df = create_df(
        spark, schemas.RAW_LISTINGS, ({"source_url": url} for url in counts.elements())
    )
    assert_heavy_hitters(
        collect_rows(feeds.find_frequent_urls(raw_df.repartition(6), merge_lanes=2)),
        counts,
    )
