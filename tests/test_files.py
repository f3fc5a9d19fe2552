from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger import schemas
from homeledger.execution import create_scratch_dir
from homeledger.jobs import clean, extract
from homeledger.jobs.daily import DailyRun
from homeledger.plans import cleaning, extraction, inputs, loading, streams
from homeledger.schemas import TEXT, schema_of
from homeledger.sources import csv_tables, deliveries, raw
from tests import one_by_one
from tests.support import assert_same_rows, create_df, may, read_rows, collect_rows

HEADER = "title,city,district,property_type,price_egp,area_sqm,listing_date,source_url"


def test_records_from_files(spark, data_dir):
    expected = [
        record
        for file in read_rows(data_dir, "listing_files")
        for record in one_by_one.parse_file_records(file)
    ]
    assert_same_rows(extraction.extract_listings_from_csv(spark, data_dir), expected)


def test_file_verdicts(spark, data_dir):
    expected = list(map(one_by_one.file_verdict, read_rows(data_dir, "listing_files")))
    assert len({file["verdict"] for file in expected}) == 5
    assert_same_rows(extraction.check_listing_files(spark, data_dir), expected)


def test_clean_files(spark, data_dir):
    files = read_rows(data_dir, "listing_files")
    expected = [
        row | {"file_id": file["file_id"]}
        for file in files
        for row in one_by_one.clean_file(file)
    ]
    assert_same_rows(cleaning.clean_listing_files(spark, data_dir), expected)


def test_streaming_file_summaries_match_reference(spark, data_dir):
    def build_expected_summary(file: dict) -> dict:
        rows = one_by_one.clean_file(file)
        return {
            "file_id": file["file_id"],
            "accepted": one_by_one.file_verdict(file)["verdict"]
            in ("ok", "no_records"),
            "clean_rows": len(rows),
            "first_date": min((row["listing_date"] for row in rows), default=None),
            "last_date": max((row["listing_date"] for row in rows), default=None),
            "price_sum": sum(row["price_egp"] for row in rows) or None,
        }

    assert_same_rows(
        streams.stream_clean_files(spark, data_dir),
        list(map(build_expected_summary, read_rows(data_dir, "listing_files"))),
    )


def test_daily_run_from_files(spark, data_dir):
    files = sorted(
        read_rows(data_dir, "listing_files"),
        key=lambda file: (file["batch_date"], file["file_id"]),
    )
    expected = one_by_one.compute_expected_prices(
        data_dir, map(one_by_one.clean_file, files)
    )
    assert_same_rows(loading.daily_run_from_csv(spark, data_dir), expected)


def test_every_file_is_logged(spark, data_dir):
    log = {
        row["file_id"]: row
        for row in collect_rows(loading.file_load_log(spark, data_dir))
    }
    files = sorted(
        read_rows(data_dir, "listing_files"),
        key=lambda file: (file["batch_date"], file["file_id"]),
    )
    known_urls = {
        listing["source_url"] for listing in read_rows(data_dir, "dim_listing")
    }
    assert len(log) == len(files)
    for file in files:
        validation, rows, entry = (
            one_by_one.file_verdict(file),
            one_by_one.clean_file(file),
            log[file["file_id"]],
        )
        status = (
            "empty"
            if not rows
            else "loaded" if all(map(one_by_one.as_stored, rows)) else "overflow"
        )
        urls = {row["source_url"] for row in rows if status == "loaded"}
        assert entry["status"] == (
            validation["verdict"]
            if validation["verdict"] in deliveries.FAILURE_STATUSES
            else status
        )
        counts = entry["raw_rows"], entry["loaded_rows"], entry["new_listings"]
        assert counts == (validation["records"], len(urls), len(urls - known_urls))
        known_urls |= urls


def test_splitting_large_files_does_not_change_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "RECORDS_PER_PART", 3)
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 800)
    test_records_from_files(spark, awkward_dir)
    test_file_verdicts(spark, awkward_dir)
    test_clean_files(spark, awkward_dir)


def parse_csv_contents(spark, contents: list[str]) -> list:
    files = (
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    )
    parts = collect_rows(
        deliveries.parse_files(create_df(spark, schemas.LISTING_FILES, files)).orderBy(
            "file_id"
        )
    )
    return [
        [part["header"], *part["rows"]] if part["readable"] else None for part in parts
    ]


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.text('a,"\r\n \\é', max_size=14), min_size=100))
def test_csv_parsing_matches_reference_for_arbitrary_text(spark, texts):
    contents = texts + [f"a,b,c,d\n{text}" for text in texts]
    assert parse_csv_contents(spark, contents) == list(
        map(one_by_one.csv_table, contents)
    )


def test_parses_very_long_field(spark):
    value = 'say "hi",\r\n' * 200_000
    assert parse_csv_contents(spark, ['a\n"' + value.replace('"', '""') + '"']) == [
        [["a"], [value]]
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a,"\r\n\t \\#é🔥\x00', max_size=6)] * 2),
        min_size=100,
    )
)
def test_csv_round_trip_preserves_text(spark, pairs):
    rows = [
        {"first": first, "middle": "x", "last": last}
        for first, last in [*pairs, ("N/A", "None"), ("007", "null")]
    ]
    df = create_df(spark, schema_of(first=TEXT, middle=TEXT, last=TEXT), rows)
    assert_same_rows(
        csv_tables.write_csv(df, f"{create_scratch_dir(spark, 'test')}/csv"), rows
    )


@pytest.fixture
def delivery(tmp_path) -> str:
    """Create a directory of sample CSV files, three of them deliberately invalid."""
    contents = {
        "a desk/1 good.csv": f"{HEADER}\nflat,alpha,north,flat,100,50,2026-05-01,/a\n",
        "b empty.csv": "",
        "c open quote.csv": f'{HEADER}\n"flat,alpha\n',
        "d few columns.csv": "title,city,district,property_type,price_egp,listing_date\n",
        "e reordered.csv": ",".join(reversed(HEADER.split(",")))
        + '\r\n/b,,N/A,200,villa,south,béta,"a, b"\r\n',
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    return str(tmp_path / "in")


def test_extraction_reads_directory_and_reports_unreadable_files(
    spark, delivery, tmp_path
):
    records_df = extract.extract_listings(
        spark, extract.Source(files_path=delivery), str(tmp_path / "out"), may(9)
    )
    actual = sorted(
        records_df.select(
            "file_id", "batch_date", "title", "area_sqm", "bedrooms"
        ).collect()
    )
    assert actual == [(1, may(9), "flat", "50", None), (5, may(9), "a, b", None, None)]
    failures_df = spark.read.csv(f"{tmp_path}/out/failures", header=True)
    assert sorted(row.file_id for row in failures_df.collect()) == ["2", "3"]


def test_cleaning_directory_reports_failure_reasons(spark, delivery, tmp_path, caplog):
    cleaned_df = clean.clean_files(spark, delivery, str(tmp_path / "out"), may(9))
    assert sorted(
        cleaned_df.select("city", "listing_date", "price_per_sqm").collect()
    ) == [
        ("Alpha", may(1), 2.0),
        ("Béta", may(9), None),
    ]
    failures_df = spark.read.csv(f"{tmp_path}/out/failures", header=True).select(
        "file_id", "failure", "detail"
    )
    assert sorted(failures_df.collect()) == [
        ("2", "unreadable", None),
        ("3", "unreadable", None),
        ("4", "missing_columns", "area_sqm, source_url"),
    ]
    assert "area_sqm, source_url" in caplog.text


def test_load_log_lists_failed_files_in_directory(spark, delivery, tmp_path):
    log_df = (
        DailyRun(spark, str(tmp_path / "warehouse"))
        .from_source(extract.Source(files_path=delivery))
        .log
    )
    assert sorted(
        (Path(row.file_name).name, row.status)
        for row in log_df.filter("status != 'loaded'").collect()
    ) == [
        ("b empty.csv", "unreadable"),
        ("c open quote.csv", "unreadable"),
        ("d few columns.csv", "missing_columns"),
    ]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "last", ["/a,b", '/a\n\n,"b\r\n' * 900], ids=["one line", "over several blocks"]
)
def test_raw_csv_preserves_row_order_across_input_splits(
    spark, tmp_path, small_blocks, last
):
    urls = [f"/{i}" for i in range(1500)]
    quoted = '"' + last.replace('"', '""') + '"'
    for name, lines in {
        "1.csv": ["N/A"],
        "2.csv": [*urls, quoted, '5" pipe', quoted],
    }.items():
        (tmp_path / name).write_text(
            "\n".join(["source_url,extra", *lines]), newline=""
        )
    raw_df = raw.read_raw_csv(spark, str(tmp_path)).rows
    assert [row.source_url for row in raw_df.orderBy("position").collect()] == [
        None,
        *urls,
        last,
        '5" pipe',
        last,
    ]


def test_raw_csv_uses_same_parsing_rules_as_delivered_files(
    spark, awkward_dir, tmp_path
):
    # Deliberately malformed: a price with unquoted commas, and an unclosed quote that would consume later records.
    malformed = [
        f"{HEADER}\nflat,a,b,flat,4,200,000,120,2026-05-01,/a",
        f'{HEADER}\nflat,a,b,flat,4,1,,"/a\n,,,,5,,,/b',
    ]
    files = read_rows(awkward_dir, "listing_files")
    files += [
        files[0] | {"file_id": file_id, "content": content}
        for file_id, content in enumerate(malformed)
    ]
    files_by_name = dict(
        sorted(
            (f"file:{tmp_path}/{file['file_id']:013d} +%.csv", file) for file in files
        )
    )
    for name, file in files_by_name.items():
        Path(name.removeprefix("file:")).write_text(file["content"] or "", newline="")
    statuses = {
        name: one_by_one.file_verdict(file)["verdict"]
        for name, file in files_by_name.items()
    }
    rejected = {
        name: status
        for name, status in statuses.items()
        if status in ("unreadable", "missing_columns")
    }
    assert list(rejected.values())[:2] == ["unreadable"] * 2

    result = raw.read_raw_csv(spark, str(tmp_path))
    assert dict(result.refused.select("file_name", "failure").collect()) == rejected
    records = [
        record
        for name in files_by_name
        if name not in rejected
        for record in one_by_one.parse_file_records(files_by_name[name])
    ]
    expected = [
        {name: record[name] for name in schemas.RAW_COLUMNS} for record in records
    ]
    assert_same_rows(
        result.rows.orderBy("position").drop("position"), expected, ordered=True
    )


@pytest.mark.parametrize("feed", ["table", "files", "pages"])
def test_cleaning_staged_csv_matches_direct_cleaning(spark, data_root, tmp_path, feed):
    input_dir = str(data_root / "sf0.01")
    staging_dir = f"{tmp_path}/raw"
    if feed == "table":
        csv_tables.write_csv(
            inputs.raw_listings(spark, input_dir), f"{staging_dir}/records"
        )
        expected = cleaning.clean_listing_batches(spark, input_dir)
    elif feed == "files":
        extract.extract_from_files(inputs.listing_files(spark, input_dir), staging_dir)
        expected = clean.clean_files(
            spark, f"{input_dir}/listing_files.parquet", f"{tmp_path}/direct"
        )
    else:
        records_by_date = defaultdict(list)
        records_df = extract.extract_from_pages(
            inputs.result_pages(spark, input_dir), staging_dir
        )
        for record in collect_rows(records_df.orderBy("page_id", "card_index")):
            records_by_date[record["listing_date"]].append(record)
        expected = [
            row | {"batch_date": day}
            for day in records_by_date
            for row in one_by_one.clean_batch(records_by_date[day], day)
        ]
    assert_same_rows(
        clean.clean_batches(
            spark, f"{staging_dir}/records", f"{tmp_path}/clean", "csv"
        ),
        expected,
    )
