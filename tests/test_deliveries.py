"""Test loading agency deliveries into the warehouse, including date format inference and deduplication."""

import datetime as dt
from collections import defaultdict
from contextlib import suppress

from homeledger import schemas
from homeledger.jobs.daily import DailyRun
from homeledger.operators.dedupe import SIGNATURE_COLUMNS
from homeledger.plans import loading
from tests import one_by_one
from tests.support import assert_same_rows, may, read_rows, write_rows

DATE_FORMATS = (
    *(
        "%Y-%m-%d",
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M",
        "%Y/%m/%d",
    ),
    *(
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%d-%m-%Y",
        "%m.%d.%Y",
        "%d.%m.%Y",
        "%d %b %Y",
        "%b %d, %Y",
    ),
)


def parse_date(text: str | None, date_format: str) -> dt.date | None:
    with suppress(ValueError):
        return dt.datetime.strptime((text or "").strip(), date_format).date()


def get_latest_per_key(rows: list[dict], key_func) -> list[dict]:
    return list(
        {
            key_func(row): row
            for row in sorted(rows, key=lambda r: (r["listing_date"], r["source_url"]))
        }.values()
    )


def deduplicate_records(records: list[dict]) -> list[dict]:
    matching_formats = (
        fmt
        for record in records
        for fmt in DATE_FORMATS
        if parse_date(record["listing_date"], fmt)
    )
    date_format = next(matching_formats, DATE_FORMATS[0])
    parsed_records = [
        record | {"listing_date": parse_date(record["listing_date"], date_format)}
        for record in records
    ]
    rows = one_by_one.clean_batch(parsed_records, records[0]["batch_date"])
    rows = get_latest_per_key(
        rows,
        lambda row: (
            row["source_listing_id"],
            row["source_listing_id"] is None and id(row),
        ),
    )
    return get_latest_per_key(
        rows, lambda row: tuple(row[name] for name in SIGNATURE_COLUMNS)
    )


def test_delivery_load_matches_sequential_reference(spark, data_dir):
    batches = defaultdict(list)
    for record in sorted(
        read_rows(data_dir, "agency_listings"), key=lambda record: record["ingest_seq"]
    ):
        batches[record["batch_date"], record["delivery_id"]].append(record)
    expected = one_by_one.compute_expected_prices(
        data_dir, (deduplicate_records(batches[key]) for key in sorted(batches))
    )
    assert_same_rows(loading.load_agency_deliveries(spark, data_dir), expected)


def test_incremental_run_loads_only_new_deliveries_for_same_day(spark, tmp_path):
    base_listing = {"batch_date": may(1), "price_egp": "5", "source_url": "/a"}
    for delivery_id in (1, 2):
        row = base_listing | {"ingest_seq": delivery_id, "delivery_id": delivery_id}
        write_rows(
            tmp_path / "in" / f"{delivery_id}.parquet", schemas.AGENCY_LISTINGS, [row]
        )
        log_df = (
            DailyRun(spark, str(tmp_path / "warehouse"))
            .from_raw(str(tmp_path / "in"))
            .log
        )
        assert log_df.select("feed", "file_id", "status").collect() == [
            ("deliveries", delivery_id, "loaded")
        ]
