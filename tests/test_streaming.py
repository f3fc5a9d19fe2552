"""Test each stream over several input batches, simulating one crash between the sink write and checkpoint commit."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from homeledger.plans import inputs, streams, streams_sql
from homeledger.plans.loading import denormalize_listings
from homeledger.schemas import INT, TEXT, schema_of
from homeledger.streaming import adverts, ingest, prices
from homeledger.streaming.base import KeyedTable, StreamJob
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_clean_row,
    create_df,
    may,
    read_rows,
    write_rows,
)


@pytest.fixture
def places(spark, tmp_path) -> tuple:
    return spark, str(tmp_path / "in"), str(tmp_path / "out")


def write_input_batch(job: StreamJob, batch_index: int, rows: list[dict]) -> None:
    path = write_rows(
        Path(job.input_path) / f"{batch_index}.parquet", job.input_schema, rows
    )
    os.utime(path, (batch_index + 1, batch_index + 1))


def run_with_crash_recovery(job: StreamJob, batches: list[list[dict]]):
    for batch_index, rows in enumerate(batches[:2]):
        write_input_batch(job, batch_index, rows)
    job.catch_up(files_per_trigger=1)
    # Delete the second micro-batch's commit log entry to simulate a crash just after the sink write.
    for commit_file in ("1", ".1.crc"):
        (Path(job.output_path) / "checkpoint" / "commits" / commit_file).unlink()
    for batch_index, rows in enumerate(batches[2:], 2):
        write_input_batch(job, batch_index, rows)
    return job.catch_up()


def split_into_four_batches(rows: list[dict]) -> list[list[dict]]:
    return [rows[len(rows) * i // 4 : len(rows) * (i + 1) // 4] for i in range(4)]


def read_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_rows(data_dir, table)
    return split_into_four_batches(Random(1).sample(rows, len(rows)))


def read_batches_by_date(data_dir: str) -> list[list[dict]]:
    rows = read_rows(data_dir, "staged_listings")
    return [
        [row for row in rows if row["batch_date"] == day]
        for day in sorted({row["batch_date"] for row in rows})
    ]


def test_page_extraction(spark, awkward_dir, places):
    records_df = run_with_crash_recovery(
        ingest.PageExtraction(*places),
        read_shuffled_batches(awkward_dir, "result_pages"),
    )
    assert_same_rows(
        records_df.drop("crawl_id"), streams.stream_extract_listings(spark, awkward_dir)
    )


def test_file_cleaning(spark, awkward_dir, places):
    job = ingest.FileCleaning(*places)
    file_status_df = run_with_crash_recovery(
        job, read_shuffled_batches(awkward_dir, "listing_files")
    )
    assert_same_rows(file_status_df, streams.stream_clean_files(spark, awkward_dir))
    assert_same_rows(
        job.quarantine.read().select("file_id"),
        file_status_df.filter("NOT accepted").select("file_id"),
    )
    assert job.clean.read().count() == sum(
        row.clean_rows for row in file_status_df.collect()
    )


def test_warehouse_loading(awkward_dir, places):
    job = ingest.WarehouseLoading(*places, stored_tables=awkward_dir)
    load_log_df = run_with_crash_recovery(job, read_batches_by_date(awkward_dir))
    assert sorted(row.status for row in load_log_df.collect()) == ["loaded"] * 4 + [
        "overflow"
    ]
    listings_df = denormalize_listings(
        job.warehouse.tables(), "price_sum", "price_egp AS latest_price"
    )
    assert_matches_sql(listings_df, awkward_dir, streams_sql.STREAM_LOAD_WAREHOUSE)


def test_batch_split_across_micro_batches_loads_exactly_once(places):
    job = ingest.WarehouseLoading(*places)
    load_log_df = run_with_crash_recovery(
        job, [[make_clean_row(1)], [make_clean_row(1, source_url="/b")]]
    )
    assert (
        load_log_df.select("batch_date", "status", "new_listings").collect()
        == [(may(1), "loaded", 1)] * 2
    )
    assert (
        job.warehouse.tables().prices.count() == job.warehouse.manifest().version == 2
    )


def test_latest_listings(awkward_dir, places):
    latest_df = run_with_crash_recovery(
        adverts.LatestListings(*places),
        read_shuffled_batches(awkward_dir, "raw_listings"),
    )
    assert_matches_sql(latest_df, awkward_dir, streams_sql.STREAM_LATEST_LISTINGS)


def test_new_listing_volume(spark, awkward_dir, places):
    job = adverts.NewListingVolume(*places, inputs.tables(spark, awkward_dir))
    rows_by_date_desc = sorted(
        read_rows(awkward_dir, "raw_listings"),
        key=lambda row: row["batch_date"],
        reverse=True,
    )
    assert_matches_sql(
        run_with_crash_recovery(job, split_into_four_batches(rows_by_date_desc)),
        awkward_dir,
        streams_sql.STREAM_NEW_LISTING_VOLUME,
    )


def test_listing_spells_with_dates_split_across_batches(awkward_dir, places):
    sorted_rows = sorted(
        read_rows(awkward_dir, "raw_listings"), key=lambda row: row["batch_date"]
    )
    spells_df = run_with_crash_recovery(
        adverts.ListingSpells(*places), split_into_four_batches(sorted_rows)
    )
    assert_matches_sql(spells_df, awkward_dir, streams_sql.STREAM_LISTING_SPELLS)


@pytest.mark.parametrize("late_day", [0, 2])
def test_listing_spells_rejects_out_of_order_batches(places, late_day):
    job = adverts.ListingSpells(*places)
    write_input_batch(
        job, 0, [{"batch_date": may(day), "source_url": "/a"} for day in (1, 3)]
    )
    write_input_batch(job, 1, [{"batch_date": may(late_day), "source_url": "/a"}])
    with pytest.raises(StreamingQueryException, match="batch_date order"):
        job.catch_up(files_per_trigger=1)


def test_weekly_unit_prices(spark, awkward_dir, places):
    job = prices.WeeklyUnitPrices(*places, inputs.tables(spark, awkward_dir))
    report_df = run_with_crash_recovery(
        job, read_shuffled_batches(awkward_dir, "fact_price_history")
    )
    assert_matches_sql(report_df, awkward_dir, streams_sql.STREAM_WEEKLY_PRICE_PER_SQM)


def test_price_alerts(spark, awkward_dir, places):
    alerts_df = run_with_crash_recovery(
        prices.PriceAlerts(*places, inputs.tables(spark, awkward_dir)),
        read_batches_by_date(awkward_dir),
    )
    assert_matches_sql(alerts_df, awkward_dir, streams_sql.STREAM_PRICE_ALERTS)


def test_keyed_table_compacts_upserts_and_supports_time_travel(spark, tmp_path):
    schema = schema_of(key=TEXT, value=INT)

    def to_df(values: dict):
        return create_df(
            spark,
            schema,
            ({"key": key, "value": value} for key, value in values.items()),
        )

    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_after=3)
    snapshots = [{"a": -1, "z": -1}]
    table.start_from(to_df(snapshots[0]))
    for step, keys in enumerate(["ab", "bc", "", "a", "ad"]):
        table.upsert(to_df(dict.fromkeys(keys, step)), step)
        snapshots.append(snapshots[-1] | dict.fromkeys(keys, step))
    assert [sorted(table.read(before=step).collect()) for step in range(6)] == [
        sorted(s.items()) for s in snapshots
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "step=2",
        "step=3",
        "step=4",
    }
