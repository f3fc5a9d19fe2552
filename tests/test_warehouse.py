import datetime as dt
import itertools
import math
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from homeledger import schemas
from homeledger.jobs import extract, publish
from homeledger.jobs.daily import DailyRun
from homeledger.plans import loading_sql
from homeledger.plans.loading import denormalize_prices
from homeledger.reports import history, levels, trends
from homeledger.warehouse import audit, compaction, merge, repair
from homeledger.warehouse.loading import load_batches
from homeledger.warehouse.model import TABLES, Tables
from homeledger.warehouse.store import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_clean_row,
    create_df,
    may,
    midnight,
    read_rows,
    collect_rows,
    write_rows,
    write_tables,
)

# One listing: inserted, observed a week later, corrected for that date, then moved to another city
# by a late-arriving row with a null area.
HISTORY = [
    make_clean_row(20, 4),
    make_clean_row(21, 11, source_listing_id="x-2", price_egp=1200.0),
    make_clean_row(22, 11, source_listing_id="x-2", price_egp=1100.0),
    make_clean_row(23, 1, source_listing_id="x-3", city="Beta", area_sqm=None),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


def apply(warehouse: Warehouse, *rows: dict):
    return load_batches(
        warehouse, create_df(warehouse.spark, schemas.STAGED_LISTINGS, rows)
    )


def collect_tables(warehouse: Warehouse, *ignored_columns: str) -> list[list]:
    tables = warehouse.tables()
    return [sorted(tables[table].drop(*ignored_columns).collect()) for table in TABLES]


@pytest.mark.parametrize("batches_per_load", [1, 4])
def test_load_upserts_listing_and_price_history(warehouse, batches_per_load):
    for start in range(0, len(HISTORY), batches_per_load):
        apply(warehouse, *HISTORY[start : start + batches_per_load])
    tables = warehouse.tables()

    (listing,) = collect_rows(tables.named_listings())
    assert (listing["source_listing_id"], listing["city"], listing["area_sqm"]) == (
        "x-1",
        "Beta",
        None,
    )
    assert (listing["first_seen_date"], listing["last_seen_date"]) == (may(4), may(11))
    assert (listing["created_at"], listing["updated_at"]) == (
        midnight(may(20)),
        midnight(may(23)),
    )
    assert sorted(row.city for row in tables.locations.collect()) == ["Alpha", "Beta"]
    prices = tables.prices.select(
        "observed_date", "price_egp", "price_per_sqm"
    ).collect()
    assert sorted(prices) == [
        (may(1), 1000, None),
        (may(4), 1000, 10),
        (may(11), 1100, 11),
    ]
    log_df = (
        warehouse.load_log()
        .orderBy("batch_date")
        .select("loaded_rows", "new_listings", "new_facts")
    )
    assert log_df.collect() == [(1, 1, 1), (1, 0, 1), (1, 0, 0), (1, 0, 1)]

    assert levels.median_price_by_city_type(tables).collect() == [
        ("Beta", "Flat", 1000, 3)
    ]
    assert trends.weekly_price_per_sqm(tables).collect() == [
        (may(4), "Beta", "Flat", 10),
        (may(11), "Beta", "Flat", 11),
    ]
    assert history.repriced_listings(tables).collect() == [
        ("/a", "Flat", 2, 1000, 1100)
    ]
    assert audit.check_integrity(tables).filter("NOT passed").isEmpty()


def test_nan_is_stored_as_null(warehouse):
    apply(warehouse, make_clean_row(1, area_sqm=math.nan, bedrooms=math.nan))
    assert warehouse.tables().named_prices().select(
        "area_sqm", "bedrooms", "price_per_sqm"
    ).collect() == [(None,) * 3]


def test_load_is_atomic_on_failure_between_tables(warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    apply(warehouse, make_clean_row(1))
    before = collect_tables(warehouse)
    second_row = make_clean_row(2, source_url="/b", city="Beta")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(merge, "merge_prices", raise_connection_error)
        apply(warehouse, second_row)
    assert collect_tables(warehouse) == before and warehouse.load_log().count() == 1

    apply(warehouse, second_row)
    assert list(map(len, collect_tables(warehouse))) == [2, 1, 2, 2]


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as stale_change:
        apply(warehouse, make_clean_row(1))
        stale_change.log("staged", warehouse.load_log())
    assert warehouse.load_log().count() == 1


def count_rows_on_disk(warehouse: Warehouse) -> list[int]:
    """Count rows per table in the warehouse's data directory, asserting each file has exactly its table's columns."""
    data_dir = Path(warehouse.path, "data")
    files = {
        table: list(map(pq.ParquetFile, (data_dir / table.name).rglob("*.parquet")))
        for table in TABLES
    }
    assert all(
        file.schema_arrow.names == table.schema.names
        for table in TABLES
        for file in files[table]
    )
    return [sum(file.metadata.num_rows for file in files[table]) for table in TABLES]


def test_compaction_preserves_data_even_if_interrupted(
    warehouse, monkeypatch, tmp_path
):
    def raise_connection_error(*_):
        raise ConnectionError

    apply(warehouse, make_clean_row(1, -40), make_clean_row(2, -5), make_clean_row(3))
    old_snapshot = warehouse.tables()
    apply(
        warehouse, make_clean_row(4, -5, price_egp=7.0), make_clean_row(40, city="Beta")
    )
    prices_df = warehouse.tables().prices.orderBy("observed_date")
    assert [row.price_egp for row in prices_df.collect()] == [1000, 7, 1000, 1000]
    assert [row.price_egp for row in old_snapshot.prices.collect()] == [1000] * 3
    before = collect_tables(warehouse)
    log_before = sorted(warehouse.load_log().collect())
    copied_warehouse = Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.path, tmp_path / "copy"))
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "publish", raise_connection_error)
        compaction.compact(warehouse)
    assert collect_tables(warehouse) == before

    assert compaction.compact(warehouse) == []
    assert collect_tables(warehouse) == before and count_rows_on_disk(
        warehouse
    ) == list(map(len, before))
    assert sorted(warehouse.load_log().collect()) == log_before
    manifest = warehouse.manifest()
    assert compaction.compact(warehouse) == [] and warehouse.manifest() == manifest

    unowned_dirs = set(map(str, Path(copied_warehouse.path).glob("data/*/*")))
    assert set(compaction.compact(copied_warehouse)) == unowned_dirs and all(
        Path(path).is_dir() for path in unowned_dirs
    )


def test_orphan_quarantine_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    repaired = Warehouse(spark, str(tmp_path)).create(adopt=awkward_dir)
    repair.quarantine_orphaned_rows(repaired)
    assert audit.check_integrity(repaired.tables()).filter("NOT passed").isEmpty()
    for table in TABLES:
        combined_df = repaired.tables()[table].union(
            repair.read_quarantined_rows(repaired, table).drop("reason")
        )
        assert_same_rows(combined_df, read_rows(awkward_dir, table.name))
    repair.quarantine_orphaned_rows(repaired)
    assert repaired.manifest().version == 1


def test_late_arriving_rows_are_loaded_or_reported(spark, tmp_path):
    def write_raw_listing(day: int, url: str) -> None:
        row = {
            "ingest_seq": ord(url[-1]),
            "batch_date": may(day),
            "price_egp": "5",
            "source_url": url,
        }
        write_rows(tmp_path / "raw" / f"{url[1:]}.parquet", schemas.RAW_LISTINGS, [row])

    def run_daily_load(*run_dates) -> list:
        log_df = (
            DailyRun(spark, f"{tmp_path}/warehouse", run_dates)
            .from_raw(f"{tmp_path}/raw")
            .log
        )
        return sorted(
            log_df.select("batch_date", "status", "raw_rows", "new_listings").collect()
        )

    write_raw_listing(1, "/a")
    write_raw_listing(2, "/b")
    assert run_daily_load() == [(may(1), "loaded", 1, 1), (may(2), "loaded", 1, 1)]
    write_raw_listing(1, "/c")
    write_raw_listing(2, "/d")
    assert run_daily_load() == [(may(1), "late", 2, 0), (may(2), "loaded", 2, 1)]
    assert run_daily_load(may(1)) == [(may(1), "loaded", 2, 1)]
    assert run_daily_load() == []


def test_export_is_complete_despite_orphaned_foreign_keys(spark, awkward_dir, tmp_path):
    locations, property_types, listings, prices = (
        {row[table.id_column]: row for row in read_rows(awkward_dir, table.name)}
        for table in TABLES
    )
    expected = []
    for price in prices.values():
        listing = listings.get(price["listing_id"], {})
        dimension_values = locations.get(
            listing.get("location_id"), {}
        ) | property_types.get(listing.get("property_type_id"), {})
        joined_row = (
            dimension_values
            | listing
            | price
            | {"observed_month": f"{price['observed_date']:%Y-%m}"}
        )
        expected.append({name: joined_row.get(name) for name in publish.EXPORT_COLUMNS})
    null_patterns = {
        tuple(row[name] is None for name in ("source_url", "city", "property_type"))
        for row in expected
    }
    assert {
        (True, True, True),
        (False, True, False),
        (False, False, True),
    } <= null_patterns and len(expected[0]) == 13
    assert_same_rows(
        publish.export_price_history(Tables.read(spark, awkward_dir), str(tmp_path)),
        expected,
    )


def test_copied_warehouse_reads_its_own_files(warehouse, tmp_path):
    apply(warehouse, make_clean_row(1))
    copied_warehouse = Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.path, tmp_path / "a copy"))
    )
    apply(copied_warehouse, make_clean_row(2))
    assert all(
        "/a%20copy/" in file for file in copied_warehouse.tables().prices.inputFiles()
    )
    assert (
        warehouse.tables().prices.count(),
        copied_warehouse.tables().named_prices().count(),
    ) == (1, 2)


def test_new_ids_do_not_depend_on_partitioning(spark, tmp_path):
    staged_df = create_df(
        spark,
        schemas.STAGED_LISTINGS,
        (make_clean_row(1, source_url=f"/{i}") for i in range(2000)),
    )
    first, second = (Warehouse(spark, str(tmp_path / name)).create() for name in "ab")
    load_batches(first, staged_df.coalesce(1))
    load_batches(second, staged_df.repartition(7))
    assert collect_tables(first) == collect_tables(second)


def test_audit_counts_injected_violations(spark, awkward_dir, tmp_path):
    def inject_violations(rows: list[dict]) -> list[dict]:
        return [*rows, *rows[:2], rows[0] | {"created_at": None}, {}, {}]

    tables_dir = write_tables(
        tmp_path,
        **{
            table.name: inject_violations(read_rows(awkward_dir, table.name))
            for table in TABLES
        },
    )
    audit_df = audit.check_integrity(Tables.read(spark, tables_dir))
    assert_matches_sql(audit_df, tables_dir, loading_sql.WAREHOUSE_INTEGRITY_AUDIT)
    assert [row.passed for row in audit_df.collect()] == [False] * 15


def test_merge_case_variants_is_idempotent(spark, awkward_dir, tmp_path):
    repaired = Warehouse(spark, str(tmp_path)).create(adopt=awkward_dir)
    orphaned_prices_df = repaired.tables().prices.join(
        repaired.tables().listings, "listing_id", "left_anti"
    )
    assert not repair.merge_case_variants(repaired).isEmpty()
    manifest = repaired.manifest()
    tables = repaired.tables()
    assert_same_rows(
        tables.prices.join(tables.listings, "listing_id", "left_anti"),
        orphaned_prices_df,
    )
    assert (
        repair.merge_case_variants(repaired).isEmpty()
        and repaired.manifest() == manifest
    )


def test_retrying_latest_day_changes_only_updated_at(spark, awkward_dir, tmp_path):
    raw_path = f"{awkward_dir}/raw_listings.parquet"
    first_run = DailyRun(spark, str(tmp_path), stored_tables=awkward_dir)
    first_run.from_raw(raw_path)
    before = collect_tables(first_run.warehouse)
    before_without_updated_at = collect_tables(first_run.warehouse, "updated_at")

    assert DailyRun(spark, str(tmp_path)).from_raw(raw_path).log.isEmpty()
    retry_log_df = (
        DailyRun(spark, str(tmp_path), run_dates=[may(14), may(15)])
        .from_raw(raw_path)
        .log
    )
    assert sorted(
        retry_log_df.select("batch_date", "status", "new_facts").collect()
    ) == [
        (may(14), "loaded", 0),
        (may(15), "empty", 0),
    ]
    assert (
        collect_tables(first_run.warehouse) != before
        and collect_tables(first_run.warehouse, "updated_at")
        == before_without_updated_at
    )


@pytest.mark.parametrize(
    "start_urls", [(), (extract.ALL_SEARCHES,)], ids=["files", "pages"]
)
def test_partial_run_then_catchup_matches_full_run(
    spark, awkward_dir, tmp_path, start_urls
):
    source = extract.Source(
        f"{awkward_dir}/listing_files.parquet",
        f"{awkward_dir}/result_pages.parquet",
        start_urls,
    )
    full_run = DailyRun(spark, f"{tmp_path}/whole")
    full_run.from_source(source)
    DailyRun(
        spark, f"{tmp_path}/parts", [may(0), may(1)], records_path=f"{tmp_path}/records"
    ).from_source(source)
    catchup_run = DailyRun(spark, f"{tmp_path}/parts")
    catchup_run.from_source(source)
    log_columns = ("feed", "batch_date", "file_id", "status", "loaded_rows")
    assert_same_rows(
        *(
            run.warehouse.load_log().select(*log_columns)
            for run in (catchup_run, full_run)
        )
    )
    assert catchup_run.warehouse.load_log().first().feed == (
        "pages" if start_urls else "files"
    )
    price_columns = ("source_url", "observed_date", "price_egp")
    assert_same_rows(
        *(
            denormalize_prices(run.warehouse.tables()).select(*price_columns)
            for run in (catchup_run, full_run)
        )
    )
    record_dirs = {path.name for path in (tmp_path / "records").iterdir()}
    assert record_dirs == ({"raw", "clean"} if start_urls else {"clean"})


def test_reexport_overwrites_only_selected_month_partition(warehouse, tmp_path):
    apply(warehouse, make_clean_row(1, -5), make_clean_row(2))
    publish.export_price_history(warehouse.tables(), str(tmp_path / "export"))
    apply(warehouse, make_clean_row(3, title="Renamed"))
    exported_df = publish.export_price_history(
        warehouse.tables(), str(tmp_path / "export"), months=["2026-05"]
    )
    titles = sorted(exported_df.select("observed_month", "title").collect())
    assert titles == [
        ("2026-04", "Flat"),
        ("2026-05", "Renamed"),
        ("2026-05", "Renamed"),
    ]


def test_report_refresh_reflects_loads_location_changes_and_repairs(
    warehouse, tmp_path
):
    report = publish.WeeklyReport(warehouse, str(tmp_path / "report"))
    batch_days = itertools.count(20)
    changes = [
        lambda: apply(
            warehouse,
            make_clean_row(next(batch_days), -40),
            make_clean_row(next(batch_days), 4, source_url="/A", city="Gamma"),
        ),
        lambda: apply(warehouse, make_clean_row(next(batch_days), 5, price_egp=1234.0)),
        lambda: apply(warehouse, make_clean_row(next(batch_days), price_egp=1e13)),
        lambda: apply(warehouse, make_clean_row(next(batch_days), 18, city="Beta")),
        lambda: repair.merge_case_variants(warehouse),
    ]
    for apply_change in changes:
        apply_change()
        assert_same_rows(
            report.refresh(), trends.weekly_price_per_sqm(warehouse.tables())
        )
    assert sorted(report.read().select("city", "avg_price_per_sqm").collect())[-1] == (
        "Beta",
        Decimal("11.17"),
    )
    assert report.refresh().inputFiles() == report.read().inputFiles()
