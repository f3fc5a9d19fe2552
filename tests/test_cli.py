"""End-to-end CLI tests using the example delivery from the README."""

import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from homeledger.cli import main
from homeledger.plans.loading import denormalize_prices
from homeledger.warehouse.store import Warehouse
from tests.support import may

EXAMPLE_DIR = Path(__file__).parents[1] / "examples" / "delivery"
EXPECTED_PRICES = [
    (may(1), "Sunny Flat Near The Ferry (Reduced)", 3450000, Decimal("28750.00")),
    (may(2), "Villa, Pool & Garden", 12000000, Decimal("34285.71")),
    (may(3), "Corner Flat", 2500000, None),
    (may(4), "Cabin On The 2Nd Row", 5200000, Decimal("57777.78")),
    (may(5), "Bedsit By The Campus", 1400000, Decimal("31111.11")),
]


def run(*args) -> None:
    main(list(map(str, args)))


def read_stored_prices(spark, path: Path) -> list:
    prices_df = denormalize_prices(Warehouse(spark, str(path)).tables())
    return sorted(
        prices_df.select(
            "observed_date", "title", "price_egp", "price_per_sqm"
        ).collect()
    )


def test_daily_run_and_reporting_commands(spark, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    run("daily", "--files", EXAMPLE_DIR, "--warehouse", warehouse_dir)
    assert read_stored_prices(spark, warehouse_dir) == EXPECTED_PRICES
    run("audit", "--warehouse", warehouse_dir)

    run(
        "query",
        "weekly_new_listings",
        "--data",
        warehouse_dir,
        "--save",
        tmp_path / "weeks",
    )
    assert sorted(spark.read.parquet(str(tmp_path / "weeks")).collect()) == [
        (may(-3), 3),
        (may(4), 2),
    ]

    statement = """
        SELECT city, date_trunc('week', observed_date)::date, percentile_cont(0.5) WITHIN GROUP (ORDER BY price_egp)
        FROM dim_location JOIN dim_listing USING (location_id) JOIN fact_price_history USING (listing_id)
        GROUP BY 1, 2"""
    run("sql", statement, "--warehouse", warehouse_dir)
    assert "|PortAlder|2026-04-27|2975000.0|" in capsys.readouterr().out.replace(
        " ", ""
    )


@pytest.mark.parametrize("cleaning", [("clean", "--format", "csv"), ("clean-files",)])
def test_extract_clean_and_load_with_intermediate_csv(spark, tmp_path, cleaning):
    # A second delivery on the same day must not be treated as a replay of the first.
    (tmp_path / "morning.csv").write_text(
        "\n".join((EXAMPLE_DIR / "listings.csv").read_text().splitlines()[:2])
    )
    for delivery in (tmp_path / "morning.csv", EXAMPLE_DIR):
        run("extract", "--files", delivery, "--output", tmp_path / "raw")
        run(
            *cleaning,
            "--input",
            tmp_path / "raw/records",
            "--output",
            tmp_path / "clean",
        )
        run(
            "load",
            "--input",
            tmp_path / "clean/records",
            "--format",
            "csv",
            "--warehouse",
            tmp_path / "warehouse",
        )
    assert read_stored_prices(spark, tmp_path / "warehouse") == EXPECTED_PRICES


def test_load_accepts_single_csv_with_any_column_order(spark, tmp_path):
    (tmp_path / "clean.csv").write_bytes(
        b"source_url,listing_date,price_per_sqm,price_egp,area_sqm,bedrooms,bathrooms,"
        b"title,city,district,property_type,source_listing_id\r\n/a,2026-05-01,,1.005,,2.0,,None,A,B,Flat,007\r\n"
    )
    run(
        "load",
        "--input",
        tmp_path / "clean.csv",
        "--format",
        "csv",
        "--warehouse",
        tmp_path / "warehouse",
    )
    assert read_stored_prices(spark, tmp_path / "warehouse") == [
        (may(1), "None", Decimal("1.01"), None)
    ]


def test_daily_run_fails_on_empty_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(SystemExit, match="batch_date=2026-05-09, status=empty"):
        run(
            "daily",
            "--files",
            tmp_path / "in",
            "--dates",
            may(9),
            "--warehouse",
            tmp_path / "warehouse",
        )


def test_maintenance_commands(spark, awkward_dir, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("create", *warehouse_args, "--stored-tables", awkward_dir)
    run("repair", *warehouse_args)
    run("refresh-report", *warehouse_args, "--output", tmp_path / "report")
    run(
        "export",
        *warehouse_args,
        "--output",
        tmp_path / "export",
        "--months",
        "2026-04",
    )
    assert [
        partition.name for partition in (tmp_path / "export").glob("observed*")
    ] == ["observed_month=2026-04"]
    with pytest.raises(SystemExit, match="integrity"):
        run("audit", *warehouse_args)
    run("repair-references", *warehouse_args)
    run("compact", *warehouse_args)
    run("audit", *warehouse_args)


def test_daily_run_loads_raw_csv_as_single_batch(spark, tmp_path):
    run("daily", "--raw", EXAMPLE_DIR, "--format", "csv", "--warehouse", tmp_path)
    assert read_stored_prices(spark, tmp_path) == EXPECTED_PRICES


def test_daily_run_reports_malformed_csv_and_loads_valid_files(spark, tmp_path):
    shutil.copytree(EXAMPLE_DIR, tmp_path / "in")
    # Deliberately malformed: the last record has more fields than the header.
    (tmp_path / "in" / "overlong.csv").write_text(
        (EXAMPLE_DIR / "listings.csv").read_text() + "," * 20
    )
    with pytest.raises(SystemExit, match="overlong.csv, status=unreadable"):
        run(
            "daily",
            "--raw",
            tmp_path / "in",
            "--format",
            "csv",
            "--warehouse",
            tmp_path / "warehouse",
        )
    assert read_stored_prices(spark, tmp_path / "warehouse") == EXPECTED_PRICES


def test_daily_run_with_infer_dates_and_dedupe_by_options(spark, tmp_path):
    header = "listing_id,title,price_egp,listing_date,source_url,city,district,property_type,area_sqm\n"
    (tmp_path / "in").mkdir()
    day_first_csv = (
        "7,old,1,25/04/2026,/a\n7,new,2,03/05/2026,/b\n8,twin,2,02/05/2026,/c"
    )
    (tmp_path / "in" / "1.csv").write_text(header + day_first_csv)
    (tmp_path / "in" / "2.csv").write_text(
        f"{header}7,z,4,5/20/2026,/z\n9,y,5,5/3/2026,/y\n"
    )
    options = (
        "--infer-dates",
        "--dedupe-by",
        "listing_id",
        "signature",
        "--records",
        tmp_path / "records",
    )
    run(
        "daily",
        "--files",
        tmp_path / "in",
        "--warehouse",
        tmp_path / "warehouse",
        *options,
    )
    expected = [
        (may(3), "New", 2, None),
        (may(3), "Y", 5, None),
        (may(20), "Z", 4, None),
    ]
    assert read_stored_prices(spark, tmp_path / "warehouse") == expected
    for table in map(pq.read_table, (tmp_path / "records" / "clean").glob("*.parquet")):
        assert table == table.sort_by(
            [("listing_date", "ascending"), ("source_url", "ascending")]
        )


def test_clean_deduplicates_by_listing_id(spark, awkward_dir, tmp_path):
    run(
        "clean",
        "--input",
        f"{awkward_dir}/raw_listings.parquet",
        "--output",
        tmp_path,
        "--dedupe-by",
        "listing_id",
    )
    ids_df = (
        spark.read.parquet(str(tmp_path / "records"))
        .select("batch_date", "source_listing_id")
        .dropna()
    )
    assert 0 < ids_df.count() == ids_df.distinct().count()


def test_stream_stops_after_processing_available_input(spark, awkward_dir, tmp_path):
    stream_args = (
        "stream",
        "price-alerts",
        "--input",
        f"{awkward_dir}/staged_listings.parquet",
        "--output",
        tmp_path,
    )
    with pytest.raises(SystemExit, match="--tables"):
        run(*stream_args)
    run(*stream_args, "--tables", awkward_dir)
    assert spark.read.parquet(str(tmp_path / "alerts")).count() > 0


def test_plan_crawls_generates_page_urls(spark, tmp_path):
    run(
        "plan-crawls",
        "--start-urls",
        "/a?q=1, ,/b",
        "--max-pages",
        2,
        "--output",
        tmp_path,
    )
    urls = sorted(
        row.page_url for row in spark.read.parquet(str(tmp_path / "urls")).collect()
    )
    assert urls == ["/a?q=1&page=1", "/a?q=1&page=2", "/b?page=1", "/b?page=2"]


def test_query_save_does_not_overwrite_existing_path(spark, awkward_dir):
    with pytest.raises(SystemExit, match="already exists"):
        run(
            "query", "weekly_new_listings", "--data", awkward_dir, "--save", awkward_dir
        )
