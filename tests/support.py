"""Helpers for building test tables and comparing query results."""

import datetime as dt
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger import schemas
from homeledger.warehouse.model import TABLES

SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS,
    "agency_listings": schemas.AGENCY_LISTINGS,
    "listing_files": schemas.LISTING_FILES,
    "crawl_runs": schemas.CRAWL_RUNS,
    "result_pages": schemas.RESULT_PAGES,
    "staged_listings": schemas.STAGED_LISTINGS,
    **{table.name: table.schema for table in TABLES},
}


def may(day: int) -> dt.date:
    """Return the given day of May 2026, rolling over into other months if out of range. May 4 is a Monday."""
    return dt.date(2026, 4, 30) + dt.timedelta(day)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, ()))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(query))


def submit_selected_plans(
    request: pytest.FixtureRequest, test_func: Callable, action: Callable
) -> dict[Callable, Future]:
    """Run ``action`` for each selected ``plan`` parameter of a test and return the futures keyed by plan.

    Small plans finish faster when run concurrently.
    """
    plans = dict.fromkeys(
        item.callspec.params["plan"]
        for item in request.session.items
        if item.function is test_func
    )
    with ThreadPoolExecutor(4) as pool:
        return {plan: pool.submit(action, plan) for plan in plans}


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    ordered: bool = False,
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order unless ``ordered`` is set."""

    def get_sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        return str([value for value in values if not isinstance(value, float)]), str(
            values
        )

    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=get_sort_key), sorted(
            expected, key=get_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query over the tables in ``data_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, query)
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], columns
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ordered)


def make_clean_row(batch_day: int, listing_day: int | None = None, **overrides) -> dict:
    """Build a clean listing in batch ``may(batch_day)``, dated ``may(listing_day)`` or the batch date by default."""
    row = {
        "batch_date": may(batch_day),
        "source_listing_id": "x-1",
        "title": "Flat",
        "city": "Alpha",
        "district": "North",
        "property_type": "Flat",
        "price_egp": 1000.0,
        "area_sqm": 100.0,
        "bedrooms": 2.0,
        "bathrooms": 1.0,
        "listing_date": may(batch_day if listing_day is None else listing_day),
        "source_url": "/a",
    } | overrides
    return row | {
        "price_per_sqm": row["area_sqm"] and row["price_egp"] / row["area_sqm"]
    }
