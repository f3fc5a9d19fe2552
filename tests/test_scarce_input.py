"""Test that every plan runs on empty and single-row tables and returns the same schema for both."""

from decimal import Decimal

import pytest

from homeledger.plans.catalog import discover_plans
from tests.support import SCHEMAS, may, midnight, submit_selected_plans, write_tables

# Column values for the single-row tables, keyed by Spark SQL type.
SAMPLE_VALUES_BY_TYPE = {
    "bigint": 1,
    "int": 1,
    "string": "x",
    "double": 1.0,
    "date": may(1),
    "timestamp": midnight(may(1)),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    single_row_tables = {
        name: [
            {
                field.name: SAMPLE_VALUES_BY_TYPE.get(
                    field.dataType.simpleString(), Decimal(1)
                )
                for field in schema
            }
        ]
        for name, schema in SCHEMAS.items()
    }
    return [
        write_tables(tmp_path_factory.mktemp("empty")),
        write_tables(tmp_path_factory.mktemp("single"), **single_row_tables),
    ]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return submit_selected_plans(
        request,
        test_plan_runs,
        lambda plan: [plan(spark, folder).toArrow() for folder in folders],
    )


@pytest.mark.parametrize("plan", discover_plans().values())
def test_plan_runs(results, plan):
    empty_result, single_row_result = results[plan].result()
    assert (empty_result.schema.names, empty_result.schema.types) == (
        single_row_result.schema.names,
        single_row_result.schema.types,
    )
    min_row_count = {"create_warehouse": 4, "warehouse_integrity_audit": 15}.get(
        plan.__name__, 0
    )
    assert len(empty_result) == min_row_count <= len(single_row_result)
