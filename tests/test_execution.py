"""Test the query plan properties required for scalability and the execution helpers that provide them."""

import re
from pathlib import Path

import pytest

from homeledger import execution
from homeledger.operators import cleaning
from homeledger.plans import extraction, inputs, reports


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_tables_within_size_threshold_are_broadcast(
    spark, folder, final_plan, monkeypatch, without_automatic_broadcasts
):
    assert (
        final_plan(reports.weekly_price_per_sqm(spark, folder)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 100)
    assert "Broadcast" not in final_plan(reports.weekly_price_per_sqm(spark, folder))


def test_median_scans_prices_once_with_column_pruning(
    spark, folder, final_plan, without_automatic_broadcasts
):
    plan = final_plan(reports.median_price_by_city_type(spark, folder))
    assert re.findall(r"ReadSchema: struct<(.*price_egp.*)>", plan) == [
        "listing_id:bigint,price_egp:decimal(14,2)"
    ]
    assert "percentile" not in plan


def test_large_feed_is_cleaned_in_jvm_and_reduced_before_single_shuffle(
    spark, folder, final_plan, monkeypatch
):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 10_000)
    plan = final_plan(cleaning.clean_batches(inputs.raw_listings(spark, folder)).rows)
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle and "Python" not in plan


def test_large_page_table_is_not_shuffled_before_parsing(
    spark, folder, final_plan, monkeypatch
):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 100)
    _, before_parsing = final_plan(extraction.extract_card_fields(spark, folder)).split(
        "MapInArrow"
    )
    assert "Exchange" not in before_parsing


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get(execution.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in execution.materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    def create_dir() -> Path:
        return Path(execution.create_scratch_dir(spark, "test"))

    existing_dir = create_dir()
    with execution.scratch_scope():
        scoped_dirs = [
            create_dir(),
            *execution.run_in_parallel(spark, create_dir, create_dir),
        ]
        assert all(path.is_dir() for path in scoped_dirs)
    assert (
        existing_dir.is_dir()
        and create_dir().is_dir()
        and not any(path.exists() for path in scoped_dirs)
    )


def test_create_scratch_dir_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(execution, "SHARED_FOLDER_SETTING", "spark.homeledger.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        execution.create_scratch_dir(spark, "test")
