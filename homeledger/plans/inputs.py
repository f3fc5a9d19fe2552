"""Readers for the input feeds and warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from homeledger import schemas
from homeledger.jobs.extract import read_pages
from homeledger.sources.deliveries import read_deliveries
from homeledger.sources.tables import read_parquet, table_path
from homeledger.warehouse.model import Tables
from homeledger.warehouse.store import Warehouse


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, schemas.RAW_LISTINGS, table_path(data_dir, "raw_listings")
    )


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, schemas.STAGED_LISTINGS, table_path(data_dir, "staged_listings")
    )


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, schemas.CRAWL_RUNS, table_path(data_dir, "crawl_runs"))


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "result_pages"))


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, "listing_files"))


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the four warehouse tables. For plans with no other inputs, ``data_dir`` may be a warehouse directory."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.tables() if warehouse.exists() else Tables.read(spark, data_dir)
