"""Jobs that transform raw listings into clean batches.

Both cleaning jobs overwrite two datasets under their output path: ``records`` and ``failures``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from homeledger import schemas
from homeledger.execution import run_in_parallel, scratch_scope
from homeledger.jobs.alerts import warn_about
from homeledger.jobs.extract import write_records_and_failures
from homeledger.operators import cleaning
from homeledger.operators.cleaning import (
    FILE_DEDUPE_ORDER,
    DEFAULT_RULES,
    CleaningRules,
)
from homeledger.sources import deliveries
from homeledger.sources.csv_tables import write_csv
from homeledger.sources.raw import read_raw
from homeledger.sources.tables import read_parquet, write_parquet

WRITERS = {"parquet": write_parquet, "csv": write_csv}


@scratch_scope()
def clean_batches(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_format: str = "parquet",
    batch_date: dt.date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean listings from :func:`homeledger.sources.raw.read_raw` into daily partitions; return the written rows."""
    write = WRITERS[file_format]
    raw = read_raw(spark, input_path, file_format, batch_date)
    cleaned = cleaning.clean_batches(raw.rows, rules).with_refused(raw.refused)
    (has_multiple_dates,) = cleaned.batches.selectExpr(
        "min(batch_date) < max(batch_date)"
    ).first()
    write_options = {
        "folders_by": ["batch_date"],
        "sorted_by": FILE_DEDUPE_ORDER,
        "rebalance": bool(has_multiple_dates),
    }
    written_df, _ = run_in_parallel(
        spark,
        lambda: write(cleaned.rows, f"{output_path}/records", **write_options),
        lambda: warn_about(
            write(cleaned.failures, f"{output_path}/failures"), "Batches not cleaned"
        ),
    )
    return written_df


@scratch_scope()
def clean_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    batch_date: dt.date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean each delivered CSV file as a separate batch, write the result as CSV and return the written rows."""
    files_df = deliveries.read_deliveries(spark, input_path, batch_date)
    cleaned = cleaning.clean_files(deliveries.parse_files(files_df), rules)
    sorted_df = cleaned.rows.sortWithinPartitions(*FILE_DEDUPE_ORDER)
    return write_records_and_failures(
        sorted_df, cleaned.failures, output_path, "Files not cleaned"
    )


def quarantine_rows(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write all raw rows rejected by cleaning, with their rejection reasons, to ``<output_path>/rejected``."""
    raw_df = read_parquet(spark, schemas.RAW_LISTINGS, input_path)
    return write_parquet(cleaning.rejected_rows(raw_df), f"{output_path}/rejected")
