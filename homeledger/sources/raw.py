"""Read raw listings from Parquet or CSV files of any size, adding each row's batch and ingestion order."""

import datetime as dt
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    transform,
    when,
)

from homeledger.execution import materialize
from homeledger.functions.dates import utc_today
from homeledger.operators.salting import join_lookup
from homeledger.schemas import RAW_COLUMNS, REQUIRED_COLUMNS
from homeledger.sources import csv_records, filesystem
from homeledger.sources.csv_tables import unless_missing
from homeledger.sources.tables import input_position

# Columns that identify row order and batch in feeds and in this library's own extracts.
ORDER_COLUMNS = ("ingest_seq", "record_number", "page_id", "card_index")
_METADATA_COLUMN_TYPES = {
    **dict.fromkeys((*ORDER_COLUMNS, "file_id", "delivery_id"), "bigint"),
    "batch_date": "date",
    "missing_columns": "string",
}


@dataclass(frozen=True)
class RawInput:
    """Raw ``rows`` and the rejected files (``refused``), each with its ``file_name``, ``failure`` and ``detail``."""

    rows: DataFrame
    refused: DataFrame | None = None
    has_own_days: bool = False


def _get_field_value(name: str) -> Column:
    """Look up a field by header name.

    Files with an order column are machine-generated, so markers such as "NA" are kept as literal strings.
    """
    field = expr(f"get(fields, int(array_position(header, '{name}')) - 1)")
    is_literal = arrays_overlap("header", lit(list(ORDER_COLUMNS)))
    text = csv_records.unquoted(field)
    value = when(is_literal, when(field != "", text)).otherwise(unless_missing(text))
    return value.try_cast(_METADATA_COLUMN_TYPES.get(name, "string")).alias(name)


def read_raw_csv(spark: SparkSession, path: str) -> RawInput:
    """Read the known columns of CSV files using each file's own header, adding each row's input ``position``.

    As with delivered files, a file of any size is rejected entirely if it has no header, an unclosed quote or a record
    with more fields than its header. A file is also rejected if it lacks a required column that other files have.
    """
    scan = spark.read.text(path, lineSep="\n")
    partition_cols = [name for name in scan.columns if name in _METADATA_COLUMN_TYPES]
    records = csv_records.extract_csv_records(scan).select(
        "file_name",
        struct("block", "row").alias("place"),
        csv_records.fields(col("text"), keep_quotes=True).alias("fields"),
        *(col(name).try_cast(_METADATA_COLUMN_TYPES[name]) for name in partition_cols),
    )
    records = materialize(records, "records")
    file_stats = records.groupBy("file_name").agg(
        transform(min_by("fields", "place"), csv_records.unquoted).alias("header"),
        F.min("place").alias("header_place"),
        F.max(array_size("fields")).alias("longest"),
    )
    files = filesystem.list_input_files(scan).join(file_stats, "file_name", "left")
    files = materialize(
        files.withColumn("readable", expr("(longest = array_size(header)) IS true")),
        "files",
    )

    known_cols = [
        name
        for name in (*RAW_COLUMNS, *_METADATA_COLUMN_TYPES)
        if name not in partition_cols
    ]
    present = (
        files.filter("readable")
        .agg(*(bool_or(array_contains("header", name)) for name in known_cols))
        .first()
    )
    columns = RAW_COLUMNS if None in present else list(compress(known_cols, present))
    required = lit([name for name in REQUIRED_COLUMNS if name in columns]).cast(
        "array<string>"
    )
    files = files.withColumn(
        "detail", nullif(array_join(array_except(required, "header"), ", "), lit(""))
    )
    failure = expr(
        "CASE WHEN NOT readable THEN 'unreadable' WHEN detail IS NOT NULL THEN 'missing_columns' END"
    )

    accepted = join_lookup(
        records, files.filter(failure.isNull()), ["file_name"], ["place"]
    ).filter("place != header_place")
    rows = accepted.select(
        struct("file_name", "place").alias("position"),
        *map(_get_field_value, columns),
        *partition_cols,
    )
    return RawInput(
        rows,
        files.select("file_name", failure.alias("failure"), "detail").filter(
            "failure IS NOT NULL"
        ),
    )


def read_raw(
    spark: SparkSession, path: str, file_format: str, batch_date: dt.date | None = None
) -> RawInput:
    """Read raw listings with ``batch_date``, ``ingest_seq`` and, if batched by file or delivery, ``file_id``.

    Records extracted from pages use their fetch date. Other undated input defaults to ``batch_date`` or today.
    """
    if file_format == "csv":
        raw_input = read_raw_csv(spark, path)
        position = col("position")
    else:
        raw_input = RawInput(spark.read.parquet(path))
        position = input_position()
    df = raw_input.rows
    columns = raw_input.rows.columns
    default_date = lit(batch_date or utc_today())

    if file_format == "csv" or "ingest_seq" not in columns:
        df = df.withColumn(
            "ingest_seq",
            struct(*(name for name in ORDER_COLUMNS if name in columns), position),
        )
    if batch_id_cols := [
        name for name in ("delivery_id", "file_id") if name in columns
    ]:
        df = df.withColumn("file_id", coalesce(*batch_id_cols, lit(0)).cast("bigint"))
    date_col = (
        "batch_date"
        if "batch_date" in columns
        else "listing_date" if "page_id" in columns else None
    )
    resolved_date = (
        coalesce(col(date_col).try_cast("date"), default_date)
        if date_col
        else default_date
    )
    if dict(df.dtypes).get("batch_date") != "date" or file_format == "csv":
        df = df.withColumn("batch_date", resolved_date)
    return RawInput(
        df,
        raw_input.refused and raw_input.refused.withColumn("batch_date", default_date),
        bool(date_col),
    )
