"""Parse and validate delivered CSV files. Each has its own header and is accepted or rejected as a whole.

Spark's CSV source applies one header to all files and silently repairs malformed input, so these files are parsed
with regular expressions inside the JVM instead. Small files are parsed by the task that reads them. Large files
are first split into parts at record boundaries, which are then repartitioned across tasks.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    row_number,
    spark_partition_id,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from homeledger import schemas
from homeledger.execution import broadcast_if_small, materialize
from homeledger.functions.dates import utc_today
from homeledger.functions.text import has_content
from homeledger.sources import filesystem
from homeledger.sources.csv_records import (
    BLANK_LINE_PATTERN,
    COMPLETE_RECORD_PATTERN,
    fields,
    is_complete_record,
)
from homeledger.sources.csv_tables import unless_missing
from homeledger.sources.tables import read_parquet

FILE_COLUMNS = ("file_id", "batch_date", "file_name")

# Validation statuses that exclude a file from cleaning, in order of precedence.
FAILURE_STATUSES = ("unreadable", "missing_columns", "missing_url")

RECORDS_PER_PART = 5_000
LARGE_FILE_BYTES = 4 * 1024 * 1024

# After an unclosed quote, the remaining text matches as one final, incomplete record.
_RECORD_PATTERN = rf"(?:{BLANK_LINE_PATTERN})*+({COMPLETE_RECORD_PATTERN}|(?s:.++))"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_deliveries(
    spark: SparkSession, path: str, batch_date: dt.date | None = None
) -> DataFrame:
    """Read one row per delivered file from a ``.parquet`` table of files or a directory of CSV files.

    Files in a directory are numbered in name order and assigned ``batch_date``, which defaults to today in UTC.
    Each file must fit in a single row; :mod:`homeledger.sources.raw` reads files of any size by the same rules.
    """
    if is_parquet_path(path):
        return read_parquet(spark, schemas.LISTING_FILES, path)

    scan = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_ids = _assign_file_ids(filesystem.list_input_files(scan))
    contents = scan.selectExpr(
        "path AS file_name", "make_valid_utf8(content) AS content"
    )
    # The scan skips zero-byte files, but they must still be reported.
    empty_files = file_ids.join(contents, "file_name", "left_anti")
    files = contents.join(broadcast_if_small(file_ids), "file_name").unionByName(
        empty_files, allowMissingColumns=True
    )
    return files.withColumn("batch_date", lit(batch_date or utc_today()))


def _assign_file_ids(names: DataFrame) -> DataFrame:
    """Add a 1-based ``file_id`` in file name order, numbering each range partition in a separate task."""
    ranges = materialize(
        names.repartitionByRange("file_name").withColumn("range", spark_partition_id()),
        "names",
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    file_id = col("earlier") + row_number().over(
        Window.partitionBy("range").orderBy("file_name")
    )
    with_offsets = ranges.join(
        ranges.groupBy("range").count().withColumn("earlier", offset), "range"
    )
    return materialize(
        with_offsets.select("file_name", file_id.alias("file_id")), "names"
    )


def _split_into_parts(files: DataFrame) -> DataFrame:
    """Return one row per small file and one per chunk of records in a large file, each with the ``header_line``."""
    content = col("content")
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    chunks = regexp_extract_all(
        "text", lit(rf"\G(?:{_RECORD_PATTERN}){{0,{RECORDS_PER_PART}}}+"), 0
    )
    parts = posexplode(when(col("is_divided"), chunks).otherwise(array("text")))
    return (
        files.withColumn(
            "is_divided", zeroifnull(octet_length(content)) > LARGE_FILE_BYTES
        )
        .withColumn("text", concat(text, lit("\n")))
        .withColumn("header_line", regexp_extract("text", rf"\A{_RECORD_PATTERN}", 1))
        .select(*FILE_COLUMNS, "is_divided", "header_line", parts.alias("part", "text"))
    )


def _header_index(column_name: str) -> Column:
    """Return the 0-based index of the column in the header, or -1 if it is absent."""
    return expr(f"int(array_position(header, '{column_name}')) - 1")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per ``part``, with the file's ``header``, the part's ``rows`` and validation metrics.

    A file is unreadable if it has no header, an unclosed quote or a record with more fields than its header.
    Contents are read once: the first pass parses small files and materializes the parts of large ones for a second.
    """
    text_cols = {
        "text": expr("if(is_divided, NULL, text)"),
        "put_off": expr("if(is_divided, text, NULL)"),
    }
    first_pass = materialize(
        _parse_parts(
            _split_into_parts(files).withColumns(text_cols), "header_line", "put_off"
        ),
        "parts",
    )
    small = first_pass.filter("NOT is_divided").drop("header_line", "put_off")
    large = first_pass.filter("is_divided")
    if large.isEmpty():
        return small
    deferred = large.selectExpr(
        *FILE_COLUMNS, "is_divided", "header_line", "part", "put_off AS text"
    )
    return small.union(
        materialize(_parse_parts(deferred.repartition("file_id", "part")), "parts")
    )


def _parse_parts(parts: DataFrame, *passthrough_cols: str) -> DataFrame:
    quotes_closed = coalesce(
        is_complete_record(try_element_at("line_texts", lit(-1))), lit(True)
    )
    lines = when(
        quotes_closed & (col("header_line") != ""),
        transform("line_texts", lambda line: fields(line)),
    )
    rows_with_url = F.filter(
        "rows", lambda row: has_content(unless_missing(get(row, "url_position")))
    )
    missing_columns = array_except(lit(list(schemas.REQUIRED_COLUMNS)), "header")
    return (
        parts.withColumn(
            "line_texts", regexp_extract_all("text", lit(rf"\G{_RECORD_PATTERN}"), 1)
        )
        # Emit the fields from a generator so downstream filters and projections do not parse them again.
        .select(
            "*",
            inline(
                array(
                    struct(
                        fields(col("header_line")).alias("header"), lines.alias("lines")
                    )
                )
            ),
        )
        .withColumn(
            "rows", expr("if(part = 0, slice(lines, 2, array_size(lines)), lines)")
        )
        .withColumn("url_position", _header_index("source_url"))
        .select(
            *FILE_COLUMNS,
            "is_divided",
            "part",
            "header",
            "rows",
            expr(
                "forall(rows, row -> array_size(row) <= array_size(header)) IS true AS readable"
            ),
            array_join(missing_columns, ", ").alias("missing_columns"),
            array_size("rows").alias("records"),
            (array_size("rows") - array_size(rows_with_url)).alias("missing_urls"),
            *passthrough_cols,
        )
    )


def _file_status_expr() -> Column:
    return expr(
        """CASE WHEN NOT readable THEN 'unreadable' WHEN missing_columns != '' THEN 'missing_columns'
                WHEN missing_urls > 0 THEN 'missing_url' WHEN records = 0 THEN 'no_records' ELSE 'ok' END"""
    )


def validate_files(parts: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict`` and validation metrics. Metrics are null for unreadable files."""
    readable = bool_and("readable")
    metric_aggs = {"missing_columns": F.max, "records": F.sum, "missing_urls": F.sum}
    metrics = (
        when(readable, agg_func(name)).alias(name)
        for name, agg_func in metric_aggs.items()
    )
    files = parts.groupBy(*FILE_COLUMNS).agg(readable.alias("readable"), *metrics)
    return files.select(
        *FILE_COLUMNS, _file_status_expr().alias("verdict"), *metric_aggs
    )


def extract_file_records(
    parts: DataFrame, reject_statuses: tuple[str, ...] = FAILURE_STATUSES[:1]
) -> DataFrame:
    """Return one raw listing per data record, mapping fields by header name and skipping files in ``reject_statuses``.

    Each row includes its file's ``missing_columns``, so downstream cleaning can tell absent columns from empty ones.
    """
    # Each part is validated on its own. Only the few multi-part files need a status aggregated across parts.
    rejected_ids = (
        validate_files(parts.filter("is_divided"))
        .filter(col("verdict").isin(*reject_statuses))
        .select("file_id")
    )
    positions = {f"{name}_at": _header_index(name) for name in schemas.RAW_COLUMNS}
    accepted_rows = when(~_file_status_expr().isin(*reject_statuses), col("rows"))
    return (
        parts.join(
            broadcast_if_small(materialize(rejected_ids, "spoilt-files")),
            "file_id",
            "left_anti",
        )
        .withColumns(positions)
        .select("*", posexplode(accepted_rows).alias("offset", "row"))
        .withColumn("row", transform("row", unless_missing))
        .selectExpr(
            "file_id",
            f"greatest(part * {RECORDS_PER_PART}, 1) + offset AS record_number",
            "batch_date",
            *(f"get(row, {name}_at) AS {name}" for name in schemas.RAW_COLUMNS),
            "nullif(missing_columns, '') AS missing_columns",
        )
    )
