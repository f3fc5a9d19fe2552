"""Read and write large single-schema CSV datasets with Spark's built-in CSV source."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from homeledger.sources.tables import build_overwrite_writer

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default for this option drops NUL characters from strings that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap their size.
RECORDS_PER_FILE = 1_000_000


def unless_missing(value: Column) -> Column:
    """Return the raw value, or null if it is one of the :data:`MISSING_MARKERS`."""
    return when(~value.isin(*MISSING_MARKERS), value)


def write_csv(
    frame: DataFrame, path: str, folders_by: Sequence[str] = (), **layout
) -> DataFrame:
    """Write CSV with a header, overwriting existing output, and return a typed scan of the files.

    Nulls are written as empty fields and empty strings as ``""``, so ``frame`` round-trips exactly.
    """
    writer = build_overwrite_writer(frame, folders_by, **layout)
    writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)
    return read_csv(frame.sparkSession, frame.schema, path)


def read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any header or value that does not match ``schema``."""
    reader = (
        _lossless_reader(spark).schema(schema).options(lineSep="\n", mode="FAILFAST")
    )
    return reader.csv(path).select(*schema.names)


def read_csv_by_name(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read the columns of ``schema`` that exist as data or partition columns, matching them by name."""
    raw_df = _lossless_reader(spark).csv(path)
    return raw_df.select(
        *(
            raw_df[field.name].cast(field.dataType)
            for field in schema
            if field.name in raw_df.columns
        )
    )


def _lossless_reader(spark: SparkSession):
    # The default nullValue would also read "" as null, so use a random marker that matches no real value.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
