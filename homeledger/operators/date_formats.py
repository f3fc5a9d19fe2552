"""Infer date formats and parse listing dates for feeds that do not use yyyy-MM-dd."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, min_by, try_to_date, when

from homeledger.execution import materialize
from homeledger.functions.text import trimmed
from homeledger.operators.salting import join_lookup

# Supported formats in priority order: 03/04/2026 is parsed month first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d'T'H:mm[:ss]",
    "yyyy-M-d H:mm[:ss]",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)


def _date_text(column: str) -> Column:
    """Return the trimmed date string, or null for year 0000, which Spark would otherwise accept."""
    return when(~col(column).rlike(r"(?<![0-9])0000"), trimmed(column))


def infer_batch_formats(raw: DataFrame, batch_key: Sequence[str]) -> DataFrame:
    """Infer each batch's ``date_format`` from its first parseable date; null if it has none."""
    # A batch has few distinct date strings, so deduplicate them before trying every format.
    distinct_dates = raw.groupBy(
        *batch_key, _date_text("listing_date").alias("text")
    ).agg(F.min("ingest_seq").alias("first"))
    matched_format = coalesce(
        *(when(isnotnull(try_to_date("text", fmt)), fmt) for fmt in DATE_FORMATS)
    )
    first_match_seq = when(isnotnull("date_format"), col("first"))
    matches_by_batch = distinct_dates.withColumn("date_format", matched_format).groupBy(
        *batch_key
    )
    return matches_by_batch.agg(
        min_by("date_format", first_match_seq).alias("date_format")
    )


def with_inferred_dates(
    raw: DataFrame, batch_key: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Parse ``listing_date`` with its batch's ``date_format``, keeping the original string as ``date_text``.

    Dates in any other format become null, which cleaning later fills with the batch date.
    """
    batch_format = col("date_format")
    parsed_date = coalesce(
        *(
            when(batch_format == fmt, try_to_date("listing_date", fmt))
            for fmt in DATE_FORMATS
        )
    )
    formats = materialize(infer_batch_formats(raw, batch_key), "date-formats")
    normalized = raw.withColumns(
        {"date_text": col("listing_date"), "listing_date": _date_text("listing_date")}
    )
    return join_lookup(normalized, formats, batch_key, ["ingest_seq"]).withColumn(
        "listing_date", parsed_date
    )
