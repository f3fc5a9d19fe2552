"""Calendar arithmetic and date parsing."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

from homeledger.functions.text import full_match_or_null

SECONDS_PER_DAY = 86_400

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept ``2026``."""
    return full_match_or_null(text, _ISO_DATE).try_cast("date")


def utc_today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(month_start(date_col).cast("string"), "-", 2)
