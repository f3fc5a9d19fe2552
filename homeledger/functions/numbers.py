"""Number parsing and monetary arithmetic."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, regexp_replace, translate, try_divide

from homeledger.functions.text import full_match_or_null

_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Arabic-Indic and Persian digits, each from zero to nine.
_EASTERN_DIGITS = "".join(
    chr(zero_code_point + digit)
    for zero_code_point in (0x0660, 0x06F0)
    for digit in range(10)
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity yields NaN for any non-finite value. A comparison would reference ``number`` twice,
    and filters re-evaluate the expression for each reference.
    """
    return nanvl(number % float("inf"), lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number such as ``+5.`` or ``4.2e6``, returning null if invalid.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``NaN``.
    """
    return finite_or_null(full_match_or_null(text, _PLAIN_NUMBER).try_cast("double"))


def displayed_number(text: Column | str) -> Column:
    """The number formed by all digits and dots of a label such as ``EGP 4,200,000``, else null."""
    normalized_text = translate(text, _EASTERN_DIGITS, string.digits * 2)
    return parse_number(regexp_replace(normalized_text, f"[^.{string.digits}]+", ""))


def mean_money(total_col: str, count_col: str) -> Column:
    """Compute a decimal mean rounded once to cents. ``avg`` rounds to six places first, causing double rounding."""
    # A lower-precision dividend lets Spark keep a larger scale in the quotient: 16 decimal places here.
    return try_divide(col(total_col).cast("decimal(24,2)"), count_col).cast(
        "decimal(14,2)"
    )
