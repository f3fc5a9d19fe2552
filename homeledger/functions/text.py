"""Unicode-aware trimming, splitting and title-casing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    initcap,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    trim,
    when,
)

# All Unicode whitespace characters; the highest is U+3000. Spark's default trim removes only spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Match ASCII letters first: they use a table lookup, which is much faster than checking Unicode properties.
_UP_TO_NON_LETTERS = rf"\G(?:[ {string.ascii_letters}]++|[{_CASED}])*+[^ {_CASED}]++"
_WORD_BREAK = "\t "


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return rlike(text, lit(f"[^{_SPACE}]"))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return when(has_content(text), trimmed(text))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return get(
        regexp_extract_all(text, lit(rf"\A[{_SPACE}]*+({pattern})[{_SPACE}]*+\z"), 1), 0
    )


def comma_items(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-blank items."""
    return regexp_extract_all(text, lit(rf"[^,{_SPACE}](?:[^,]*[^,{_SPACE}])?"), 0)


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    has_only_single_spaces = text.rlike(r"\A[ -~]*+\z") & ~text.contains("  ")
    return trim(
        when(has_only_single_spaces, text).otherwise(
            regexp_replace(text, f"[{_SPACE}]+", " ")
        )
    )


def title_cased(text: Column) -> Column:
    """Collapse whitespace and capitalize each run of letters: "6TH  el-o'n" becomes "6Th El-O'N".

    ``initcap`` treats only spaces as word boundaries, so a temporary delimiter is inserted after other
    non-letters. The delimiter contains a tab, which cannot occur once whitespace is collapsed.
    """
    delimited_text = regexp_replace(
        collapse_whitespace(text), _UP_TO_NON_LETTERS, "$0" + _WORD_BREAK
    )
    return replace(initcap(delimited_text), lit(_WORD_BREAK))


def clean_name(text: Column, default: str) -> Column:
    """Title-case a name, or return ``default`` if null or blank. Most names are already clean and take a fast path."""
    is_clean = text.rlike(r"\A(?:[A-Z][a-z]*+[ -])*+[A-Z][a-z]*+\z")
    return coalesce(
        null_if_empty(when(is_clean, text).otherwise(title_cased(text))), lit(default)
    )
