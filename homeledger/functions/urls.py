"""Advert keys and pagination URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from homeledger.functions.text import trim_to_null

PAGE_PARAMETER = "page"

# Safe as a placeholder because an encoded query string never contains braces.
_PAGE_PLACEHOLDER = "{}"


def url_key(url: Column | str) -> Column:
    """Return the trimmed, lowercased URL used as an advert's key, or null if the URL is null or blank."""
    return lower(trim_to_null(url))


def _normalize_query_component(component: Column) -> Column:
    """Convert a query key or value to canonical form encoding. Malformed escapes are treated as literal text."""
    escaped = regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25")
    # An encoded surrogate is three invalid bytes, which Spark's decoder would count as one.
    decoded = url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
    # Spark's encoder keeps "*" and escapes "~"; RFC 3986 requires the opposite.
    encoded = replace(url_encode(decoded), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def query_pairs(url: Column | str) -> Column:
    """Extract query parameters with non-empty values, in order, as canonically encoded ``key=value`` strings."""
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    pairs = F.filter(split(query, "&"), lambda pair: pair.rlike(r"(?s)\A[^=]*+=."))
    return transform(
        pairs,
        lambda pair: array_join(
            transform(split(pair, "=", 2), _normalize_query_component), "="
        ),
    )


def query_template(pairs: Column) -> Column:
    """Build a query string from :func:`query_pairs` output, with a placeholder for the page number.

    Repeated keys are grouped at their first occurrence. The page parameter keeps its position, or is
    appended if missing.
    """
    keys = array_union(
        transform(pairs, lambda pair: substring_index(pair, "=", 1)),
        array(lit(PAGE_PARAMETER)),
    )

    def format_pairs_for_key(key: Column) -> Column:
        prefix = concat(key, lit("="))
        joined_pairs = array_join(
            F.filter(pairs, lambda pair: pair.startswith(prefix)), "&"
        )
        return when(
            key == PAGE_PARAMETER, f"{PAGE_PARAMETER}={_PAGE_PLACEHOLDER}"
        ).otherwise(joined_pairs)

    return array_join(transform(keys, format_pairs_for_key), "&")


def page_url(url: Column | str, template: Column, page_number: Column) -> Column:
    """Replace the query string of ``url`` with a :func:`query_template` rendered for ``page_number``."""
    query = replace(template, lit(_PAGE_PLACEHOLDER), page_number.cast("string"))
    return concat(
        regexp_extract(url, r"\A[^?#]*", 0),
        lit("?"),
        query,
        regexp_extract(url, r"(?s)#.+", 0),
    )
