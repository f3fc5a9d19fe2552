"""Convert the card text from :func:`homeledger.sources.pages.parse_pages` into raw listing records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    lag,
    lit,
    posexplode,
    regexp_extract,
    try_divide,
    try_element_at,
)

from homeledger import schemas
from homeledger.functions.dates import utc_day
from homeledger.functions.numbers import displayed_number
from homeledger.functions.text import comma_items, null_if_empty

# Prefix for listing ids from the source site.
LISTING_ID_PREFIX = "aq-"

MONITORED_FIELDS = ("location", "type", "price", "area", "bedrooms", "bathrooms")


def is_valid(card: Column) -> Column:
    """Return whether a card has both a link and a title."""
    return coalesce((card["href"] != "") & (card["title"] != ""), lit(False))


def valid_card_count() -> Column:
    return array_size(F.filter("cards", is_valid))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop duplicate pages, keeping one row per ``page_id``."""
    return pages.dropDuplicates(["page_id"])


def explode_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card, with the page columns, a 1-based ``card_index``, the card fields and ``valid``."""
    page_columns = [name for name in pages.columns if name != "cards"]
    cards = pages.select(*page_columns, posexplode("cards").alias("offset", "card"))
    return cards.select(
        *page_columns,
        (col("offset") + 1).alias("card_index"),
        "card.*",
        is_valid(col("card")).alias("valid"),
    )


def listing_records(pages: DataFrame) -> DataFrame:
    """Return one raw listing per valid card, using the page's UTC fetch date as the listing date."""
    location_parts = col("places")
    unknown = lit(schemas.UNKNOWN)
    id_digits = null_if_empty(regexp_extract("href", r"\p{Nd}+", 0))
    fields = {
        "listing_id": concat(lit(LISTING_ID_PREFIX), id_digits),
        "city": coalesce(try_element_at(location_parts, lit(-1)), unknown),
        "district": coalesce(get(location_parts, 0), unknown),
        "property_type": coalesce(null_if_empty("type_text"), unknown),
        "price_egp": displayed_number("price_text"),
        "area_sqm": displayed_number("area_text"),
        "bedrooms": displayed_number("bedrooms_text"),
        "bathrooms": displayed_number("bathrooms_text"),
        "listing_date": utc_day("fetched_at"),
        "source_url": col("href"),
    }
    cards = (
        explode_cards(pages)
        .filter("valid")
        .withColumn("places", comma_items("location_text"))
    )
    return cards.withColumns(fields).select(*schemas.PAGE_RECORDS.names)


def field_coverage(pages: DataFrame) -> DataFrame:
    """Return each field's daily fill rate among valid cards, alongside its rate on the previous fetch date."""

    def count_populated(field: str) -> Column:
        return array_size(
            F.filter("cards", lambda card: card[f"{field}_text"] != "")
        ).alias(field)

    # Reduce each page to counts before deduplicating to avoid shuffling card text.
    page_counts = pages.withColumn("cards", F.filter("cards", is_valid)).select(
        "page_id",
        utc_day("fetched_at").alias("fetch_date"),
        array_size("cards").alias("cards"),
        *map(count_populated, MONITORED_FIELDS),
    )
    totals = (F.sum(name).alias(name) for name in ("cards", *MONITORED_FIELDS))
    daily_counts = (
        deduplicate_pages(page_counts)
        .groupBy("fetch_date")
        .agg(*totals)
        .filter("cards > 0")
    )
    return (
        daily_counts.unpivot(
            ["fetch_date", "cards"], list(MONITORED_FIELDS), "field", "found"
        )
        .select(
            "fetch_date",
            "field",
            "cards",
            "found",
            try_divide("found", "cards").alias("share"),
        )
        .withColumn(
            "previous_share",
            lag("share").over(Window.partitionBy("field").orderBy("fetch_date")),
        )
    )
