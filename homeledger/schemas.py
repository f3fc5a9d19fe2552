"""Schema definitions for the feeds. The warehouse tables are defined in :mod:`homeledger.warehouse.model`."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()

# Default values for missing names and titles.
UNKNOWN = "Unknown"
UNTITLED = "Untitled Listing"

# Raw listing columns, and the optional subset that a feed may omit.
RAW_COLUMNS = (
    "listing_id",
    "title",
    "city",
    "district",
    "property_type",
    "price_egp",
    "area_sqm",
    "bedrooms",
    "bathrooms",
    "listing_date",
    "source_url",
)
OPTIONAL_COLUMNS = ("listing_id", "bedrooms", "bathrooms")
REQUIRED_COLUMNS = tuple(sorted(set(RAW_COLUMNS) - set(OPTIONAL_COLUMNS)))
NUMBER_COLUMNS = ("price_egp", "area_sqm", "bedrooms", "bathrooms")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def prepend_columns(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` prepended."""
    return StructType(schema_of(**columns).fields + schema.fields)


RAW_LISTING = schema_of(**dict.fromkeys(RAW_COLUMNS, TEXT))

CARD_LISTING = schema_of(
    **dict.fromkeys(RAW_COLUMNS, TEXT)
    | dict.fromkeys(NUMBER_COLUMNS, DOUBLE)
    | {"listing_date": DATE}
)

CLEAN_LISTING = schema_of(
    source_listing_id=TEXT,
    title=TEXT,
    city=TEXT,
    district=TEXT,
    property_type=TEXT,
    price_egp=DOUBLE,
    area_sqm=DOUBLE,
    bedrooms=DOUBLE,
    bathrooms=DOUBLE,
    listing_date=DATE,
    price_per_sqm=DOUBLE,
    source_url=TEXT,
)
CLEAN_COLUMNS = tuple(CLEAN_LISTING.names)

RAW_LISTINGS = prepend_columns(RAW_LISTING, ingest_seq=BIGINT, batch_date=DATE)
AGENCY_LISTINGS = prepend_columns(
    RAW_LISTING, ingest_seq=BIGINT, delivery_id=BIGINT, batch_date=DATE
)
STAGED_LISTINGS = prepend_columns(CLEAN_LISTING, batch_date=DATE)
PAGE_RECORDS = prepend_columns(
    CARD_LISTING, crawl_id=BIGINT, page_id=BIGINT, card_index=INT
)
CLEAN_FILE_RECORDS = prepend_columns(CLEAN_LISTING, batch_date=DATE, file_id=BIGINT)

LISTING_FILES = schema_of(file_id=BIGINT, batch_date=DATE, file_name=TEXT, content=TEXT)
CRAWL_RUNS = schema_of(crawl_id=BIGINT, run_date=DATE, start_urls=TEXT, max_pages=INT)
RESULT_PAGES = schema_of(
    page_id=BIGINT,
    crawl_id=BIGINT,
    start_url=TEXT,
    page_number=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    html=TEXT,
)
