"""Warehouse table definitions: schemas, keys and per-column merge rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from homeledger.execution import broadcast_if_small
from homeledger.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, schema_of
from homeledger.sources.tables import read_parquet, table_path

MONEY = DecimalType(14, 2)
AREA = DecimalType(10, 2)

# The only columns that may be null.
NULLABLE_COLUMNS = frozenset(
    {"source_listing_id", "area_sqm", "bedrooms", "bathrooms", "price_per_sqm"}
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table whose first column is its surrogate key.

    When a load matches an existing natural key, ``overwritten`` columns take the new value (even if null),
    ``advanced`` columns take the greater of the old and new values, and all others keep their original value.
    """

    name: str
    schema: StructType
    natural_key: tuple[str, ...]
    overwritten: tuple[str, ...] = ()
    advanced: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.schema.names[1:] if name not in self.natural_key]


LOCATIONS = Table(
    "dim_location",
    schema_of(location_id=BIGINT, city=TEXT, district=TEXT, created_at=TIMESTAMP),
    natural_key=("city", "district"),
)
PROPERTY_TYPES = Table(
    "dim_property_type",
    schema_of(property_type_id=BIGINT, property_type=TEXT, created_at=TIMESTAMP),
    natural_key=("property_type",),
)
LISTINGS = Table(
    "dim_listing",
    schema_of(
        listing_id=BIGINT,
        source_listing_id=TEXT,
        source_url=TEXT,
        title=TEXT,
        location_id=BIGINT,
        property_type_id=BIGINT,
        area_sqm=AREA,
        bedrooms=INT,
        bathrooms=INT,
        first_seen_date=DATE,
        last_seen_date=DATE,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    natural_key=("source_url",),
    overwritten=(
        "title",
        "location_id",
        "property_type_id",
        "area_sqm",
        "bedrooms",
        "bathrooms",
        "updated_at",
    ),
    advanced=("last_seen_date",),
)
PRICES = Table(
    "fact_price_history",
    schema_of(
        price_history_id=BIGINT,
        listing_id=BIGINT,
        observed_date=DATE,
        price_egp=MONEY,
        price_per_sqm=MONEY,
        created_at=TIMESTAMP,
    ),
    natural_key=("listing_id", "observed_date"),
    overwritten=("price_egp", "price_per_sqm"),
)
TABLES = (LOCATIONS, PROPERTY_TYPES, LISTINGS, PRICES)

# Foreign keys as (rule name, child table, parent table). The column has the same name as the parent's ID column.
FOREIGN_KEYS = (
    ("location_reference", LISTINGS, LOCATIONS),
    ("type_reference", LISTINGS, PROPERTY_TYPES),
    ("listing_reference", PRICES, LISTINGS),
)


class Tables:
    """A snapshot of the four tables. Each table's files are listed lazily on first access.

    A listing has at most one price per day, so grouping or joining prices by listing produces no hot keys.
    """

    def __init__(self, scan: Callable[[Table], DataFrame]):
        self._scan = cache(scan)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Tables":
        """Read each table from ``<table name>.parquet`` in ``folder``."""
        return cls(
            lambda table: read_parquet(
                spark, table.schema, table_path(folder, table.name)
            )
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Tables":
        """Return a copy that uses the DataFrames in ``overrides`` for the given tables."""
        return Tables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._scan(table)

    @property
    def locations(self) -> DataFrame:
        return self[LOCATIONS]

    @property
    def property_types(self) -> DataFrame:
        return self[PROPERTY_TYPES]

    @property
    def listings(self) -> DataFrame:
        return self[LISTINGS]

    @property
    def prices(self) -> DataFrame:
        return self[PRICES]

    def with_location(self, listings: DataFrame, how: str = "inner") -> DataFrame:
        """Join the location dimension to add ``city`` and ``district``."""
        return listings.join(
            broadcast_if_small(self.locations).drop("created_at"), "location_id", how
        )

    def with_type(self, listings: DataFrame, how: str = "inner") -> DataFrame:
        """Join the property type dimension to add ``property_type``."""
        return listings.join(
            broadcast_if_small(self.property_types).drop("created_at"),
            "property_type_id",
            how,
        )

    def named_listings(self, how: str = "inner") -> DataFrame:
        """Return listings with their current location and property type names; ``how="left"`` keeps orphaned rows."""
        return self.with_type(self.with_location(self.listings, how), how)

    def named_prices(self, how: str = "inner") -> DataFrame:
        """Return prices with the current attributes of their listings; ``how="left"`` keeps orphaned rows."""
        return self.prices.join(
            self.named_listings(how).drop("created_at"), "listing_id", how
        )

    def register_views(self) -> None:
        """Register each table as a temporary view for SQL queries."""
        for table in TABLES:
            self[table].createOrReplaceTempView(table.name)
