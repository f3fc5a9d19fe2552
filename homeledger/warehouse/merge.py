"""Upserts implemented as joins.

Any number of batches can be applied in one pass. They are first reduced to one net change per key, using
the same column rules that then merge those changes into the target table, so the result is equivalent to
loading them sequentially. A merge returns only the inserted and updated rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from homeledger.operators.dedupe import aggregate_by
from homeledger.operators.salting import join_lookup
from homeledger.schemas import CLEAN_LISTING
from homeledger.warehouse.model import (
    LISTINGS,
    LOCATIONS,
    PRICES,
    PROPERTY_TYPES,
    Table,
)

# Surrogate IDs are assigned within hash buckets to avoid a global sort.
ID_BUCKET_COUNT = 16_384

LOOKUP_TABLES = (LOCATIONS, PROPERTY_TYPES)
_LOOKUP_KEY_COLUMNS = tuple(
    name for table in LOOKUP_TABLES for name in table.natural_key
)
_LOOKUP_ID_COLUMNS = tuple(table.id_column for table in LOOKUP_TABLES)

# Listings carry location and property type names instead of IDs, so their merge need not wait for the lookup tables.
_DENORMALIZED_LISTINGS = replace(
    LISTINGS,
    schema=StructType(
        [
            *(
                column
                for column in LISTINGS.schema
                if column.name not in _LOOKUP_ID_COLUMNS
            ),
            *(CLEAN_LISTING[n] for n in _LOOKUP_KEY_COLUMNS),
        ]
    ),
    overwritten=(*LISTINGS.overwritten, *_LOOKUP_KEY_COLUMNS),
)


def compute_net_changes(
    table: Table, source_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per key with its ``first_batch`` and its attribute values after applying all batches."""

    def aggregate_column(name: str) -> Column:
        if name in table.advanced:
            return F.max(name)
        return (
            max_by(name, "batch")
            if name in table.overwritten
            else min_by(name, "batch")
        )

    agg_exprs = (aggregate_column(name).alias(name) for name in table.attributes)
    timestamped_df = source_df.withColumns(
        {"created_at": col("loaded_at"), "updated_at": col("loaded_at")}
    )
    return aggregate_by(
        timestamped_df,
        key or table.natural_key,
        F.min("batch").alias("first_batch"),
        *agg_exprs,
    )


def _assign_surrogate_ids(
    table: Table, changes_df: DataFrame, last_id: int
) -> DataFrame:
    """Assign each key a candidate ID above ``last_id``. IDs depend only on the keys, so task retries are safe."""
    bucket = col("_lane")
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*table.natural_key))
        .cast("long")
    )
    bucketed_df = changes_df.withColumn(
        "_lane", pmod(xxhash64(*table.natural_key), lit(ID_BUCKET_COUNT))
    )
    return bucketed_df.withColumn(
        table.id_column, (row_number - 1) * ID_BUCKET_COUNT + bucket + last_id + 1
    ).drop("_lane")


def upsert(
    table: Table, target_df: DataFrame, changes_df: DataFrame, last_id: int
) -> DataFrame:
    """Merge the output of :func:`compute_net_changes` into the target rows.

    Return one row per change with the table's columns, the ``action`` ('inserted' or 'updated') and, for new
    rows, the originating batch in ``inserted_by``. Target columns that are always overwritten are not read.
    """
    join_keys = list(table.natural_key)
    joined_df = (
        _assign_surrogate_ids(table, changes_df, last_id)
        .alias("new")
        .join(target_df.alias("old"), join_keys, "left")
    )
    is_insert = isnull(f"old.{table.id_column}")

    def merge_column(name: str) -> Column | str:
        old_col, new_col = f"old.{name}", f"new.{name}"
        if name in join_keys:
            return name
        if name in table.advanced:
            return greatest(old_col, new_col).alias(name)
        if name in table.overwritten:
            return new_col
        return when(is_insert, col(new_col)).otherwise(col(old_col)).alias(name)

    return joined_df.select(
        *map(merge_column, table.schema.names),
        when(is_insert, "inserted").otherwise("updated").alias("action"),
        when(is_insert, col("first_batch")).alias("inserted_by"),
    )


def union_unchanged_rows(
    table: Table, target_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Union a merge result with the unchanged target rows, whose ``action`` is set to 'kept'."""
    unchanged_df = target_df.join(merged_df, table.id_column, "left_anti").withColumn(
        "action", lit("kept")
    )
    return unchanged_df.union(merged_df.select(unchanged_df.columns))


def extract_lookup_keys(source_df: DataFrame) -> DataFrame:
    """Return each location and property type pair with its earliest ``loaded_at``, as input to both lookup tables."""
    return source_df.groupBy(*_LOOKUP_KEY_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at")
    )


def build_new_lookup_rows(
    table: Table, target_df: DataFrame, lookup_keys: DataFrame, last_id: int
) -> DataFrame:
    """Build rows for the keys from :func:`extract_lookup_keys` that are missing from a lookup table."""
    join_keys = list(table.natural_key)
    new_keys = (
        lookup_keys.join(target_df, join_keys, "left_anti")
        .groupBy(join_keys)
        .agg(F.min("loaded_at").alias("created_at"))
    )
    return _assign_surrogate_ids(table, new_keys, last_id).select(
        *table.schema.names, lit("inserted").alias("action")
    )


def merge_listings(
    target_df: DataFrame, source_df: DataFrame, last_id: int, is_replay: bool = False
) -> DataFrame:
    """Upsert loadable rows into the listings. Lookup IDs are added later by :func:`resolve_lookup_ids`.

    ``updated_at`` never decreases, except in a replay, where it is set to the timestamp of the replayed load.
    """
    table = (
        _DENORMALIZED_LISTINGS
        if is_replay
        else replace(
            _DENORMALIZED_LISTINGS, advanced=(*LISTINGS.advanced, "updated_at")
        )
    )
    observations = source_df.withColumns(
        dict.fromkeys(("first_seen_date", "last_seen_date"), col("listing_date"))
    )
    return upsert(table, target_df, compute_net_changes(table, observations), last_id)


def resolve_lookup_ids(
    listings: DataFrame, locations: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Replace location and property type names with their IDs. The lookup tables must contain every name."""
    for table, lookup_df in zip(LOOKUP_TABLES, (locations, property_types)):
        lookup_ids = lookup_df.select(table.id_column, *table.natural_key)
        listings = join_lookup(listings, lookup_ids, table.natural_key, ["listing_id"])
    return listings.drop(*_LOOKUP_KEY_COLUMNS)


def merge_prices(
    target_df: DataFrame, source_df: DataFrame, listings: DataFrame, last_id: int
) -> DataFrame:
    """Upsert loadable rows into the price history. ``listings`` is the :func:`merge_listings` result for those rows."""
    # Aggregate by URL before resolving listing IDs, so a promoted listing adds only one row per day to the join.
    observations = source_df.withColumnRenamed("listing_date", "observed_date")
    changes_df = compute_net_changes(
        PRICES, observations, key=("source_url", "observed_date")
    )
    return upsert(
        PRICES,
        target_df,
        changes_df.join(listings.select("source_url", "listing_id"), "source_url"),
        last_id,
    )
