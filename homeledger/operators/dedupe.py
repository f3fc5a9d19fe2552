"""Deduplicate rows by key.

Each task first deduplicates map-side, so even a hot key that holds a third of the input shuffles
only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    row_number,
    struct,
    when,
    xxhash64,
)

SIGNATURE_COLUMNS = (
    "city",
    "district",
    "property_type",
    "area_sqm",
    "bedrooms",
    "bathrooms",
    "price_egp",
)

# Spark compares an eight-byte prefix of the first sort key before comparing full rows, and all URLs share
# that prefix. Sorting by a hash of the key first lets the prefix resolve most comparisons.
_KEY_HASH = "_key_hash"


def keep_max_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts highest by ``order_by`` for each ``key``."""
    window = Window.partitionBy(_KEY_HASH, *key).orderBy(*map(desc, order_by))
    ranked = df.withColumn(_KEY_HASH, xxhash64(*key)).withColumn(
        "_rank", row_number().over(window)
    )
    return ranked.filter("_rank = 1").drop(_KEY_HASH, "_rank")


def aggregate_by(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(key).agg(...)``, optimized for the sort-based aggregation Spark uses for strings and structs."""
    return (
        df.withColumn(_KEY_HASH, xxhash64(*key))
        .groupBy(_KEY_HASH, *key)
        .agg(*aggregates)
        .drop(_KEY_HASH)
    )


def _keep_latest_per_group(clean: DataFrame, group_key: Sequence[str]) -> DataFrame:
    order_by = ["listing_date", "source_url"]
    row_struct = struct(
        *order_by,
        *(name for name in clean.columns if name not in (*order_by, *group_key))
    )
    groups = aggregate_by(
        clean,
        group_key,
        F.max(row_struct).alias("latest"),
        count("*").alias("group_size"),
    )
    return groups.select(*group_key, "latest.*", "group_size").select(
        *clean.columns, "group_size"
    )


def by_listing_id(
    clean: DataFrame, batch_key: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Keep the latest row per batch and source listing id, with its ``group_size``. Null ids fall back to the URL."""
    keyed = clean.withColumn(
        "lone_url", when(isnull("source_listing_id"), col("source_url"))
    )
    return _keep_latest_per_group(
        keyed, [*batch_key, "source_listing_id", "lone_url"]
    ).drop("lone_url")


def by_signature(
    clean: DataFrame, batch_key: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Keep the latest row per batch and :data:`SIGNATURE_COLUMNS`, with its ``group_size``."""
    return _keep_latest_per_group(clean, [*batch_key, *SIGNATURE_COLUMNS])


# Cleaning always deduplicates by URL; these rules can be applied afterwards.
OPTIONAL_DEDUPE_RULES = {"listing_id": by_listing_id, "signature": by_signature}
