"""Warehouse repairs: merge listings whose URLs differ only in case, and quarantine orphaned rows.

Cleaning is case-insensitive within a batch, but the warehouse key is case-sensitive, so two variants
that arrive on different days become two listings, each with part of the price history. Orphaned rows
occur when the tables were copied from another source one at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from homeledger.execution import (
    broadcast_if_small,
    run_in_parallel,
    materialize,
    scratch_scope,
)
from homeledger.operators.dedupe import aggregate_by, keep_max_per_key
from homeledger.operators.salting import (
    join_salted,
    join_lookup,
    add_salt,
    collect_salts,
)
from homeledger.schemas import TEXT, prepend_columns
from homeledger.warehouse import audit
from homeledger.warehouse.model import (
    LISTINGS,
    LOCATIONS,
    PRICES,
    PROPERTY_TYPES,
    Table,
    Tables,
)
from homeledger.warehouse.store import Warehouse


def find_case_variants(listings: DataFrame) -> DataFrame:
    """Return one row per listing that shares its lowercased URL with another, with the group's aggregates.

    ``survivor_id`` is the id of the listing first seen earliest, with ties broken by the lowest id.
    """
    salted = add_salt(listings, "listing_id").withColumn("url_key", lower("source_url"))
    groups = aggregate_by(
        salted,
        ["url_key"],
        min_by("listing_id", struct("first_seen_date", "listing_id")).alias(
            "survivor_id"
        ),
        F.max("last_seen_date").alias("group_last_seen"),
        count("*").alias("merged_listings"),
        collect_salts(),
    )
    variants = join_salted(salted, groups.filter("merged_listings > 1"), ["url_key"])
    return variants.select(
        "listing_id", "survivor_id", "group_last_seen", "merged_listings"
    )


def _deduplicate_listings(listings: DataFrame, variants: DataFrame) -> DataFrame:
    return (
        listings.join(variants, "listing_id", "left")
        .filter("survivor_id IS NULL OR survivor_id = listing_id")
        .withColumn("last_seen_date", coalesce("group_last_seen", "last_seen_date"))
        .select(*LISTINGS.schema.names)
    )


def _merge_variant_prices(prices: DataFrame, variants: DataFrame) -> DataFrame:
    remapped = prices.join(variants, "listing_id").withColumn(
        "listing_id", col("survivor_id")
    )
    deduped = keep_max_per_key(
        remapped, PRICES.natural_key, ["created_at", "price_history_id"]
    )
    return deduped.select(*PRICES.schema.names).unionByName(
        prices.join(variants, "listing_id", "left_anti")
    )


def merge_case_variants(warehouse: Warehouse) -> DataFrame:
    """Atomically merge case variants in the listing and price tables, and return the variants found.

    See :func:`find_case_variants`. If two variants have a price on the same day, the last one loaded is kept.
    """
    with warehouse.change() as change:
        variants = materialize(
            find_case_variants(change.stored.listings), "case-variants"
        )
        if not variants.isEmpty():
            lookup = broadcast_if_small(variants)
            run_in_parallel(
                warehouse.spark,
                lambda: change.replace(
                    LISTINGS, _deduplicate_listings(change.stored.listings, lookup)
                ),
                lambda: change.replace(
                    PRICES, _merge_variant_prices(change.stored.prices, lookup)
                ),
            )
    return variants


def _find_orphaned_listings(tables: Tables) -> DataFrame:
    listings = tables.listings
    for table, flag_column in (
        (LOCATIONS, "has_location"),
        (PROPERTY_TYPES, "has_type"),
    ):
        dimension_keys = tables[table].select(
            table.id_column, lit(True).alias(flag_column)
        )
        listings = join_lookup(
            listings, dimension_keys, [table.id_column], ["listing_id"], "left"
        )
    reason = when(isnull("has_location"), "missing_location").when(
        isnull("has_type"), "missing_type"
    )
    return listings.withColumn("reason", reason).filter("reason IS NOT NULL")


def _find_orphaned_prices(tables: Tables, orphaned_listings: DataFrame) -> DataFrame:
    orphaned_ids = orphaned_listings.selectExpr("listing_id", "false AS is_sound")
    parents = (
        tables.listings.select("listing_id")
        .join(orphaned_ids, "listing_id", "left")
        .fillna(True)
    )
    reason = when(isnull("is_sound"), "missing_listing").otherwise("listing_set_aside")
    return (
        tables.prices.join(parents, "listing_id", "left")
        .filter("is_sound IS NOT true")
        .withColumn("reason", reason)
    )


def quarantine_orphaned_rows(warehouse: Warehouse) -> None:
    """Quarantine listings with a missing location or property type, and prices without a valid listing.

    The repaired tables and the quarantine are committed atomically, after a foreign key check passes.
    The ids of quarantined rows are never reused. Use :func:`read_quarantined_rows` to read the rows.
    """
    with scratch_scope(), warehouse.change() as change:
        listings = materialize(
            _find_orphaned_listings(change.stored), "dangling-listings"
        )
        prices = materialize(
            _find_orphaned_prices(change.stored, listings), "dangling-prices"
        )

        def quarantine(table: Table, orphans: DataFrame) -> None:
            if not orphans.isEmpty():
                change.set_aside(table, orphans)
                valid_rows = change.stored[table].join(
                    broadcast_if_small(orphans), table.id_column, "left_anti"
                )
                change.replace(table, valid_rows)

        *_, change.manifest.last_ids = run_in_parallel(
            warehouse.spark,
            lambda: quarantine(LISTINGS, listings),
            lambda: quarantine(PRICES, prices),
            change.last_ids,
        )
        if (
            failed_checks := audit.check_foreign_keys(Tables(change.result))
            .filter("NOT passed")
            .collect()
        ):
            raise RuntimeError(
                f"References would still dangle after the repair: {failed_checks}"
            )


def read_quarantined_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table's quarantined rows, with the ``reason`` and all original columns."""
    return warehouse.scan(
        prepend_columns(table.schema, reason=TEXT),
        warehouse.manifest().quarantine.get(table.name, []),
    )
