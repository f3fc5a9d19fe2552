"""Entity resolution: link listings of the same property through shared keys and repost chains."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    last,
    lower,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from homeledger.execution import materialize
from homeledger.operators.dedupe import aggregate_by
from homeledger.operators.graphs import connected_components, follow_to_roots
from homeledger.operators.salting import (
    SALTS_COLUMN,
    join_salted,
    join_lookup_salted,
    add_salt,
    collect_salts,
)

# Columns used, together with price, to match listings of the same property.
HOME_KEY = ("location_id", "property_type_id", "area_sqm", "bedrooms", "bathrooms")


def _with_min_listing_id(keyed: DataFrame) -> DataFrame:
    """For each listing with a shared ``key``, return its group's minimum listing id (``lowest``) and ``size``."""
    salted = add_salt(keyed, "listing_id")
    groups = aggregate_by(
        salted,
        ["key"],
        F.min("listing_id").alias("lowest"),
        count("*").alias("size"),
        collect_salts(),
    )
    return join_salted(salted, groups.filter("size > 1"), ["key"]).select(
        "listing_id", "lowest", "size"
    )


def resolve_properties(listings: DataFrame, price_summary: DataFrame) -> DataFrame:
    """Cluster listings that match transitively on lower-cased URL, source listing id, or :data:`HOME_KEY` and latest price.

    ``price_summary`` is the output of :func:`homeledger.reports.history.summarize_prices`. Each cluster's
    ``property_id`` is its lowest listing id.
    """
    priced_listings = listings.join(price_summary, "listing_id")
    signatures = materialize(
        priced_listings.select(
            "listing_id", struct(*HOME_KEY, "price_egp").alias("key")
        ),
        "signatures",
    )
    match_keys = [
        listings.select("listing_id", lower("source_url").alias("key")),
        listings.select("listing_id", col("source_listing_id").alias("key")),
        signatures,
    ]
    # Linking to the lowest listing id per key takes n - 1 edges instead of all pairs.
    edges = reduce(DataFrame.union, map(_with_min_listing_id, match_keys)).selectExpr(
        "listing_id AS a", "lowest AS b"
    )
    components = connected_components(edges).toDF("listing_id", "key")
    return listings.join(
        _with_min_listing_id(components), "listing_id", "left"
    ).selectExpr(
        "listing_id",
        "coalesce(lowest, listing_id) AS property_id",
        "coalesce(size, 1) AS property_size",
    )


def _find_predecessors(listings: DataFrame, max_gap_days: int) -> DataFrame:
    """Return a ``(node, parent)`` edge from each repost to its predecessor.

    This is an as-of join on :data:`HOME_KEY` and price. Start and end events are aggregated to one row per
    join key and day, so a window partition has at most one row per day however many listings share the key.
    """

    def build_join_key(price_column: str) -> Column:
        return struct(*HOME_KEY, col(price_column).alias("price")).alias("offer")

    end_events = listings.select(
        build_join_key("price_egp"),
        col("last_seen_date").alias("day"),
        col("listing_id").alias("ended"),
    )
    start_events = listings.select(
        build_join_key("first_price"), col("first_seen_date").alias("day"), "listing_id"
    )
    start_events = add_salt(start_events, "listing_id")
    events = end_events.unionByName(start_events, allowMissingColumns=True)
    daily_events = aggregate_by(
        events, ["offer", "day"], F.min("ended").alias("ended"), collect_salts()
    )
    preceding_window = (
        Window.partitionBy(xxhash64("offer"), "offer")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_end_date = F.max(when(isnotnull("ended"), col("day"))).over(preceding_window)
    predecessors = daily_events.select(
        "offer",
        "day",
        SALTS_COLUMN,
        last("ended", ignorenulls=True).over(preceding_window).alias("parent"),
        datediff("day", last_end_date).alias("gap"),
    ).filter(col("gap") <= max_gap_days)
    return join_salted(start_events, predecessors, ["offer", "day"]).selectExpr(
        "listing_id AS node", "parent"
    )


def _with_originals(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each repost's original listing (``root``), its depth (``steps``) and the original's first seen date.

    Only parent listings are traversed; their reposts, however many, inherit the result through a join.
    """
    links = add_salt(links, "node")
    parents = links.groupBy(col("parent").alias("node")).agg(collect_salts())
    originals = listings.selectExpr(
        "listing_id AS root", "first_seen_date AS on_offer_since"
    )
    parent_roots = parents.join(
        follow_to_roots(links.join(parents, "node", "left_semi")), "node", "left"
    ).selectExpr(
        "node AS parent",
        "coalesce(root, node) AS root",
        "zeroifnull(steps) + 1 AS steps",
        f"{SALTS_COLUMN} AS parent_salts",
    )
    ancestry = join_lookup_salted(
        materialize(parent_roots, "traced"), originals, ["root"], ["parent"]
    )
    ancestry = ancestry.withColumnRenamed("parent_salts", SALTS_COLUMN)
    return join_salted(links, ancestry, ["parent"]).withColumnRenamed(
        "node", "listing_id"
    )


def relisting_chains(
    listings: DataFrame, price_summary: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Trace reposts back to the original listing to compute cumulative days on market.

    A repost has the same :data:`HOME_KEY` as an earlier listing, starts at that listing's last price,
    and is first seen within ``max_gap_days`` after that listing was last seen.
    """
    eligible = listings.filter(
        "area_sqm IS NOT NULL AND first_seen_date <= last_seen_date"
    ).join(price_summary, "listing_id")
    columns = (
        "listing_id",
        *HOME_KEY,
        "first_seen_date",
        "last_seen_date",
        "first_price",
        "price_egp",
    )
    candidates = materialize(eligible.select(*columns), "homes")
    reposts = _with_originals(
        materialize(_find_predecessors(candidates, max_gap_days), "reposts"), candidates
    )
    return candidates.join(reposts, "listing_id", "left").select(
        "listing_id",
        col("parent").alias("predecessor_id"),
        coalesce("root", "listing_id").alias("original_id"),
        zeroifnull("steps").alias("reposts"),
        (
            datediff("last_seen_date", coalesce("on_offer_since", "first_seen_date"))
            + 1
        ).alias("total_days"),
    )
