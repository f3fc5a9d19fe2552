"""Find near-duplicate listings: likely the same property, listed concurrently with a slightly different area or price.

The number of matching pairs grows quadratically, so matches are counted without materializing the pairs:

1. Listings that are identical on all compared fields are aggregated into one weighted profile.
2. Profiles are blocked by home type, area cell and price band. Each is an *offer* (match candidate) in its own block
   and a *seeker* (range query) in the few blocks its range overlaps. Profiles are shuffled before being exploded into
   these roles: by home type or, for skewed home types, by *zone* (home type, area cell and price band).
3. Oversized blocks are partitioned into price steps. A seeker is compared directly with the offers of only three steps:
   those containing its own price and its range bounds. The steps in between are covered by O(log n) pre-aggregated runs.
   Partitions that are still too large (their size is bounded by the date range and cell width) are split into tiles.
4. Within a tile, the offers in a seeker's price range form a contiguous slice of a sorted array, and a range search
   counts those that also match on area and dates.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from homeledger.execution import materialize, register_module_by_value
from homeledger.operators.salting import (
    SALT_COLUMN,
    SALTS_COLUMN,
    crowded,
    join_salted,
    add_salt,
    collect_salts,
)

register_module_by_value(__name__)

MAX_AREA_GAP_SQM = 2
MIN_PRICE_PERCENT = 95

_MAX_AREA_GAP_SCALED = MAX_AREA_GAP_SQM * 100
# A cell is as wide as a seeker's area range, so the range covers the top of one cell and the bottom of the next.
_CELL_WIDTH = 2 * _MAX_AREA_GAP_SCALED + 1
_PRICE_BAND_RATIO = 1.25

_LOWEST_AREA = f"area - {_MAX_AREA_GAP_SCALED}"
_LOWEST_PRICE = f"(price * {MIN_PRICE_PERCENT} + 99) div 100"
_HIGHEST_PRICE = f"price * 100 div {MIN_PRICE_PERCENT}"

_PROFILE_KEY = ["home", "area", "price", "first_day", "last_day"]
_ZONE_KEY = ["home", "cell", "band"]
_BLOCK_KEY = ["home", "cell", "side", "band", "run"]
_TILE_KEY = ["block_id", "side", "run", "offer_slice", "seeker_slice"]
# An offer matches a seeker if offer <= seeker on all of these coordinates.
_COORDINATES = ["area_bound", "start_bound", "end_bound"]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _find_matching_runs(
    points: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a few contiguous runs that cover the points matching each range query.

    The rows of ``points`` are (position, coordinates...) and those of ``queries`` are (query id, start,
    stop, bounds...). As in a wavelet matrix, the points are stably partitioned by one bit of a coordinate
    at a time. Points below a query's bound at that bit are contiguous, and are searched recursively on the
    next coordinate. Each result holds the reordered positions and the queries narrowed to runs in that order.
    """
    queries = queries[:, queries[1] < queries[2]]
    if not queries.size:
        return
    if len(points) == 1:
        yield points[0], queries
        return
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=points.shape[1] + 1)
        for endpoints in queries[1:3]
    )
    is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
    points, spans = points[:, is_covered], _prefix_sums(is_covered)[queries[1:3]]
    values, ranks = np.unique(points[-1], return_inverse=True)
    points, bounds = points[:-1], np.searchsorted(values, queries[-1], side="right")
    for bit in reversed(range(len(values).bit_length())):
        rank_bit_unset = (ranks >> bit) & 1 == 0
        bound_bit_set = (bounds >> bit) & 1 == 1
        zero_counts = _prefix_sums(rank_bit_unset)
        order = np.argsort(~rank_bit_unset, kind="stable")
        points, ranks, queries[1:3] = points[:, order], ranks[order], zero_counts[spans]
        yield from _find_matching_runs(points, queries[:-1, bound_bit_set])
        spans = np.where(
            bound_bit_set, zero_counts[-1] + spans - queries[1:3], queries[1:3]
        )


def _range_search(
    offers: pd.DataFrame, seekers: pd.DataFrame, start: np.ndarray, stop: np.ndarray
):
    """Return the total weight and the first and last position of each seeker's matching offers in ``start:stop``."""
    points = np.vstack([np.arange(len(offers)), offers[_COORDINATES].to_numpy().T])
    queries = np.vstack(
        [np.arange(len(seekers)), start, stop, seekers[_COORDINATES].to_numpy().T]
    )
    weights = offers["copies"].to_numpy()
    match_counts = np.zeros(len(seekers), np.int64)
    first_idx = stop.copy()
    last_idx = start - 1
    for positions, (query_ids, run_starts, run_stops) in _find_matching_runs(
        points, queries
    ):
        cumulative_weights = _prefix_sums(weights[positions])
        match_counts[query_ids] += (
            cumulative_weights[run_stops] - cumulative_weights[run_starts]
        )
        first_idx[query_ids] = np.minimum(first_idx[query_ids], positions[run_starts])
        last_idx[query_ids] = np.maximum(last_idx[query_ids], positions[run_stops - 1])
    return match_counts, first_idx, last_idx


def _match_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """Return up to three rows per seeker, each with the match count and closest match for one price subrange."""
    price_cols = ["price", "lowest_price", "highest_price"]
    distinct_prices = np.unique(rows[price_cols])
    rows["tile"] = rows.groupby(_TILE_KEY).ngroup()
    for name in price_cols:
        rows[f"{name}_key"] = rows["tile"] * len(distinct_prices) + np.searchsorted(
            distinct_prices, rows[name]
        )
    offers = rows[rows["is_offer"]].sort_values(["price_key", "profile_id"])
    seekers = rows[~rows["is_offer"]]

    keys = offers["price_key"].to_numpy()
    id_cols = ["tile", "profile_id"]
    lower_idx = keys.searchsorted(seekers["lowest_price_key"])
    price_idx = keys.searchsorted(seekers["price_key"])
    upper_idx = keys.searchsorted(seekers["highest_price_key"], side="right")
    self_idx = pd.MultiIndex.from_frame(offers[id_cols]).get_indexer(
        pd.MultiIndex.from_frame(seekers[id_cols])
    )
    self_idx = np.where(self_idx < 0, upper_idx, self_idx)

    # Search three subranges: the cheaper offers, then the remaining ones before and after the seeker's own offer.
    is_cheaper = np.arange(3 * len(seekers)) < len(seekers)
    seekers = pd.concat([seekers] * 3)
    starts = np.concatenate([lower_idx, price_idx, self_idx + 1])
    stops = np.concatenate([price_idx, self_idx, upper_idx])
    match_counts, closest_idx, last_idx = _range_search(offers, seekers, starts, stops)
    # The last cheaper offer is closest in price. Break ties by taking the first at that price, which has the lowest id.
    is_cheaper &= match_counts > 1
    ends = last_idx[is_cheaper]
    closest_idx[is_cheaper] = _range_search(
        offers, seekers[is_cheaper], keys.searchsorted(keys[ends]), ends + 1
    )[1]

    seekers = seekers[match_counts > 0]
    closest_offers = offers.iloc[closest_idx[match_counts > 0]]
    return pd.DataFrame(
        {
            "profile_id": seekers["profile_id"].to_numpy(),
            "matches": match_counts[match_counts > 0],
            "gap": np.abs(
                seekers["price"].to_numpy() - closest_offers["price"].to_numpy()
            ),
            "partner_id": closest_offers["profile_id"].to_numpy(),
        }
    )


def _cell(area: str) -> str:
    return f"floor(({area}) / {_CELL_WIDTH})"


def _band(price: str) -> str:
    return f"floor(log({_PRICE_BAND_RATIO}, {price}))"


def _assign_zones(profiles: DataFrame) -> DataFrame:
    """Explode each profile into every ``cell`` and ``band`` in its search range, including its own."""
    first_cell = _cell(_LOWEST_AREA)
    cells = profiles.selectExpr(
        "*", f"explode(array({first_cell}, {first_cell} + 1)) AS cell"
    )
    return cells.selectExpr(
        "*",
        f"explode(sequence({_band(_LOWEST_PRICE)}, {_band(_HIGHEST_PRICE)})) AS band",
    )


def _assign_blocks(zoned_profiles: DataFrame) -> DataFrame:
    """Assign each zone's profiles to its two blocks: ``side`` 1 checks the upper area bound and -1 the lower."""
    is_own_zone = f"cell = {_cell('area')} AND band = {_band('price')}"
    is_search_side = f"cell = {_cell(_LOWEST_AREA)} + int(side = 1)"
    block_columns = {
        "run": "0L",
        "lowest_price": _LOWEST_PRICE,
        "highest_price": _HIGHEST_PRICE,
        "area_bound": f"side * (area - cell * {_CELL_WIDTH}) + if(is_offer, 0, {_MAX_AREA_GAP_SCALED})",
        "start_bound": "if(is_offer, first_day, last_day)",
        "end_bound": "-if(is_offer, last_day, first_day)",
    }
    return (
        zoned_profiles.selectExpr("*", "explode(array(-1, 1)) AS side")
        .selectExpr("*", "explode(array(true, false)) AS is_offer")
        .where(f"if(is_offer, {is_own_zone}, {is_search_side})")
        .withColumns({name: F.expr(expr) for name, expr in block_columns.items()})
        .drop("area", "first_day", "last_day")
    )


def _blocks(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Return the blocks that contain candidate pairs, with the number of offer and seeker slices each needs."""
    block_stats = rows.groupBy(_BLOCK_KEY).agg(
        F.min(when(col("is_offer"), col("profile_id"))).alias("block_id"),
        count_if("is_offer").alias("offers"),
        count_if(~col("is_offer")).alias("seekers"),
        (F.min("profile_id") < F.max("profile_id")).alias("shared"),
        collect_salts(),
    )
    slice_counts = {
        f"{role}_slices": ceil(col(f"{role}s") / tile_rows)
        for role in ("offer", "seeker")
    }
    return materialize(
        block_stats.where("offers > 0 AND seekers > 0 AND shared").withColumns(
            slice_counts
        ),
        "blocks",
    )


def _run_id(level: str, index: str, direction: str) -> str:
    """Build SQL for the id of a run of 2^level steps, queried from above (-1) or below (1). Direction 0 is a raw step."""
    return f"(({index}) * 64 + {level}) * 3 + {direction}"


def _covering_runs(first: str, stop: str, direction: str) -> str:
    """Build SQL for the minimal set of runs covering the steps in ``[first, stop)``, as in a segment tree."""
    low = f"-shiftright(-({first}), level)"
    high = f"shiftright({stop}, level)"
    boundary_runs = (
        f"if({low} < {high} AND {bound} % 2 = 1, {_run_id('level', index, direction)}, NULL)"
        for bound, index in ((low, low), (high, f"{high} - 1"))
    )
    return f"array_compact(flatten(transform(levels, level -> array({', '.join(boundary_runs)}))))"


def _partition_by_price(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Partition each block into one ``run`` per price step, and add pre-aggregated rows for longer runs.

    Every price in a run between a seeker's steps is within its range, so offers with the same area and dates can be
    reduced to their count and the offer closest in price.
    """

    def price_step_expr(price: str) -> str:
        return f"greatest(-1, least(steps, floor((log({_PRICE_BAND_RATIO}, {price}) - band) * steps)))"

    columns = rows.drop(SALT_COLUMN).columns
    # Half a seeker's range is less than a quarter of a band, so longer runs are never needed.
    levels = "filter(sequence(0, 40), level -> shiftleft(4L, level) <= steps) AS levels"
    with_steps = join_salted(
        rows,
        blocks.selectExpr(*_BLOCK_KEY, SALTS_COLUMN, "offer_slices AS steps", levels),
        _BLOCK_KEY,
    )
    with_steps = with_steps.withColumn("own", F.expr(price_step_expr("price")))

    offers = with_steps.where("is_offer")
    closest_offer = F.min(
        struct(
            F.expr("direction * price"),
            "profile_id",
            "price",
            "lowest_price",
            "highest_price",
        )
    )
    run_aggregates = (
        offers.selectExpr("*", "explode(levels) AS level")
        .selectExpr("*", "explode(array(-1, 1)) AS direction")
        .withColumn(
            "run", F.expr(_run_id("level", "shiftright(own, level)", "direction"))
        )
        .groupBy(*_BLOCK_KEY, *_COORDINATES, "is_offer")
        .agg(F.sum("copies").alias("copies"), closest_offer.alias("nearest"))
        .select("*", "nearest.*")
    )
    direct_runs = f"transform(array_distinct(array(low, own, high)), step -> {_run_id('0', 'step', '0')})"
    runs = f"concat({direct_runs}, {_covering_runs('low + 1', 'own', '-1')}, {_covering_runs('own + 1', 'high', '1')})"
    seekers = (
        with_steps.where("NOT is_offer")
        .withColumns(
            {
                "low": F.expr(price_step_expr("lowest_price")),
                "high": F.expr(price_step_expr("highest_price")),
            }
        )
        .withColumn("run", explode(F.expr(runs)))
    )
    offers = offers.withColumn("run", F.expr(_run_id("0", "own", "0")))
    return (
        offers.select(columns)
        .union(run_aggregates.select(columns))
        .union(seekers.select(columns))
    )


def _assign_buckets(
    rows: DataFrame, key: Sequence[str], target_buckets: float
) -> DataFrame:
    """Hash ``key`` into ``target_buckets`` buckets (at least one per core), with one partition per bucket (``bundle``)."""
    num_buckets = max(
        math.ceil(target_buckets), rows.sparkSession.sparkContext.defaultParallelism
    )
    bucket_id = pmod(xxhash64(*key), lit(num_buckets)).cast("int")
    return rows.withColumn("bundle", bucket_id).repartitionById(num_buckets, "bundle")


def _bucket_small_groups(
    rows: DataFrame, key: Sequence[str], bucket_rows: float
) -> tuple[DataFrame, DataFrame]:
    """Return small groups in buckets of about ``bucket_rows`` rows, and the groups that may exceed a quarter of that."""
    is_large = crowded(rows, key, math.ceil(bucket_rows / 4))
    small_groups = rows.where(~is_large)
    return _assign_buckets(
        small_groups, key, small_groups.count() / bucket_rows
    ), rows.where(is_large)


def _tile_small_zones(zoned_profiles: DataFrame) -> DataFrame:
    """Build one tile per block that contains candidate pairs. The zones must already be bucketed."""
    block_window = Window.partitionBy("bundle", *_BLOCK_KEY)
    block_stats = {
        "block_id": F.min(when(col("is_offer"), col("profile_id"))).over(block_window),
        "seekers": count_if(~col("is_offer")).over(block_window),
        "shared": F.min("profile_id").over(block_window)
        < F.max("profile_id").over(block_window),
    }
    return (
        _assign_blocks(zoned_profiles)
        .withColumns(block_stats)
        .where("block_id IS NOT NULL AND seekers > 0 AND shared")
        .selectExpr("*", "0 AS offer_slice", "0 AS seeker_slice")
        .drop(*_ZONE_KEY, "seekers", "shared")
    )


def _tile_large_zones(zoned_profiles: DataFrame, tile_rows: int) -> DataFrame:
    """Split arbitrarily large zones into tiles and assign the tiles to buckets."""
    rows = add_salt(_assign_blocks(zoned_profiles), "profile_id")
    blocks = _blocks(rows, tile_rows)
    if not blocks.where("offer_slices > 1").isEmpty():
        rows = add_salt(
            materialize(_partition_by_price(rows, blocks), "price-steps"), "profile_id"
        )
        blocks = _blocks(rows, tile_rows)

    def slice_expr(role: str, has_role: str) -> str:
        own_slice = f"array(pmod(xxhash64(profile_id), {role}_slices))"
        all_slices = f"sequence(0, {role}_slices - 1)"
        return f"explode(if({has_role}, {own_slice}, {all_slices})) AS {role}_slice"

    tiles = (
        join_salted(rows, blocks, _BLOCK_KEY)
        .selectExpr("*", slice_expr("offer", "is_offer"))
        .selectExpr("*", slice_expr("seeker", "NOT is_offer"))
        .drop(
            "home",
            "cell",
            "band",
            "offers",
            "seekers",
            "shared",
            SALT_COLUMN,
            "offer_slices",
            "seeker_slices",
        )
    )
    (tiled_row_count,) = blocks.selectExpr(
        "sum(offers * seeker_slices + seekers * offer_slices)"
    ).first()
    return _assign_buckets(tiles, _TILE_KEY, (tiled_row_count or 0) / tile_rows)


def _match_profiles(profiles: DataFrame, tile_rows: int) -> DataFrame:
    """Match each profile against all other profiles and return the partial results."""

    def match_buckets(tiles: DataFrame) -> DataFrame:
        schema = "profile_id long, matches long, gap long, partner_id long"
        return tiles.groupBy("bundle").applyInPandas(_match_tiles, schema)

    valid_profiles = profiles.select(*_PROFILE_KEY, "profile_id", "copies").dropna(
        subset=_PROFILE_KEY
    )
    # A profile explodes into up to six offer and seeker rows, or two per zone, so buckets grow to a third of tile_rows.
    by_home, skewed_homes = _bucket_small_groups(
        valid_profiles, ["home"], tile_rows / 18
    )
    by_zone, skewed_zones = _bucket_small_groups(
        _assign_zones(skewed_homes), _ZONE_KEY, tile_rows / 6
    )
    small_zone_matches = match_buckets(_tile_small_zones(_assign_zones(by_home))).union(
        match_buckets(_tile_small_zones(by_zone))
    )
    return small_zone_matches.union(
        match_buckets(_tile_large_zones(skewed_zones, tile_rows))
    )


def _merge_partial_matches(partial_matches: DataFrame, key: str) -> DataFrame:
    closest = F.min(struct("gap", "partner_id")).alias("closest")
    return (
        partial_matches.groupBy(key)
        .agg(F.sum("matches").alias("matches"), closest)
        .select(key, "matches", "closest.*")
    )


def find_near_duplicates(listings: DataFrame, tile_rows: int = 250_000) -> DataFrame:
    """Return the number of ``matches`` and the closest match by price for each listing that has a near duplicate.

    ``listings`` must have a positive ``area_sqm`` and ``price_egp``. Two listings match if they have the same
    location, type and room counts, are within :data:`MAX_AREA_GAP_SQM` and :data:`MIN_PRICE_PERCENT` of each
    other, and have overlapping date ranges.
    """
    homes = listings.selectExpr(
        "listing_id",
        "struct(location_id, property_type_id, bedrooms, bathrooms) AS home",
        "bigint(area_sqm * 100) AS area",
        "bigint(price_egp * 100) AS price",
        "unix_date(first_seen_date) AS first_day",
        "unix_date(last_seen_date) AS last_day",
    )
    homes = add_salt(materialize(homes, "homes"), "listing_id")
    grouped = homes.groupBy(_PROFILE_KEY).agg(
        F.min("listing_id").alias("profile_id"),
        count("*").alias("copies"),
        collect_salts(),
    )
    profiles = materialize(grouped, "profiles")
    profile_matches = materialize(
        _merge_partial_matches(_match_profiles(profiles, tile_rows), "profile_id"),
        "matches",
    )

    # A profile's id is its lowest listing id. Its other listings inherit its matches and also match each other.
    duplicate_profiles = profiles.where("copies > 1").join(
        profile_matches, "profile_id", "left"
    )
    duplicates = join_salted(homes, duplicate_profiles, _PROFILE_KEY).where(
        "listing_id != profile_id"
    )
    inherited_row = "matches IS NOT NULL, listing_id, matches, gap, partner_id"
    duplicate_row = (
        "first_day <= last_day, listing_id, copies - 1, 0L, bigint(profile_id)"
    )
    primary_row = "first_day <= last_day, profile_id, 1L, 0L, bigint(listing_id)"
    # Use stack because a union of these three would run the join three times.
    partial_matches = duplicates.selectExpr(
        f"stack(3, {inherited_row}, {duplicate_row}, {primary_row}) AS (applies, listing_id, matches, gap, partner_id)"
    )
    totals = _merge_partial_matches(
        partial_matches.where("applies").drop("applies").union(profile_matches),
        "listing_id",
    )
    return totals.selectExpr(
        "listing_id", "matches", "partner_id AS closest_listing_id"
    )
