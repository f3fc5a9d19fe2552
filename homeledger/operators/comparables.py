"""Find each listing's nearest neighbours by area without a pairwise self-join.

Ties are broken by lowest id, so the only candidates are the lowest few ids of each area, taken from
the nearest few areas on either side. Neighbours are therefore computed once per distinct area.
Areas are partitioned into bands, and only the top candidates at each boundary are shared with other bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    flatten,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from homeledger.execution import materialize
from homeledger.operators.salting import (
    SALT_COLUMN,
    SALTS_COLUMN,
    join_salted,
    add_salt,
    collect_salts,
)

# Areas have two decimal places, so a band holds at most 100 distinct values per square metre of width.
BAND_WIDTH_SQM = 20

_MARKET_KEY = ["location_id", "property_type_id"]
_BAND_KEY = [*_MARKET_KEY, "band_start"]
_SIZE_KEY = [*_MARKET_KEY, "area_sqm"]


def _nearest_by_area(candidates: Column, target_area: Column, count: int) -> Column:
    """Return the ``count`` candidates closest to ``target_area``, nearest first."""

    def with_distance(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["area_sqm"] - target_area).alias("gap"),
            candidate.alias("candidate"),
        )

    return F.slice(sort_array(transform(candidates, with_distance)), 1, count)[
        "candidate"
    ]


def _candidates_by_area(listings: DataFrame, max_candidates: int) -> DataFrame:
    """Return one row per market and distinct area, with its lowest-id listings as candidates in ``lowest``."""
    candidate = struct("listing_id", "area_sqm", "price_egp")
    return (
        listings.withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(SALT_COLUMN, *_SIZE_KEY).orderBy("listing_id")
            ),
        )
        .filter(col("rank") <= max_candidates)
        .groupBy(_SIZE_KEY)
        .agg(
            F.slice(sort_array(collect_list(candidate)), 1, max_candidates).alias(
                "lowest"
            ),
            collect_salts(),
        )
        .withColumn("band_start", col("area_sqm") - pmod("area_sqm", BAND_WIDTH_SQM))
    )


def _candidates_outside_band(
    area_candidates: DataFrame, max_candidates: int
) -> DataFrame:
    """For each band, collect the nearest candidates from lower and higher bands into ``outside``."""
    band_start = col("band_start")
    band_end = col("band_start") + BAND_WIDTH_SQM
    band_candidates = flatten(collect_list("lowest"))
    bands = area_candidates.groupBy(_BAND_KEY).agg(
        _nearest_by_area(band_candidates, band_start, max_candidates).alias("smallest"),
        _nearest_by_area(band_candidates, band_end, max_candidates).alias("largest"),
    )
    market_window = Window.partitionBy(_MARKET_KEY).orderBy(band_start)
    lower_candidates = flatten(
        collect_list("largest").over(market_window.rowsBetween(-max_candidates, -1))
    )
    upper_candidates = flatten(
        collect_list("smallest").over(market_window.rowsBetween(1, max_candidates))
    )
    outside_candidates = concat(
        _nearest_by_area(col("below"), band_start, max_candidates),
        _nearest_by_area(col("above"), band_end, max_candidates),
    )
    return bands.withColumns(
        {"below": lower_candidates, "above": upper_candidates}
    ).select(*_BAND_KEY, outside_candidates.alias("outside"))


def find_comparables_by_area(listings: DataFrame, count: int = 5) -> DataFrame:
    """For each priced listing, find the ``count`` others nearest in area with the same location and property type."""
    listings_with_area = listings.filter("area_sqm IS NOT NULL").select(
        "listing_id", *_SIZE_KEY, "price_egp"
    )
    salted_listings = add_salt(materialize(listings_with_area, "sized"), "listing_id")
    # Keep one extra candidate because a listing is excluded from its own comparables.
    max_candidates = count + 1
    area_candidates = materialize(
        _candidates_by_area(salted_listings, max_candidates), "sizes"
    )

    neighbour_window = (
        Window.partitionBy(_BAND_KEY).orderBy("area_sqm").rowsBetween(-count, count)
    )
    nearest_candidates = (
        area_candidates.withColumn(
            "nearby", flatten(collect_list("lowest").over(neighbour_window))
        )
        .join(_candidates_outside_band(area_candidates, max_candidates), _BAND_KEY)
        .select(
            *_SIZE_KEY,
            SALTS_COLUMN,
            _nearest_by_area(
                concat("nearby", "outside"), col("area_sqm"), max_candidates
            ).alias("best")
        )
    )
    comparables = F.filter(
        "best", lambda candidate: candidate["listing_id"] != col("listing_id")
    )
    return (
        join_salted(salted_listings, nearest_candidates, _SIZE_KEY)
        .select(
            "listing_id",
            "area_sqm",
            posexplode(F.slice(comparables, 1, count)).alias("offset", "other"),
        )
        .selectExpr(
            "listing_id",
            "offset + 1 AS position",
            "other.listing_id AS comparable_id",
            "abs(other.area_sqm - area_sqm) AS area_gap",
            "other.price_egp AS comparable_price",
        )
    )
