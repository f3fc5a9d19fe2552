"""Test the optimized operators against reference implementations on skewed and degenerate input."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from homeledger.operators import graphs, salting
from homeledger.operators import near_duplicates as matching
from homeledger.operators.quantiles import exact_quantiles
from homeledger.operators.salting import (
    SALT_COLUMN,
    SALTS_COLUMN,
    join_salted,
    join_lookup_salted,
    add_salt,
    collect_salts,
)
from homeledger.plans import inputs, models, models_sql, reports
from homeledger.plans.reports_sql import PRICES_WITH_DIMENSIONS
from homeledger.reports.history import get_listings_with_area_and_price
from homeledger.schemas import BIGINT, DOUBLE, INT, TEXT, prepend_columns, schema_of
from homeledger.warehouse.model import LISTINGS, MONEY
from tests.support import (
    assert_matches_sql,
    create_df,
    may,
    run_sql,
    count_shuffled_rows,
    write_tables,
)

QUANTILES = {"lowest": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1}
PRICED_LISTINGS_SCHEMA = prepend_columns(LISTINGS.schema, price_egp=MONEY)


@pytest.mark.parametrize(
    "data_type, draw",
    [
        (
            MONEY,
            lambda rng: Decimal(
                rng.choice([0, 1, -1, 10**14 - 1, 10**9 + rng.randrange(99)])
            )
            / 100,
        ),
        (DOUBLE, lambda rng: rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9)),
        (INT, lambda rng: rng.randrange(-3, 4)),
    ],
    ids=["money", "doubles", "ties"],
)
def test_exact_quantiles(spark, data_type, draw):
    rng = Random(1)
    groups = ["hot"] * 3000 + [None] * 40 + ["pair"] * 2 + ["single"]
    rows = [
        {"group": group, "value": draw(rng), "weight": rng.choice([1, 1, 4])}
        for group in groups
    ]
    values_by_group = defaultdict(list)
    for row in rows:
        values_by_group[row["group"]] += [float(row["value"])] * row["weight"]
    rows += [{"group": "hot", "weight": 1}, {"group": "only nulls", "weight": 1}]

    df = create_df(spark, schema_of(group=TEXT, value=data_type, weight=INT), rows)
    actual = exact_quantiles(
        df, ["group"], "value", QUANTILES, weight="weight"
    ).collect()
    assert {row.group: row.observations for row in actual} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for row in actual:
        expected = np.quantile(values_by_group[row.group], list(QUANTILES.values()))
        assert [float(row[name]) for name in QUANTILES] == pytest.approx(
            expected, rel=1e-12, abs=0
        )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    query = f"SELECT city, property_type, list(price_egp ORDER BY price_egp) AS held FROM {PRICES_WITH_DIMENSIONS} GROUP BY ALL"
    prices_by_group = {
        (row["city"], row["property_type"]): row["held"]
        for row in run_sql(data_dir, query).to_pylist()
    }
    actual = reports.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.observations for row in actual} == {
        group: len(prices) for group, prices in prices_by_group.items()
    }
    for city, property_type, count, *estimates in actual:
        prices = prices_by_group[city, property_type]
        assert estimates == sorted(estimates) and set(estimates) <= set(prices)
        for q, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), estimates):
            assert bisect_left(prices, estimate) <= (q + 0.005) * count + 1
            assert bisect_right(prices, estimate) >= (q - 0.005) * count - 1


def test_salted_join_distributes_hot_key_without_replicating_single_row_groups(spark):
    salted_df = add_salt(
        spark.range(30_000).selectExpr("id", "if(id < 10000, -1, id) AS key"), "id"
    )
    groups_df = salted_df.groupBy("key").agg(
        F.min("id").alias("lowest"), collect_salts()
    )
    assert groups_df.filter(f"key >= 0 AND size({SALTS_COLUMN}) != 1").isEmpty()
    joined_df = join_salted(salted_df, groups_df.hint("merge"), ["key"])
    assert (
        joined_df.filter("lowest = greatest(key, 0)").count()
        == joined_df.count()
        == 30_000
    )
    assert (
        joined_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 50
    )


@pytest.mark.parametrize("bundle_edges", [40, 10**6])
def test_connected_components_of_long_path_star_and_cycle(spark, bundle_edges):
    ids = Random(1).sample(range(-(10**15), 10**15), 4000)
    path = ids[:2000]
    star = ids[2000:3990]
    cycle = ids[3990:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (7, 7),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, label in graphs.connected_components(edges_df, bundle_edges).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(path)]


def test_finds_roots_of_deep_chain_and_wide_tree(spark):
    parents = (
        {node: node - 1 for node in range(1, 300)}
        | {node: 5 for node in range(1000, 1500)}
        | {-1: -2}
    )
    edges_df = create_df(
        spark,
        schema_of(node=BIGINT, parent=BIGINT),
        ({"node": n, "parent": p} for n, p in parents.items()),
    )
    expected = [
        (-1, -2, 1),
        *(
            (node, 0, node if node < 1000 else 6)
            for node in sorted(parents)
            if node > 0
        ),
    ]
    assert sorted(graphs.follow_to_roots(edges_df).collect()) == expected


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a skewed single-location dataset where a third of the listings are duplicates and the rest vary slightly."""
    rng, listings, prices = Random(1), [], []
    for listing_id in rng.sample(range(10**6), 1800):
        noise_scale = rng.choice([0, 1, 1])
        first_seen = noise_scale * rng.randrange(90)
        listings.append(
            {
                "listing_id": listing_id,
                "source_url": f"/{listing_id}",
                "location_id": 1,
                "property_type_id": 1,
                "area_sqm": 100 + noise_scale * Decimal(rng.randrange(-400, 400)) / 100,
                "first_seen_date": may(first_seen),
                "last_seen_date": may(
                    first_seen + 5 + noise_scale * rng.randrange(-8, 20)
                ),
            }
        )
        prices.append(
            {
                "listing_id": listing_id,
                "observed_date": may(1),
                "price_egp": 950 + noise_scale * 5 * rng.randrange(-20, 20),
            }
        )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        dim_listing=listings,
        fact_price_history=prices,
    )


@pytest.mark.parametrize("tile_rows", [40, 150, 10**6])
def test_near_duplicates_match_sql_on_skewed_data_for_any_tile_size(
    spark, crowded_dir, tile_rows
):
    result_df = matching.find_near_duplicates(
        get_listings_with_area_and_price(inputs.tables(spark, crowded_dir)), tile_rows
    )
    assert_matches_sql(result_df, crowded_dir, models_sql.NEAR_DUPLICATE_LISTINGS)


@pytest.mark.parametrize("tile_rows", [2_000, 20_000])
def test_near_duplicates_match_sql_on_skewed_data_partitioned_by_zone(
    spark, crowded_dir, tile_rows
):
    result_df = matching.find_near_duplicates(
        get_listings_with_area_and_price(inputs.tables(spark, crowded_dir)), tile_rows
    )
    assert_matches_sql(result_df, crowded_dir, models_sql.NEAR_DUPLICATE_LISTINGS)


@pytest.mark.parametrize("tile_rows", [24, 72, 10**6])
def test_near_duplicates_with_nulls_and_duplicate_rows(spark, tile_rows):
    base_listing = {
        "area_sqm": 100,
        "price_egp": 1000,
        "first_seen_date": may(1),
        "last_seen_date": may(9),
    }
    overrides = [
        (1, {}),
        (1, {}),
        (2, {"price_egp": 990}),
        (3, {"price_egp": 990}),
        (3, {"price_egp": 990}),
        (4, {"bedrooms": 2}),
        *((listing_id, {"area_sqm": None}) for listing_id in (5, 6)),
        *((listing_id, {"price_egp": None}) for listing_id in (7, 8)),
        *(
            (listing_id, {"location_id": 1, "last_seen_date": None})
            for listing_id in (9, 10)
        ),
        *(
            (listing_id, {"location_id": 2, "last_seen_date": may(0)})
            for listing_id in (11, 12)
        ),
    ]
    rows = (
        base_listing | override | {"listing_id": listing_id}
        for listing_id, override in overrides
    )
    result_df = matching.find_near_duplicates(
        create_df(spark, PRICED_LISTINGS_SCHEMA, rows), tile_rows
    )
    assert sorted(result_df.collect()) == [(1, 3, 2), (2, 4, 3), (3, 8, 2)]


def test_near_duplicates_with_empty_input(spark):
    assert (
        matching.find_near_duplicates(
            create_df(spark, PRICED_LISTINGS_SCHEMA, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(("home_types", "most_copies"), [(500, 1), (1, 4)])
def test_profiles_are_shuffled_before_expansion_into_join_sides(
    spark, home_types, most_copies
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    profiles_df = session.range(20_000).selectExpr(
        "id AS profile_id",
        f"id % {home_types} AS home",
        "1L AS copies",
        "10000 + id % 31 * 100 AS area",
        "9700000 + id * 100 AS price",
        "0 AS first_day",
        "9 AS last_day",
    )
    assert (
        0
        < count_shuffled_rows(matching._match_profiles(profiles_df, tile_rows=250_000))
        <= most_copies * 20_000
    )


def test_listings_are_shuffled_once_to_propagate_matches_to_duplicates(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    base_listing = {
        "area_sqm": 100,
        "first_seen_date": may(1),
        "last_seen_date": may(9),
    }
    rows = (
        base_listing
        | {"listing_id": n, "location_id": max(n, 2), "price_egp": 1000 + n // 2}
        for n in range(1_000)
    )
    result_df = matching.find_near_duplicates(
        create_df(session, PRICED_LISTINGS_SCHEMA, rows)
    )
    assert count_shuffled_rows(result_df) < 1_100
    assert sorted(result_df.collect()) == [(0, 2, 1), (1, 2, 0), (2, 2, 0)]


def test_tiled_row_count_scales_linearly_with_dense_block_size(spark, monkeypatch):
    captured = []
    monkeypatch.setattr(
        matching,
        "_blocks",
        lambda *args, original=matching._blocks: captured.append(original(*args))
        or captured[-1],
    )

    def count_tiled_rows(size: int) -> int:
        profiles_df = spark.range(size).selectExpr(
            "id AS profile_id",
            "1 AS home",
            "1L AS copies",
            "10000 + id % 3 * 100 AS area",
            "int(id % 5) AS first_day",
        )
        price_expr = "9700000 + pmod(hash(profile_id), 2000000L) AS price"
        matching._match_profiles(
            profiles_df.selectExpr("*", "first_day + 9 AS last_day", price_expr),
            tile_rows=100,
        )
        return (
            captured[-1]
            .selectExpr("sum(offers * seeker_slices + seekers * offer_slices)")
            .first()[0]
        )

    assert count_tiled_rows(40_000) < 2.4 * count_tiled_rows(20_000)


def test_salted_lookup_distributes_hot_key_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(30_000).selectExpr("id", "if(id < 20000, 7, id) AS key")
    lookup_df = session.range(25_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_if(expr("value = -key")))
        .collect()
    )
    assert (
        sum(matched for _, _, matched in partitions) == 25_000
        and max(size for _, size, _ in partitions) < 6_000
    )


@pytest.mark.parametrize("marks", [16, salting.CROWD_MARKS])
def test_hot_key_detection_flags_all_large_groups_with_few_false_positives(
    spark, monkeypatch, marks
):
    monkeypatch.setattr(salting, "CROWD_MARKS", marks)
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 101 THEN NULL WHEN id < 9000 THEN 7 ELSE id END AS key"
    )
    unflagged_df = df.filter(~salting.crowded(df, ["key"], most_rows=100))
    min_id, count = unflagged_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 9_000 and count > 17_000


def test_comparable_listings_match_sql_on_skewed_data(spark, crowded_dir):
    assert_matches_sql(
        models.comparable_listings(spark, crowded_dir),
        crowded_dir,
        models_sql.COMPARABLE_LISTINGS,
    )


def test_property_identity_resolution_matches_sql_on_skewed_data(spark, crowded_dir):
    assert_matches_sql(
        models.resolve_property_identity(spark, crowded_dir),
        crowded_dir,
        models_sql.RESOLVE_PROPERTY_IDENTITY,
    )
