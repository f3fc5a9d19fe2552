import math

import numpy as np
import pytest

from homeledger.llm.embeddings import near_duplicate_vectors
from homeledger.llm.queries import embedding_groups
from tests.llm.corpus import find_connected_components, check_rows_equal
from tests.support import read_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(rows, threshold):
    def normalize(vector):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            return np.array(vector) / math.hypot(*vector)

    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = [normalize(vector) for _, vector in rows]

    def is_similar(left, right):
        a, b = unit_vectors[left], unit_vectors[right]
        return (
            left != right
            and a is not None
            and b is not None
            and len(a) == len(b)
            and a @ b >= threshold
        )

    for node, component in enumerate(find_connected_components(len(rows), is_similar)):
        cluster_id = min({ids[member] for member in component} - {None}, default=None)
        yield ids[node], sum(
            is_similar(node, other) for other in range(len(rows))
        ), cluster_id, cluster_id == ids[node]


@pytest.mark.parametrize("dimensions, threshold", [(4, 0.95), (16, 0.7)])
def test_similar_pairs_across_cells_and_tiles_are_counted_once(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(400, dimensions)) * rng.uniform(0.1, 9, size=(400, 1))
    cluster = vectors[0] + rng.normal(size=(150, dimensions)) * 0.1
    zeros = [0.0] * (dimensions - 1)
    edge_cases = [
        None,
        [],
        [0.0, *zeros],
        [None, *zeros],
        [math.nan, *zeros],
        [math.inf, *zeros],
        [1e300, *zeros],
        [1e-300, *zeros],
    ]
    other_lengths = [[1.0, 2.0], [1.0, 2.01], [1.0, 2.0, 0.0], [1.0] * 40, [1.1] * 40]
    rows = list(
        enumerate(
            [
                *vectors.tolist(),
                *cluster.tolist(),
                *vectors[:9].tolist(),
                *edge_cases,
                *edge_cases,
                *other_lengths,
            ]
        )
    )
    rows += [rows[3], (None, rows[4][1]), (None, None)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS vector", "3 AS n_links"
    )
    assert check_rows_equal(
        near_duplicate_vectors(df, threshold, cell_size=25, tile_size=60),
        brute_force_clusters(rows, threshold),
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(corpus_dir, "embeddings")
    ]
    assert check_rows_equal(
        embedding_groups(spark, corpus_dir), brute_force_clusters(rows, 0.95)
    )


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
