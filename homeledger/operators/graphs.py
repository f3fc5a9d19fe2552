"""Find connected components and tree roots in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after
executor loss to the current iteration. Intermediate outputs are removed once the result is stored.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from homeledger.execution import materialize, self_contained, register_module_by_value
from homeledger.operators.salting import (
    SALT_COLUMN,
    SALTS_COLUMN,
    join_salted,
    join_lookup_salted,
    add_salt,
    collect_salts,
)

register_module_by_value(__name__)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place within a task. On entry and exit, ``roots`` maps each node to its component's lowest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _label_bucket(edges: pd.DataFrame) -> pd.DataFrame:
    """Label both endpoints of each edge with the minimum-rank node of their component within the bucket."""
    nodes = edges[["a", "b"]].to_numpy().ravel()
    ranks = edges[["a_rank", "b_rank"]].to_numpy().ravel()
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    union_components(roots, node_indices[::2], node_indices[1::2])
    label_indices = (
        pd.Series(ranks).groupby(roots[node_indices]).transform("idxmin").to_numpy()
    )
    return pd.DataFrame(
        {
            "node": nodes,
            "label": nodes[label_indices],
            "rank": ranks[label_indices],
            SALT_COLUMN: edges[SALT_COLUMN].to_numpy().repeat(2),
        }
    )


@self_contained
def connected_components(edges: DataFrame, bundle_edges: int = 500_000) -> DataFrame:
    """Return the component ``label`` of every ``node`` that has an edge ``(a, b)`` to another node.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): nodes are ranked by a hash and
    relabelled with the minimum-rank node they are known to be connected to, shrinking the graph by a
    constant factor. Edges are hash-partitioned into buckets of about ``bundle_edges`` edges. Components
    are fully resolved within each bucket, so the final iterations shrink the graph much faster.
    """
    label_mappings = []
    edges = _deduplicate_edges(edges)
    while num_buckets := math.ceil(edges.count() / bundle_edges):
        seed = lit(len(label_mappings))
        edges = add_salt(edges, "a", "b")
        mapping = (
            edges.withColumns(
                {f"{endpoint}_rank": xxhash64(endpoint, seed) for endpoint in "ab"}
            )
            .withColumn(
                "bundle", pmod(xxhash64("a", "b", seed), lit(num_buckets)).cast("int")
            )
            .repartitionById(num_buckets, "bundle")
            .groupBy("bundle")
            .applyInPandas(
                _label_bucket, f"node long, label long, rank long, {SALT_COLUMN} short"
            )
            .groupBy("node")
            .agg(min_by("label", "rank").alias("label"), collect_salts())
        )
        label_mappings.append(materialize(mapping, "labels"))
        if num_buckets == 1:
            break
        for endpoint in "ab":
            labelled_edges = join_salted(
                edges,
                label_mappings[-1].withColumnRenamed("node", endpoint),
                [endpoint],
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = _deduplicate_edges(edges)

    labels = (
        label_mappings.pop().select("node", "label")
        if label_mappings
        else edges.toDF("node", "label")
    )
    for mapping in reversed(label_mappings):
        resolved = join_lookup_salted(
            mapping.drop(SALTS_COLUMN),
            labels.toDF("label", "final"),
            ["label"],
            ["node"],
            "left",
        )
        labels = resolved.select("node", coalesce("final", "label").alias("label"))
    return labels


@self_contained
def follow_to_roots(links: DataFrame) -> DataFrame:
    """For every ``(node, parent)`` edge of a forest, return the node's ``root`` and its depth as ``steps``.

    Uses pointer jumping: each iteration follows the furthest known ancestor's own pointer, doubling the distance.
    """
    ancestors = materialize(
        links.selectExpr("node", "parent AS root", "1 AS steps", "false AS arrived"),
        "ancestors",
    )
    while not ancestors.where("NOT arrived").isEmpty():
        ancestor_lookup = ancestors.toDF("root", "further", "more_steps", "arrives")
        next_ancestors = join_lookup_salted(
            ancestors.where("NOT arrived"), ancestor_lookup, ["root"], ["node"], "left"
        ).selectExpr(
            "node",
            "coalesce(further, root)",
            "steps + coalesce(more_steps, 0)",
            "arrives IS NOT false",
        )
        ancestors = materialize(
            ancestors.where("arrived").union(next_ancestors), "ancestors"
        )
    return ancestors.drop("arrived")
