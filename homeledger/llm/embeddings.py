"""Find near-duplicate embeddings with an exact, pivot-based range join.

On the unit sphere, a cosine similarity of at least t equals a distance of at most r = sqrt(2 - 2t). Each vector is
assigned to the Voronoi cell of its nearest pivot (``home``). The segment between matching vectors in different cells
crosses the boundary between those cells, so by the triangle inequality their distances to that boundary sum to at most
r, and one of them is within r / 2. Each vector therefore probes only the neighboring cells whose boundary is that close
(``visits``). Each cell is joined independently, comparing its members with each other and with probes from other cells.

Identical vectors are deduplicated before the join. Large cells are split into tiles, and each tile returns counts and a
spanning forest instead of pairs, so a dense cluster costs CPU time but no extra memory or output. Pruning depends on
the data: it saves a lot for clustered vectors, but only a constant factor for uniform, high-dimensional ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from homeledger.execution import materialize, self_contained, register_module_by_value
from homeledger.llm.rows import digest
from homeledger.operators.graphs import connected_components, union_components
from homeledger.operators.salting import (
    SALTS_COLUMN,
    join_salted,
    add_salt,
    collect_salts,
)

register_module_by_value(__name__)

# Pivots are collected to the driver and broadcast, so their number is capped. Beyond it, cells grow and use more tiles.
MAX_PIVOTS = 4_096

# Number of vectors compared at a time against all pivots, or against all members of a tile.
PROBE_BATCH_SIZE = 512

# Tolerance added to the boundary distance check, so that floating-point rounding cannot drop a pair.
EPSILON = 1e-9


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``dim``. Resizing never increases a distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _choose_pivots(vectors: DataFrame, cell_size: int, threshold: float) -> np.ndarray:
    """Sample pivots in hash order, dropping near-duplicates so that a dense cluster gets one pivot instead of many."""
    sample_size = min(MAX_PIVOTS, math.ceil(vectors.count() / cell_size))
    sample = [
        row.vector for row in vectors.orderBy("key").select("vector").take(sample_size)
    ]
    pivots = _normalize_vectors(pa.array(sample or [[1.0]]))
    return pivots[
        [
            i
            for i, pivot in enumerate(pivots)
            if not (pivots[:i] @ pivot >= threshold).any()
        ]
    ]


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest-pivot cell (``home``) and the neighboring cells it must probe (``visits``)."""
    radius = math.sqrt(2 - 2 * threshold + EPSILON)
    for batch in batches:
        for start in range(0, batch.num_rows, PROBE_BATCH_SIZE):
            chunk = batch.slice(start, PROBE_BATCH_SIZE)
            similarities = (
                _normalize_vectors(chunk["vector"], pivots.shape[1]) @ pivots.T
            )
            home_cells = similarities.argmax(axis=1)
            # The distance to a cell boundary is the similarity margin divided by the distance between the two pivots.
            margins = similarities.max(axis=1, keepdims=True) - similarities
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0) + EPSILON
            )
            in_range = margins <= pivot_distances * radius / 2 + EPSILON
            in_range[np.arange(len(home_cells)), home_cells] = False
            neighbor_cells = pa.ListArray.from_arrays(
                np.r_[0, in_range.sum(axis=1).cumsum()],
                in_range.nonzero()[1].astype(np.int32),
            )
            yield chunk.append_column(
                "home", pa.array(home_cells, pa.int32())
            ).append_column("visits", neighbor_cells)


def _build_tiles(assigned: DataFrame, tile_size: int) -> tuple[DataFrame, DataFrame]:
    """Split each cell into tiles and return their members and probes (members plus vectors from neighboring cells)."""
    members = assigned.withColumnRenamed("home", "cell")
    probes = assigned.withColumn(
        "cell", explode(array_append("visits", col("home")))
    ).drop("visits")
    grids = probes.groupBy("cell").agg(
        ceil(count_if(col("cell") == col("home")) / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    grids = broadcast(materialize(grids.filter("rows > 0"), "grids"))

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        tiled = (
            df.join(grids, "cell")
            .withColumns(
                {
                    hash_axis: pmod(xxhash64("node"), f"{hash_axis}s"),
                    "width": size("vector"),
                }
            )
            .withColumn(
                replication_axis,
                explode(sequence(lit(0), col(f"{replication_axis}s") - 1)),
            )
            .drop("rows", "columns")
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return tiled.toDF(*tiled.columns)

    return assign_tiles(members, "row", "column"), assign_tiles(probes, "column", "row")


def _join_tile(members: pa.Table, probes: pa.Table, threshold: float) -> pa.Table:
    """Return the number of linked rows (``links``) and the component ``root`` of each linked ``node`` in the tile."""
    nodes, row_counts = (
        np.r_[members[name].to_numpy(), probes[name].to_numpy()]
        for name in ("node", "copies")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if (num_members := members.num_rows) and probes.num_rows:
        cell = members["cell"][0].as_py()
        home_cells = probes["home"].to_numpy()
        member_vectors = _normalize_vectors(members["vector"]).T
        neighbor_cells = members["visits"].combine_chunks()
        is_probed = np.zeros((MAX_PIVOTS, num_members), bool)
        is_probed[
            pc.list_flatten(neighbor_cells).to_numpy(),
            pc.list_parent_indices(neighbor_cells).to_numpy(),
        ] = True
        for start in range(0, probes.num_rows, PROBE_BATCH_SIZE):
            similarities = (
                _normalize_vectors(probes["vector"].slice(start, PROBE_BATCH_SIZE))
                @ member_vectors
            )
            probe, member = np.nonzero(similarities >= threshold)
            home = home_cells[start + probe]
            probe = num_members + start + probe
            # Count each pair once. It appears twice if both vectors share a cell or each probes the other's cell.
            keep_mask = np.where(
                home == cell,
                nodes[probe] < nodes[member],
                (home > cell) | ~is_probed[home, member],
            )
            probe = probe[keep_mask]
            member = member[keep_mask]
            np.add.at(link_counts, probe, row_counts[member])
            np.add.at(link_counts, member, row_counts[probe])
            union_components(roots, probe, member)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


@self_contained
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cell_size: int = 1_024,
    tile_size: int = 4_096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts
    the other rows a row is linked to, ``component_id`` is the smallest ``vec_id`` in its connected component, and
    ``kept`` is true if that is the row's own ID. ``cell_size`` and ``tile_size`` affect performance only.

    A vector that is null, empty or all zeros, or contains a null or non-finite value, has no links. Vectors of
    different dimensions are never linked. Identical vectors always are, so duplicate rows count each other and get the
    same ``kept`` value. A null ``vec_id`` is used as ``component_id`` only if the component has no other ID. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine is from -1 to 1, not {threshold}")
    key = when(_is_valid_vector(col("embedding")), digest("embedding"))
    salted = add_salt(
        embeddings.select("vec_id", col("embedding").alias("vector"), key.alias("key")),
        "vec_id",
    )
    agg_exprs = (
        any_value("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    distinct = (
        salted.filter("key IS NOT NULL").groupBy("key").agg(*agg_exprs, collect_salts())
    )
    distinct = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    pivots = embeddings.sparkSession.sparkContext.broadcast(
        _choose_pivots(distinct, cell_size, threshold)
    )
    vectors = distinct.select("node", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, home int, visits array<int>"
    assigned = materialize(
        vectors.mapInArrow(
            lambda batches: _assign_cells(batches, pivots.value, threshold), schema
        ),
        "cells",
    )
    members, probes = (
        side.groupBy("cell", "width", "row", "column")
        for side in _build_tiles(assigned, tile_size)
    )
    tile_links = members.cogroup(probes).applyInArrow(
        lambda left, right: _join_tile(left, right, threshold),
        "node long, links long, root long",
    )
    tile_links = materialize(tile_links, "links")

    labels = connected_components(tile_links.selectExpr("node AS a", "root AS b"))
    linked = (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(labels, "node")
    )
    linked = add_salt(linked.join(distinct.select("node", "first"), "node"), "node")
    components = linked.groupBy("label").agg(
        F.min("first").alias("first_of_group"), collect_salts()
    )
    linked = join_salted(linked, components, ["label"]).select(
        "node", "links", "first_of_group"
    )
    results = distinct.join(linked, "node", "left").selectExpr(
        "key",
        "zeroifnull(links) + copies - 1 AS n_links",
        "coalesce(first_of_group, first) AS component_id",
        SALTS_COLUMN,
    )
    return (
        join_salted(salted.drop("vector"), results, ["key"], "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
