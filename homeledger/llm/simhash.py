"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. Each fingerprint is therefore
indexed by its (position, byte) values, the shared postings of each pair are counted, and the Hamming distance is
computed only for pairs whose count reaches 8 - d.

Spark partitions the index by a pair's first shared byte, which must be among the first d + 1. A posting list that is
too long for one task is split by the next shared byte, and so on. A list that cannot be split further holds distinct
fingerprints that match in all but d bytes, so its length is also bounded. Candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from homeledger.execution import materialize, self_contained, register_module_by_value
from homeledger.llm.rows import (
    make_row_udf,
    concat_ranges,
    row_key,
    weighted_slices,
    unused_column_name,
)
from homeledger.llm.words import text_bytes
from homeledger.operators.graphs import connected_components, union_components
from homeledger.operators.salting import (
    SALTS_COLUMN,
    join_salted,
    add_salt,
    collect_salts,
)

register_module_by_value(__name__)

BYTES = 8
SEED = 42

# Approximate per-task limits on the postings held in memory and the byte matches counted at a time.
POSTINGS_PER_BUCKET = 16_384
MAX_TALLY_SIZE = 1_000_000

# A posting list is keyed by the byte positions where its fingerprints match, and the values at those positions.
_POSTING_LIST_KEY = ["mask", "agreed"]
_POSTING_COLUMNS = [*_POSTING_LIST_KEY, "next_position", "fingerprint"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _split_lists(postings: DataFrame, num_shared: int, max_distance: int) -> DataFrame:
    """Index each fingerprint by every byte that could be a near-duplicate's next match after ``num_shared`` matches."""
    positions = sequence("next_position", lit(num_shared + max_distance))
    return (
        postings.withColumn("position", explode(positions))
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .selectExpr(
            "mask",
            "fingerprint & mask AS agreed",
            "position + 1 AS next_position",
            "fingerprint",
        )
    )


def _posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    postings = _split_lists(
        fingerprints.selectExpr("fingerprint", "0L AS mask", "0 AS next_position"),
        0,
        max_distance,
    )
    short_lists = []
    for num_shared in range(1, BYTES - max_distance):
        salted_df = add_salt(postings, "fingerprint")
        list_sizes = salted_df.groupBy(*_POSTING_LIST_KEY).agg(
            count("*").alias("length"), collect_salts()
        )
        long_lists = materialize(
            list_sizes.filter(col("length") > max_list_size), "long-lists"
        )
        if long_lists.isEmpty():
            break
        flagged_df = materialize(
            join_salted(salted_df, long_lists, _POSTING_LIST_KEY, "left").select(
                *_POSTING_COLUMNS, "length"
            ),
            "postings",
        )
        short_lists.append(
            flagged_df.filter("length IS NULL").select(*_POSTING_COLUMNS)
        )
        postings = _split_lists(
            flagged_df.filter("length IS NOT NULL"), num_shared, max_distance
        )
    return reduce(DataFrame.union, short_lists, postings)


def _count_filter(
    postings: pa.Table, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for the pairs within a posting list that share at least ``min_shared`` bytes."""
    mask, key_values, next_position, fingerprints = (
        postings[name].to_numpy() for name in _POSTING_COLUMNS
    )
    num_rows = postings.num_rows
    list_ids = np.unique(
        np.column_stack([mask, key_values]), axis=0, return_inverse=True
    )[1].ravel()
    num_key_bytes = np.bitwise_count(mask.view(np.uint64)) // 8

    # Index rows by (list, position, byte) for the positions after those in the list's key.
    # If the key bytes alone reach the minimum, also index the last of them so that every pair is counted.
    meets_minimum = num_key_bytes >= min_shared
    already_shared = num_key_bytes - meets_minimum
    row, position = np.nonzero(
        np.arange(BYTES) >= (next_position - meets_minimum)[:, None]
    )
    index_keys = (list_ids[row] * BYTES + position) * 256 + (
        fingerprints[row] >> 8 * position & 255
    )
    order = np.argsort(index_keys, kind="stable")
    index = row[order]
    match_starts = np.argsort(order) + 1
    match_counts = (
        np.searchsorted(index_keys[order], index_keys, "right") - match_starts
    )

    for start, stop in weighted_slices(
        np.bincount(row, match_counts, num_rows), MAX_TALLY_SIZE
    ):
        probes = slice(*np.searchsorted(row, [start, stop]))
        hits = (
            np.repeat(row[probes], match_counts[probes]) * num_rows
            + index[concat_ranges(match_starts[probes], match_counts[probes])]
        )
        pairs, pair_counts = np.unique(hits, return_counts=True)
        yield np.divmod(
            pairs[already_shared[pairs // num_rows] + pair_counts >= min_shared],
            num_rows,
        )


def _link_bucket(postings: pa.Table, max_distance: int) -> pa.Table:
    """Verify a bucket's candidate pairs and return the edges of a spanning forest over the matches."""
    fingerprints = postings["fingerprint"].to_numpy()
    root = np.arange(postings.num_rows)
    for left, right in _count_filter(postings, BYTES - max_distance):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_components(root, left[is_match], right[is_match])
    non_roots = np.flatnonzero(fingerprints != fingerprints[root])
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[root[non_roots]]})


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 2, max_list_size: int = 2_048
) -> DataFrame:
    """Assign a connected component ``label`` to each distinct ``fingerprint`` within ``max_distance`` bits of another.

    Posting lists longer than ``max_list_size`` are split. This affects performance only, not the result.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError(
            f"The distance must be from 0 to {BYTES - 1} bits, not {max_distance}"
        )
    postings = _posting_lists(fingerprints, max_distance, max_list_size)
    num_buckets = max(1, math.ceil(postings.count() / POSTINGS_PER_BUCKET))
    edges = (
        postings.withColumn(
            "bundle", pmod(xxhash64(*_POSTING_LIST_KEY), lit(num_buckets))
        )
        .groupBy("bundle")
        .applyInArrow(
            lambda bucket: _link_bucket(bucket, max_distance), "a long, b long"
        )
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


@self_contained
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Documents are in the same group if a chain of
    fingerprints at most ``max_distance`` bits apart connects them. ``component_id`` is the group's smallest
    ``doc_id``, and ``kept`` flags that row; ties on ``doc_id`` are broken by the smaller ``text_hash``.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has fingerprint zero and is
    matched like any other. Texts are never truncated. A null ``doc_id`` sorts last, duplicate rows get identical
    results, other columns are ignored, and empty input produces an empty result.
    """
    simhash_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed_df = materialize(
        docs.select(
            row_key().alias("row"), simhash_udf(text_bytes()).alias("fingerprint")
        ),
        "fingerprints",
    )
    hashed_df = add_salt(hashed_df, "row")
    sort_key = struct(isnull("row.doc_id").alias("unnamed"), "row")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), collect_salts()
        ),
        "distinct",
    )

    labels = fingerprint_components(distinct_df.select("fingerprint"), max_distance)
    labeled_df = add_salt(
        labels.join(distinct_df.drop(SALTS_COLUMN), "fingerprint"), "fingerprint"
    )
    groups = labeled_df.groupBy("label").agg(
        F.min("first").alias("first_of_group"), collect_salts()
    )
    labeled_df = join_salted(labeled_df, groups, ["label"]).select(
        "fingerprint", "first_of_group"
    )
    canonical_keys = distinct_df.join(labeled_df, "fingerprint", "left").select(
        "fingerprint",
        coalesce("first_of_group.row", "first.row").alias("keeper"),
        SALTS_COLUMN,
    )
    return join_salted(hashed_df, canonical_keys, ["fingerprint"]).selectExpr(
        "row.*", "fingerprint", "keeper.doc_id AS component_id", "row = keeper AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with its columns unchanged.

    Texts are shuffled once. Rows are deduplicated map-side first, so even a heavily duplicated row is shuffled only
    once per task. Among rows with the same id and text, the one whose other values sort first is kept.
    """
    key_col = unused_column_name(docs)
    rank_col = f"{key_col}repetition"
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter("kept")
        .select(struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    # The join reuses the window's partitioning only if the join keys have the same type, including nullability, and
    # it is not a semi join, which would be pushed below the window.
    return (
        docs.select(
            "*",
            row_key().cast(canonical_keys.schema[key_col].dataType).alias(key_col),
            tiebreaker.alias(rank_col),
        )
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .join(canonical_keys.hint("shuffle_hash"), key_col)
        .drop(key_col, rank_col)
    )
