import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from homeledger.llm.queries import jump_shards
from homeledger.llm.shards import assign_shards, jump_hash, write_shards
from tests.llm.corpus import create_documents_df, check_rows_equal


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_jump_hash_matches_reference_without_overflow(spark):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(random.Random(n).getrandbits(64) - 2**63 for n in range(2000)),
    ]
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    result = keys_df.select(
        "key",
        *(
            jump_hash(col("key"), n_shards).alias(f"of_{n_shards}")
            for n_shards in shard_counts
        ),
    )
    assert check_rows_equal(
        result,
        [
            (key, *(reference_jump_hash(key, n_shards) for n_shards in shard_counts))
            for key in keys
        ],
    )


def test_query_assigns_all_documents_and_rebalances_only_to_new_shard(
    spark, corpus_dir, corpus_rows
):
    def build_expected_row(doc_id, text):
        payload = (text or "").encode()
        key = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        return (
            doc_id,
            len(payload) + 8,
            zlib.crc32(payload),
            "key",
            reference_jump_hash(key, 24),
            reference_jump_hash(key, 25),
        )

    result = jump_shards(spark, corpus_dir)
    assert check_rows_equal(
        result.drop("slot"), [build_expected_row(*row) for row in corpus_rows]
    )
    assert_contiguous_positions(rows := result.collect())
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_assigns_positions_and_writes_shards_with_hot_key_and_duplicates(
    spark, tmp_path
):
    rows = [(n % 50 if n % 3 else None, f"text {n // 2}") for n in range(600)] + [
        (7, None)
    ] * 5
    sharded_df = assign_shards(create_documents_df(spark, rows), 5, lanes=7)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_part=40)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert check_rows_equal(written_df, rows, "doc_id", "text")
    assert_contiguous_positions(written_df.collect())
    columns = ("doc_id", "text", "shard", "slot")
    reordered_df = assign_shards(create_documents_df(spark, rows[::-1]), 5, lanes=7)
    assert check_rows_equal(
        reordered_df, map(tuple, written_df.select(*columns).collect()), *columns
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_documents_df(spark, []), 0)
