"""Sharded tables that map 64-bit keys to numbers, aggregated from and queried by blocks of documents.

A corpus has about as many distinct n-grams as words, so one row per n-gram would be many times larger than the text.
Instead, each block deduplicates its keys, which also prevents skew from hot keys, and sends one compressed message to
each shard. A shard is a key range, stored as a single row. Spark shuffles and joins the messages like any other rows.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from homeledger.execution import self_contained, register_module_by_value

register_module_by_value(__name__)

_SHARD_MESSAGE_SCHEMA = "block long, shard long, keys binary, values array<binary>"


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte values. Bytes are first grouped by position (byte shuffling) to improve the compression ratio."""
    return zstandard.compress(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: list[bytes], dtype: type) -> np.ndarray:
    """Decompress a list of :func:`pack` results and concatenate them into one array."""
    byte_planes = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8).reshape(8, -1)
        for chunk in packed
    ]
    return (
        np.concatenate([np.empty((8, 0), np.uint8), *byte_planes], axis=1)
        .T.ravel()
        .view(dtype)
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys. The deltas are smaller than the keys, so they compress better."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return pack(deltas)


def unpack_keys(packed: bytes) -> np.ndarray:
    return unpack([packed], np.uint64).cumsum()


def _split_by_shard(
    block_id: int, shards: int, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Range-partition a block's sorted keys and their values into one row per shard."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    slices = list(map(slice, starts, [*starts[1:], len(keys)]))
    return pa.table(
        {
            "block": np.full(len(slices), block_id),
            "shard": shard_ids[starts],
            "keys": pa.array([_pack_keys(keys[span]) for span in slices], pa.binary()),
            "values": pa.array(
                [[pack(column[span]) for column in values] for span in slices],
                pa.list_(pa.binary()),
            ),
        }
    )


def for_each_block(
    blocks: DataFrame, answers: list[DataFrame], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(block, *packed_results)`` to each row of ``blocks`` and combine the Arrow tables it returns.

    ``answers`` holds :func:`look_up` results. Each is passed as a list of chunks for :func:`unpack`, in key order.
    """
    if not answers:

        def apply_without_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from func(batch.slice(i, 1).to_pylist()[0]).to_batches()

        return blocks.mapInArrow(apply_without_lookups, schema)

    lookup_ids = range(len(answers))

    def apply_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
        packed_results = [[] for _ in lookup_ids]
        for response in responses.sort_by("shard").to_pylist():
            packed_results[response["question"]].append(response["values"])
        return func(block.to_pylist()[0], *packed_results)

    responses = reduce(
        DataFrame.union, (answers[i].withColumn("question", lit(i)) for i in lookup_ids)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_with_lookups, schema)
    )


@self_contained
def sum_by_key(
    blocks: DataFrame,
    answers: list[DataFrame],
    terms: Callable,
    finish: Callable,
    shards: int,
) -> DataFrame:
    """Sum values by key across blocks and return ``finish(*sums)`` as rows of ``(shard, keys, values)``.

    ``terms`` is called per block as in :func:`for_each_block`. It must return sorted distinct keys followed by the
    float columns to sum.
    """

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block").to_pydict()
        keys, inverse = np.unique(
            np.concatenate(list(map(unpack_keys, messages["keys"]))),
            return_inverse=True,
        )
        sums = (
            np.bincount(inverse, unpack(column, np.float64))
            for column in zip(*messages["values"])
        )
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "keys": [_pack_keys(keys)],
                "values": [pack(finish(*sums))],
            }
        )

    def build_messages(block: dict, *packed_results: list[bytes]) -> pa.Table:
        return _split_by_shard(block["block"], shards, *terms(block, *packed_results))

    messages = for_each_block(blocks, answers, build_messages, _SHARD_MESSAGE_SCHEMA)
    return messages.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, keys binary, values binary"
    )


@self_contained
def look_up(
    blocks: DataFrame, keys: Callable, table: DataFrame, shards: int
) -> DataFrame:
    """Look up each block's keys in a :func:`sum_by_key` table, returning one float per key, or 0 for a missing key.

    ``keys`` is called per block and must return the sorted distinct keys to look up.
    """

    def build_requests(block: dict) -> pa.Table:
        return _split_by_shard(block["block"], shards, keys(block))

    def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        stored_keys = np.hstack(
            [*map(unpack_keys, shard["keys"].to_pylist()), ~np.uint64(0)]
        )
        values = np.append(unpack(shard["values"].to_pylist(), np.float64), 0)
        responses = []
        for packed in requests["keys"].to_pylist():
            requested_keys = unpack_keys(packed)
            indices = stored_keys.searchsorted(requested_keys)
            responses.append(
                pack(
                    np.where(stored_keys[indices] == requested_keys, values[indices], 0)
                )
            )
        return requests.select(["block", "shard"]).append_column(
            "values", pa.array(responses, pa.binary())
        )

    requests = for_each_block(
        blocks, [], build_requests, _SHARD_MESSAGE_SCHEMA
    ).groupBy("shard")
    return requests.cogroup(table.groupBy("shard")).applyInArrow(
        query_shard, "block long, shard long, values binary"
    )
