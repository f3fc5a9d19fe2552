"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native column expressions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Going from n to n + 1
shards moves one row in n + 1, and only into the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from homeledger.llm.rows import unused_column_name, with_struct_fields

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. Even with 2^31 shards, the probability of this many jumps is below 1e-50.
MAX_JUMPS = 128

_LOW_BITS = 2**32 - 1


def _next_random(state: Column) -> Column:
    """Compute ``state * MULTIPLIER + 1`` modulo 2^64, using 32-bit halves because overflow raises an error."""
    factor_high = round(MULTIPLIER / 2**32)
    factor_low = MULTIPLIER - factor_high * 2**32
    high = shiftright(state, 32)
    low = state.bitwiseAND(_LOW_BITS)
    result_low = low * factor_low + 1
    result_high = shiftright(result_low, 32) + low * factor_high + high * factor_low
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_BITS))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit ``key`` to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        scale = lit(2.0**31) / (shiftrightunsigned(acc["state"], 33) + 1)
        next_acc = make_accumulator(
            _next_random(acc["state"]),
            acc["target"],
            floor((acc["target"] + 1) * scale),
        )
        return when(acc["target"] < num_shards, next_acc).otherwise(acc)

    def finalize(acc: Column) -> Column:
        return when(
            acc["target"] < num_shards, raise_error("A key jumped too often")
        ).otherwise(acc["shard"])

    jumps = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return aggregate(
        jumps, make_accumulator(_next_random(key), lit(0), lit(0)), jump, finalize
    ).cast("int")


def shard_of(key: str, num_shards: int) -> Column:
    """Compute the shard for column ``key``. Values are hashed as strings, so widening the type preserves assignments."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", lanes: int = 1_024
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index within the shard in a deterministic pseudorandom order.

    To avoid numbering a whole shard in one task, its rows are split into ``lanes`` buckets by a hash of all their
    values. Each bucket is numbered independently and offset by the sizes of the preceding buckets. This also
    distributes hot keys. ``df`` is scanned twice.

    A null key is treated like any other. Rows with the same key, including duplicates, share a shard and get distinct
    slots. Texts may be null, empty or of any length, and empty input produces an empty result.
    """
    prefix = unused_column_name(df)
    shard_col, order_col, lane_col, offset_col = (
        f"{prefix}{suffix}" for suffix in ("shard", "order", "lane", "offset")
    )
    row_json = to_json(struct("*"), {"timeZone": "UTC"})
    bucketed_df = df.withColumns(
        {shard_col: shard_of(key, num_shards), order_col: xxhash64(row_json)}
    )
    bucketed_df = bucketed_df.withColumn(lane_col, pmod(order_col, lit(lanes)))
    lane_offset = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(lane_col)
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(shard_col, lane_col)
        .count()
        .select(shard_col, lane_col, lane_offset.alias(offset_col))
    )
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(shard_col, lane_col).orderBy(order_col))
        - 1
    )
    sharded_df = with_struct_fields(
        bucketed_df.join(offsets_df, [shard_col, lane_col]),
        struct(col(shard_col).alias("shard"), slot.alias("slot")),
    )
    return sharded_df.drop(shard_col, order_col, lane_col, offset_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Each file is sorted by slot. Each block of ``rows_per_part`` consecutive slots stays together, and the blocks of a
    shard are written by multiple tasks.
    """
    partitioned_df = sharded_df.repartition("shard", floor(col("slot") / rows_per_part))
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
