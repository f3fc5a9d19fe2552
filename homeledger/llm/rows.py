"""Helpers for keying corpus rows, applying row-level UDFs, and joining results back to the rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from homeledger.execution import register_module_by_value

register_module_by_value(__name__)

# Number of rows of an Arrow batch converted to Python objects at a time.
ROW_BATCH_SIZE = 128


def row_key() -> Column:
    """Build a row key that works even if ``doc_id`` is null or duplicated. Rows with equal keys have the same text."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def digest(value: Column | str) -> Column:
    """Compute a 128-bit hash of the value for use as a join or grouping key."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join on ``key`` and add the fields of ``build_struct(match)``, where ``match`` is the result row or null.

    The first column of ``results_df`` is its join key. It is the build side of a hash join, so texts are never sorted.
    """
    temp_col = unused_column_name(df)
    lookup_df = results_df.select(struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = df.join(lookup_df, key == col(temp_col)[results_df.columns[0]], "left")
    return with_struct_fields(joined_df, build_struct(col(temp_col))).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function of one row's values as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*columns):
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), ROW_BATCH_SIZE):
            values = (
                column.slice(start, ROW_BATCH_SIZE).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply_to_batch, return_type)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A single longer text is kept whole."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, stop in weighted_slices(lengths, target_bytes):
                yield batch.slice(start, stop - start)


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive slices, each weighing less than ``limit`` excluding its last item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(weights)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))
