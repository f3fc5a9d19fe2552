"""Score texts with a Katz backoff language model (Katz, 1987) trained on the whole corpus.

    P(w | h) = c*(h w) / c(h)        if the n-gram h w was seen,
             = alpha(h) P(w | h')    otherwise, where h' is h without its first word.

c* is the Good-Turing discounted count, and alpha(h) normalizes P(. | h) to sum to one. The probability mass discounted
from unigrams goes to the unknown word. Nothing is pruned. Counts and backoff weights are stored in sharded tables,
keyed by 61-bit n-gram hashes, and only a few statistics per order are collected to the driver.

Text is split on ASCII whitespace, with A to Z lowercased, and one end-of-text token is appended to each text.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type

from homeledger.execution import materialize, self_contained, register_module_by_value
from homeledger.llm.keyed_sums import (
    for_each_block,
    look_up,
    pack,
    sum_by_key,
    unpack,
    unpack_keys,
)
from homeledger.llm.rows import split_by_text_size, make_row_udf
from homeledger.llm.words import hash_words, text_bytes
from homeledger.sources import filesystem

register_module_by_value(__name__)

# Also used as a bit mask: the lowest bits of an n-gram's key store its length.
MAX_ORDER = 7

# Following Katz, counts above this are considered reliable. They are discounted only by RESERVED_MASS, so that a
# context whose n-grams are all frequent still leaves some probability mass for unseen words.
MAX_DISCOUNTED = 5
RESERVED_MASS = 0.01

# Absolute discount used when the Good-Turing estimate is invalid, as in tiny or heavily duplicated corpora.
FALLBACK_DISCOUNT = 0.5

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def good_turing_discounts(frequency: list[int]) -> list[float]:
    """Return the absolute discounts for counts of 0, 1, ... ``MAX_DISCOUNTED``, followed by one for higher counts.

    ``frequency[r]`` is the number of n-grams with count r.
    """
    min_reliable_count = MAX_DISCOUNTED + 1

    def compute_discount(count: int) -> float:
        scale = frequency[1] - min_reliable_count * frequency[min_reliable_count]
        if not frequency[count] or scale <= 0:
            return FALLBACK_DISCOUNT
        discount = (
            (count - (count + 1) * frequency[count + 1] / frequency[count])
            * frequency[1]
            / scale
        )
        return discount if 0 < discount < count else FALLBACK_DISCOUNT

    return [0.0, *map(compute_discount, range(1, min_reliable_count)), RESERVED_MASS]


@dataclass(frozen=True)
class ModelSummary:
    """Model parameters and statistics whose size is independent of the corpus size."""

    order: int
    shards: int
    texts: int
    tokens: int
    vocabulary: int
    unknown: float
    discounts: list[list[float]]


def _make_ngram_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) & ~np.uint64(MAX_ORDER) | np.uint64(
        length
    )


class _Block:
    """A block of tokenized documents. Per n-gram length, ``ngrams`` and ``contexts`` map tokens to indices in ``keys``.

    ``keys`` begins with the contexts made up only of start tokens, whose hash is zero, followed by the block's distinct
    words. A frequent word is therefore sorted and looked up once rather than once per occurrence.
    """

    def __init__(self, row: dict, order: int):
        self.lengths = np.array(row["lengths"])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.training = np.repeat(row["training"], self.lengths)
        word_hashes = unpack([row["words"]], np.uint64)
        codes = unpack([row["codes"]], np.int64)
        self.keys = np.concatenate(
            [np.arange(1, order, dtype=np.uint64), _make_ngram_keys(word_hashes, 1)]
        )
        self.ngrams, self.contexts, self.context_keys = (
            {1: codes + (order - 1)},
            {},
            self.keys[:0],
        )
        for length in range(2, order + 1):
            contexts = self.contexts[length] = np.roll(self.ngrams[length - 1], 1)
            contexts[self.starts] = length - 2
            hashes = (
                (self.keys * _HASH_MULTIPLIER).take(contexts) + word_hashes.take(codes)
            ) * _HASH_MULTIPLIER
            self.ngrams[length] = np.arange(len(self.keys), len(self.keys) + len(codes))
            self.context_keys, self.keys = self.keys, np.concatenate(
                [self.keys, _make_ngram_keys(hashes, length)]
            )


class _CountedBlock(_Block):
    """A block with the training count (``counts``) and absolute discount (``gives_up``) of each key."""

    def __init__(self, row: dict, packed_counts: list[bytes], model: ModelSummary):
        super().__init__(row, model.order)
        self.counts = _expand_lookup_values(packed_counts, self.keys)
        self._tokens = model.tokens
        self.counts[: model.order - 1] = model.texts
        discounts = np.array(model.discounts)
        lengths = (self.keys & np.uint64(MAX_ORDER)).astype(np.uint8)
        capped_counts = np.minimum(self.counts, MAX_DISCOUNTED + 1).astype(np.uint8)
        self.gives_up = discounts.take(
            (lengths - 1) * discounts.shape[1] + capped_counts
        )

    def shares(self, values: np.ndarray, length: int) -> np.ndarray:
        """For each token, divide the value of its n-gram of the given ``length`` by the count of its context."""
        if length == 1:
            return values.take(self.ngrams[1]) / max(self._tokens, 1)
        context_counts = np.maximum(self.counts[: len(self.context_keys)], 1)
        return values.take(self.ngrams[length]) / context_counts.take(
            self.contexts[length]
        )


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_counts=True)[0]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    # Sorting the keys with their indices packed into the low bits is several times faster than argsort. Only keys
    # with equal high bits can end up out of order, and a stable sort fixes nearly sorted data in a single pass.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = sorted_keys.argsort(kind="stable")
        order = order.take(permutation)
        sorted_keys = sorted_keys.take(permutation)
    is_new = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = is_new.cumsum(dtype=np.int32) - 1
    return sorted_keys[is_new], inverse


def _expand_lookup_values(packed_values: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Expand the lookup results for the distinct keys into one value per element of ``keys``."""
    return unpack(packed_values, np.float64).take(_factorize_keys(keys)[1])


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    # Appending a space makes the split produce a trailing empty token, which serves as the end-of-text token.
    texts = pc.binary_join_element_wise(batch["text"], b"", b" ").view(pa.string())
    for step in (pc.ascii_ltrim_whitespace, pc.ascii_lower, pc.ascii_split_whitespace):
        texts = step(texts)
    tokens = texts.values.view(pa.binary()).dictionary_encode()
    # Sort the dictionary by descending frequency, so that most codes are small and compress well.
    by_frequency = np.bincount(tokens.indices).argsort()[::-1]
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, batch.num_rows], batch[name])
                for name in ("doc_id", "training")
            },
            "lengths": [texts.value_lengths().to_pylist()],
            "words": [
                pack(
                    hash_words(tokens.dictionary.to_numpy(zero_copy_only=False)).take(
                        by_frequency
                    )
                )
            ],
            "codes": [pack(by_frequency.argsort().take(tokens.indices))],
        }
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    yield from map(_encode_block, split_by_text_size(batches, block_bytes))
    # The Python worker is reused by later stages, whose NumPy allocations cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _blocks(docs: DataFrame, training: Column | bool, block_bytes: int) -> DataFrame:
    """Dictionary-encode the corpus as one row per block: distinct word hashes (``words``) and indices (``codes``)."""
    training = coalesce(lit(training), lit(False))
    flagged = docs.select(
        "doc_id", training.alias("training"), text_bytes().alias("text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id array<{id_type}>, training array<boolean>, lengths array<long>, words binary, codes binary"
    blocks = flagged.mapInArrow(partial(_tokenize, block_bytes=block_bytes), schema)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def _count_histogram(keys: bytes, counts: bytes) -> list[tuple[int, int, int]]:
    """Return a shard's ``(length, count, n-grams)`` histogram. Counts too high to affect discounts share one bin."""
    lengths = (unpack_keys(keys) & np.uint64(MAX_ORDER)).astype(np.int64)
    capped_counts = np.minimum(unpack([counts], np.float64), MAX_DISCOUNTED + 2).astype(
        np.int64
    )
    bin_sizes = np.bincount(capped_counts * (MAX_ORDER + 1) + lengths).tolist()
    return [
        (i % (MAX_ORDER + 1), i // (MAX_ORDER + 1), size)
        for i, size in enumerate(bin_sizes)
        if size
    ]


def _count_ngrams(
    blocks: DataFrame, order: int, shard_ngrams: int
) -> tuple[DataFrame, ModelSummary]:
    """Return the n-gram count table and a model summary with the discounts derived from it."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}")
    train_texts, train_tokens, total_tokens = (
        blocks.selectExpr("inline(arrays_zip(training, lengths))")
        .selectExpr(
            "count_if(training)",
            "zeroifnull(sum(if(training, lengths, 0)))",
            "zeroifnull(sum(lengths))",
        )
        .first()
    )
    shards = max(1, math.ceil(total_tokens * order / shard_ngrams))

    def count_block_ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
        block = _Block(row, order)
        train_indices = np.concatenate(
            [ngrams[block.training] for ngrams in block.ngrams.values()]
        )
        keys, counts = np.unique(block.keys.take(train_indices), return_counts=True)
        return keys, counts.astype(np.float64)

    count_table = sum_by_key(
        blocks, [], count_block_ngrams, lambda total: total, shards
    )
    histogram_udf = make_row_udf(
        _count_histogram, "array<struct<length: int, class: int, size: long>>"
    )
    frequencies = [[0] * (MAX_DISCOUNTED + 3) for _ in range(order)]
    bins = (
        count_table.select(inline_outer(histogram_udf("keys", "values")))
        .groupBy("length", "class")
        .sum("size")
    )
    for length, count, size in bins.collect():
        frequencies[length - 1][count] = size
    discounts = list(map(good_turing_discounts, frequencies))
    total_unigram_discount = float(
        np.dot(frequencies[0], [*discounts[0], RESERVED_MASS])
    )
    oov_prob = total_unigram_discount / train_tokens if train_tokens else 1.0
    return count_table, ModelSummary(
        order,
        shards,
        train_texts,
        train_tokens,
        sum(frequencies[0]),
        oov_prob,
        discounts,
    )


def _look_up_counts(
    blocks: DataFrame, count_table: DataFrame, model: ModelSummary
) -> DataFrame:
    return look_up(
        blocks,
        lambda row: _unique_keys(_Block(row, model.order).keys),
        count_table,
        model.shards,
    )


def _backoff_weights(
    blocks: DataFrame, counts: DataFrame, model: ModelSummary
) -> DataFrame:
    """Return log10 alpha per context: its leftover probability mass divided by the lower-order mass of unseen words."""

    def compute_partial_sums(
        row: dict, packed_counts: list[bytes]
    ) -> tuple[np.ndarray, ...]:
        block = _CountedBlock(row, packed_counts, model)
        keys, inverse = _factorize_keys(block.context_keys)
        leftover_mass, lower_order_mass = np.zeros((2, len(keys)))
        for length, contexts in block.contexts.items():
            # Weight each occurrence by 1 / count, so that every distinct n-gram contributes once across the corpus.
            weights = block.training / np.maximum(
                block.counts.take(block.ngrams[length]), 1
            )
            context_ids = inverse.take(contexts)
            leftover_mass += np.bincount(
                context_ids, weights * block.shares(block.gives_up, length), len(keys)
            )
            lower_order_mass += np.bincount(
                context_ids,
                weights * block.shares(block.counts - block.gives_up, length - 1),
                len(keys),
            )
        return (
            keys[leftover_mass > 0],
            leftover_mass[leftover_mass > 0],
            lower_order_mass[leftover_mass > 0],
        )

    def compute_log_alpha(
        leftover_mass: np.ndarray, lower_order_mass: np.ndarray
    ) -> np.ndarray:
        return np.log10(
            leftover_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
        )

    return sum_by_key(
        blocks, [counts], compute_partial_sums, compute_log_alpha, model.shards
    )


def _score_documents(
    blocks: DataFrame, counts: DataFrame, weights: DataFrame, model: ModelSummary
) -> DataFrame:
    id_type = blocks.schema["doc_id"].dataType.elementType

    def score_block(
        row: dict, packed_counts: list[bytes], packed_weights: list[bytes]
    ) -> pa.Table:
        block = _CountedBlock(row, packed_counts, model)
        # The lookup returns 0 for an unseen context, so alpha is 1 and it backs off fully to the lower order.
        alpha = 10 ** _expand_lookup_values(packed_weights, block.context_keys)

        def probability(length: int) -> np.ndarray:
            backoff_prob = (
                probability(length - 1) * alpha.take(block.contexts[length])
                if length > 1
                else model.unknown
            )
            discounted_prob = block.shares(block.counts - block.gives_up, length)
            return np.where(discounted_prob > 0, discounted_prob, backoff_prob)

        def sum_per_doc(word_values: np.ndarray, dtype: type) -> np.ndarray:
            return np.add.reduceat(
                word_values.take(block.ngrams[1]), block.starts, dtype=dtype
            )

        counts = block.counts[: block.ngrams[1].max() + 1]
        return pa.table(
            {
                "doc_id": pa.array(row["doc_id"], to_arrow_type(id_type)),
                "training": row["training"],
                "n_tokens": block.lengths,
                "n_known": sum_per_doc(counts > 0, np.int64),
                "train_tokens": np.full(len(block.lengths), model.tokens),
                "base_score": sum_per_doc(
                    np.log10((counts + 1) / (model.tokens + model.vocabulary + 1)),
                    np.float64,
                ),
                "score": np.add.reduceat(
                    np.log10(probability(model.order)), block.starts
                ),
            }
        )

    log_alphas = look_up(
        blocks,
        lambda row: _unique_keys(_Block(row, model.order).context_keys),
        weights,
        model.shards,
    )
    metrics_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = f"doc_id {id_type.simpleString()}, training boolean, {metrics_schema}"
    scored = for_each_block(blocks, [counts, log_alphas], score_block, schema)
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


@self_contained
def score_corpus(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = 2,
    block_bytes: int = 8_000_000,
    shard_ngrams: int = 1_000_000,
) -> DataFrame:
    """Train on the rows where ``training`` is true and score all rows, reading the texts once.

    For each row, returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability), ``perplexity`` and ``base_score`` (a baseline log10
    probability under add-one smoothed unigrams). A task holds ``block_bytes`` of text or about ``shard_ngrams`` n-grams
    at a time. Neither affects the result; increase both with executor memory, as larger shuffle messages cost less.

    Null or empty text yields only the end-of-text token, and long texts are never truncated. A null ``training`` is
    treated as false. Rows are not deduplicated by ``doc_id``, so duplicates each count and get equal scores. With no
    training rows, every token is unknown and has probability one. Other columns are ignored, and empty input gives
    an empty result.
    """
    blocks = _blocks(docs, training, block_bytes)
    count_table, model = _count_ngrams(blocks, order, shard_ngrams)
    counts = _look_up_counts(blocks, count_table, model)
    return _score_documents(
        blocks, counts, _backoff_weights(blocks, counts, model), model
    )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model that can be saved and applied to other corpora. See :func:`score_corpus` for inputs and output."""

    summary: ModelSummary
    counts: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        block_bytes: int = 8_000_000,
        shard_ngrams: int = 1_000_000,
    ) -> "KatzModel":
        blocks = _blocks(docs, True, block_bytes)
        count_table, summary = _count_ngrams(blocks, order, shard_ngrams)
        return cls(
            summary,
            count_table,
            _backoff_weights(
                blocks, _look_up_counts(blocks, count_table, summary), summary
            ),
        )

    def score(self, docs: DataFrame, block_bytes: int = 8_000_000) -> DataFrame:
        blocks = _blocks(docs, False, block_bytes)
        return _score_documents(
            blocks,
            _look_up_counts(blocks, self.counts, self.summary),
            self.weights,
            self.summary,
        )

    def save(self, path: str) -> None:
        self.counts.write.parquet(f"{path}/counts")
        self.weights.write.parquet(f"{path}/weights")
        filesystem.write_text_atomically(
            self.counts.sparkSession,
            f"{path}/summary.json",
            json.dumps(asdict(self.summary)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        summary = ModelSummary(
            **json.loads(filesystem.read_text(spark, f"{path}/summary.json"))
        )
        return cls(
            summary,
            spark.read.parquet(f"{path}/counts"),
            spark.read.parquet(f"{path}/weights"),
        )
