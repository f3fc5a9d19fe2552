"""SentencePiece encoding that samples several distinct segmentations of each text, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k without replacement
(Kool, van Hoof and Welling, 2019). A* search over the lattice finds them without enumerating the rest: a prefix's
priority is the maximum perturbed score of its completions, which is itself Gumbel distributed. The best child inherits
that priority, so the search descends directly to the end of the text and pushes the other children onto the agenda (a
priority queue), with noise truncated below their parent's. The descents are vectorized across all texts in a batch.
"""

import math
from bisect import insort
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, forall, lit, when, xxhash64

from homeledger.execution import register_module_by_value
from homeledger.llm.pieces import Lattice, Vocabulary
from homeledger.llm.rows import split_by_text_size, concat_ranges
from homeledger.llm.words import text_bytes

register_module_by_value(__name__)

# Approximate bytes of text whose lattice a task holds in memory at a time.
BATCH_BYTES = 2_000_000

# Number of path steps whose branches are added to the agenda at a time.
STEPS_AT_ONCE = 48

# Below exp(-37), 1 - exp(-x) is indistinguishable from x in double precision.
_NEGLIGIBLE_LOG_GAP = 37

_SAMPLE_SCHEMA = "sample int, token_ids array<int>, n_tokens long, log_probability double, round_trip boolean"


def _truncate_gumbel(score: float, upper_bound: float) -> float:
    """Convert a Gumbel sample into one truncated at ``upper_bound``."""
    return min(score, upper_bound) - math.log1p(math.exp(-abs(score - upper_bound)))


def _condition_on_maximum(scores: np.ndarray, maximum: float) -> np.ndarray:
    """Condition independent Gumbel samples on having the given ``maximum``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(
            -maximum, np.log(-np.expm1(scores - scores.max())) - scores
        )


class _Search:
    """A* search for one text. The agenda holds ``(priority, prefix edges)``, best first, pruned to the usable entries."""

    def __init__(self, seed: int, samples: int):
        self.random = np.random.default_rng(seed % 2**64)
        self.room = samples
        self.agenda = [(self.random.gumbel(), np.empty(0, np.int32))]

    def pop(
        self, lattice: Lattice, forced_edges: np.ndarray, uniforms: np.ndarray
    ) -> None:
        """Pop the best prefix and fill this text's ``forced_edges`` and ``uniforms`` for the next descent."""
        self.priority, self.beginning = self.agenda.pop(0)
        lengths = lattice.length.take(self.beginning)
        forced_edges[lengths.cumsum() - lengths] = self.beginning
        self.random.random(out=uniforms)

    def expand(self, lattice: Lattice, path: np.ndarray) -> float:
        """Add the unexplored branches along ``path`` to the agenda, and return the path's log probability.

        Everything after the current chunk of steps is perturbed as one node, and expanded only if it could enter the
        agenda. Its children's scores are then shifted so that their maximum equals the score sampled for it.
        """
        prefix_log_probs = np.concatenate(
            [[0], lattice.log_probability.take(path).cumsum()]
        )
        maximum = None
        for start in range(len(self.beginning), len(path), STEPS_AT_ONCE):
            path_edges = path[start : start + STEPS_AT_ONCE]
            nodes = lattice.source.take(path_edges)
            stop = start + len(path_edges)
            degrees = lattice.degree.take(nodes)
            edges = concat_ranges(lattice.first.take(nodes), degrees)
            steps = np.arange(start, stop).repeat(degrees)
            is_off_path = edges != path_edges.repeat(degrees)
            edges = edges[is_off_path]
            steps = steps[is_off_path]
            perturbed = (
                prefix_log_probs.take(steps)
                + lattice.log_probability.take(edges)
                + self.random.gumbel(size=len(edges))
            )
            tail_score = self.random.gumbel(prefix_log_probs[stop])
            if maximum is not None:
                *shifted, tail_score = _condition_on_maximum(
                    np.append(perturbed, tail_score), maximum
                )
                perturbed = np.array(shifted)
            for i in perturbed.argsort()[::-1]:
                if not self._has_room_for(
                    priority := _truncate_gumbel(perturbed.item(i), self.priority)
                ):
                    break
                branch = np.concatenate([path[: steps[i]], edges[i : i + 1]])
                insort(self.agenda, (priority, branch), key=lambda entry: -entry[0])
                del self.agenda[self.room :]
            if not self._has_room_for(_truncate_gumbel(tail_score, self.priority)):
                break
            maximum = tail_score
        self.room -= 1
        return prefix_log_probs[-1]

    def _has_room_for(self, priority: float) -> bool:
        return len(self.agenda) < self.room or priority > self.agenda[-1][0]

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log probability that a segmentation's perturbed score exceeds the best left on the agenda."""
        gap = log_probability - self.agenda[0][0] if self.agenda else math.inf
        return (
            gap
            if gap < -_NEGLIGIBLE_LOG_GAP
            else math.log(-math.expm1(-math.exp(min(gap, _NEGLIGIBLE_LOG_GAP))))
        )


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int, alpha: float
) -> list[pa.RecordBatch]:
    lattice = Lattice(batch["text"].to_pylist(), vocabulary, alpha)
    searches = [_Search(seed, samples) for seed in batch["seed"].to_pylist()]
    spans = [slice(*bounds) for bounds in pairwise(lattice.text_bounds)]
    uniforms = np.zeros(lattice.text_bounds[-1])
    draws = []
    while len(draws) < samples and (
        rows := [row for row, search in enumerate(searches) if search.agenda]
    ):
        forced_edges = np.full(len(uniforms), -1, np.int32)
        for row in rows:
            searches[row].pop(lattice, forced_edges[spans[row]], uniforms[spans[row]])
        edges, bounds = lattice.descend(forced_edges, uniforms)
        token_ids = pa.ListArray.from_arrays(bounds, lattice.piece.take(edges))
        token_ids = token_ids if len(rows) == len(searches) else token_ids.take(rows)
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "sample": np.full(len(rows), len(draws), np.int32),
            "token_ids": token_ids,
            "n_tokens": np.diff(bounds)[rows],
            "log_probability": [
                searches[row].expand(lattice, edges[bounds[row] : bounds[row + 1]])
                for row in rows
            ],
            "round_trip": pc.equal(
                vocabulary.decode(token_ids), batch["text"].take(rows)
            ),
        }
        draws.append((rows, columns))
    for rows, columns in draws:
        columns["log_inclusion"] = [
            searches[row].log_inclusion(p)
            for row, p in zip(rows, columns["log_probability"])
        ]
    return [pa.record_batch(columns) for _, columns in draws]


def _sample_partition(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, BATCH_BYTES):
        yield from _sample_batch(batch, **settings)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations per text, one row each. A smaller ``alpha`` increases diversity.

    The columns are ``doc_id``, ``sample`` (zero-based draw order), ``token_ids``, ``n_tokens``, ``log_probability``,
    ``round_trip`` (whether the ids decode to the original text) and ``log_inclusion``. Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates of sums over all segmentations. Texts are encoded
    in full and are not normalised.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so task retries are deterministic, duplicate rows get
    the same samples, and a null id is treated like any other key. Equally probable segmentations are equally likely to
    be drawn. A text with fewer than ``samples`` segmentations returns all of them; a null or empty text has only the
    empty segmentation. Other columns are ignored, and empty input produces an empty result.
    """
    if samples < 1:
        raise ValueError(f"The number of samples must be positive, not {samples}")
    row_seed = xxhash64(lit(seed).cast("long"), col("doc_id").cast("string"))
    return docs.select(
        "doc_id", row_seed.alias("seed"), text_bytes().alias("text")
    ).mapInArrow(
        partial(_sample_partition, vocabulary=vocabulary, samples=samples, alpha=alpha),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SAMPLE_SCHEMA}, log_inclusion double",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``text``, which is null if the array is null or contains a null or out-of-range id.

    Control pieces and the unknown piece decode to the empty string.
    """
    is_valid = forall(
        "token_ids", lambda token: token.between(0, len(vocabulary.surfaces) - 1)
    )
    decode_udf = arrow_udf(lambda token_ids: vocabulary.decode(token_ids), "binary")
    text = decode_udf(when(is_valid, col("token_ids")).otherwise(array()))
    return encoded_df.withColumn("text", when(is_valid, text.cast("string")))
