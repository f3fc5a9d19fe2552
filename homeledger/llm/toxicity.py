"""Toxicity classifier that compares two Kneser-Ney bigram models, trained on toxic and ordinary texts respectively.

    P(w | v) = max(c(v w) - D, 0) / c(v) + gamma(v) P(w)
    P(w)     = max(k(w) - D, 0) / k + gamma S(w)

c is the per-class bigram count and k(w) the continuation count: the number of distinct words preceding w in that class.
S is a shared backoff distribution, built from the continuation counts discounted from both classes. An n-gram that is
too rare to be discriminative is fully discounted, so both models smooth it the same way and noise does not overwhelm
the signal in long texts. Each gamma equals the discounted probability mass, so both models are proper distributions.

A text's margin is the difference between its two per-token log-likelihoods. A logistic curve, fitted on held-out
labelled texts, calibrates the margin to a probability.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    log,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from homeledger.execution import (
    materialize,
    scratch_scope,
    self_contained,
    register_module_by_value,
)
from homeledger.llm.rows import make_row_udf, with_struct_fields
from homeledger.llm.words import hash_words, split_terms, text_bytes, text_or_empty

register_module_by_value(__name__)

DISCOUNT = 0.75

# An n-gram is discriminative if its G-test statistic reaches MIN_EVIDENCE (p = 0.0001) and it is at least MIN_RATIO
# times as frequent in one class as in the other.
MIN_EVIDENCE = 15.1
MIN_RATIO = 4

# One in every HOLDOUT_FOLDS texts is held out of the n-gram counts and used for calibration.
HOLDOUT_FOLDS = 5

CLASSES = ("ordinary", "toxic")

# Odd multiplier with well-mixed bits, used to combine two word hashes into one bigram key.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def _tokens(text: bytes) -> np.ndarray:
    """Return the text's term hashes, with a boundary token at each end."""
    return hash_words([b"", *split_terms(text), b""]).view(np.int64)


class _ClassLookupTable:
    """Lookup table mapping each key to one value per class, with a default for missing keys."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: np.ndarray | float
    ):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.vstack([values[order], np.broadcast_to(default, len(CLASSES))])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self.keys.searchsorted(keys)
        return self.values.take(
            np.where(self.keys[indices] == keys, indices, -1), axis=0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and their calibration parameters. Model size is bounded by the training sample size."""

    bigrams: _ClassLookupTable
    backoffs: _ClassLookupTable
    unigrams: _ClassLookupTable
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for each class."""
        return (
            self.bigrams[previous * _HASH_MULTIPLIER + words]
            + self.backoffs[previous] * self.unigrams[words]
        )

    def judge(self, text: bytes) -> tuple[float, float, float]:
        """Return the text's per-token log-likelihood under each class and the probability that it is toxic."""
        tokens = _tokens(text)
        ordinary, toxic = (
            np.log(self.probabilities(tokens[:-1], tokens[1:])).mean(axis=0).tolist()
        )
        return (
            ordinary,
            toxic,
            (1 + math.tanh((self.slope * (toxic - ordinary) + self.intercept) / 2)) / 2,
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a hash-based sample of distinct labelled texts within both limits, and the class sizes before sampling."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    texts = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    sizes = (
        texts.selectExpr("doc_id", "text_hash", "octet_length(text) AS size")
        .distinct()
        .join(valid_labels, "doc_id")
    )
    sizes = sizes.groupBy("text_hash").agg(
        F.max("toxic").alias("toxic"), F.max("size").alias("size")
    )
    sizes = materialize(sizes, "labelled")
    selected, class_sizes = [], []
    for toxic in range(len(CLASSES)):
        class_rows, remaining_bytes, sampled_hashes = (
            sizes.filter(col("toxic") == toxic),
            max_bytes,
            [],
        )
        for row in class_rows.orderBy("text_hash").take(max_texts):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sampled_hashes.append(row.text_hash)
        selected += [
            (text_hash, toxic, i % HOLDOUT_FOLDS == 0)
            for i, text_hash in enumerate(sampled_hashes, 1)
        ]
        class_sizes.append(class_rows.count())
    selected = docs.sparkSession.createDataFrame(
        selected, "text_hash long, toxic int, held_back boolean"
    )
    sample = (
        texts.join(broadcast(selected), "text_hash")
        .drop("doc_id")
        .dropDuplicates(["text_hash"])
    )
    return materialize(sample, "sample"), np.array(class_sizes)


def _aggregate_per_class(suffix: str, agg_func, column: str) -> list[Column]:
    return [
        zeroifnull(agg_func(when(col("toxic") == toxic, col(column)))).alias(
            f"{label}_{suffix}"
        )
        for toxic, label in enumerate(CLASSES)
    ]


@self_contained
def _bigram_counts(sample: DataFrame) -> DataFrame:
    """Return the ``count``, support (``witnesses``) and one example ``text`` hash for each class and bigram.

    Support counts distinct texts, taking one text per distinct word preceding the bigram. This prevents a passage
    duplicated across texts, or repetition within one text, from making an n-gram look typical of a class.
    """
    tokenize_udf = make_row_udf(_tokens, "array<long>")
    trigrams = (
        sample.select("toxic", "text_hash", tokenize_udf(text_bytes()).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("at", "word"))
        .filter("at IS DISTINCT FROM 0")
        .groupBy(
            "toxic",
            expr("get(tokens, at - 2)"),
            expr("get(tokens, at - 1) AS previous"),
            "word",
        )
        .agg(count("*").alias("count"), F.min("text_hash").alias("text"))
    )
    return trigrams.groupBy("toxic", "previous", "word").agg(
        F.sum("count").alias("count"),
        count_distinct("text").alias("witnesses"),
        F.min("text").alias("text"),
    )


def _is_discriminative(type_counts: np.ndarray) -> Column:
    """Test whether an n-gram's support is out of proportion to ``type_counts``, the distinct bigrams per class."""
    shares = ((type_counts + 1) / (type_counts + 1).sum()).tolist()
    observed = [col(f"{label}_witnesses") for label in CLASSES]
    rates = [support / share for support, share in zip(observed, shares)]
    g_statistic = 2 * sum(
        support * zeroifnull(log(rate / sum(observed)))
        for support, rate in zip(observed, rates)
    )
    return (g_statistic >= MIN_EVIDENCE) & (
        greatest(*rates) >= MIN_RATIO * least(*rates)
    )


def _collect_counts(counts: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect ``columns`` as arrays, followed by a count matrix with one column per class. Bounded by sample size."""
    table = counts.select(*columns, *(f"{label}_count" for label in CLASSES)).toArrow()
    arrays = [column.to_numpy() for column in table.columns]
    return [*arrays[: len(columns)], np.column_stack(arrays[len(columns) :])]


def _fit_language_models(sample: DataFrame) -> tuple[ToxicityModel, int]:
    """Fit both language models and return the uncalibrated model and the number of training tokens."""
    bigrams = _bigram_counts(sample)
    count_aggs = _aggregate_per_class("count", F.sum, "count")
    continuation_aggs = _aggregate_per_class("count", count, "previous")
    type_counts = np.array(bigrams.agg(*continuation_aggs).first())

    words = bigrams.groupBy("word").agg(
        *continuation_aggs, *_aggregate_per_class("witnesses", count_distinct, "text")
    )
    word, discriminative, counts = _collect_counts(
        words.withColumn("telling", _is_discriminative(type_counts)), "word", "telling"
    )
    retained = np.maximum(counts - DISCOUNT, 0) * discriminative[:, None]
    pooled = (counts - retained).sum(axis=1)
    # Add one pseudocount to each class and to the shared pool for out-of-vocabulary words.
    per_pooled_count = (1 - retained.sum(axis=0) / (type_counts + 1)) / (
        pooled.sum() + 1
    )
    unigrams = _ClassLookupTable(
        word,
        retained / (type_counts + 1) + np.outer(pooled, per_pooled_count),
        per_pooled_count,
    )

    context, totals = _collect_counts(
        bigrams.groupBy("previous").agg(*count_aggs), "previous"
    )
    pairs = bigrams.groupBy("previous", "word").agg(
        *count_aggs, *_aggregate_per_class("witnesses", F.sum, "witnesses")
    )
    previous, word, counts = _collect_counts(
        pairs.filter(_is_discriminative(type_counts)), "previous", "word"
    )
    retained = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        _ClassLookupTable(context, totals, 0)[previous], 1
    )
    context, context_indices = np.unique(previous, return_inverse=True)
    backoffs = np.ones((len(context), len(CLASSES)))
    np.subtract.at(backoffs, context_indices, retained)
    return (
        ToxicityModel(
            _ClassLookupTable(previous * _HASH_MULTIPLIER + word, retained, 0),
            _ClassLookupTable(context, backoffs, 1),
            unigrams,
        ),
        totals.sum(),
    )


def _fit_logistic_curve(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray, mean_length: float
) -> np.ndarray:
    """Fit the slope and intercept with Newton's method, reweighting the classes to match ``class_sizes``.

    The fit is regularized toward Bayes' rule for a text of ``mean_length``. This prior dominates on small samples.
    """
    weights = (
        (class_sizes / class_sizes.sum())[labels]
        * len(labels)
        / np.bincount(labels, minlength=2)[labels]
    )
    features = np.column_stack([margins * mean_length, np.ones(len(margins))])
    prior = np.array([1, math.log(class_sizes[1] / class_sizes[0])])
    penalty = np.array([1, 0.01])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
            + penalty @ (coefs - prior) ** 2 / 2
        )

    coefs = prior
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + penalty * (coefs - prior)
        step = np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + np.diag(penalty),
            gradient,
        )
        candidates = (coefs - step / 2**halvings for halvings in range(20))
        coefs = min(
            [coefs, *(candidate for candidate in candidates if candidate[0] > 0)],
            key=loss,
        )
    return coefs * [mean_length, 1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 16_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The model is collected and broadcast, so it is trained on a sample of at most ``max_texts`` distinct texts and
    ``max_bytes`` of text per class. Null labels and null ids are ignored, null text is treated as empty, duplicate
    texts and rows count once, and a text with conflicting labels is treated as toxic. Every score is 0 if there are
    no toxic examples, and 1 if there are only toxic examples.
    """
    with scratch_scope():
        sample, class_sizes = _sample_training_texts(docs, labels, max_texts, max_bytes)
        train_df = sample.filter("NOT held_back")
        model, token_count = _fit_language_models(train_df)
        if not class_sizes.all():
            return replace(model, intercept=math.inf if class_sizes[1] else -math.inf)
        holdout = score_toxicity(sample.filter("held_back"), model)
        holdout = holdout.selectExpr(
            "toxic_log_likelihood - ordinary_log_likelihood AS margin", "toxic"
        ).toArrow()
        mean_length = max(1, token_count) / max(1, train_df.count())
    slope, intercept = _fit_logistic_curve(
        holdout["margin"].to_numpy(),
        holdout["toxic"].to_numpy(),
        class_sizes,
        mean_length,
    )
    return replace(model, slope=float(slope), intercept=float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add per-token ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, and a ``score`` between 0 and 1.

    Scoring uses only the text, without truncation or a shuffle, so identical texts get identical scores. Null text
    is scored as empty text, using just the end token. Empty input produces an empty result.
    """
    schema = "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    return with_struct_fields(docs, make_row_udf(model.judge, schema)(text_bytes()))
