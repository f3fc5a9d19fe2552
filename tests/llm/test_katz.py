import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from homeledger.llm.katz import KatzModel, good_turing_discounts, score_corpus
from homeledger.llm.queries import katz_scores
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), "</s>"]


def ngrams(text, order):
    padded = ["<s>"] * (order - 1) + tokens(text)
    return [
        (tuple(padded[pos - order + 1 : pos]), padded[pos])
        for pos in range(order - 1, len(padded))
    ]


def build_reference_model(texts, order):
    """Fit a reference Katz backoff model and return a function that computes a text's log10 probability."""
    ngram_counts = defaultdict(Counter)
    for context, word in (
        ngram
        for text in texts
        for n in range(1, order + 1)
        for ngram in ngrams(text, n)
    ):
        ngram_counts[context][word] += 1
    count_of_counts = Counter(
        (len(context), count)
        for context, words in ngram_counts.items()
        for count in words.values()
    )
    discounts = [
        good_turing_discounts([count_of_counts[n, count] for count in range(7)])
        for n in range(order)
    ]

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - math.fsum(
            probability(context, word) for word in ngram_counts[context]
        )
        if not context:
            return leftover_mass
        return leftover_mass / (
            1
            - math.fsum(
                probability(context[1:], word) for word in ngram_counts[context]
            )
        )

    context_totals = {context: words.total() for context, words in ngram_counts.items()}

    def probability(context, word):
        if count := ngram_counts[context][word]:
            return (count - discounts[len(context)][min(count, 6)]) / context_totals[
                context
            ]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return lambda text: math.fsum(
        math.log10(probability(*ngram)) for ngram in ngrams(text, order)
    )


def test_discounts_match_published_formula():
    n = [0, 138_741, 25_413, 10_531, 5_997, 3_565, 2_486]
    cutoff_term = 6 * n[6] / n[1]
    adjusted_counts = [
        r * ((r + 1) * n[r + 1] / n[r] / r - cutoff_term) / (1 - cutoff_term)
        for r in range(1, 6)
    ]
    discounts = good_turing_discounts(n)
    assert [r - discounts[r] for r in range(1, 6)] == pytest.approx(adjusted_counts)
    assert sum(n[r] * discounts[r] for r in range(1, 6)) == pytest.approx(n[1])
    assert good_turing_discounts([0] * 7)[1:6] == [0.5] * 5


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, corpus_rows
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    train_texts = [text for doc_id, text in corpus_rows if not is_held_out(doc_id)]
    counts = Counter(token for text in train_texts for token in tokens(text))
    score = build_reference_model(train_texts, 2)
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            ),
            "score": score(text),
        }
        for doc_id, text in corpus_rows
    ]
    assert_same_rows(katz_scores(spark, corpus_dir).drop("perplexity"), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        (seed, generate_text(seed % 50, seed % 37 * 3, vocabulary=60))
        for seed in range(80)
    ] + [(None, None), (81, "new")]
    score = build_reference_model(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    result = score_corpus(
        create_documents_df(spark, rows),
        col("doc_id") % 3 > 0,
        order,
        block_bytes=300,
        shard_ngrams=900,
    )
    assert_same_rows(
        result.select("doc_id", "score"),
        [{"doc_id": doc_id, "score": score(text)} for doc_id, text in rows],
    )


def test_saved_model_assigns_nonzero_probability_to_unseen_texts(spark, tmp_path):
    # "a" is only ever followed by "b", and that bigram is too frequent to be discounted.
    texts = ["a b"] * 9 + ["b c", "c c b", "c d", "d"]
    KatzModel.fit(create_documents_df(spark, enumerate(texts))).save(
        str(tmp_path / "model")
    )
    words = ["a", "b", "c", "d", "unknown"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    scored = KatzModel.load(spark, str(tmp_path / "model")).score(
        create_documents_df(spark, enumerate(eval_texts))
    )
    probabilities = {eval_texts[row.doc_id]: 10**row.score for row in scored.collect()}
    assert probabilities == pytest.approx(
        {text: 10 ** build_reference_model(texts, 2)(text) for text in eval_texts}
    )
    assert min(probabilities.values()) > 0 and sum(probabilities.values()) < 1


def test_empty_corpus_and_empty_training_set(spark):
    assert score_corpus(create_documents_df(spark, [])).collect() == []
    (row,) = score_corpus(
        create_documents_df(spark, [(1, "a b")]), training=False
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
