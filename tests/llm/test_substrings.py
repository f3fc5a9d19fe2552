from collections import Counter
from hashlib import sha256

import pytest

from homeledger.llm.queries import substring_dedup
from homeledger.llm.substrings import drop_repeated_passages
from tests.llm.corpus import create_documents_df, generate_text, check_rows_equal


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, doc_ngrams):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(duplicate_positions), b" ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (*fields, sha256(text).hexdigest())
        for *fields, text in brute_force_substring_dedup(corpus_rows, 35)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert check_rows_equal(substring_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("window, max_stretches", [(1, 4_096), (7, 12)])
def test_removes_overlapping_periodic_and_high_frequency_passages(
    spark, window, max_stretches
):
    rows = [
        (seed % 40, generate_text(seed, seed * 3, vocabulary=7)) for seed in range(60)
    ]
    rows += [
        (60, "x " * 8),
        (61, "y " * 7),
        (62, "p q " * 4 + "p"),
        (63, "A b c d e f g"),
        (64, "a b c d e f g"),
    ]
    rows += [
        (None, "h i\nj\tk l  m n o"),
        (None, "h i j k l m n"),
        (65, None),
        (66, ""),
    ]
    result = drop_repeated_passages(
        create_documents_df(spark, rows),
        window,
        shard_size=40,
        max_stretches=max_stretches,
    )
    expected = [
        (*fields, text.decode(), "extra")
        for *fields, text in brute_force_substring_dedup(rows, window)
    ]
    assert check_rows_equal(
        result, expected, "doc_id", "n_words", "n_removed", "kept_text", "row"
    )


def test_handles_empty_input(spark):
    assert drop_repeated_passages(create_documents_df(spark, [])).collect() == []
