import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from homeledger.llm import segmentation
from homeledger.llm.pieces import DEFAULT_MODEL, Vocabulary
from homeledger.llm.queries import sampled_segmentations
from homeledger.llm.segmentation import decode, sample_segmentations
from tests.llm.corpus import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def compute_segmentation_probabilities(
    text: str, vocabulary: Vocabulary, alpha: float
) -> dict[tuple, float]:
    def enumerate_segmentations(suffix: bytes) -> list[tuple]:
        if not suffix:
            return [()]
        prefix_ends = [
            end
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in vocabulary.spelled
        ]
        return [
            (vocabulary.spelled[suffix[:end]], *tail)
            for end in prefix_ends
            for tail in enumerate_segmentations(suffix[end:])
        ]

    weights = {
        ids: math.exp(alpha * vocabulary.log_weights[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".encode())
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def sample_text_segmentations(
    text: str, n_trials: int, vocabulary: Vocabulary, samples: int, alpha: float
) -> list[dict]:
    batch = pa.record_batch(
        {
            "doc_id": range(n_trials),
            "seed": range(n_trials),
            "text": [text.encode()] * n_trials,
        }
    )
    return pa.Table.from_batches(
        segmentation._sample_batch(batch, vocabulary, samples, alpha)
    ).to_pylist()


def test_samples_small_lattice_exhaustively_with_exact_probabilities(vocabulary):
    expected = compute_segmentation_probabilities("to be", vocabulary, 0.7)
    sampled_rows = sample_text_segmentations(
        "to be", 1, vocabulary, samples=len(expected) + 5, alpha=0.7
    )
    assert len(sampled_rows) == len(expected) and all(
        row["log_inclusion"] == 0 for row in sampled_rows
    )
    assert {
        tuple(row["token_ids"]): math.exp(row["log_probability"])
        for row in sampled_rows
    } == pytest.approx(expected)


@pytest.mark.parametrize("steps_at_once", [1, 48])
def test_distribution_matches_sampling_without_replacement(
    vocabulary, monkeypatch, steps_at_once
):
    monkeypatch.setattr(segmentation, "STEPS_AT_ONCE", steps_at_once)
    n_trials = 6_000
    first_draw_probs = compute_segmentation_probabilities("to be a", vocabulary, 0.15)
    second_draw_probs = {
        ids: sum(
            p * first_draw_probs[ids] / (1 - p)
            for other_ids, p in first_draw_probs.items()
            if other_ids != ids
        )
        for ids in first_draw_probs
    }
    sampled_rows = sample_text_segmentations(
        "to be a", n_trials, vocabulary, samples=3, alpha=0.15
    )
    for rank, probs in enumerate([first_draw_probs, second_draw_probs]):
        observed_counts = Counter(
            tuple(row["token_ids"]) for row in sampled_rows if row["sample"] == rank
        )
        chi_square = sum(
            (observed_counts[ids] - n_trials * p) ** 2 / (n_trials * p)
            for ids, p in probs.items()
        )
        assert chi_square < len(probs) + 4 * math.sqrt(2 * len(probs))
    estimated_mean_tokens = (
        sum(
            math.exp(row["log_probability"] - row["log_inclusion"]) * row["n_tokens"]
            for row in sampled_rows
        )
        / n_trials
    )
    assert estimated_mean_tokens == pytest.approx(
        sum(p * len(ids) for ids, p in first_draw_probs.items()), rel=0.03
    )


def test_query_returns_distinct_samples_decodable_by_sentencepiece(
    spark, corpus_dir, corpus_rows, vocabulary
):
    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    rows = decode(sampled_segmentations(spark, corpus_dir), vocabulary).collect()
    expected = Counter(
        (doc_id, text or "", rank)
        for doc_id, text in corpus_rows
        for rank in range(2 if text else 1)
    )
    assert Counter((row.doc_id, row.text, row.sample) for row in rows) == expected
    segmentations_by_doc = defaultdict(set)
    for row in rows:
        assert (
            row.round_trip
            and model.decode(row.token_ids) == row.text
            and np.isfinite(row.log_inclusion)
        )
        segmentations_by_doc[row.doc_id, row.text].add(tuple(row.token_ids))
    assert all(
        len(segmentations) == 2
        for (_, text), segmentations in segmentations_by_doc.items()
        if text
    )


def test_samples_depend_on_key_and_seed_but_not_row_order(spark, vocabulary):
    def collect_samples(rows, seed=0):
        encoded_df = sample_segmentations(
            create_documents_df(spark, rows), vocabulary, alpha=0.2, seed=seed
        )
        return Counter(
            (row.doc_id, row.sample, tuple(row.token_ids))
            for row in encoded_df.collect()
        )

    rows = [*make_edge_case_rows(), (1, "a" * 5_000), (2, "a" * 5_000)]
    assert (
        (samples := collect_samples(rows))
        == collect_samples(rows[::-1])
        != collect_samples(rows, seed=1)
    )
    assert len({ids for doc_id, _, ids in samples if doc_id in (1, 2)}) == 4


def test_handles_invalid_token_ids_and_empty_input(spark, vocabulary):
    token_id_lists = [
        None,
        [],
        [1, vocabulary.spelled[b" the"], 2],
        [None],
        [-1],
        [32_000],
    ]
    decoded_df = decode(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "the",
        None,
        None,
        None,
    ]
    assert (
        sample_segmentations(create_documents_df(spark, []), vocabulary).collect() == []
    )
