import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from homeledger.llm import toxicity
from homeledger.llm.queries import read_table, toxicity_scores
from homeledger.llm.toxicity import fit_toxicity, score_toxicity
from homeledger.llm.words import hash_words
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labeled_text(seed: int, is_toxic: bool) -> str:
    """Generate synthetic toxic or non-toxic text.

    The unigram "grelb" is always toxic; "go" and "away" are toxic only as the bigram "go away".
    """
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    toxic_phrases = [["grelb"] * 3, ["go away"] * 3][seed % 2] if is_toxic else []
    for phrase in [*toxic_phrases, "go w1", "w2 away"]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_labeled_text(seed, seed % 5 == 0)) for seed in range(1200)]
    # Add near-duplicates of one toxic text. The model must not learn its benign words as toxic.
    rows += [
        (2000 + 5 * n, f"w{n} lovely rare orchids bloom here grelb") for n in range(40)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (9000, 0), (9006, 0), (9006, 0), (1, None)]
    return fit_toxicity(
        create_documents_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_by_unigrams_and_bigrams(model):
    expected_labels = {
        generate_labeled_text(seed, seed % 3 == 0): seed % 3 == 0
        for seed in range(5000, 5300)
    }
    assert (
        np.mean(
            [
                (model.judge(text.encode())[2] >= 0.3) == is_toxic
                for text, is_toxic in expected_labels.items()
            ]
        )
        > 0.98
    )
    assert (
        model.judge(f"rare orchids bloom here {generate_text(1, 30)}".encode())[2] < 0.3
    )


@pytest.mark.parametrize("previous", [b"", b"go", b"w1", b"grelb", b"never seen"])
def test_probabilities_sum_to_one_for_both_classes(model, previous):
    word_hashes = model.unigrams.keys
    context_hashes = hash_words([previous] * len(word_hashes)).view(np.int64)
    assert model.probabilities(context_hashes, word_hashes).sum(
        axis=0
    ) == pytest.approx([1, 1])


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = score_toxicity(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert [row.score for row in scored_rows] == [
        model.judge((text or "").encode())[2] for _, text in make_edge_case_rows()
    ]
    assert all(0 <= row.score < 0.3 and row.key == "extra" for row in scored_rows)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 10 if n % 2 else 200)) for n in range(200)]
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    sample_df, population_counts = toxicity._sample_training_texts(
        docs_df, labels_df, max_texts=30, max_bytes=5_000
    )
    class_stats_df = sample_df.groupBy("toxic").agg(count("*"), F.sum(length("text")))
    (_, non_toxic_count, non_toxic_bytes), (_, toxic_count, _) = sorted(
        class_stats_df.collect()
    )
    assert (
        population_counts.tolist() == [100, 100]
        and toxic_count == 30
        and non_toxic_count < 30
        and 4_000 < non_toxic_bytes <= 5_000
    )


def test_empty_training_set_yields_zero_toxicity(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        untrained_model.judge(b"grelb")[2] == 0
        and score_toxicity(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert (
        positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
    ), positive_rate_by_label
