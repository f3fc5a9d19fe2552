import random

import pytest
from xxhash import xxh64_intdigest

from homeledger.llm.queries import simhash_groups
from homeledger.llm.simhash import drop_near_duplicates, fingerprint_components
from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    generate_text,
    check_rows_equal,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    doc_ids = [doc_id for doc_id, _ in corpus_rows]
    fingerprints = [reference_simhash(text) for _, text in corpus_rows]
    components = find_connected_components(
        len(fingerprints),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2,
    )
    component_ids = [
        min({doc_ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    expected = zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert check_rows_equal(simhash_groups(spark, corpus_dir).drop("kept"), expected)


@pytest.mark.parametrize("max_distance, max_list", [(2, 3), (5, 2_048), (7, 2_048)])
def test_bucket_splitting_preserves_connected_components(spark, max_distance, max_list):
    rng, fingerprints = random.Random(1), [
        0,
        2**64 - 1,
        *(random.Random(n).getrandbits(64) for n in range(30)),
    ]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [value - 2**63 for value in set(fingerprints)]
    components = find_connected_components(
        len(fingerprints),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= max_distance,
    )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    labels = dict(
        fingerprint_components(fingerprints_df, max_distance, max_list).collect()
    )
    actual_components = {
        frozenset(value for value in labels if labels[value] == label)
        for label in set(labels.values())
    }
    assert actual_components == {
        frozenset(fingerprints[member] for member in component)
        for component in components
        if len(component) > 1
    }


def test_retains_exactly_one_row_per_duplicate_group(spark, capsys):
    text = generate_text(1, 3000, 10**6)
    other_text = generate_text(2, 80)
    null_id_text = generate_text(3, 80)
    assert (
        reference_simhash(text) ^ reference_simhash(f"{text} more")
    ).bit_count() <= 2
    rows = [
        (5, text),
        (4, f"{text} more"),
        (None, text.upper()),
        (6, other_text),
        (6, other_text),
        (8, None),
        (9, " "),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, null_id_text), (None, null_id_text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert check_rows_equal(
        deduplicated_df,
        [(4, f"{text} more"), (6, other_text), (8, None), (None, null_id_text)],
        "doc_id",
        "text",
    )

    # Expect two shuffles: one for the texts and one for the group representatives.
    # Duplicate rows must be dropped before the texts are shuffled.
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.index("Exchange") < plan.index(
        "row_number(), 1, Partial"
    ), plan


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
