import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import to_json

from homeledger import execution
from homeledger.llm import decontamination
from homeledger.llm.decontamination import build_index, find_benchmark_passages
from homeledger.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    check_rows_equal,
)
from tests.support import read_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]] |= {item_id} - {None}
    return ngram_index


def brute_force_contamination(rows, items, window):
    ngram_index = build_ngram_index(items, window)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), item_ids


def test_query_matches_brute_force_without_python_udfs(
    spark, corpus_dir, corpus_rows, capsys
):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            corpus_rows, items, 10
        )
    ]
    result = benchmark_contamination(spark, corpus_dir)
    assert any(row[-1] for row in expected) and check_rows_equal(
        result.drop("n_proximity_matches"), expected
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_exact_and_proximity_matches_with_saved_index_and_no_broadcast(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 0)
    rows = [
        (seed % 25 or None, generate_text(seed, seed * 2, vocabulary=9))
        for seed in range(40)
    ]
    rows += [
        (50, None),
        (51, "The quick, BROWN fox"),
        (51, "The quick, BROWN fox"),
        (52, "quick the red brown fox"),
    ]
    items = [
        (1, generate_text(100, 9, 9)),
        (1, generate_text(100, 9, 9)),
        (10, "w7 w8"),
        (None, "w6"),
        (3, None),
        (4, "!"),
        (5, "zz"),
    ]
    items += [(6, "the quick brown fox"), (7, "the quick brown fox")]
    docs = create_documents_df(spark, rows)
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_benchmark_passages(
        docs, benchmark, window=4, slop=2, lists=3, index=index
    ).collect()

    summaries = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in result
    )
    assert summaries == Counter(
        (*counts, tuple(sorted(ids)))
        for *counts, ids in brute_force_contamination(rows, items, 4)
    )
    word_counts = Counter(word for _, text in rows for word in tokenize(text))
    for row in result:
        words, expected = tokenize(row.text), []
        for phrase, ids in build_ngram_index(items, 4).items():
            rarest_offset = phrase.index(min(phrase, key=word_counts.__getitem__))
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(words)
                if word == phrase[rarest_offset]
            ):
                slop_windows = (
                    words[max(pos - 2, 0) : max(pos + 3, 0)]
                    for pos in range(start, start + len(phrase))
                )
                if all(
                    word in slop_window
                    for word, slop_window in zip(phrase, slop_windows)
                ):
                    expected.append(
                        (
                            start,
                            len(phrase),
                            words[start : start + len(phrase)] == phrase,
                            sorted(ids),
                        )
                    )
        assert list(map(tuple, row.matches)) == sorted(expected)
    assert [
        (len(row.matches), row.contaminated) for row in result if row.doc_id == 52
    ] == [(1, False)]


def test_search_skips_sorting_postings_and_matches_sorted_index(
    spark, monkeypatch, tmp_path, capsys
):
    built_indexes = []

    def build_index_spy(*args, **kwargs):
        built_indexes.append(build_index(*args, **kwargs))
        return built_indexes[-1]

    monkeypatch.setattr(decontamination, "build_index", build_index_spy)
    items = [
        (1, generate_text(6, 12)),
        (2, generate_text(8, 12)),
        (None, generate_text(9, 12)),
        (3, "la la la"),
        (4, None),
    ]
    docs = create_documents_df(spark, make_edge_case_rows())
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_benchmark_passages(docs, benchmark, window=4)
    (postings,) = built_indexes
    postings.explain()
    assert not re.search("Sort|Exchange", capsys.readouterr().out)

    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    columns = ("doc_id", "text", "n_hit", to_json("matches"))
    expected = (
        find_benchmark_passages(docs, benchmark, window=4, lists=1, index=index)
        .select(*columns)
        .collect()
    )
    assert {None, 9006, 9007, -3} <= {row.doc_id for row in expected if row.n_hit}
    assert check_rows_equal(result, map(tuple, expected), *columns)


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        spark.createDataFrame(items, BENCHMARK_SCHEMA) for items in ([], [(1, "a b")])
    )
    assert (
        find_benchmark_passages(create_documents_df(spark, []), benchmark).collect()
        == []
    )
    result = find_benchmark_passages(
        create_documents_df(spark, [(1, "a b")]), empty_benchmark
    )
    assert check_rows_equal(result, [(2, 0, False)], "n_words", "n_hit", "contaminated")
