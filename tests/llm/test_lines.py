from collections import defaultdict
from hashlib import sha256

from homeledger.llm.lines import drop_common_lines
from homeledger.llm.queries import line_dedup
from tests.llm.corpus import create_documents_df, check_rows_equal


def brute_force_line_dedup(rows, min_length, min_documents):
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(doc_ids - {None}, default=None)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_line_dedup(corpus_rows, 40, 5)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert check_rows_equal(line_dedup(spark, corpus_dir), expected)


def test_handles_thresholds_normalization_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "menu\nabc\nÉÉÉÉ\n😀😀😀\nonly two"),
        (2, " MENU\x0b\r\nabc\néééé\n😀😀😀\nonly two\nonly two"),
        (2, "menu\nonly two\nother text"),
        (3, "Menu\nabc\nmenu\néééé\n😀😀😀\n"),
        (None, "menu"),
        (None, "menu"),
        (0, "menu\nx\n" * 20_000),
        (4, None),
        (5, ""),
    ]
    result = drop_common_lines(
        create_documents_df(spark, rows), min_length=4, min_documents=3
    )
    expected = [(*row, "extra") for row in brute_force_line_dedup(rows, 4, 3)]
    assert [row[2] for row in expected] == [1, 1, 1, 0, 1, 1, 20_000, 0, 0]
    assert check_rows_equal(
        result, expected, "doc_id", "n_lines", "n_dropped", "kept_text", "line"
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(create_documents_df(spark, [])).collect() == []
