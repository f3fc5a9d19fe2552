import random
import re
from re import _constants as kinds
from re import _parser as parser

import pytest

from homeledger.llm.license_rules import RULES, Rule
from homeledger.llm.licenses import LicenseScanner, scan_licenses
from homeledger.llm.queries import license_scan
from tests.llm.corpus import create_documents_df, check_rows_equal
from tests.llm.test_decontamination import tokenize

SCANNER = LicenseScanner(RULES)


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return sorted({label for _, _, label, _, _ in scanner.scan(text.encode())[1]})


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    generators = {
        kinds.LITERAL: chr,
        kinds.NOT_LITERAL: lambda _: "z",
        kinds.CATEGORY: lambda _: "4",
        kinds.IN: lambda members: generate_matching_text([rng.choice(members)], rng),
        kinds.BRANCH: lambda branch: generate_matching_text(rng.choice(branch[1]), rng),
        kinds.MAX_REPEAT: lambda repeat: generate_matching_text(repeat[2], rng)
        * rng.randint(repeat[0], min(repeat[1], 3)),
    }
    generators[kinds.MIN_REPEAT] = generators[kinds.MAX_REPEAT]
    return "".join(generators[opcode](value) for opcode, value in pattern)


def test_rule_examples_pass_keyword_prefilter_and_get_expected_label():
    assert len(RULES) > 300
    rng = random.Random(0)
    for rule in RULES:
        for text in {
            generate_matching_text(parser.parse(rule.pattern), rng) for _ in range(40)
        }:
            assert re.fullmatch(rule.pattern, text) and set(rule.keywords) & set(
                text.split()
            ), (rule, text)
            assert rule.label in labels(text) if rule.label else not labels(text), (
                rule,
                text,
            )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("GNU Lesser General\nPublic License, version 3.", ["lgpl-3"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2-or-later"]),
        ("This is not licensed under the GNU General Public License.", []),
        ("Dual-licensed: ISC License or MPL 2.0", ["dual-licensed", "isc", "mpl-2"]),
        ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        (
            "Copyright © 2020 Someone. All Rights Reserved",
            ["all-rights-reserved", "copyright-notice"],
        ),
        ("They submit licenses to the Apache county office at MIT.", []),
    ],
)
def test_resolves_overlapping_matches(text, expected):
    assert labels(text) == expected


def test_resolves_overlaps_by_priority_containment_and_rule_order():
    patterns = {
        "first": "a b c",
        "same": "a b c",
        "inside": "b c",
        "across": "c d",
        "top": "d e",
    }
    scanner = LicenseScanner(
        [
            Rule(label, (text[0],), text, 1 + (label == "top"), 1.0)
            for label, text in patterns.items()
        ]
    )
    assert labels("a b c d", scanner) == ["across", "first"]
    assert labels("a b c d e", scanner) == ["first", "top"]


def test_query_matches_brute_force_for_common_notices(spark, corpus_dir, corpus_rows):
    notices = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    notices = {label: tokenize(phrase) for label, phrase in notices.items()}

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        positions = range(len(words))
        matches = [
            (pos, label)
            for label, tokens in notices.items()
            for pos in positions
            if words[pos : pos + len(tokens)] == tokens
        ]
        starts = [pos for pos, _ in matches]
        base_labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            base_labels,
        )

    result = license_scan(spark, corpus_dir)
    assert check_rows_equal(
        result.drop("labels", "score"),
        [build_expected_row(*row) for row in corpus_rows],
    )
    assert all(
        row.base_labels in row.labels and bool(row.labels) == (0 < row.score <= 1)
        for row in result.collect()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "x under the MIT license; " * 20_000)]
    scanned_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(detections)", "score", "row"
    )
    expected_blank_rows = [(doc_id, 0, 0, 0.0, "extra") for doc_id in (None, 1, 1)]
    assert check_rows_equal(
        scanned_df, [*expected_blank_rows, (2, 100_000, 20_000, 0.9, "extra")]
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
