"""Rule-based license detection that runs within each partition, without a shuffle.

A keyword prefilter selects a few candidate rules per text, so most texts need no regex matching at all. When
detections overlap, the higher priority wins, and at equal priority a detection contained in another is dropped:
"GNU Lesser General Public License version 3" is ``lgpl-3``, and not also ``gpl-3``, ``lgpl`` and ``gpl``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from homeledger.execution import register_module_by_value
from homeledger.llm.license_rules import RULES, Rule
from homeledger.llm.rows import make_row_udf, with_struct_fields
from homeledger.llm.words import split_terms, text_bytes

register_module_by_value(__name__)

_DETECTION_SCHEMA = "struct<start: long, stop: long, label: string, confidence: double, pinned: boolean>"


class _Detection(NamedTuple):
    start: int
    stop: int
    rule: Rule


def _resolve_overlaps(detections: list[_Detection]) -> Iterator[_Detection]:
    """Yield detections that are pinned or not suppressed by an overlap. Ties are broken by input order."""
    word_priority, max_stop_by_priority = {}, {}
    for detection in sorted(
        detections, key=lambda d: (-d.rule.priority, d.start, -d.stop)
    ):
        start, stop, rule = detection
        is_suppressed = any(
            word_priority.get(pos, rule.priority) > rule.priority
            for pos in range(start, stop)
        )
        if not is_suppressed and stop > max_stop_by_priority.get(rule.priority, 0):
            word_priority.update(dict.fromkeys(range(start, stop), rule.priority))
            max_stop_by_priority[rule.priority] = stop
            yield detection
        elif rule.pinned:
            yield detection


class LicenseScanner:
    """Applies license rules to one text at a time, compiling each pattern lazily on first use."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._compiled = {}
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_id)

    def _matches(self, rule_id: int, normalized: bytes) -> Iterator[_Detection]:
        """Yield a rule's detections. Matches include each word's leading space, so space counts give word offsets."""
        if rule_id not in self._compiled:
            self._compiled[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )".encode()
            )
        start = byte_offset = 0
        for match in self._compiled[rule_id].finditer(normalized):
            start += normalized.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield _Detection(start, start + match[0].count(b" "), self._rules[rule_id])

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and ``(start, stop, label, confidence, pinned)`` for each retained detection."""
        words = split_terms(text)
        rule_ids = sorted(
            {
                rule_id
                for keyword in self._gates.keys() & words
                for rule_id in self._gates[keyword]
            }
        )
        normalized = b" ".join([b"", *words, b""]) if rule_ids else b""
        resolved = _resolve_overlaps(
            [
                match
                for rule_id in rule_ids
                for match in self._matches(rule_id, normalized)
            ]
        )
        return len(words), sorted(
            (start, stop, rule.label, rule.confidence, rule.pinned)
            for start, stop, rule in resolved
            if rule.label
        )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ordered ``detections``, their sorted distinct ``labels``, and ``score`` (highest confidence).

    A detection is ``(start, stop, label, confidence, pinned)``, with zero-based, half-open word offsets. Words are
    runs of letters, digits and non-ASCII characters, so matching ignores case, punctuation and line breaks. If two
    rules of equal priority match the same span, the earlier rule wins.

    Null or empty text has no words, and text without detections scores 0. Texts are never truncated. Only the text
    column is read, so null ids and duplicate rows are scanned like any others. Empty input gives an empty result.
    """
    scan_udf = make_row_udf(
        LicenseScanner(rules).scan,
        f"n_words long, detections array<{_DETECTION_SCHEMA}>",
    )
    return with_struct_fields(docs, scan_udf(text_bytes())).withColumns(
        {
            "labels": array_sort(array_distinct("detections.label")),
            "score": coalesce(array_max("detections.confidence"), lit(0.0)),
        }
    )
