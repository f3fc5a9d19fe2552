"""Substring deduplication: remove long passages that occur more than once, using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the smallest hash among its word n-grams,
where n is a third of the window size. Identical windows share an anchor, and adjacent windows usually do, so a document
splits into a few runs of windows (``stretches``) with one anchor each. The algorithm has four steps:

1. Count anchors across all documents. A run whose anchor occurs only once cannot contain a repeated window.
2. Verify by exact comparison which windows of the remaining runs are repeated, and merge them into phrases.
3. Compile the repeated phrases into one automaton per shard of anchors, and scan each run with the only automaton that
   can match it. Each document is therefore scanned by only a few automata, regardless of how many there are.
4. Remove the matched spans from the documents.

Hot anchors are replaced by per-window hashes, and identical runs are deduplicated before matching, so frequent passages
and large groups of duplicates do not cause shard skew.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline_outer,
    lit,
    pmod,
    size,
    xxhash64,
)

from homeledger.execution import materialize, self_contained, register_module_by_value
from homeledger.llm.rows import digest, make_row_udf, row_key, join_results
from homeledger.llm.words import hash_words, text_bytes
from homeledger.operators.salting import (
    SALTS_COLUMN,
    join_salted,
    join_lookup,
    add_salt,
    collect_salts,
)

register_module_by_value(__name__)

_WINDOW_RUNS_SCHEMA = "array<struct<anchor: long, start: int, stop: int, weight: int>>"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _find_window_runs(text: bytes, window: int) -> list[tuple[int, int, int, int]]:
    """Return ``(anchor, start, stop, weight)`` for each run of windows sharing an anchor. Bounds are window indices.

    The weight is 2 if the anchor occurs more than once in the text, since a window may then repeat within a single run.
    """
    words = text.split()
    if len(words) < window:
        return []
    ngram_size = max(1, window // 3)
    prefix_sums = np.cumsum(hash_words([b"", *words])).view(np.int64)
    anchors = hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    words_covered = ngram_size
    while step := min(words_covered - ngram_size + 1, window - words_covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        words_covered += step
    bounds = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True])
    anchors, sorted_hashes = anchors[bounds[:-1]], np.sort(hashes)
    weights = np.minimum(
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors),
        2,
    )
    return [
        (anchor, start, min(start + window, stop), weight)
        for anchor, first, stop, weight in zip(
            anchors.tolist(), bounds.tolist(), bounds[1:].tolist(), weights.tolist()
        )
        for start in range(first, stop, window)
    ]


def _extract_passages(
    text: bytes, stretches: list[dict], window: int
) -> list[tuple[int | None, int, bytes]]:
    """Return ``(anchor, start, passage)`` for each run, or for each of its windows if its anchor is null."""
    words, passages = text.split(), []
    for run in stretches:
        anchor, start, stop = run["anchor"], run["start"], run["stop"]
        step = 1 if anchor is None else stop - start
        passages += [
            (anchor, i, b" ".join(words[i : i + step + window - 1]))
            for i in range(start, stop, step)
        ]
    return passages


@self_contained
def _suspect_stretches(docs: DataFrame, window: int, max_stretches: int) -> DataFrame:
    """Return each row's runs that have a repeated anchor. Anchors with a count above ``max_stretches`` become null."""
    find_runs_udf = make_row_udf(
        partial(_find_window_runs, window=window), _WINDOW_RUNS_SCHEMA
    )
    runs = docs.select(
        row_key().alias("row"), find_runs_udf(text_bytes()).alias("stretches")
    )
    runs = materialize(runs.select("row", inline_outer("stretches")), "anchors").filter(
        "anchor IS NOT NULL"
    )
    anchor_counts = runs.groupBy("anchor").agg(F.sum("weight").alias("count"))
    repeated_anchors = materialize(
        anchor_counts.filter("count > 1"), "recurring-anchors"
    )
    hot_anchors = materialize(
        repeated_anchors.filter(col("count") > max_stretches), "crowded-anchors"
    )
    # Only hot anchors can cause skew, so separate them first and use a regular join for the rest.
    flagged_runs = join_lookup(runs, hot_anchors, ["anchor"], ["row", "start"], "left")
    regular_runs = flagged_runs.filter("count IS NULL").join(
        repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
    )
    candidates = regular_runs.unionByName(
        flagged_runs.filter("count IS NOT NULL").withColumn("anchor", lit(None))
    )
    return candidates.groupBy("row").agg(
        expr("array_sort(collect_set(struct(start, stop, anchor))) AS stretches")
    )


@self_contained
def _suspect_passages(docs: DataFrame, window: int, max_stretches: int) -> DataFrame:
    """Return ``row``, ``start``, ``anchor`` and ``passage`` text for every run that may contain a repeated window."""
    extract_udf = make_row_udf(
        partial(_extract_passages, window=window),
        "array<struct<anchor: long, start: int, passage: binary>>",
    )
    candidates = _suspect_stretches(docs, window, max_stretches).hint("shuffle_hash")
    return (
        docs.select(row_key().alias("row"), "text")
        .join(candidates, "row")
        .select("row", inline_outer(extract_udf(text_bytes(), "stretches")))
        .withColumn("anchor", coalesce("anchor", xxhash64("passage")))
    )


def _sliding_windows(words: list[bytes], window: int) -> list[tuple[bytes, ...]]:
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def _recurring_phrases(
    passage_counts: dict[bytes, int], window: int
) -> Iterator[bytes]:
    """Yield the maximal runs of repeated windows in each passage, given the passage counts for one anchor."""
    yield from (
        passage for passage, frequency in passage_counts.items() if frequency > 1
    )
    if 1 in passage_counts.values():
        windows = {
            passage: _sliding_windows(passage.split(), window)
            for passage in passage_counts
        }
        window_counts = Counter(chain.from_iterable(windows.values()))
        for passage in (
            passage for passage, frequency in passage_counts.items() if frequency == 1
        ):
            for is_repeated, run in groupby(
                windows[passage], lambda sequence: window_counts[sequence] > 1
            ):
                if is_repeated:
                    first, *rest = run
                    yield b" ".join([*first, *(sequence[-1] for sequence in rest)])


def _verify_repeated_phrases(passages: pa.Table, window: int) -> pa.Table:
    """Return a shard's distinct phrases, which contain only repeated windows and together cover all of them."""
    by_anchor = defaultdict(dict)
    for anchor, passage, frequency in zip(
        *(passages[name].to_pylist() for name in ("anchor", "passage", "copies"))
    ):
        by_anchor[anchor][passage] = frequency
    phrases = sorted(
        {
            phrase
            for counts in by_anchor.values()
            for phrase in _recurring_phrases(counts, window)
        }
    )
    return pa.table(
        {
            "shard": pa.repeat(passages["shard"][0], len(phrases)),
            "phrase": pa.array(phrases, pa.binary()),
        }
    )


def _find_phrase_spans(phrases: pa.Table, passages: pa.Table) -> pa.Table:
    """Build a word-level automaton from a shard's phrases and return the ``spans`` it matches in each passage."""
    automaton = ahocorasick.Automaton(
        ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
    )
    word_ids = defaultdict(count(1).__next__)

    def encode_words(text: bytes) -> tuple[int, ...]:
        return tuple(map(word_ids.__getitem__, text.split()))

    for phrase in phrases["phrase"].to_pylist():
        automaton.add_word(encode_words(phrase))
    automaton.make_automaton()

    def find_spans(passage: bytes) -> list[tuple[int, int]]:
        matches = automaton.iter(encode_words(passage)) if phrases.num_rows else ()
        return _merge_spans((last + 1 - length, last + 1) for last, length in matches)

    span_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    matched_spans = pa.array(
        map(find_spans, passages["passage"].to_pylist()), pa.list_(span_type)
    )
    return passages.select(["key", SALTS_COLUMN]).append_column("spans", matched_spans)


@self_contained
def repeated_spans(
    docs: DataFrame, window: int = 35, shard_size: int = 256, max_stretches: int = 4_096
) -> DataFrame:
    """Return the word ``spans`` covered by repeated windows, for each ``row`` that has any. Spans may overlap.

    Each automaton handles about ``shard_size`` distinct runs, and each anchor at most ``max_stretches`` runs. Both
    settings affect performance only, not the result.
    """
    if window < 1:
        raise ValueError(f"A window must hold a word at least, not {window}")
    passages = _suspect_passages(docs, window, max_stretches)
    num_shards = max(1, math.ceil(passages.count() / shard_size))
    passages = add_salt(passages, "row", "start")
    distinct_df = (
        passages.groupBy("anchor", "passage")
        .agg(F.count("*").alias("copies"), collect_salts())
        .withColumns(
            {
                "shard": pmod(xxhash64("anchor"), lit(num_shards)),
                "key": digest("passage"),
            }
        )
    )
    distinct_df = materialize(distinct_df, "passages")
    phrases = distinct_df.select("shard", "anchor", "passage", "copies").groupBy(
        "shard"
    )
    phrases = phrases.applyInArrow(
        lambda shard: _verify_repeated_phrases(shard, window),
        "shard long, phrase binary",
    )
    schema = f"{distinct_df.select('key', SALTS_COLUMN).schema.toDDL()}, spans {_SPANS_SCHEMA}"
    matches = (
        materialize(phrases, "phrases")
        .groupBy("shard")
        .cogroup(distinct_df.groupBy("shard"))
        .applyInArrow(_find_phrase_spans, schema)
    )
    occurrences = passages.withColumn("key", digest("passage")).drop(
        "passage", "anchor"
    )
    return (
        join_salted(occurrences, matches.filter(size("spans") > 0), ["key"])
        .select("row", "start", explode("spans").alias("span"))
        .groupBy("row")
        .agg(
            expr(
                "collect_set(struct(start + span.start AS start, start + span.stop AS stop)) AS spans"
            )
        )
    )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, list[tuple[int, int]], int, int]:
    words, kept_words, offset = text.split(), [], 0
    removed_spans = _merge_spans((span["start"], span["stop"]) for span in spans or ())
    for start, stop in [*removed_spans, (len(words), None)]:
        kept_words += words[offset:start]
        offset = stop
    return (
        b" ".join(kept_words),
        removed_spans,
        len(words),
        len(words) - len(kept_words),
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, **shard_options: int
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including overlapping ones
    and those within a single document, so no tiebreaker is needed. Adds ``kept_text`` (the remaining words, joined by
    single spaces), ``removed_spans`` (half-open, zero-based word offsets), ``n_words`` and ``n_removed``.
    ``shard_options`` are passed to :func:`repeated_spans`.

    A null or blank text has no words and produces an empty ``kept_text``. Texts are never truncated. Each row counts as
    a separate document regardless of its ``doc_id``, even if null, so duplicate rows count as repeats of each other.
    Empty input produces an empty result.
    """
    remove_udf = make_row_udf(
        _remove_spans,
        f"kept_text binary, removed_spans {_SPANS_SCHEMA}, n_words long, n_removed long",
    )
    spans = repeated_spans(docs, window, **shard_options)
    deduplicated_df = join_results(
        docs, row_key(), spans, lambda match: remove_udf(text_bytes(), match["spans"])
    )
    return deduplicated_df.withColumn("kept_text", col("kept_text").cast("string"))
