"""Detect benchmark passages in a corpus with a positional inverted index, using only DataFrame operations.

The index holds one posting ``(term, doc_id, position)`` per word in the corpus and can be reused across benchmarks.
A phrase is looked up by its rarest terms: subtracting a term's offset in the phrase from each posting's position gives
candidate start positions, which are intersected with those of the next rarest terms. This avoids joining the posting
lists of common terms. The few remaining candidates are verified against the document text.

A match is exact if every word is at its expected position. It is a proximity match if, with the phrase aligned on an
occurrence of its rarest term, every word is within ``slop`` positions of its expected position. This catches passages
with inserted or swapped words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    broadcast,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from homeledger.execution import (
    is_small,
    materialize,
    self_contained,
    create_scratch_dir,
)
from homeledger.llm.rows import digest, let, join_results
from homeledger.llm.words import TERM, terms, text_or_empty
from homeledger.operators.salting import join_lookup_salted
from homeledger.sources.tables import read_parquet

# Start positions are joined in bands of this width, to avoid an all-pairs comparison on long, repetitive texts.
BAND = 16

# Salt count for skewed join keys. A side that is too large to broadcast is replicated this many times.
COPIES = 32

# A Parquet dictionary page of this size fits half a million terms. Beyond that, terms fall back to plain encoding.
DICTIONARY_BYTES = 4 * 1024 * 1024


def build_index(docs: DataFrame, ordered: bool = True) -> DataFrame:
    """Return the postings of all documents, to be stored as Parquet.

    The index is partitioned by document, so building it needs no shuffle and the postings of very common terms are
    spread across all partitions. If ``ordered`` is true, each partition is sorted by term. This lets readers skip to a
    single term, but every task has to sort postings that are many times larger than its input text.
    """
    postings = docs.select(
        "doc_id", posexplode(terms(text_or_empty())).alias("position", "term")
    )
    postings = postings.select(xxhash64("term").alias("term"), "doc_id", "position")
    return postings.sortWithinPartitions("term") if ordered else postings


def _build_temporary_index(docs: DataFrame) -> DataFrame:
    """Write and read back a single-use index. It is unsorted, since looking up terms by join does not need order."""
    postings = build_index(docs, ordered=False)
    path = f"{create_scratch_dir(docs.sparkSession, 'index')}/rows"
    postings.write.option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(
        path
    )
    return read_parquet(docs.sparkSession, postings.schema, path)


def _join_benchmark_side(
    corpus_df: DataFrame,
    benchmark_df: DataFrame,
    key: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Join postings or start positions to the rows of ``benchmark_df`` that satisfy ``predicate``.

    ``benchmark_df`` scales with the benchmark only. It is broadcast if small; otherwise the join is salted.
    """
    filtered = benchmark_df if predicate is None else benchmark_df.filter(predicate)
    if is_small(benchmark_df):
        return corpus_df.join(broadcast(filtered), key)
    replicated = filtered.withColumn("copy", explode(sequence(lit(0), lit(COPIES - 1))))
    salted = corpus_df.withColumn("copy", pmod(F.hash(*corpus_df.columns), lit(COPIES)))
    return salted.join(replicated, [key, "copy"]).drop("copy")


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the benchmark's distinct word windows: ``phrase`` (a hash), ``words`` and the ``items`` containing it."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    return (
        benchmark.select(
            "item_id",
            explode(let(terms(text_or_empty()), sliding_windows)).alias("words"),
        )
        .filter(size("words") > 0)
        .groupBy("words")
        .agg(collect_set("item_id").alias("items"))
        .withColumn("phrase", digest("words"))
    )


def _select_rarest_terms(phrases: DataFrame, index: DataFrame, lists: int) -> DataFrame:
    """Return ``rank``, ``term`` and ``offset`` of each phrase's rarest terms, repeating the last if it has too few."""
    phrase_terms = phrases.select("phrase", posexplode("words").alias("offset", "term"))
    phrase_terms = phrase_terms.withColumn("term", xxhash64("term"))
    distinct_terms = materialize(phrase_terms.select("term").distinct(), "terms")
    frequencies = (
        _join_benchmark_side(index, distinct_terms, "term").groupBy("term").count()
    )
    by_rarity = array_sort(
        collect_list(struct(zeroifnull("count").alias("count"), "offset", "term"))
    )
    return (
        join_lookup_salted(phrase_terms, frequencies, ["term"], ["phrase"], "left")
        .groupBy("phrase")
        .agg(by_rarity.alias("by_rarity"))
        .filter("by_rarity[0].count > 0")
        .withColumn("rank", explode(sequence(lit(0), lit(lists - 1))))
        .withColumn("chosen", expr("by_rarity[least(rank, size(by_rarity) - 1)]"))
        .select("phrase", "rank", "chosen.term", "chosen.offset")
    )


@self_contained
def _candidates(
    docs: DataFrame,
    benchmark: DataFrame,
    index: DataFrame | None,
    window: int,
    slop: int,
    lists: int,
) -> DataFrame:
    """Find candidate start positions per document by intersecting the posting lists of each phrase's rarest terms.

    Each candidate includes the ``offset`` of the rarest term within the phrase.
    """
    index = _build_temporary_index(docs) if index is None else index
    phrases = materialize(_extract_phrases(benchmark, window), "phrases")
    rarest_terms = materialize(
        _select_rarest_terms(phrases, index, lists), "rarest-terms"
    )

    def get_candidate_starts(rank: int, alias: str) -> DataFrame:
        postings = _join_benchmark_side(
            index, rarest_terms, "term", col("rank") == rank
        )
        return postings.selectExpr(
            "struct(doc_id) AS doc", "phrase", f"position - offset AS {alias}", "offset"
        )

    def to_band(position: Column) -> Column:
        return floor(position / BAND)

    def make_join_key(band: Column) -> Column:
        # A single hash keeps the joined rows small. A collision only adds one more candidate to verify.
        return xxhash64("doc", "phrase", band)

    starts = get_candidate_starts(0, "start")
    for rank in range(1, lists):
        bands = sequence(to_band(col("other") - slop), to_band(col("other") + slop))
        other_starts = get_candidate_starts(rank, "other").withColumn(
            "band", explode(bands)
        )
        other_starts = other_starts.select(
            make_join_key(col("band")).alias("place"), "other"
        )
        condition = (make_join_key(to_band(col("start"))) == col("place")) & (
            F.abs(col("start") - col("other")) <= slop
        )
        starts = starts.join(other_starts, condition, "left_semi")
    candidates = _join_benchmark_side(starts, phrases, "phrase")
    return candidates.groupBy("doc").agg(
        expr("collect_set(struct(start, offset, words, items)) AS candidates")
    )


def _verify_candidates(candidates: Column, words: Column, slop: int) -> Column:
    """Return the candidates that match the document's ``words``, sorted by start position."""

    def all_words_match(candidate: Column, tolerance: int) -> Column:
        shifts = sequence(lit(-tolerance), lit(tolerance))

        def word_matches(word: Column, offset: Column) -> Column:
            return exists(
                shifts,
                lambda shift: get(
                    words, candidate["start"] + offset + shift
                ).eqNullSafe(word),
            )

        return array_min(transform(candidate["words"], word_matches))

    def is_proximity_match(candidate: Column) -> Column:
        anchor_word = get(words, candidate["start"] + candidate["offset"])
        return anchor_word.eqNullSafe(
            candidate["words"][candidate["offset"]]
        ) & all_words_match(candidate, slop)

    def build_match(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            size(candidate["words"]).alias("length"),
            all_words_match(candidate, 0).alias("exact"),
            array_sort(candidate["items"]).alias("items"),
        )

    return array_sort(transform(F.filter(candidates, is_proximity_match), build_match))


def _summarize_matches(matches: Column) -> Column:
    exact = F.filter(matches, lambda match: match["exact"])
    positions = transform(
        exact,
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    return struct(
        matches.alias("matches"),
        size(array_distinct(flatten(positions))).cast("long").alias("n_hit"),
        array_sort(array_distinct(flatten(exact["items"]))).alias("items"),
        (size(exact) > 0).alias("contaminated"),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    lists: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Annotate documents with matches of ``window`` consecutive words from a ``benchmark`` item (``item_id, text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than ``window``
    is treated as one phrase. ``matches`` lists every exact and proximity match as ``(start, length, exact, items)``,
    with zero-based word positions. Only exact matches determine ``n_hit`` (the words they cover, out of ``n_words``),
    ``items`` and ``contaminated``. ``index`` is a stored :func:`build_index` result covering ``docs``; if omitted, a
    temporary one is built. ``lists``, the number of posting lists to intersect, affects performance only.

    Null or empty text has no words and matches nothing, and long texts are never truncated. Ties in term frequency go
    to the earliest term in the phrase. Each row is checked against its own text, even if its ``doc_id`` is null or
    duplicated. Duplicate items count once, and an item with a null ``item_id`` still matches but is not listed. An
    empty benchmark marks no documents as contaminated, and an empty corpus gives an empty result.
    """
    if window < 1 or slop < 0 or lists < 1:
        raise ValueError(
            "The window and the number of lists must be positive, and the slop not negative"
        )

    def build_result(candidate_row: Column) -> Column:
        verified = let(
            terms(text_or_empty()),
            lambda words: _verify_candidates(candidate_row["candidates"], words, slop),
        )
        return let(
            when(candidate_row.isNull(), array()).otherwise(verified),
            _summarize_matches,
        )

    annotated = join_results(
        docs,
        struct("doc_id"),
        _candidates(docs, benchmark, index, window, slop, lists),
        build_result,
    )
    return annotated.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(TERM)).cast("long")
    )
