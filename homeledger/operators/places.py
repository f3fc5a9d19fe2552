"""Resolve city and district names to canonical spellings.

Designators (numbers, single letters and Roman numerals, as in Zone A and Phase II) distinguish places, so they must
match exactly. The rest of a name, without articles, accents and punctuation, is its stem. Stems are matched in two
steps, each using blocking keys so that a name is compared with a few frequent spellings rather than every other name:

1. Transliteration variants differ in vowels, doubled letters and silent h rather than in consonants.
2. A typo is a single insertion, deletion, substitution or transposition, and is much rarer than the correct name.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from homeledger.execution import materialize, self_contained
from homeledger.functions.text import clean_name
from homeledger.operators.salting import join_lookup
from homeledger.schemas import UNKNOWN

# Maps accented lowercase Latin letters to their unaccented forms.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower()
}
# Maps each Latin consonant to the Arabic and other Latin letters that are transliterated as it.
_PHONETIC_GROUPS = {
    "b": "بپp",
    "d": "دضذ",
    "f": "فڤv",
    "g": "جغj",
    "k": "كقخqc",
    "l": "ل",
    "m": "م",
    "n": "ن",
    "r": "ر",
    "s": "سشص",
    "t": "تثط",
    "z": "زظ",
}
_PHONETIC_CODES = {
    letter: code for code, letters in _PHONETIC_GROUPS.items() for letter in letters
}
_IGNORED_LETTERS_PATTERN = "[aeiouywhاأإآىيئوؤءعهحة]"

# Matches a word containing a digit, a single letter, or a Roman numeral up to 39.
_DESIGNATOR_PATTERN = r"(?<![\p{L}\p{N}])(?:\p{L}*+\p{N}[\p{L}\p{N}]*+|\p{L}|(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3}))(?![\p{L}\p{N}])"
_ARTICLE_PATTERN = r"(?<!\p{L})(?:[ae]l(?!\p{L})|ال)"

# Transliterations in the same script may differ by this many edits or a quarter of their length, whichever is greater.
MIN_EDITS_ALLOWED = 1

# A name is treated as a typo only if its correction meets this minimum stem length and frequency ratio.
MIN_TYPO_STEM_LENGTH = 5
MIN_TYPO_RATIO = 10


def _translate_chars(text: Column, replacements: dict[str, str]) -> Column:
    return translate(text, "".join(replacements), "".join(replacements.values()))


def _extract_markers_and_stem(name_col: str) -> dict[str, Column]:
    normalized = regexp_replace(
        _translate_chars(lower(name_col), _UNACCENTED_LETTERS), r"['’\p{M}]", ""
    )
    return {
        "marks": regexp_extract_all(normalized, lit(_DESIGNATOR_PATTERN), 0),
        "stem": regexp_replace(
            normalized, rf"{_DESIGNATOR_PATTERN}|{_ARTICLE_PATTERN}|\P{{L}}", ""
        ),
    }


def _build_phonetic_key(stem_col: str) -> Column:
    phonetic_codes = _translate_chars(
        regexp_replace(stem_col, "ph", "f"), _PHONETIC_CODES
    )
    return regexp_replace(
        regexp_replace(phonetic_codes, r"(.)\1+", "$1"), _IGNORED_LETTERS_PATTERN, ""
    )


def _add_most_frequent_name(names: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``leader``, the most frequent name among rows with the same designators (``marks``) and blocking ``key``."""
    group_cols = [*within, "marks", "key"]
    sort_key = struct(
        "uses", "stored", (-length("name")).alias("brevity"), "name", "stem"
    )
    return names.join(
        names.groupBy(group_cols).agg(F.max(sort_key).alias("leader")), group_cols
    )


def _resolve_transliterations(names: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``usual``, the most frequent transliteration of each name."""

    def is_latin(column: str) -> Column:
        return col(column).rlike(r"\p{IsLatin}")

    blocking_key = coalesce(
        *(nullif(text, lit("")) for text in (_build_phonetic_key("stem"), col("stem"))),
        "name",
    )
    max_edits = greatest(
        lit(MIN_EDITS_ALLOWED), greatest(length("stem"), length("leader.stem")) / 4
    )
    is_match = (is_latin("stem") != is_latin("leader.stem")) | (
        levenshtein("stem", "leader.stem") <= max_edits
    )
    resolved = when(is_match, col("leader.name")).otherwise(col("name"))
    return _add_most_frequent_name(
        names.withColumn("key", blocking_key), within
    ).select(*names.columns, resolved.alias("usual"))


def _find_typo_corrections(names: DataFrame, within: Sequence[str]) -> DataFrame:
    """Map each typo to its correction (``meant``), using symmetric-delete keys to find stems one edit apart."""

    def sort_letters(stem_col: str) -> Column:
        return array_sort(split(stem_col, ""))

    deletion_keys = expr(
        "transform(sequence(0, length(stem)), at -> xxhash64(left(stem, at) || substr(stem, at + 2)))"
    )
    is_single_edit = (levenshtein("stem", "leader.stem", 1) == 1) | (
        sort_letters("stem") == sort_letters("leader.stem")
    )
    return (
        _add_most_frequent_name(
            names.withColumn("key", explode(array_distinct(deletion_keys))), within
        )
        .filter(col("leader.uses") >= MIN_TYPO_RATIO * greatest("uses", lit(1)))
        .filter((length("leader.stem") >= MIN_TYPO_STEM_LENGTH) & is_single_edit)
        # Skip stems that differ only in the first letter: typos there are rare, and distinct places often rhyme.
        .filter(expr("substr(stem, 2) != substr(leader.stem, 2)"))
        .groupBy(*within, "name")
        .agg(F.max("leader")["name"].alias("meant"))
    )


def _add_canonical_name(
    spellings: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``canonical_<column>``, resolved separately for each ``within`` group."""
    names = (
        spellings.groupBy(*within, col(column).alias("name"))
        .agg(F.sum("sightings").alias("uses"), count("location_id").alias("stored"))
        .withColumns(_extract_markers_and_stem("name"))
    )
    resolved = materialize(_resolve_transliterations(names, within), "transliterations")
    typos = materialize(
        _find_typo_corrections(resolved.filter("name = usual"), within), "typing-errors"
    )
    # Drop corrections whose target is itself a typo.
    typos = typos.join(
        typos.select(*within, col("name").alias("meant")),
        [*within, "meant"],
        "left_anti",
    )
    canonical_names = resolved.join(
        typos.withColumnRenamed("name", "usual"), [*within, "usual"], "left"
    ).selectExpr(
        *within, f"name AS {column}", f"coalesce(meant, usual) AS canonical_{column}"
    )
    return materialize(
        join_lookup(
            spellings, canonical_names, [*within, column], ["city", "district"]
        ),
        "canonical",
    )


@self_contained
def unify_spellings(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per (city, district) in the raw feed or the location table, with its canonical spelling.

    ``location_id`` and ``canonical_location_id`` are null for places missing from the location table.
    """
    location_key = ["city", "district"]
    existing = locations.select(*location_key, "location_id")
    raw_counts = (
        raw.groupBy(location_key)
        .count()
        .withColumns({name: clean_name(col(name), UNKNOWN) for name in location_key})
    )
    spellings = (
        raw_counts.unionByName(existing, allowMissingColumns=True)
        .groupBy(location_key)
        .agg(
            zeroifnull(F.sum("count")).alias("sightings"),
            F.min("location_id").alias("location_id"),
        )
    )
    with_canonical_city = _add_canonical_name(
        materialize(spellings, "spellings"), "city"
    )
    resolved = _add_canonical_name(
        with_canonical_city, "district", within=["canonical_city"]
    )
    canonical_locations = existing.toDF(
        *(f"canonical_{name}" for name in existing.columns)
    )
    return resolved.join(
        canonical_locations, canonical_locations.columns[:2], "left"
    ).select(
        *existing.columns,
        "sightings",
        *canonical_locations.columns,
        expr("city != canonical_city OR district != canonical_district").alias(
            "respelt"
        ),
    )
