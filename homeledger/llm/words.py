"""What counts as a word. Only A to Z are ever lower-cased, so results depend on no locale or Unicode version.

Python code gets texts as UTF-8 bytes, whose ``lower`` and ``split`` know ASCII letters and white space only.
"""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

from homeledger.execution import register_module_by_value

register_module_by_value(__name__)

WHITE_SPACE = " \t\n\v\f\r"

# Terms are words without punctuation: runs of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z. ``lower`` does the same, much faster, where there is nothing but ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def terms(text: Column) -> Column:
    """The lower-cased terms of a text."""
    return regexp_extract_all(ascii_lower(text), lit(TERM), 0)


def split_terms(text: bytes) -> list[bytes]:
    """:func:`terms` within a task."""
    return text.translate(_TERM_BYTES).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
