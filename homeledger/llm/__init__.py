"""Text corpus preparation for LLM training: scoring, deduplication, decontamination, tokenization and sharding.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, operators return one row per
input row, including duplicates, and preserve all columns. A result column overwrites an input column of the same name.
Nothing else in the library depends on this subpackage.
"""
