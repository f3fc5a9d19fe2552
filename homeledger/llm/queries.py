"""Queries that take ``(spark, data_dir)`` and run the corpus operators on full tables with production parameters.

Rewritten texts are reported as digests, so runs can be compared without storing the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from homeledger.execution import materialize
from homeledger.llm.decontamination import find_benchmark_passages
from homeledger.llm.embeddings import near_duplicate_vectors
from homeledger.llm.katz import score_corpus
from homeledger.llm.licenses import scan_licenses
from homeledger.llm.lines import drop_common_lines
from homeledger.llm.pieces import Vocabulary
from homeledger.llm.segmentation import sample_segmentations
from homeledger.llm.shards import assign_shards, shard_of
from homeledger.llm.simhash import near_duplicate_groups
from homeledger.llm.substrings import drop_repeated_passages
from homeledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from homeledger.llm.words import text_bytes
from homeledger.sources.tables import table_path

# Texts with at least this toxicity score are rejected.
TOXICITY_THRESHOLD = 0.3

SHARDS = 24

# Bytes used by a document's id in a shard, in addition to its text.
RECORD_OVERHEAD = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out test fold, one of ``n_folds`` deterministic folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _kept_sha256() -> Column:
    return sha2("kept_text", 256).alias("kept_sha256")


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on three quarters of the labels in ``data_dir``."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out(4))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and group fingerprints within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document as training views, each with a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir), Vocabulary.load(), samples=2
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of at least 40 characters that appear in 5 or more documents."""
    deduplicated = drop_common_lines(
        read_table(spark, data_dir), min_length=40, min_documents=5
    )
    return deduplicated.select("doc_id", "n_lines", "n_dropped", _kept_sha256())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir)
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-shard manifest: each document's size, checksum, shard, slot, and shard after resharding to 25."""
    entries = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    manifest = assign_shards(materialize(entries, "entries"), SHARDS)
    return manifest.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 35 words that occur more than once."""
    deduplicated = drop_repeated_passages(read_table(spark, data_dir), window=35)
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_sha256())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with benchmark items and count its near matches."""
    contamination = find_benchmark_passages(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"), window=10
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(array_sort(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(array_remove(matches.exact, true))) AS n_proximity_matches",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the word offsets of the three most common (pinned) notices."""
    scanned = scan_licenses(read_table(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on six sevenths of the corpus."""
    scores = score_corpus(
        read_table(spark, data_dir), training=~_is_held_out(7), order=2
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.selectExpr("doc_id", "NOT training AS held_out", *metric_columns)
