"""Convert a raw corpus to token ids: filter toxicity, deduplicate lines and documents, decontaminate, then tokenize.

Each stage consumes the full output of the previous one, and all stages except the last preserve the input columns.
Null text is treated as empty and stays null. Filtering depends on the text, regardless of the names or values of other
columns. Text is never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from homeledger.execution import self_contained
from homeledger.llm.decontamination import find_benchmark_passages
from homeledger.llm.lines import drop_common_lines
from homeledger.llm.pieces import Vocabulary
from homeledger.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_model
from homeledger.llm.segmentation import sample_segmentations
from homeledger.llm.simhash import drop_near_duplicates
from homeledger.llm.toxicity import score_toxicity


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into the ``others`` struct so that result columns cannot overwrite them.

    Excluding ``text`` avoids carrying two copies of it through joins.
    """
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_passthrough_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return expressions that reverse :func:`_pack_passthrough_columns`, applying ``overrides`` by column name."""
    overrides = {"text": col("text")} | overrides
    return [
        overrides.get(name, col("others")[name]).alias(name) for name in docs.columns
    ]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the labels in ``sf_dir``. Duplicate rows get the same result."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), toxicity_model(docs, sf_dir)
    )
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(
        _unpack_passthrough_columns(docs)
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from ``text`` and update ``n_chars``. Rows are kept even if their text becomes empty."""
    has_dropped_lines = col("n_dropped") > 0
    overrides = {
        "text": when(has_dropped_lines, col("kept_text")).otherwise(col("text"))
    }
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(has_dropped_lines, length).otherwise(
            col("others.n_chars")
        )
    return drop_common_lines(
        _pack_passthrough_columns(docs), min_length=40, min_documents=5
    ).select(_unpack_passthrough_columns(docs, **overrides))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the smallest id. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item in ``sf_dir``, or contain a shorter item in full."""
    flagged_df = find_benchmark_passages(
        _pack_passthrough_columns(docs),
        read_table(spark, sf_dir, "benchmark"),
        window=10,
        slop=0,
    )
    return flagged_df.filter("NOT contaminated").select(
        _unpack_passthrough_columns(docs)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to two distinct segmentations per row, each verified by round-trip decoding."""
    return sample_segmentations(docs, Vocabulary.load(), samples=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


@self_contained
def _stage(docs: DataFrame, function, sf_dir: str) -> DataFrame:
    return function(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = _stage(docs, stage_fn, sf_dir)
    return docs
