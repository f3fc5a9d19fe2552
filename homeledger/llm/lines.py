"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from homeledger.execution import materialize, self_contained
from homeledger.llm.rows import digest, let, row_key, join_results
from homeledger.llm.words import WHITE_SPACE, ascii_lower, text_or_empty
from homeledger.operators.salting import (
    SALT_COLUMN,
    join_salted,
    add_salt,
    collect_salts,
)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


@self_contained
def _positions_to_drop(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop from each row.

    Lines are hashed before the shuffle, and salting spreads very common lines across tasks to avoid skew.
    """
    hashed_lines = (
        docs.select(
            row_key().alias("row"), posexplode(_split_lines()).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select("row", "position", digest(ascii_lower(col("line"))).alias("line"))
    )
    salted_lines = add_salt(materialize(hashed_lines, "lines"), "row.doc_id")
    common_lines = (
        salted_lines.select("line", "row.doc_id", SALT_COLUMN)
        .distinct()
        .groupBy("line")
        .agg(
            count("*").alias("documents"),
            F.max("doc_id").alias("keeper"),
            collect_salts(),
        )
        .filter(col("documents") >= min_documents)
    )
    duplicate_lines = join_salted(salted_lines, common_lines, ["line"]).filter(
        "NOT row.doc_id <=> keeper"
    )
    return duplicate_lines.groupBy("row").agg(
        collect_set("position").alias("positions")
    )


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Add ``kept_text`` (the text with common lines removed), ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming whitespace and ASCII lowercasing. A line of at least
    ``min_length`` characters that appears under at least ``min_documents`` distinct ``doc_id`` values is kept only in
    the document with the highest ``doc_id``, which retains every occurrence.

    Null or empty text counts as one empty line. Rows sharing a ``doc_id`` count as one document, as do all rows with a
    null ``doc_id``, which sorts lowest. Texts are never truncated. Empty input gives an empty result.
    """

    def rebuild_text(lines: Column, drop_positions: Column) -> Column:
        kept = transform(
            array_except(sequence(lit(0), size(lines) - 1), drop_positions),
            lambda i: lines[i],
        )
        return struct(
            array_join(kept, "\n").alias("kept_text"),
            size(lines).cast("long").alias("n_lines"),
            size(drop_positions).cast("long").alias("n_dropped"),
        )

    def build_result(matches: Column) -> Column:
        return let(
            _split_lines(),
            lambda lines: rebuild_text(lines, coalesce(matches["positions"], array())),
        )

    return join_results(
        docs,
        row_key(),
        _positions_to_drop(docs, min_length, min_documents),
        build_result,
    )
