"""Column expressions for strict CSV parsing, and record extraction for files of any size.

Spark's CSV source silently repairs malformed input and reads each multiline file in a single task. This module reads
files line by line, in parallel across blocks, and reassembles only the lines that belong to the same record.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from homeledger.execution import materialize
from homeledger.sources.filesystem import uri_to_path

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
COMPLETE_RECORD_PATTERN = (
    rf'(?:[^"\n]*+\n|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n)'
)
BLANK_LINE_PATTERN = r"[ \t]*+\r?\n"


def is_complete_record(record: Column) -> Column:
    """Check whether a string is exactly one record, with a line terminator and no unclosed quotes."""
    return record.rlike(rf"\A{COMPLETE_RECORD_PATTERN}\z")


def unquoted(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, rf'(?s)\A"{_QUOTED_TEXT_PATTERN}"(.*)', 1)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def fields(record: Column, *, keep_quotes: bool = False) -> Column:
    """Split a complete record into an array of fields."""
    quoted = regexp_extract_all(record, lit(rf"\G({_FIELD_PATTERN})(?:,|\r?\n)"), 1)
    plain = split(substring_index(substring_index(record, "\r\n", 1), "\n", 1), ",")
    return when(
        record.contains('"'), quoted if keep_quotes else transform(quoted, unquoted)
    ).otherwise(plain)


def _cumulative_quote_state(window: WindowSpec) -> dict[str, Column]:
    """Compose the quote state transitions of consecutive rows over ``window``.

    ``opens`` is true if a quote is open after a row that starts outside quotes; ``keeps`` is the same for a row that
    starts inside. If they are equal, the row resets the state, and only later rows that toggle it need to be counted.
    """
    toggles = F.sum(expr("int(opens AND NOT keeps)")).over(window)
    last_reset = last(
        when(expr("opens = keeps"), expr("int(opens)") + toggles), ignorenulls=True
    ).over(window)
    return {
        name: (coalesce(last_reset, lit(start)) + toggles) % 2 == 1
        for start, name in enumerate(("opens", "keeps"))
    }


def _concat_record_fragments(
    fragments: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Concatenate each record's fragments within ``partition_cols``. Complete records are returned unchanged."""
    other_cols = [
        name
        for name in fragments.columns
        if name not in ("block", "row", "text", "begins", "ends")
    ]
    record_index = F.sum(expr("int(begins)")).over(
        Window.partitionBy(partition_cols).orderBy("block", "row")
    )
    merged = (
        fragments.filter("NOT (begins AND ends)")
        .withColumn("record", struct(*partition_cols, record_index))
        .groupBy(*other_cols, "record")
        .agg(
            array_sort(
                collect_list(struct("block", "row", "text", "begins", "ends"))
            ).alias("pieces")
        )
        .selectExpr(
            *other_cols,
            *(f"pieces[0].{name} AS {name}" for name in ("block", "row", "begins")),
            "array_join(pieces.text, '') AS text",
            "element_at(pieces, -1).ends AS ends",
        )
    )
    return fragments.filter("begins AND ends").unionByName(merged)


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble records by tracking quote state within and then across blocks, so no task needs more than a block."""
    block_keys = ["file_name", "block"]
    file_keys = ["file_name"]
    block_window = Window.partitionBy(block_keys).orderBy("row")
    file_window = Window.partitionBy(file_keys).orderBy("block")
    transitions = {
        "opens": ~is_complete_record(col("text")),
        "keeps": ~is_complete_record(concat(lit('"'), "text")),
    }
    line_states = materialize(
        lines.withColumns(transitions).withColumns(
            _cumulative_quote_state(block_window)
        ),
        "lines",
    )
    block_states = (
        line_states.groupBy(block_keys)
        .agg(*(max_by(name, "row").alias(name) for name in transitions))
        .withColumns(_cumulative_quote_state(file_window))
        .select(
            *block_keys,
            lag("opens", default=False).over(file_window).alias("starts_inside"),
            max_by("opens", "block")
            .over(Window.partitionBy(file_keys))
            .alias("never_closes"),
        )
    )
    fragments = (
        line_states.join(block_states, block_keys)
        .withColumn("ends", expr("never_closes OR NOT if(starts_inside, keeps, opens)"))
        .withColumn(
            "begins",
            coalesce(
                lag("ends").over(block_window),
                expr("never_closes OR NOT starts_inside"),
            ),
        )
        .withColumn("text", expr("if(never_closes, NULL, text)"))
        .select(*lines.columns, "begins", "ends")
    )
    merged_by_block = materialize(
        _concat_record_fragments(materialize(fragments, "pieces"), block_keys), "pieces"
    )
    return _concat_record_fragments(merged_by_block, file_keys).select(lines.columns)


def extract_csv_records(scan: DataFrame) -> DataFrame:
    """Extract CSV records from a text scan split on ``\\n``.

    Returns ``file_name``, the ordering columns ``block`` and ``row``, ``text`` and any partition columns.
    Blank lines are dropped. ``text`` is null for every row of a file with an unclosed quote.
    """
    lines = scan.select(
        uri_to_path("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        concat(make_valid_utf8("value"), lit("\n")).alias("text"),
        *scan.columns[1:],
    )
    is_multiline = not scan.filter(
        ~is_complete_record(concat("value", lit("\n")))
    ).isEmpty()
    records = _assemble_multiline_records(lines) if is_multiline else lines
    return records.filter(
        isnull("text") | ~col("text").rlike(rf"\A{BLANK_LINE_PATTERN}")
    )
