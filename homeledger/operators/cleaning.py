"""Clean raw listings: validate, parse, filter, deduplicate and normalize text columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from homeledger import schemas
from homeledger.execution import (
    broadcast_subset_if_small,
    materialize,
    repartition_if_small,
)
from homeledger.functions.dates import parse_iso_date
from homeledger.functions.numbers import finite_or_null, parse_number
from homeledger.functions.text import clean_name, has_content, trim_to_null
from homeledger.operators.date_formats import with_inferred_dates
from homeledger.operators.dedupe import (
    OPTIONAL_DEDUPE_RULES,
    aggregate_by,
    keep_max_per_key,
)
from homeledger.operators.salting import crowded, join_salted, add_salt, collect_salts
from homeledger.sources import deliveries

# Among duplicates of a listing within a batch, keep the row that sorts highest by these columns.
DEDUPE_ORDER = ("listing_date", "source_url", "ingest_seq")

# Sort order of the rows within each clean output file.
FILE_DEDUPE_ORDER = ("listing_date", "source_url")


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the optional cleaning steps.

    ``infer_dates`` enables date format inference per batch. ``dedupe_by`` names the
    :data:`homeledger.operators.dedupe.OPTIONAL_DEDUPE_RULES` to apply within each batch, in that order.
    """

    infer_dates: bool = False
    dedupe_by: Sequence[str] = ()


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class Cleaned:
    """Cleaned rows and per-batch validation results.

    ``rows`` has the batch key and the twelve clean columns. ``batches`` has one row per input batch:
    its key, ``raw_rows``, ``failure`` and ``detail``. The last two are null for a valid batch.
    """

    rows: DataFrame
    batches: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.batches.filter("failure IS NOT NULL")

    def with_refused(self, unreadable_files: DataFrame | None) -> "Cleaned":
        """Return a result that includes unreadable files as failed batches."""
        return (
            self
            if unreadable_files is None
            else Cleaned(
                self.rows,
                self.batches.unionByName(unreadable_files, allowMissingColumns=True),
            )
        )


def require_columns(
    df: DataFrame, required: Sequence[str] = schemas.REQUIRED_COLUMNS
) -> None:
    """Fail fast with a ``ValueError`` if any required columns are missing."""
    if missing_columns := [name for name in sorted(required) if name not in df.columns]:
        raise ValueError("Missing required columns: " + ", ".join(missing_columns))


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse the URL, numeric and date columns of raw rows, and add ``url_key``.

    Blank URLs and unparseable numbers become null; unparseable dates fall back to ``batch_date``. Columns
    that already have a numeric or date type skip string parsing.
    """
    require_columns(raw)
    dtypes = dict(raw.dtypes)

    def to_double(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast("double")
        return (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(raw[name].cast("double"))
        )

    parsed_date = (
        parse_iso_date("listing_date")
        if dtypes["listing_date"] == "string"
        else to_date("listing_date")
    )
    source_listing_id = raw["listing_id"] if "listing_id" in dtypes else lit(None)
    parsed_columns = {
        **{name: to_double(name) for name in schemas.NUMBER_COLUMNS},
        "listing_date": coalesce(parsed_date, "batch_date"),
        "source_url": trim_to_null("source_url"),
        "source_listing_id": source_listing_id.cast("string"),
    }
    return (
        raw.withColumns(parsed_columns)
        .withColumn("url_key", lower("source_url"))
        .drop("listing_id")
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a row from :func:`parse_raw_rows`, or null if it is valid."""
    return (
        when(isnull("source_url"), "missing_url")
        .when(coalesce("price_egp", lit(0.0)) <= 0, "bad_price")
        .when(col("area_sqm") <= 0, "bad_area")
    )


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_raw_rows` that have no :func:`rejection_reason`."""
    return parse_raw_rows(raw).filter(isnull(rejection_reason()))


def select_clean_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` and the twelve clean columns from the output of :func:`parse_raw_rows`.

    Text normalization is the most expensive step, so it runs here, after deduplication.
    """
    derived_columns = {
        "title": clean_name(col("title"), schemas.UNTITLED),
        **{
            name: clean_name(col(name), schemas.UNKNOWN)
            for name in ("city", "district", "property_type")
        },
        "price_per_sqm": try_divide("price_egp", "area_sqm"),
    }
    return df.withColumns(derived_columns).select(
        *leading_columns, *schemas.CLEAN_COLUMNS
    )


def _clean_rows(
    raw: DataFrame, batch_key: Sequence[str], rules: CleaningRules
) -> DataFrame:
    if rules.infer_dates and dict(raw.dtypes)["listing_date"] == "string":
        raw = with_inferred_dates(raw, batch_key)
    # Valid rows rank first, so a newer invalid duplicate cannot displace an older valid row. Filtering first
    # would be equivalent, but Spark would push the predicate below the parsing and parse every value twice.
    validated = parse_raw_rows(raw).withColumn("is_sound", isnull(rejection_reason()))
    deduplicated = keep_max_per_key(
        validated, [*batch_key, "url_key"], ["is_sound", *DEDUPE_ORDER]
    )
    clean = select_clean_columns(deduplicated.filter("is_sound"), *batch_key)
    for rule in rules.dedupe_by:
        clean = OPTIONAL_DEDUPE_RULES[rule](clean, batch_key).drop("group_size")
    return clean


def clean_batches(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Cleaned:
    """Clean raw listings per ``batch_date`` and, if present, ``file_id``; ``ingest_seq`` gives their input order.

    A null or blank URL fails the whole batch, even on a row that would have been filtered out. A batch also
    fails if extraction reported ``missing_columns`` for its file.
    """
    require_columns(raw)
    batch_key = [name for name in ("batch_date", "file_id") if name in raw.columns]
    missing_columns = (
        F.max("missing_columns")
        if "missing_columns" in raw.columns
        else lit(None).cast("string")
    )
    has_missing_url = count_if(has_content("source_url")) < count("*")
    validation_results = raw.groupBy(batch_key).agg(
        count("*").alias("raw_rows"),
        when(missing_columns.isNotNull(), "missing_columns")
        .when(has_missing_url, "missing_url")
        .alias("failure"),
        missing_columns.alias("detail"),
    )
    batches = materialize(validation_results, "raw-batches")
    failed_batches = broadcast_subset_if_small(batches.filter("failure IS NOT NULL"))
    accepted_rows = repartition_if_small(raw, "ingest_seq").join(
        failed_batches, batch_key, "left_anti"
    )
    return Cleaned(_clean_rows(accepted_rows, batch_key, rules), batches)


def clean_files(file_parts: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Cleaned:
    """Clean each file from :func:`homeledger.sources.deliveries.parse_files` as a separate batch."""
    records = deliveries.extract_file_records(
        file_parts, deliveries.FAILURE_STATUSES
    ).withColumnRenamed("record_number", "ingest_seq")
    status = col("verdict")
    batches = deliveries.validate_files(file_parts).select(
        *deliveries.FILE_COLUMNS,
        col("records").alias("raw_rows"),
        when(status.isin(*deliveries.FAILURE_STATUSES), status).alias("failure"),
        when(status == "missing_columns", col("missing_columns")).alias("detail"),
    )
    return Cleaned(_clean_rows(records, ["batch_date", "file_id"], rules), batches)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, unchanged, with a ``reason``. Batch-level failures are ignored.

    Duplicates also get ``kept_seq``, the ``ingest_seq`` of the retained row. Rows with a null ``batch_date`` are never duplicates.
    """

    def validate(df: DataFrame) -> DataFrame:
        return parse_raw_rows(df.withColumn("raw", struct(*raw.columns))).withColumn(
            "defect", rejection_reason()
        )

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter(
            "defect IS NOT NULL OR (ingest_seq != winner AND batch_date IS NOT NULL)"
        ).selectExpr(
            "raw.*",
            "coalesce(defect, 'duplicate') AS reason",
            "if(defect IS NULL, winner, NULL) AS kept_seq",
        )

    dedupe_key = ["batch_date", "url_key"]
    validated = validate(raw)
    is_hot_key = crowded(validated, dedupe_key)
    sort_key = when(isnull("defect"), struct(*DEDUPE_ORDER))
    kept_seq = max_by("ingest_seq", sort_key)

    # Co-locate each listing's rows in one shuffle. Reparse after the shuffle and the sort to keep rows narrow in both.
    window_key = ["_advert_hash", "batch_date", "_advert_url"]
    shuffled = (
        validated.filter(~is_hot_key)
        .select("raw.*", F.hash(*dedupe_key).alias("_advert_hash"))
        .repartition("_advert_hash")
    )
    sorted_rows = (
        validate(shuffled)
        .selectExpr("raw.*", "_advert_hash", "url_key AS _advert_url")
        .sortWithinPartitions(window_key)
    )
    unskewed_rows = validate(sorted_rows).withColumn(
        "winner", kept_seq.over(Window.partitionBy(window_key))
    )

    # A hot key would overload one task, so find its retained row by aggregation and join the result back.
    skewed_rows = add_salt(validated.filter(is_hot_key), "ingest_seq")
    hot_key_groups = aggregate_by(
        skewed_rows,
        dedupe_key,
        kept_seq.alias("winner"),
        count(sort_key).alias("rivals"),
        collect_salts(),
    )
    # Use the aggregates as the build side of a shuffle hash join, so the wide rows are never sorted.
    duplicate_groups = hot_key_groups.filter("rivals > 1").hint("shuffle_hash")
    return select_rejected(unskewed_rows).union(
        select_rejected(join_salted(skewed_rows, duplicate_groups, dedupe_key, "left"))
    )


def reconciliation(raw: DataFrame) -> DataFrame:
    """Count each batch's raw rows by outcome. The outcome counts sum to ``raw_rows``.

    ``withheld_rows`` counts otherwise clean rows whose batch failed because of a missing URL.
    """
    validated = parse_raw_rows(raw).withColumn("defect", rejection_reason())
    url_counts = validated.groupBy("batch_date", "defect", "url_key").count()
    rejection_reasons = ("missing_url", "bad_price", "bad_area")
    batches = url_counts.groupBy("batch_date").agg(
        F.sum("count").alias("raw_rows"),
        *(
            expr(f"sum(if(defect = '{name}', count, 0)) AS {name}s")
            for name in rejection_reasons
        ),
        expr("sum(if(defect IS NULL, count - 1, 0)) AS duplicates"),
        count_if(isnull("defect")).alias("winners"),
    )
    withheld_count = expr("if(missing_urls > 0, winners, 0)")
    return batches.withColumns(
        {"withheld_rows": withheld_count, "clean_rows": col("winners") - withheld_count}
    ).drop("winners")
