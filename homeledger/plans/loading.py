"""Plans that create, load, audit and repair the warehouse."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from homeledger.execution import run_in_parallel, materialize, create_scratch_dir
from homeledger.functions.dates import month_label
from homeledger.jobs import extract, load, publish
from homeledger.jobs.daily import DailyRun
from homeledger.operators.cleaning import CleaningRules
from homeledger.plans import inputs
from homeledger.reports.history import summarize_prices
from homeledger.reports.trends import WEEKLY_GROUP_COLUMNS
from homeledger.sources.tables import table_path, write_parquet
from homeledger.warehouse import audit, batches, compaction, merge, repair
from homeledger.warehouse.database import Database, embedded_url
from homeledger.warehouse.loading import LoadResult
from homeledger.warehouse.model import (
    LISTINGS,
    LOCATIONS,
    PRICES,
    PROPERTY_TYPES,
    TABLES,
    Table,
    Tables,
)
from homeledger.warehouse.store import Manifest, Warehouse, get_max_ids

JDBC_URL_SETTING = "spark.homeledger.jdbc.url"

LISTING_ATTRIBUTES = (
    "source_listing_id",
    "title",
    "city",
    "district",
    "property_type",
    "area_sqm",
    "bedrooms",
    "bathrooms",
    "first_seen_date",
    "last_seen_date",
)


def denormalize_prices(tables: Tables) -> DataFrame:
    """Return one row per price with a matching listing, using natural keys instead of surrogate keys."""
    prices = tables.prices.join(tables.named_listings("left"), "listing_id")
    return prices.select(
        "source_url", "observed_date", "price_egp", "price_per_sqm", *LISTING_ATTRIBUTES
    )


def denormalize_listings(tables: Tables, *total_columns: str) -> DataFrame:
    """Return one row per listing with its price count (``facts``) and price totals, using natural keys only."""
    listings = tables.named_listings("left").join(
        summarize_prices(tables.prices), "listing_id", "left"
    )
    return listings.selectExpr(
        "source_url",
        *LISTING_ATTRIBUTES,
        "zeroifnull(observations) AS facts",
        *total_columns,
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the stored history, rerun to exercise idempotency, and summarize its tables with SQL."""
    path = create_scratch_dir(spark, "warehouse")
    for _ in range(2):
        load.create_warehouse(spark, path, stored_tables=data_dir)

    def summarize_table(table: Table) -> DataFrame:
        return spark.sql(
            f"""SELECT :name AS table_name, :columns AS column_names, count(*) AS row_count,
                       min({table.id_column}) AS lowest_id, max({table.id_column}) AS highest_id
                FROM {table.name}""",
            args={
                "name": table.name,
                "columns": ",".join(sorted(spark.table(table.name).columns)),
            },
        )

    return reduce(DataFrame.union, map(summarize_table, TABLES))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches on top of the stored tables and return the price history."""
    path = create_scratch_dir(spark, "warehouse")
    load.load_clean_batches(
        spark, table_path(data_dir, "staged_listings"), path, stored_tables=data_dir
    )
    return denormalize_prices(Warehouse(spark, path).tables())


def load_database_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_warehouse`, but use the database at :data:`JDBC_URL_SETTING`, or an embedded one if unset."""
    url = spark.conf.get(JDBC_URL_SETTING, None) or embedded_url(spark)
    database = Database(spark, url)
    load.load_into_database(
        database, table_path(data_dir, "staged_listings"), stored_tables=data_dir
    )
    return denormalize_prices(database.tables())


def daily_listing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every batch date in the raw feed and return the load log."""
    run = DailyRun(
        spark, create_scratch_dir(spark, "warehouse"), stored_tables=data_dir
    )
    log = run.from_raw(table_path(data_dir, "raw_listings")).log
    return log.select(
        "batch_date", "status", "raw_rows", "loaded_rows", "new_listings", "new_facts"
    )


def _get_written_prices(run: DailyRun, load_result: LoadResult) -> DataFrame:
    return denormalize_prices(
        run.warehouse.tables().replacing({PRICES: load_result.prices})
    )


def daily_run_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the stored result pages and return the prices it writes."""
    source = extract.Source(
        pages_path=table_path(data_dir, "result_pages"),
        start_urls=[extract.ALL_SEARCHES],
    )
    run = DailyRun(
        spark, create_scratch_dir(spark, "warehouse"), stored_tables=data_dir
    )
    return _get_written_prices(run, run.from_source(source))


def daily_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the delivered CSV files and return the prices it writes."""
    source = extract.Source(files_path=table_path(data_dir, "listing_files"))
    run = DailyRun(
        spark, create_scratch_dir(spark, "warehouse"), stored_tables=data_dir
    )
    return _get_written_prices(run, run.from_source(source))


def file_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return each delivered file's load outcome, for reporting back to its sender."""
    run = DailyRun(
        spark, create_scratch_dir(spark, "warehouse"), stored_tables=data_dir
    )
    log = run.from_source(
        extract.Source(files_path=table_path(data_dir, "listing_files"))
    ).log
    return log.drop("version", "feed", "checksum", "observed_dates")


def load_agency_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on agency exports and return the prices it writes.

    Each delivery has its own date format and contains duplicates with different URLs but the same ID or attributes.
    """
    rules = CleaningRules(infer_dates=True, dedupe_by=("listing_id", "signature"))
    run = DailyRun(
        spark,
        create_scratch_dir(spark, "warehouse"),
        stored_tables=data_dir,
        rules=rules,
    )
    return _get_written_prices(
        run, run.from_raw(table_path(data_dir, "agency_listings"))
    )


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from the full raw feed and return its listings."""
    run = DailyRun(spark, create_scratch_dir(spark, "warehouse"))
    run.from_raw(table_path(data_dir, "raw_listings"))
    return denormalize_listings(run.warehouse.tables(), "price_sum", "unit_price_sum")


class _FailingWarehouse(Warehouse):
    """A warehouse that simulates a crash between writing and publishing the tables of ``failing_version``."""

    def __init__(self, spark: SparkSession, path: str, failing_version: int):
        super().__init__(spark, path)
        self._failing_version = failing_version

    def publish(self, manifest: Manifest) -> None:
        if manifest.version == self._failing_version:
            raise InterruptedError(f"Stopped while writing version {manifest.version}")
        super().publish(manifest)


def _compute_daily_totals(tables: Tables, stage: str) -> DataFrame:
    daily_totals = tables.prices.groupBy("observed_date").agg(
        count("*").alias("facts"), F.sum("price_egp").alias("price_sum")
    )
    last_seen_counts = tables.listings.groupBy(
        col("last_seen_date").alias("observed_date")
    ).count()
    return daily_totals.join(last_seen_counts, "observed_date", "left").select(
        lit(stage).alias("stage"),
        *daily_totals.columns,
        zeroifnull("count").alias("listings_last_seen"),
    )


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in the middle batch of a load and return daily totals before and after resuming."""
    path = create_scratch_dir(spark, "warehouse")
    staged = inputs.staged_listings(spark, data_dir)
    batch_dates = load.batch_days(staged)
    attempted_dates = batch_dates[: (len(batch_dates) + 1) // 2]
    # Commit the earlier batches together, so that the failing commit contains only the middle batch.
    failing_warehouse = _FailingWarehouse(
        spark, path, failing_version=2 if len(attempted_dates) > 1 else 1
    ).create(adopt=data_dir)
    with suppress(InterruptedError):
        load.load_pending(
            failing_warehouse,
            staged.filter(col("batch_date").isin(attempted_dates)),
            days_per_commit=max(len(attempted_dates) - 1, 1),
        )
    totals_after_failure = _compute_daily_totals(
        Warehouse(spark, path).tables(), "stopped"
    )

    load.load_clean_batches(spark, table_path(data_dir, "staged_listings"), path)
    return totals_after_failure.union(
        _compute_daily_totals(Warehouse(spark, path).tables(), "finished")
    )


def storage_cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged values to the warehouse's numeric types and flag those that would fail a load."""
    return batches.check_storage_casts(inputs.staged_listings(spark, data_dir))


def _prepare_merge_inputs(
    spark: SparkSession, data_dir: str, *id_holders: Table
) -> tuple[Tables, DataFrame, dict[str, int]]:
    """Return the stored tables, the loadable staged rows, and the maximum IDs in or referenced by ``id_holders``."""
    tables = inputs.tables(spark, data_dir)
    staged = inputs.staged_listings(spark, data_dir)
    validation_results, last_ids = run_in_parallel(
        spark,
        lambda: batches.validate_batches(staged, batches.STAGED_FEED),
        lambda: get_max_ids({table: tables[table] for table in id_holders}),
    )
    return (
        tables,
        batches.get_loadable_rows(staged, validation_results, batches.STAGED_FEED),
        last_ids,
    )


def _materialize_table(table: Table, merged: DataFrame) -> DataFrame:
    return write_parquet(
        merged,
        table_path(create_scratch_dir(merged.sparkSession, "merged"), table.name),
    )


def _merge_dimension(
    table: Table, tables: Tables, staged: DataFrame, last_ids: dict[str, int]
) -> DataFrame:
    new_rows = merge.build_new_lookup_rows(
        table, tables[table], merge.extract_lookup_keys(staged), last_ids[table.name]
    )
    merged = _materialize_table(
        table, tables[table].withColumn("action", lit("kept")).union(new_rows)
    )
    return merged.selectExpr(
        *table.natural_key,
        table.id_column,
        "created_at",
        "action = 'inserted' AS is_new",
    )


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after inserting new locations from the staged batches."""
    return _merge_dimension(
        LOCATIONS, *_prepare_merge_inputs(spark, data_dir, LOCATIONS)
    )


def upsert_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type dimension after inserting new types from the staged batches."""
    return _merge_dimension(
        PROPERTY_TYPES, *_prepare_merge_inputs(spark, data_dir, PROPERTY_TYPES)
    )


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing dimension after upserting the staged batches."""
    tables, staged, last_ids = _prepare_merge_inputs(
        spark, data_dir, LOCATIONS, PROPERTY_TYPES, LISTINGS
    )
    locations, property_types = run_in_parallel(
        spark,
        lambda: _merge_dimension(LOCATIONS, tables, staged, last_ids),
        lambda: _merge_dimension(PROPERTY_TYPES, tables, staged, last_ids),
    )
    denormalized_upserts = merge.merge_listings(
        tables.listings, staged, last_ids[LISTINGS.name], is_replay=True
    )
    upserts = merge.resolve_lookup_ids(
        materialize(denormalized_upserts, "merged"), locations, property_types
    )
    listings = merge.union_unchanged_rows(LISTINGS, tables.listings, upserts)
    merged_tables = tables.replacing(
        {
            LOCATIONS: locations,
            PROPERTY_TYPES: property_types,
            LISTINGS: _materialize_table(LISTINGS, listings),
        }
    )
    return merged_tables.named_listings("left").select(
        "source_url", "listing_id", *LISTING_ATTRIBUTES, "created_at", "updated_at"
    )


def upsert_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history after upserting the staged batches, with the merge action for each row."""
    tables, staged, last_ids = _prepare_merge_inputs(spark, data_dir, LISTINGS, PRICES)
    listings = merge.merge_listings(tables.listings, staged, last_ids[LISTINGS.name])
    listing_ids = materialize(listings.select("listing_id", "source_url"), "ids")
    upserts = materialize(
        merge.merge_prices(tables.prices, staged, listing_ids, last_ids[PRICES.name]),
        "merged",
    )
    prices = _materialize_table(
        PRICES, merge.union_unchanged_rows(PRICES, tables.prices, upserts)
    )
    url_lookup = tables.listings.select(listing_ids.columns).union(
        listing_ids.filter(col("listing_id") > last_ids[LISTINGS.name])
    )
    return prices.join(url_lookup, "listing_id").select(
        "source_url",
        "observed_date",
        "price_history_id",
        "price_egp",
        "price_per_sqm",
        "created_at",
        "action",
    )


def refresh_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored weekly unit-price report before and after loading the staged batches."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse")).create(
        adopt=data_dir
    )
    report = publish.WeeklyReport(warehouse, create_scratch_dir(spark, "weekly-report"))
    before = report.refresh().withColumnRenamed("avg_price_per_sqm", "old_avg")
    load.load_pending(warehouse, inputs.staged_listings(spark, data_dir))
    after = report.refresh().withColumnRenamed("avg_price_per_sqm", "new_avg")
    change_type = expr(
        """CASE WHEN old_avg IS NULL THEN 'added' WHEN new_avg IS NULL THEN 'removed'
                WHEN old_avg != new_avg THEN 'changed' ELSE 'same' END"""
    )
    return before.join(after, list(WEEKLY_GROUP_COLUMNS), "full").withColumn(
        "change", change_type
    )


def export_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized price history by month and read it back."""
    return publish.export_price_history(
        inputs.tables(spark, data_dir), create_scratch_dir(spark, "export")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each key and not-null constraint."""
    return audit.check_integrity(inputs.tables(spark, data_dir))


def listing_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that are inconsistent with their price history."""
    return audit.check_listing_history(inputs.tables(spark, data_dir))


def merge_case_variant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listings whose URLs differ only by case and return the deduplicated listings."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse")).create(
        adopt=data_dir
    )
    variants = repair.merge_case_variants(warehouse)
    repaired_tables = warehouse.tables()
    return (
        repaired_tables.listings.join(variants, "listing_id", "left")
        .join(summarize_prices(repaired_tables.prices), "listing_id", "left")
        .selectExpr(
            "listing_id",
            "source_url",
            "first_seen_date",
            "last_seen_date",
            "coalesce(merged_listings, 1) AS merged_listings",
            "zeroifnull(observations) AS facts",
            "price_sum",
        )
    )


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches in two runs, compact, and compare visible and on-disk row counts per table and month."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse")).create(
        adopt=data_dir
    )
    staged = inputs.staged_listings(spark, data_dir)
    load.load_pending(
        warehouse, staged.filter(col("batch_date").isin(load.batch_days(staged)[:-1]))
    )
    load.load_pending(warehouse, staged)
    compaction.compact(warehouse)
    tables = warehouse.tables()
    summary_columns = {
        PRICES: ("observed_date", "price_egp"),
        LISTINGS: ("last_seen_date", "area_sqm"),
    }

    def union_stored_and_visible_rows(table: Table) -> DataFrame:
        date_column, value_column = summary_columns.get(table, (None, "NULL"))
        stored_rows = compaction.read_rows_on_disk(warehouse, table).withColumn(
            "is_seen", lit(False)
        )
        return stored_rows.union(tables[table].withColumn("is_seen", lit(True))).select(
            lit(table.name).alias("table_name"),
            (month_label(date_column) if date_column else lit("all")).alias("month"),
            expr(f"if(is_seen, CAST({value_column} AS decimal(14, 2)), NULL) AS value"),
            "is_seen",
        )

    monthly_groups = reduce(
        DataFrame.union, map(union_stored_and_visible_rows, TABLES)
    ).groupBy("table_name", "month")
    return monthly_groups.agg(
        count_if("is_seen").alias("row_count"),
        count_if(~col("is_seen")).alias("stored_rows"),
        F.sum("value").alias("value_sum"),
    )


def repair_warehouse_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned listings and prices to restore referential integrity, and return them with the reason."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse")).create(
        adopt=data_dir
    )
    repair.quarantine_orphaned_rows(warehouse)
    listings = repair.read_quarantined_rows(warehouse, LISTINGS)
    prices = repair.read_quarantined_rows(warehouse, PRICES)
    prices = prices.join(
        listings.select("listing_id", "source_url"), "listing_id", "left"
    )

    def select_report_columns(table: Table, quarantined_rows: DataFrame) -> DataFrame:
        identifier_exprs = (
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
        )
        return quarantined_rows.selectExpr(
            *identifier_exprs, "listing_id", "source_url", "reason"
        )

    return select_report_columns(LISTINGS, listings).union(
        select_report_columns(PRICES, prices)
    )
