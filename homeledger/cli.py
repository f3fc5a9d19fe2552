"""Command-line interface. Run with ``python -m homeledger <command>`` or through ``spark-submit``."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homeledger.execution import cached
from homeledger.jobs import clean, extract, load, publish
from homeledger.jobs.alerts import LoadFailed, require_loaded
from homeledger.jobs.daily import DailyRun
from homeledger.operators.cleaning import CleaningRules
from homeledger.operators.crawls import DEFAULT_MAX_PAGES
from homeledger.operators.dedupe import OPTIONAL_DEDUPE_RULES
from homeledger.plans import inputs
from homeledger.plans.catalog import discover_plans
from homeledger.session import build_session
from homeledger.sources import filesystem
from homeledger.streaming import adverts, ingest, prices
from homeledger.warehouse import audit, compaction, repair
from homeledger.warehouse.database import Database
from homeledger.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "extract": ingest.PageExtraction,
    "clean-files": ingest.FileCleaning,
    "load": ingest.WarehouseLoading,
    "latest-listings": adverts.LatestListings,
    "listing-spells": adverts.ListingSpells,
    "new-listing-volume": adverts.NewListingVolume,
    "weekly-prices": prices.WeeklyUnitPrices,
    "price-alerts": prices.PriceAlerts,
}
STREAMS_WITH_TABLES = ("new-listing-volume", "weekly-prices", "price-alerts")

SOURCE_OPTIONS = ("--files", "--pages", "--start-urls")
RULE_OPTIONS = ("--infer-dates", "--dedupe-by")
WAREHOUSE_OPTIONS = ("--warehouse", "--stored-tables")
OPTIONS = {
    "--input": {"required": True, "help": "path to read"},
    "--output": {"required": True, "help": "path to write"},
    "--format": {"choices": list(clean.WRITERS), "default": "parquet"},
    "--warehouse": {"required": True, "help": "warehouse folder"},
    "--stored-tables": {
        "help": "folder of Parquet tables that a new warehouse starts from"
    },
    "--files": {"help": "folder of CSV files, or a .parquet table of delivered files"},
    "--pages": {"help": "Parquet table of stored result pages"},
    "--start-urls": {
        "default": "",
        "help": "comma list of search URLs; * takes all searches in --pages",
    },
    "--max-pages": {
        "type": int,
        "help": f"pages per start URL (default: {DEFAULT_MAX_PAGES})",
    },
    "--crawl-runs": {"help": "Parquet table of crawl settings"},
    "--raw": {"help": "raw listings in --format, instead of pages or files"},
    "--records": {"help": "where to keep the run's raw and clean records"},
    "--date": {
        "type": dt.date.fromisoformat,
        "help": "day of the batch in CSV input (default: today, UTC)",
    },
    "--dates": {
        "type": dt.date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "default: all unfinished",
    },
    "--infer-dates": {"action": "store_true", "help": "guess each batch's date format"},
    "--dedupe-by": {
        "choices": list(OPTIONAL_DEDUPE_RULES),
        "nargs": "+",
        "default": (),
        "help": "besides the URL",
    },
    "--every": {"help": "such as '5 minutes'; default: stop when the input is used up"},
    "--days-per-commit": {"type": int, "help": "default: one commit for all"},
    "--again": {"action": "store_true", "help": "also load the days that are finished"},
    "--jdbc-url": {"required": True},
    "--months": {"nargs": "+", "default": (), "help": "yyyy-MM; default: all"},
    "--data": {
        "required": True,
        "help": "folder of <table>.parquet, or a warehouse folder",
    },
    "--tables": {
        "help": f"warehouse or folder of tables, needed by: {', '.join(STREAMS_WITH_TABLES)}"
    },
    "--save": {
        "help": "write the whole result to this new folder instead of showing its first rows"
    },
    "name": {
        "choices": list(discover_plans()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(STREAMS)},
    "statement": {"help": "Spark SQL over the four tables and load_log"},
}

_COMMANDS = {}


def _register_command(name: str, *options: str):
    def register(handler):
        _COMMANDS[name] = handler, options
        return handler

    return register


def _build_source(args: argparse.Namespace) -> extract.Source:
    return extract.Source(
        args.files,
        args.pages,
        list(filter(None, map(str.strip, args.start_urls.split(",")))),
    )


def _rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(args.infer_dates, args.dedupe_by)


def _show_or_save(result_df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    elif filesystem.list_names(result_df.sparkSession, args.save):
        raise SystemExit(f"{args.save} already exists")
    else:
        clean.WRITERS[args.format](result_df, args.save)


def _check_load_status(log_df: DataFrame) -> None:
    log_df.drop("observed_dates", "checksum").orderBy("batch_date").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    require_loaded(log_df)


@_register_command(
    "plan-crawls", "--crawl-runs", "--start-urls", "--max-pages", "--output"
)
def _plan_crawls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the page URLs to fetch, for a table of crawls or for the given start URLs."""
    if args.crawl_runs:
        extract.plan_crawls(spark, args.crawl_runs, args.output)
    else:
        extract.plan_crawl(spark, args.start_urls, args.max_pages, args.output)


@_register_command("extract", *SOURCE_OPTIONS, "--date", "--output")
def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract raw listings to CSV, from pages if start URLs are given, otherwise from files."""
    extract.extract_listings(spark, _build_source(args), args.output, args.date)


@_register_command("clean", "--input", "--output", "--format", "--date", *RULE_OPTIONS)
def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw listings, one batch per day."""
    clean.clean_batches(
        spark, args.input, args.output, args.format, args.date, _rules(args)
    )


@_register_command("clean-files", "--input", "--output", "--date", *RULE_OPTIONS)
def _clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean delivered CSV files, one batch per file."""
    clean.clean_files(spark, args.input, args.output, args.date, _rules(args))


@_register_command("quarantine", "--input", "--output")
def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw rows rejected by cleaning, with their rejection reasons."""
    clean.quarantine_rows(spark, args.input, args.output)


@_register_command("create", *WAREHOUSE_OPTIONS)
def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing warehouse tables, seeding them from stored tables if given."""
    load.create_warehouse(spark, args.warehouse, args.stored_tables)


@_register_command(
    "load", "--input", "--format", *WAREHOUSE_OPTIONS, "--days-per-commit", "--again"
)
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load clean batches into the warehouse."""
    log_df = load.load_clean_batches(
        spark,
        args.input,
        args.warehouse,
        args.format,
        args.stored_tables,
        args.days_per_commit,
        args.again,
    )
    _check_load_status(log_df)


@_register_command("load-database", "--input", "--jdbc-url", "--stored-tables")
def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load clean batches into a relational database."""
    _check_load_status(
        load.load_into_database(
            Database(spark, args.jdbc_url), args.input, args.stored_tables
        )
    )


@_register_command(
    "daily",
    *SOURCE_OPTIONS,
    "--raw",
    "--format",
    "--dates",
    *WAREHOUSE_OPTIONS,
    "--records",
    *RULE_OPTIONS,
)
def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline: create the warehouse, extract, clean, load and check the load status."""
    run = DailyRun(
        spark,
        args.warehouse,
        args.dates,
        args.records,
        args.stored_tables,
        _rules(args),
    )
    _check_load_status(
        (
            run.from_raw(args.raw, args.format)
            if args.raw
            else run.from_source(_build_source(args))
        ).log
    )


@_register_command("stream", "job", "--input", "--output", "--tables", "--every")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a directory of Parquet files, resuming from its checkpoint."""
    if (args.job in STREAMS_WITH_TABLES) != bool(args.tables):
        raise SystemExit(
            f"--tables goes with exactly these jobs: {', '.join(STREAMS_WITH_TABLES)}"
        )
    tables = [inputs.tables(spark, args.tables)] if args.tables else []
    STREAMS[args.job](spark, args.input, args.output, *tables).start(
        args.every
    ).awaitTermination()


@_register_command("audit", "--warehouse")
def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check key and not-null constraints, and fail on any violation."""
    with cached(
        audit.check_integrity(Warehouse(spark, args.warehouse).tables())
    ) as results_df:
        results_df.show(truncate=False)
        if not results_df.filter("NOT passed").isEmpty():
            raise SystemExit("The warehouse violates its integrity rules")


@_register_command("repair", "--warehouse")
def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge listings whose URLs differ only in case."""
    repair.merge_case_variants(Warehouse(spark, args.warehouse))


@_register_command("repair-references", "--warehouse")
def _repair_references(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine orphaned rows and the prices that depend on them."""
    repair.quarantine_orphaned_rows(Warehouse(spark, args.warehouse))


@_register_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the changes from past loads into the tables, and print the obsolete directories."""
    for obsolete_dir in compaction.compact(Warehouse(spark, args.warehouse)):
        print(obsolete_dir)


@_register_command("export", "--warehouse", "--output", "--months")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the denormalized price history, partitioned by month."""
    publish.export_price_history(
        Warehouse(spark, args.warehouse).tables(), args.output, args.months
    )


@_register_command("refresh-report", "--warehouse", "--output")
def _refresh_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the materialized weekly unit-price report."""
    publish.WeeklyReport(Warehouse(spark, args.warehouse), args.output).refresh()


@_register_command("query", "name", "--data", "--save", "--format")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, model or other plan by name."""
    _show_or_save(discover_plans()[args.name](spark, args.data), args)


@_register_command("sql", "statement", "--warehouse", "--save", "--format")
def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.tables().register_views()
    warehouse.load_log().createOrReplaceTempView("load_log")
    _show_or_save(spark.sql(args.statement), args)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="homeledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadFailed as exc:
        raise SystemExit(str(exc)) from None
