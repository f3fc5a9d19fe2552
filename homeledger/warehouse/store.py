"""Warehouse storage on plain Parquet, with atomic commits across tables.

Data folders are immutable. A small versioned manifest lists the folders that make up each table,
and readers use the latest one. A change writes its folders first and its manifest last, so the
partial output of a failed job is never visible to readers::

    <warehouse>/manifests/00000007.json
    <warehouse>/data/fact_price_history/00000006-<token>/observed_month=2026-05/
    <warehouse>/data/fact_price_history/00000007-<token>/action=inserted/
    <warehouse>/data/fact_price_history/00000007-<token>/action=updated/

Tables are merge-on-read: a load writes only the rows it inserts or updates, and an updated row supersedes
older rows with the same id. :mod:`homeledger.warehouse.compaction` compacts these folders.
"""

import copy
import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructType

from homeledger.execution import broadcast_if_small, run_in_parallel
from homeledger.functions.dates import month_label
from homeledger.operators.dedupe import keep_max_per_key
from homeledger.schemas import BIGINT, DATE, INT, TEXT, schema_of
from homeledger.sources import filesystem
from homeledger.sources.tables import read_parquet, table_path
from homeledger.warehouse.model import PRICES, TABLES, Table, Tables

LOAD_LOG = schema_of(
    version=INT,
    feed=TEXT,
    batch_date=DATE,
    file_id=BIGINT,
    file_name=TEXT,
    checksum=BIGINT,
    status=TEXT,
    detail=TEXT,
    raw_rows=BIGINT,
    loaded_rows=BIGINT,
    new_listings=BIGINT,
    new_facts=BIGINT,
    observed_dates=ArrayType(DATE),
)

LOG_NAME = "load_log"
_MONTH = "observed_month"


@dataclass
class TableLayout:
    """A table's data folders: ``rows`` contain each id once, and ``updates`` contain newer versions of some rows."""

    rows: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    is_compact: bool = True


@dataclass
class Manifest:
    """One version of the warehouse: the folders of each table, the load log and each table's quarantine."""

    version: int
    tables: dict[str, TableLayout]
    logs: list[str] = field(default_factory=list)
    quarantine: dict[str, list[str]] = field(default_factory=dict)
    # Per-table high-water mark of stored and referenced ids; absent until a load needs it.
    last_ids: dict[str, int] = field(default_factory=dict)

    def folders(self) -> set[str]:
        table_folders = (
            layout.rows + layout.updates for layout in self.tables.values()
        )
        return set(self.logs).union(*self.quarantine.values(), *table_folders)


def get_max_ids(rows_by_table: dict[Table, DataFrame]) -> dict[str, int]:
    """Return the highest id stored in or referenced by the given rows, per table name, or 0 if there is none."""

    def select_ids(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(t.id_column if t.id_column in df.columns else "0L" for t in TABLES)
        )

    names = [table.name for table in TABLES]
    max_ids = (
        reduce(DataFrame.union, map(select_ids, rows_by_table.values()))
        .toDF(*names)
        .groupBy()
        .max()
        .first()
    )
    return {name: max(max_id or 0, 0) for name, max_id in zip(names, max_ids)}


class Warehouse:
    """A warehouse folder with optimistic concurrency: if two writers start from the same version, the second fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return bool(self._manifest_names())

    def create(self, adopt: str | None = None) -> "Warehouse":
        """Create the four tables if they do not already exist.

        They start empty, or from the existing tables in the folder ``adopt``. Those files are never
        modified, and are read in place until a compaction rewrites the data into the warehouse.
        """

        def build_external_layout(table: Table) -> TableLayout:
            return TableLayout(
                [filesystem.qualify_path(self.spark, table_path(adopt, table.name))],
                is_compact=False,
            )

        if not self.exists():
            layouts = {
                table.name: build_external_layout(table) if adopt else TableLayout()
                for table in TABLES
            }
            self.publish(
                Manifest(
                    0, layouts, last_ids={} if adopt else dict.fromkeys(layouts, 0)
                )
            )
        return self

    def manifest(self, version: int | None = None) -> Manifest:
        """Read the manifest for ``version``, or the latest one by default."""
        names = self._manifest_names() if version is None else [f"{version:08d}.json"]
        if not names:
            raise FileNotFoundError(f"No warehouse at {self.path}")
        parsed = json.loads(
            filesystem.read_text(self.spark, f"{self.path}/manifests/{names[-1]}")
        )
        return Manifest(
            **parsed
            | {
                "tables": {
                    name: TableLayout(**layout)
                    for name, layout in parsed["tables"].items()
                }
            }
        )

    def publish(self, manifest: Manifest) -> None:
        path = f"{self.path}/manifests/{manifest.version:08d}.json"
        filesystem.write_text_atomically(
            self.spark, path, json.dumps(asdict(manifest), indent=1)
        )

    def tables(self, version: int | None = None) -> Tables:
        """Return a consistent snapshot of the four tables, unaffected by later loads."""
        return self.tables_of(self.manifest(version))

    def tables_of(self, manifest: Manifest) -> Tables:
        return Tables(
            lambda table: self.current_rows(table, manifest.tables[table.name])
        )

    def current_rows(self, table: Table, layout: TableLayout) -> DataFrame:
        base_rows = self.scan(table.schema, layout.rows)
        if not layout.updates:
            return base_rows
        latest = updates = self.scan(table.schema, layout.updates)
        if len(layout.updates) > 1:
            # Folder names start with the version, so the greatest file path has the latest update.
            latest = keep_max_per_key(
                updates.select("*", "_metadata.file_path"),
                [table.id_column],
                ["file_path"],
            )
        return base_rows.join(
            broadcast_if_small(updates), table.id_column, "left_anti"
        ).union(latest.drop("file_path"))

    def load_log(self) -> DataFrame:
        """Read the load log, which has one row for every batch ever loaded or rejected."""
        return self.scan(LOAD_LOG, self.manifest().logs)

    def only_loaded_between(self, from_version: int, to_version: int) -> bool:
        """Return whether the load log accounts for every change between the two versions."""
        return (
            len(self.manifest(to_version).logs) - len(self.manifest(from_version).logs)
            == to_version - from_version
        )

    def scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        """Read folders listed in a manifest. Internal paths are relative so that the warehouse can be moved."""
        paths = (
            folder if ":/" in folder else f"{self.path}/{folder}" for folder in folders
        )
        return read_parquet(self.spark, schema, *paths)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Stage writes and commit them atomically, unless the block raises or writes nothing."""
        change = Change(self)
        yield change
        if change.manifest.folders() != change.base.folders():
            self.publish(change.manifest)

    def fill(self, tables: Tables) -> None:
        """Copy the given rows unchanged into any tables that have never been populated."""
        with self.change() as change:
            if empty_tables := [
                table for table in TABLES if not change.base.tables[table.name].rows
            ]:
                run_in_parallel(
                    self.spark,
                    *(
                        partial(change.replace, table, tables[table])
                        for table in empty_tables
                    ),
                )
                change.manifest.last_ids = {}

    def _manifest_names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, f"{self.path}/manifests")
            if name.endswith(".json")
        ]


class Change:
    """A transaction that stages the next version of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.base = warehouse.manifest()
        self.manifest = copy.deepcopy(self.base)
        self.manifest.version += 1
        self.stored = warehouse.tables_of(self.base)

    def result(self, table: Table) -> DataFrame:
        """Return the table's rows with this change applied; ``stored`` has the rows from before the change."""
        return self.warehouse.current_rows(table, self.manifest.tables[table.name])

    def amend(self, table: Table, upserts: DataFrame) -> None:
        """Upsert by ``action``: 'inserted' rows are appended, and 'updated' rows supersede those with the same id."""
        folders = self._write(
            table.name, upserts.select(*table.schema.names, "action"), "action"
        )
        layout = self.manifest.tables[table.name]
        for folder in folders:
            (layout.rows if folder.endswith("=inserted") else layout.updates).append(
                folder
            )
            layout.is_compact = False

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, rebalancing file sizes and partitioning prices by month."""
        df = df.select(*table.schema.names)
        if table is PRICES:
            by_month = df.withColumn(_MONTH, month_label("observed_date")).hint(
                "rebalance", _MONTH
            )
            folders = self._write(
                table.name,
                by_month.sortWithinPartitions(_MONTH, "observed_date"),
                _MONTH,
            )
        else:
            folders = self._write(table.name, df.hint("rebalance"))
        self.manifest.tables[table.name] = TableLayout(folders)

    def log(self, feed: str, entries: DataFrame) -> DataFrame:
        """Append a feed's batches to the load log, and return a scan of the new entries."""
        log_rows = entries.withColumns(
            {"version": lit(self.manifest.version), "feed": lit(feed)}
        )
        folders = self._write(LOG_NAME, log_rows.to(LOAD_LOG))
        self.manifest.logs += folders
        return self.warehouse.scan(LOAD_LOG, folders)

    def fold_log(self) -> None:
        self.manifest.logs = self._write(
            LOG_NAME,
            self.warehouse.scan(LOAD_LOG, self.manifest.logs).hint("rebalance"),
        )

    def set_aside(self, table: Table, df: DataFrame) -> None:
        """Append rows with a ``reason`` column to the table's quarantine."""
        folders = self._write(
            f"{table.name}_quarantine", df.select(*table.schema.names, "reason")
        )
        self.manifest.quarantine.setdefault(table.name, []).extend(folders)

    def last_ids(self) -> dict[str, int]:
        """Return the id high-water mark per table name, accounting for orphaned foreign keys."""
        return self.base.last_ids or get_max_ids(
            {table: self.stored[table] for table in TABLES}
        )

    def _write(self, dataset: str, df: DataFrame, *partition_by: str) -> list[str]:
        """Write ``df`` to a new folder of ``dataset``, and return that folder or its partition folders."""
        spark = self.warehouse.spark
        root = self.warehouse.path
        path = filesystem.make_folder(
            spark, f"{root}/data/{dataset}", f"{self.manifest.version:08d}"
        )
        df.write.mode("append").partitionBy(*partition_by).parquet(path)
        folder = path.removeprefix(f"{root}/")
        if not partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in filesystem.list_names(spark, path)
            if name.startswith(partition_by)
        ]
