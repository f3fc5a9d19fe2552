"""Compact the folders written by incremental loads into one set of well-sized files per table."""

from functools import partial

from pyspark.sql import DataFrame

from homeledger.execution import run_in_parallel
from homeledger.sources import filesystem
from homeledger.warehouse.model import TABLES, Table
from homeledger.warehouse.store import Warehouse


def compact(warehouse: Warehouse) -> list[str]:
    """Compact the load log and all tables modified since their last compaction, in a single transaction.

    Readers see the same rows before and after, even if the job is interrupted. After the commit, superseded
    folders written by this process are deleted, which invalidates the earlier versions that reference them.
    Folders from other runs may still have readers, so they are never deleted here; their paths are returned.
    """
    with warehouse.change() as change:
        uncompacted_tables = [
            table for table in TABLES if not change.base.tables[table.name].is_compact
        ]
        tasks = [
            partial(change.replace, table, change.stored[table])
            for table in uncompacted_tables
        ]
        if len(change.base.logs) > 1:
            tasks.append(change.fold_log)
        run_in_parallel(warehouse.spark, *tasks)
    return [
        path
        for path in list_superseded_folders(warehouse)
        if not filesystem.remove_if_own(warehouse.spark, path)
    ]


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List data folders not referenced by the latest version, excluding those of in-progress transactions."""
    manifest = warehouse.manifest()
    referenced_folders = {
        tuple(folder.split("/")[1:3]) for folder in manifest.folders()
    }
    return [
        f"{warehouse.path}/data/{name}/{folder}"
        for name in filesystem.list_names(warehouse.spark, f"{warehouse.path}/data")
        for folder in filesystem.list_names(
            warehouse.spark, f"{warehouse.path}/data/{name}"
        )
        if (name, folder) not in referenced_folders
        and folder < f"{manifest.version + 1:08d}"
    ]


def read_rows_on_disk(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all of a table's rows under the warehouse's data directory, including superseded rows."""
    path = f"{warehouse.path}/data/{table.name}"
    if not filesystem.list_names(warehouse.spark, path):
        return warehouse.scan(table.schema, [])
    return warehouse.spark.read.schema(table.schema).parquet(
        path, recursiveFileLookup=True
    )
