"""How work is laid out on the cluster: shared scratch space, checked broadcasts and parallel jobs."""

import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from homeledger.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SMALL_TABLE_MAX_BYTES = 2 * 1024 * 1024

# A stored table counts as small up to these limits.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
SMALL_TABLE_MAX_FILES = 256

_settings_lock = Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder that every executor can reach. It lasts as long as the application or :func:`scratch_scope`."""
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
        label = f"homeledger-{label}"
    return filesystem.make_temporary_folder(spark, shared, label, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the work folders made in this block at its end, so that a stream does not pile them up."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute ``frame`` once, into the shared folder, and return a scan of the result.

    Unlike a cache, the copy survives lost executors and cuts the lineage, and the plans that follow
    know its true size and read only the columns they need.
    """
    return _write_and_reload(frame, create_scratch_dir(frame.sparkSession, label))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Switch the setting on. Of steps that nest or overlap, the one that found it off switches it off again."""
    with _settings_lock:
        was_on = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_on:
            with _settings_lock:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, False)


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step from DataFrame to DataFrame so that it leaves nothing behind but its materialized result.

    The tables that the step materializes on its way are removed when it ends, and the shuffle files of each
    of its queries when that query ends, instead of whenever they happen to be garbage collected.
    """

    @wraps(step)
    def run(frame: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_dir(frame.sparkSession, step.__name__.strip("_"))
        with _shuffle_cleanup(frame.sparkSession), scratch_scope():
            return _write_and_reload(step(frame, *args, **kwargs), folder)

    return run


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block hand Python small batches, unless the session sets a limit of its own.

    A worker holds one batch while it reads the next, and rows as wide as web pages fill Spark's 64 MB for each.
    """
    with _settings_lock:
        was_unset = spark.conf.get(ARROW_BATCH_SETTING, None) is None
        if was_unset:
            spark.conf.set(ARROW_BATCH_SETTING, SMALL_TABLE_MAX_BYTES)
    try:
        yield
    finally:
        if was_unset:
            with _settings_lock:
                spark.conf.unset(ARROW_BATCH_SETTING)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` on the executors while several writes read it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def is_small(scan: DataFrame) -> bool:
    """Whether the files of a stored table are few and small enough to broadcast."""
    files = scan.inputFiles()
    if not 0 < len(files) <= SMALL_TABLE_MAX_FILES:
        return False
    return (
        sum(filesystem.file_size(scan.sparkSession, unquote(file)) for file in files)
        <= SMALL_TABLE_BYTES
    )


def broadcast_if_small(scan: DataFrame) -> DataFrame:
    """Broadcast a stored table if its files are small; a larger one gets an ordinary shuffled join."""
    return broadcast(scan) if is_small(scan) else scan


def broadcast_subset_if_small(selection: DataFrame) -> DataFrame:
    """:func:`broadcast_if_small` for some rows of a stored table. If that is large, they are measured alone."""
    return (
        broadcast(selection)
        if is_small(selection)
        else broadcast_if_small(materialize(selection, "lookup"))
    )


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Deal a small stored table out to all cores before costly per-row work.

    Text compresses so well that a file too small to split can hold seconds of parsing.
    Larger tables already have enough splits and are not shuffled.
    """
    if not is_small(scan):
        return scan
    return scan.repartition(scan.sparkSession.sparkContext.defaultParallelism, key)


def register_module_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that call them, so executors need no copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [action.result() for action in running]
