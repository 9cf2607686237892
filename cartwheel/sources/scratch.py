"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.filesystem import TemporaryFolder
from cartwheel.sources.store import PARQUET_OPTIONS, Store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_tables: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory shared by all executors, deleted on application or `scratch_scope` exit."""
    return _new_folder(spark, purpose).path


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, shared_dir, f"cartwheel-{purpose}")
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Needed by long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at `root`, or create a temporary one in a scratch directory if omitted."""
    return Store(spark, root or create_scratch_folder(spark, "store"))


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, in the `spark` session if given.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it provides size
    statistics and supports column pruning.
    """
    spark = spark or rows.sparkSession
    folder = _new_folder(spark, purpose)
    rows.write.options(**PARQUET_OPTIONS).parquet(f"{folder.path}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _tables[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _tables.pop(table).remove()
