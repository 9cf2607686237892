"""Helpers for SparkSession creation, task sizing and concurrent job execution."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# An event takes about 10 bytes in Parquet but over 100 in a sort or hash table, so a task that
# scans Spark's default 128 MB split needs gigabytes of memory for either.
SPLIT_BYTES = 16 << 20
ROWS_PER_TASK = 1_000_000
_FILES_PER_SPLIT = 32

_SPLIT = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_WIDTH = "spark.sql.shuffle.partitions"
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_sizing_lock = Lock()
_active_sizing_sessions: list[SparkSession] = []
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    app_name: str = "cartwheel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_WIDTH))


@contextmanager
def small_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Limit partition sizes in this context, so that the task count scales with the input.

    Caps input splits at `SPLIT_BYTES` and raises the shuffle partition count to fit
    `shuffled_rows`. The AQE advisory size is also capped at `SPLIT_BYTES` to limit coalescing.
    These settings are session-wide. Stricter existing values are kept, and the originals are
    restored when the session's last active context exits, across all threads.
    """
    scan_limits = {_SPLIT: SPLIT_BYTES, _OPEN_COST: SPLIT_BYTES // _FILES_PER_SPLIT}
    limits = {**scan_limits, _MERGED: SPLIT_BYTES}
    with _sizing_lock:
        overrides = {
            k: size
            for k, size in limits.items()
            if size < _parse_bytes(spark.conf.get(k))
        }
        if shuffled_rows > get_shuffle_partitions(spark) * ROWS_PER_TASK:
            overrides[_WIDTH] = math.ceil(shuffled_rows / ROWS_PER_TASK)
        originals = _original_settings.setdefault(spark, {})
        for key, value in overrides.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
        _active_sizing_sessions.append(spark)
    try:
        yield
    finally:
        with _sizing_lock:
            _active_sizing_sessions.remove(spark)
            if spark not in _active_sizing_sessions:
                _restore_settings(spark, _original_settings.pop(spark))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
