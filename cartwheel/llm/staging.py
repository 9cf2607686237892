"""Staging tables for jobs that shuffle a large fraction of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up upstream shuffle files.

    These files are no longer needed, but would otherwise fill the executors' disks until garbage
    collection triggers their removal.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
