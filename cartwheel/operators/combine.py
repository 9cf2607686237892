"""Union, broadcast and semi-join helpers."""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

# Maximum number of narrow rows (a few numeric columns each) to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

_MAX_RANGES = 16


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    A union followed by a group-by can replace an outer join, and aggregates before the shuffle.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, broadcast_threshold: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if within `broadcast_threshold` rows."""
    return broadcast(df) if df.count() <= broadcast_threshold else df


def semi_join(
    table: DataFrame,
    keys_df: DataFrame,
    key: str,
    broadcast_threshold: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows of a large table whose numeric `key` is in the materialized `keys_df`.

    Up to `broadcast_threshold` keys are broadcast to avoid shuffling the table; more use a shuffle join.
    """
    keys = keys_df.select(key)
    keys = broadcast(keys) if keys.count() <= broadcast_threshold else keys.distinct()
    return table.join(keys, key, "left_semi").select(*table.columns)


def semi_join_sorted(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join`, but with data skipping for a table stored in `key` order.

    Range predicates covering the keys are pushed down to the scan, which skips other row groups.
    If there are too many keys to broadcast, a single min/max range is used.
    """
    keys = keys_df.select(key).dropna()
    sorted_keys = np.sort(keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()[key].to_numpy())
    if not len(sorted_keys):
        return table.limit(0)
    if len(sorted_keys) > MAX_BROADCAST_KEYS:
        ranges, keys = keys.agg(F.min(key), F.max(key)).collect(), keys.distinct()
    else:
        widest_gaps = np.sort(
            np.argsort(-np.diff(sorted_keys.astype(float)))[: _MAX_RANGES - 1]
        )
        ranges = [
            run[[0, -1]].tolist() for run in np.split(sorted_keys, widest_gaps + 1)
        ]
        keys = broadcast(keys)
    range_filter = reduce(
        operator.or_, [col(key).between(low, high) for low, high in ranges]
    )
    return (
        table.filter(range_filter).join(keys, key, "left_semi").select(*table.columns)
    )
