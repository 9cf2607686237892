"""Salted aggregation for skewed groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

# Number of salt buckets per group.
NUM_SALTS = 1024


def merge_salt() -> Column:
    """Return a salt for merging large partial aggregates in two stages instead of in one task."""
    return (spark_partition_id() % NUM_SALTS).alias("merge_group")


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: str,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, equivalent to `agg_func(value)` over a window on the non-null `key`.

    `agg_func` is `F.sum`, `F.min` or `F.max`. Each group is salted by the hash of `spread_by`, which
    should vary within it; only the partial aggregates are merged in one task. If `population` is
    given, the aggregate is computed over it instead, and it must include the rows of `df`.
    """
    salt = pmod(xxhash64(spread_by), lit(NUM_SALTS)).alias("_salt")
    salted_aggregates = (
        (df if population is None else population)
        .groupBy(key, salt)
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(col(output_col)).over(Window.partitionBy(key)))
    )
    return (
        df.select("*", salt)
        .join(salted_aggregates, [key, "_salt"])
        .select(*df.columns, output_col)
    )
