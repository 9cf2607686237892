"""Skew-resistant windows over each key's events in time order.

A window partitioned only by user would sort the guest account in a single task. Instead, hot users'
duplicates are collapsed and their rows are split in one of two ways. Time slices cover fixed
intervals plus a copy of the preceding rows. Range buckets hold equal row counts, whatever the time span.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from cartwheel.functions.dates import day_of, epoch_micros, to_micros
from cartwheel.functions.ratios import integer_divide
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.session import get_shuffle_partitions

# A user is hot if they have at least this many rows in one period, or this share of all rows.
BUSY_ROWS = 100_000
HOT_USER_SHARE = 0.2

_HOT_USER_SAMPLES = 1000
_MOST_LISTED_USERS = 10_000


def split_hot_users(
    rows: DataFrame, *period_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return regular users' rows with a `count` of 1, and hot users' rows deduplicated with counts."""
    return split_known_hot_users(rows, busy_users(rows, *period_cols))


def split_known_hot_users(
    rows: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Like `split_hot_users`, but with a precomputed hot-user predicate."""
    regular_rows = rows.filter(~is_hot).withColumn("count", lit(1).cast("bigint"))
    return regular_rows, rows.filter(is_hot).groupBy(*rows.columns).count()


def busy_users(rows: DataFrame, *period_cols: Column) -> Column:
    """Return a predicate matching users who are hot in any one period or across the whole table.

    The hot path costs extra shuffles, and all users take it if there are too many hot users to list.
    Hot users are detected from a small sample, which affects only the execution path, never the result.
    """
    fraction = min(_HOT_USER_SAMPLES / BUSY_ROWS, 1.0)
    sampled = rows.select("user_id", *period_cols).sample(fraction, seed=0)
    sample_counts = sampled.groupBy(*sampled.columns).count()
    sample_size = sample_counts.agg(F.sum("count")).scalar()
    hot_users = (
        sample_counts.groupBy("user_id")
        .agg(F.max("count").alias("most"), F.sum("count").alias("all"))
        .filter(
            (col("most") >= BUSY_ROWS * fraction)
            | (col("all") >= HOT_USER_SHARE * sample_size)
        )
    )
    collected_users = hot_users.orderBy("user_id").head(_MOST_LISTED_USERS + 1)
    hot_user_ids = [user.user_id for user in collected_users]
    return (
        col("user_id").isin(hot_user_ids)
        if len(hot_user_ids) <= _MOST_LISTED_USERS
        else lit(True)
    )


def assign_range_buckets(rows: DataFrame, value_col: str) -> DataFrame:
    """Add a `piece` bucket ID by range-partitioning evenly on `user_id`, `datetime` and `value_col`.

    Range bounds are sampled, so a query plan must not use the result twice.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), "user_id", "datetime", value_col
    )
    return partitioned.withColumn("piece", spark_partition_id())


def with_neighbours(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add the lag (`before`) and lead (`after`) of `datetime` and `value_col`, ordered by both."""
    return rows.withColumns(_neighbour_columns(by, value_col))


def with_neighbours_bucketed(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Like `with_neighbours`, for hot users' distinct rows. Only boundary rows are windowed across buckets."""
    is_interior = col("before").isNotNull() & col("after").isNotNull()
    boundary_neighbours = _neighbour_columns(
        [*by, when(is_interior, col("piece"))], value_col
    )
    return with_neighbours(
        assign_range_buckets(rows, value_col), [*by, "piece"], value_col
    ).withColumns(
        {
            side: coalesce(side, neighbour)
            for side, neighbour in boundary_neighbours.items()
        }
    )


def user_timelines(rows: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the rows with a `count`, sliced by `assign_time_slices`.

    Regular users get long slices, which replicate fewer rows. Hot users get short ones.
    """
    regular_rows, hot_rows = split_hot_users(rows, day_of().alias("day"))
    return union_by_name(
        assign_time_slices(regular_rows, lookback, 32 * lookback),
        assign_time_slices(hot_rows, lookback, 4 * lookback),
    )


def assign_time_slices(
    rows: DataFrame, lookback: timedelta, slice_length: timedelta, reverse: bool = False
) -> DataFrame:
    """Assign rows to slices of `slice_length`, each including the preceding `lookback` as context.

    Adds `tick` (the `datetime` in microseconds, negated if `reverse` is set), `slice`, and `own`,
    which is false on replicated context rows. About lookback / slice_length of rows are replicated.
    """
    micros = epoch_micros(col("datetime"))
    first_slice = _slice_index(col("tick"), slice_length)
    last_slice = _slice_index(col("tick") + to_micros(lookback), slice_length)
    return (
        rows.withColumn("tick", -micros if reverse else micros)
        .withColumn("slice", explode(sequence(first_slice, last_slice)))
        .withColumn("own", col("slice") == first_slice)
    )


def slice_window(keys: Sequence[str], *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by `keys` and slice, ordered by time and then `tiebreakers`."""
    return Window.partitionBy(*keys, "slice").orderBy("tick", *tiebreakers)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    forward: bool = False,
    detail: str | None = None,
) -> DataFrame:
    """Match each left row to the nearest right row with the same keys at most `tolerance` earlier.

    With `forward`, match a later row instead; equal timestamps always match. The result has one
    row per distinct keys and `datetime` in `left`, with the left row count as `probes`, the matched
    timestamp as `marked_at`, and the minimum `detail` among the right rows at that timestamp. A
    left row never has more than one match.
    """
    detail_cols = [detail] if detail else []
    timeline = (
        union_by_name(
            left.select(*keys, "datetime", lit(1).alias("probe")),
            right.select(*keys, "datetime", *detail_cols),
        )
        .groupBy(*keys, "datetime")
        .agg(
            count("probe").alias("probes"),
            bool_or(col("probe").isNull()).alias("marked"),
            *[F.min(name).alias(name) for name in detail_cols],
        )
    )
    right_row = when(
        col("marked"), struct("tick", col("datetime").alias("marked_at"), *detail_cols)
    )
    nearest_match = last(right_row, ignorenulls=True).over(
        cumulative_frame(slice_window(keys))
    )
    within_tolerance = col("tick") - col("mark.tick") <= to_micros(tolerance)
    match_cols = [
        when(within_tolerance, col("mark")[name]).alias(name)
        for name in ["marked_at", *detail_cols]
    ]
    return (
        assign_time_slices(timeline, tolerance, 4 * tolerance, reverse=forward)
        .filter(col("own") | col("marked"))
        .withColumn("mark", nearest_match)
        .filter(col("own") & (col("probes") > 0))
        .select(*keys, "datetime", "probes", *match_cols)
    )


def with_previous(rows: DataFrame, value_col: str, gap: timedelta) -> DataFrame:
    """Add `previous`: the `value_col` of the user's preceding row, if it is at most `gap` earlier.

    Rows are ordered by `datetime` and then `value_col`. Each output row represents `count`
    duplicates, and `previous` applies to the first of them.
    """
    regular_rows, hot_rows = split_hot_users(
        rows.select("user_id", "datetime", value_col)
    )
    neighbours = union_by_name(
        with_neighbours(regular_rows, ["user_id"], value_col),
        with_neighbours_bucketed(hot_rows, ["user_id"], value_col),
    )
    within_gap = col("datetime") - col("before.datetime") <= lit(gap)
    previous = when(within_gap, col("before")[value_col]).alias("previous")
    return neighbours.select("user_id", "datetime", value_col, "count", previous)


def _neighbour_columns(by: Sequence[Column | str], value_col: str) -> dict[str, Column]:
    row = struct("datetime", value_col)
    window = Window.partitionBy(*by).orderBy("datetime", value_col)
    return {"before": lag(row).over(window), "after": lead(row).over(window)}


def _slice_index(micros: Column, slice_length: timedelta) -> Column:
    return integer_divide(micros, max(to_micros(slice_length), 1))
