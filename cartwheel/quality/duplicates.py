"""Duplicate key and row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from cartwheel.operators.prepare import typed
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.session import small_tasks
from cartwheel.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their `copies` count and any aggregates. Nulls compare as equal."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("copies"), *aggregates)
    return key_counts.filter(col("copies") > 1)


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicate events with their first and last delivery dates.

    Events are nearly unique, so a task's aggregation state is as large as its input on both sides
    of the shuffle. The result is therefore computed eagerly, in small tasks, and materialized in
    scratch space.
    """
    duplicates_df = find_duplicate_keys(
        events,
        list(EVENTS.fields),
        F.min("delivered_on").alias("first_delivered"),
        F.max("delivered_on").alias("last_delivered"),
    )
    with small_tasks(events.sparkSession, shuffled_rows=events.count()):
        return materialize(duplicates_df, "repeats")


def find_duplicate_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Return the duplicate order ids in a delivery.

    A `versions` count of 1 means exact duplicates; a higher count means conflicting records.
    """
    non_key_fields = struct(*[name for name in ORDERS.fields if name != ORDERS.key])
    key_counts = (
        typed(raw_orders, ORDERS)
        .groupBy("order_id")
        .agg(
            count("order_id").alias("copies"),
            count_distinct(non_key_fields).alias("versions"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    return key_counts.filter(col("copies") > 1)
