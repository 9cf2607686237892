"""Detection of accounts that distort the reports: bots and users with multiple accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from cartwheel.functions.dates import to_micros
from cartwheel.functions.ratios import coalesce_zero
from cartwheel.operators.graph import connected_components
from cartwheel.operators.purchases import purchase_counts
from cartwheel.operators.salting import with_group_aggregate
from cartwheel.operators.timeline import slice_window, user_timelines
from cartwheel.sources.scratch import materialize


def burst_users(
    events: DataFrame, min_events: int = 30, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return users who reach `min_events` in a sliding window, with their peak and its end time.

    The window has length `within`, excludes its start and includes its end. Its count is the
    difference of two running sums, so the cost does not depend on the number of events in it.
    """
    window = slice_window(["user_id"])
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -to_micros(within))
    running_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rolling_count = F.sum("count").over(running_frame) - coalesce_zero(
        F.sum("count").over(expired_frame)
    )
    return (
        user_timelines(events.select("user_id", "datetime"), within)
        .withColumn("recent", rolling_count)
        .filter("own")
        .groupBy(
            "user_id", when(col("recent") >= min_events, col("recent")).alias("burst")
        )
        .agg(F.min("datetime").alias("first_at"), F.sum("count").alias("count"))
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_events"),
            max_by("first_at", "burst").alias("peak_at"),
            F.sum("count").alias("event_count"),
        )
        .filter(col("peak_events").isNotNull())
    )


def linked_accounts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Find connected components of accounts, linked by purchases on another account's order.

    Each group is identified by its lowest user id.
    """
    order_owners = orders.select("order_id", col("user_id").alias("booked_to"))
    endpoints = ("user_id", "booked_to")
    edges = materialize(
        purchase_counts(events, "user_id")
        .join(order_owners, "order_id")
        .filter(col("user_id") != col("booked_to"))
        .select(least(*endpoints).alias("one"), greatest(*endpoints).alias("other"))
        .distinct(),
        "links",
    )
    degrees = (
        edges.select(explode(array("one", "other")).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("direct_links"))
    )
    components = connected_components(edges, "one", "other").toDF("user_id", "group_id")
    with_group_size = with_group_aggregate(
        components, "group_id", "group_size", F.sum, lit(1), "user_id"
    )
    return degrees.join(with_group_size, "user_id")
