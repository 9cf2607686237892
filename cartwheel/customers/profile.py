"""User profiles for downstream consumers, with one summary row per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from cartwheel.functions.dates import day_of
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import coalesce_zero, to_report_amount
from cartwheel.schema import VIEW


def user_profiles(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each user's active period, order count, revenue, and favourite page and product.

    All three aggregates are already partitioned by user, so joining them needs no further shuffle.
    """
    activity_stats = events.groupBy("user_id").agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        count_distinct(day_of()).alias("active_days"),
    )
    page_views = events.filter(is_event(VIEW)).groupBy("user_id", "page").count()
    top_pages = page_views.groupBy("user_id").agg(
        _most_frequent_value("page").alias("favourite_page")
    )
    order_stats = (
        orders.groupBy("user_id", "product_id")
        .agg(
            count("*").alias("count"),
            F.sum("revenue").alias("revenue"),
            F.min("datetime").alias("first_order_at"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.min("first_order_at").alias("first_order_at"),
            _most_frequent_value("product_id").alias("favourite_product"),
        )
    )
    return (
        activity_stats.join(top_pages, "user_id", "left")
        .join(order_stats, "user_id", "full")
        .select(
            "user_id",
            "first_seen",
            "last_seen",
            coalesce_zero("active_days").alias("active_days"),
            "favourite_page",
            coalesce_zero("order_count").alias("order_count"),
            to_report_amount("revenue").alias("revenue"),
            "first_order_at",
            "favourite_product",
        )
    )


def _most_frequent_value(value_col: str) -> Column:
    """Return the value with the highest `count`, breaking ties by the smallest value."""
    return F.min(struct(-col("count"), value_col))[value_col]
