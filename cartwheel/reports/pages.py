"""Page view reports. Page names are compared exactly, without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import percent
from cartwheel.operators.combine import union_by_name
from cartwheel.quality.duplicates import find_duplicate_keys
from cartwheel.schema import VIEW


def page_popularity(events: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Count views per viewed page, most viewed first, adding to an `earlier` report if given."""
    view_counts = (
        events.filter(is_event(VIEW))
        .groupBy("page")
        .agg(count("*").alias("page_views"))
    )
    if earlier is not None:
        view_counts = (
            union_by_name(view_counts, earlier)
            .groupBy("page")
            .agg(F.sum("page_views").alias("page_views"))
        )
    return view_counts.orderBy(desc("page_views"), "page")


def page_reach(events: DataFrame) -> DataFrame:
    """Compute each page's views, distinct viewers and its most active user's share of the views."""
    views_per_user = events.filter(is_event(VIEW)).groupBy("page", "user_id").count()
    return views_per_user.groupBy("page").agg(
        F.sum("count").alias("page_views"),
        count("*").alias("unique_users"),
        percent(F.max("count"), F.sum("count")).alias("busiest_user_pct"),
    )


def page_popularity_unaudited(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each page's views without (`plain_views`) and with (`page_views`) order join fan-out.

    The two differ when a view references a duplicate order id. Counts are multiplied instead of
    joining individual rows, so a key that is frequent on both sides cannot cause a row explosion.
    """
    views = events.filter(is_event(VIEW))
    extra_views = (
        views.groupBy("page", "order_id")
        .count()
        .join(find_duplicate_keys(orders, ["order_id"]), "order_id")
        .select("page", (col("count") * (col("copies") - 1)).alias("joined"))
    )
    return (
        union_by_name(
            views.select("page", lit(1).alias("joined"), lit(1).alias("plain")),
            extra_views,
        )
        .groupBy("page")
        .agg(F.sum("joined").alias("page_views"), count("plain").alias("plain_views"))
        .orderBy(desc("page_views"), "page")
    )
