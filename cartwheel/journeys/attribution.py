"""Cart abandonment and last-click attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import percent
from cartwheel.operators.timeline import asof_join
from cartwheel.schema import ADD, CLICK, PURCHASE

_USER_AND_PRODUCT = ["user_id", "product_id"]


def cart_abandonment(
    events: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count each product's cart adds as bought `within` the time limit, pending or abandoned.

    An unmatched add is pending if the data ends before its time limit. Pending adds are excluded
    from the abandonment rate.
    """
    product_events = events.filter(col("product_id").isNotNull())
    cart_adds = asof_join(
        product_events.filter(is_event(ADD)),
        product_events.filter(is_event(PURCHASE)),
        _USER_AND_PRODUCT,
        within,
        forward=True,
    )
    is_window_open = (
        col("datetime") + lit(within) > events.agg(F.max("datetime")).scalar()
    )
    outcome = (
        when(col("marked_at").isNotNull(), "bought")
        .when(is_window_open, "pending")
        .otherwise("abandoned")
    )

    def count_outcome(name: str) -> Column:
        return F.sum(when(col("fate") == name, col("probes")).otherwise(0)).alias(name)

    resolved_count = col("bought") + col("abandoned")
    return (
        cart_adds.withColumn("fate", outcome)
        .groupBy("product_id")
        .agg(
            F.sum("probes").alias("adds"),
            *map(count_outcome, ("bought", "pending", "abandoned")),
        )
        .withColumn("abandoned_pct", percent(col("abandoned"), resolved_count))
    )


def last_click(
    events: DataFrame, orders: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each order to the buyer's last click on the product, `within` a lookback window."""
    clicks = events.filter(is_event(CLICK) & col("product_id").isNotNull())
    joined = asof_join(orders, clicks, _USER_AND_PRODUCT, within, detail="page")
    matched = joined.filter(col("marked_at").isNotNull())
    return orders.join(matched, [*_USER_AND_PRODUCT, "datetime"], "left").select(
        "order_id",
        col("revenue").cast("double"),
        "page",
        col("marked_at").alias("clicked_at"),
    )
