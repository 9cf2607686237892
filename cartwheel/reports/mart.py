"""The data mart: a single denormalized table for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwheel.operators.lookup import lookup_join
from cartwheel.operators.prepare import MONTHLY_MEAN


def event_order_mart(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each loaded event to its order's revenue and monthly mean revenue.

    Most events have no order id and are never shuffled.
    """
    order_amounts = orders.select("order_id", "revenue", MONTHLY_MEAN)
    return lookup_join(events, order_amounts, "order_id", keep_unmatched=True).select(
        "user_id",
        col("datetime").alias("visited_at"),
        "weekday",
        "month",
        "event_name",
        "page",
        col("revenue").cast("double"),
        col(MONTHLY_MEAN).alias("average_revenue"),
    )
