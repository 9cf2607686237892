"""Join purchase events to their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from cartwheel.functions.events import is_event
from cartwheel.schema import PURCHASE


def purchase_counts(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count `purchases` per order ID and `keys`.

    Aggregating before a join reduces skew from order IDs with many duplicate events.
    """
    purchases = events.filter(is_event(PURCHASE) & col("order_id").isNotNull())
    return purchases.groupBy("order_id", *keys).agg(count("*").alias("purchases"))


def join_order_revenue(counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join purchase counts to orders, multiplying `revenue` by the number of purchases."""
    joined = counts.join(orders.select("order_id", "revenue").dropna(), "order_id")
    return joined.withColumn("revenue", col("revenue") * col("purchases"))


def purchase_revenue(
    events: DataFrame, orders: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return `purchases` and exact `revenue`, grouped by order ID and the event columns `keys`."""
    return join_order_revenue(purchase_counts(events, *keys), orders)
