"""User-level sampling. Row-level sampling would break up sessions and bias rate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from cartwheel.operators.combine import union_by_name
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.sources.store import Store


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a fraction of users, selected by hashing only the user ID and seed."""
    normalized_hash = xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5
    return events.filter(normalized_hash < fraction)


def write_user_sample(
    events: DataFrame,
    orders: DataFrame,
    store: Store,
    fraction: float = 0.1,
    seed: int = 0,
) -> None:
    """Overwrite the store's two tables with the sampled events and the orders they reference."""
    with store.change() as txn:
        txn.replace(EVENTS.name, sample_users(events, fraction, seed))
        order_ids = txn.read(EVENTS.name).select("order_id").distinct()
        txn.replace(ORDERS.name, orders.join(order_ids, "order_id", "left_semi"))


def sample_sizes(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each user's events and the distinct existing orders those events reference."""
    matched = (
        events.select("user_id", "order_id")
        .distinct()
        .join(orders, "order_id", "left_semi")
    )
    return (
        union_by_name(events.select("user_id"), matched)
        .groupBy("user_id")
        .agg(
            count_if(col("order_id").isNull()).alias("event_count"),
            count("order_id").alias("order_count"),
        )
    )
