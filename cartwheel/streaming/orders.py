"""Streaming jobs that match purchase events to orders, whichever arrives first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.dates import WEEK_KEYS, day_of, week_columns
from cartwheel.functions.events import is_event
from cartwheel.operators.combine import semi_join_sorted, union_by_name
from cartwheel.quality.order_ids import ORDER_WITHOUT_PURCHASE, PURCHASE_WITHOUT_ORDER
from cartwheel.reports.revenue import weekly_and_cumulative_revenue
from cartwheel.schema import PURCHASE
from cartwheel.session import run_concurrently
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Layout, Store
from cartwheel.streaming.lateness import ALLOWED_LATENESS_DAYS
from cartwheel.streaming.sink import build_store_writer

LIVE_WEEKLY_REVENUE = "live_weekly_revenue"
ALERTS = "order_alerts"
MATCHED_LATE = "matched_late"

_ORDER_AMOUNTS = "order_amounts"
_UNPRICED_PURCHASES = "unpriced_purchases"
_PENDING_ORDER_IDS = "waiting_order_ids"
_LATEST_DELIVERY_KEY = f"{ALERTS}.latest_delivery"


def live_weekly_revenue(
    events: DataFrame, orders: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain weekly and cumulative revenue, correcting a week however late its rows arrive.

    An unbounded stream-stream join would keep both sides in state indefinitely. Instead, amounts go
    to a narrow table, from which each batch reads only the order ID ranges of its purchases. Only
    unmatched purchases are carried forward and retried against each batch's new orders.
    """
    purchases = events.filter(is_event(PURCHASE) & col("order_id").isNotNull())
    combined_stream = union_by_name(
        purchases.select("order_id", day_of().alias("day")),
        orders.select("order_id", "revenue"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_id", "day", "revenue").agg(
            count("*").alias("purchases")
        )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        new_purchases = batch.drop("revenue").dropna()
        new_orders = batch.select("order_id", "revenue").dropna()
        amounts = union_by_name(
            semi_join_sorted(
                draft.read_or_empty(_ORDER_AMOUNTS, new_orders),
                new_purchases,
                "order_id",
            ),
            new_orders,
        )
        pending_purchases = union_by_name(
            draft.read_or_empty(_UNPRICED_PURCHASES, new_purchases), new_purchases
        )
        joined = materialize(
            pending_purchases.join(amounts, "order_id", "left"), "pairs"
        )

        purchase_revenue = (col("revenue") * col("purchases")).alias("revenue")
        increments = joined.dropna().select(
            *week_columns(col("day")), "purchases", purchase_revenue
        )
        weekly_totals = (
            union_by_name(
                draft.read_or_empty(LIVE_WEEKLY_REVENUE, increments), increments
            )
            .groupBy(*WEEK_KEYS)
            .agg(
                F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
            )
            .select("*", *weekly_and_cumulative_revenue())
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                _ORDER_AMOUNTS, new_orders, Layout(sorted_by=["order_id"])
            ),
            lambda: draft.replace(LIVE_WEEKLY_REVENUE, weekly_totals),
            lambda: draft.replace(
                _UNPRICED_PURCHASES, joined.filter(isnull("revenue")).drop("revenue")
            ),
        )

    return build_store_writer(
        combined_stream, store, LIVE_WEEKLY_REVENUE, apply_batch, aggregate_batch
    )


def read_live_weekly_revenue(store: Store) -> DataFrame:
    """Read the live weekly revenue report, ordered by week."""
    return store.read(LIVE_WEEKLY_REVENUE).drop("revenue").orderBy(*WEEK_KEYS)


def order_alerts(
    events: DataFrame,
    orders: DataFrame,
    store: Store,
    patience_days: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Raise an alert for an order or purchase that stays unmatched for more than `patience_days`.

    The current day is the latest `delivered_on` of any row. If the match arrives later, the alert
    becomes `matched_late`; it is retracted if the two were delivered within the allowed lateness.
    """
    # Non-purchase events are grouped under a null key and only advance the current day.
    purchase_order_id = when(is_event(PURCHASE), col("order_id")).alias("order_id")
    delivery_dates = (
        union_by_name(
            events.select(
                purchase_order_id, col("delivered_on").alias("purchase_delivered")
            ),
            orders.select("order_id", col("delivered_on").alias("order_delivered")),
        )
        .groupBy("order_id")
        .agg(
            F.min("purchase_delivered").alias("purchase_delivered"),
            F.min("order_delivered").alias("order_delivered"),
            F.max(_delivery_day()).alias("latest"),
        )
    )

    def apply_batch(draft: Draft, updates: DataFrame) -> None:
        (current_day,) = updates.agg(
            greatest(F.max("latest"), lit(draft.notes.get(_LATEST_DELIVERY_KEY)))
        ).first()
        draft.notes[_LATEST_DELIVERY_KEY] = current_day
        classified = updates.dropna(subset="order_id").select(
            "order_id",
            _classify_problem(patience_days),
            "purchase_delivered",
            "order_delivered",
        )
        still_pending = draft.read_or_empty(_PENDING_ORDER_IDS, classified).join(
            classified, "order_id", "left_anti"
        )
        candidates = union_by_name(classified.dropna(subset="problem"), still_pending)
        should_alert = (col("problem") == MATCHED_LATE) | (
            lit(current_day) - _delivery_day() > patience_days
        )
        matched_on_time = classified.filter(isnull("problem"))
        retracted_alerts = draft.read_or_empty(ALERTS, classified).join(
            matched_on_time, "order_id", "left_semi"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                ALERTS,
                candidates.filter(should_alert),
                ["order_id"],
                remove=retracted_alerts,
            ),
            lambda: draft.replace(_PENDING_ORDER_IDS, candidates.filter(~should_alert)),
        )

    return build_store_writer(delivery_dates, store, ALERTS, apply_batch)


def flush_pending_alerts(store: Store) -> None:
    """Raise alerts for all pending order IDs. Call this once both streams have ended."""
    with store.change() as draft:
        pending = draft.read(_PENDING_ORDER_IDS)
        draft.upsert(ALERTS, pending, ["order_id"])
        draft.replace(_PENDING_ORDER_IDS, pending.limit(0))


def _delivery_day() -> Column:
    return unix_date(coalesce("purchase_delivered", "order_delivered"))


def _classify_problem(patience_days: int) -> Column:
    gap_days = F.abs(datediff("purchase_delivered", "order_delivered"))
    return (
        when(isnull("purchase_delivered"), ORDER_WITHOUT_PURCHASE)
        .when(isnull("order_delivered"), PURCHASE_WITHOUT_ORDER)
        .when(gap_days > patience_days, MATCHED_LATE)
        .alias("problem")
    )
