"""Summary tables that are updated incrementally, without recomputing the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from cartwheel.functions.dates import day_of
from cartwheel.functions.events import count_column_names, is_event
from cartwheel.functions.ratios import coalesce_zero, to_report_amount
from cartwheel.operators.combine import semi_join_sorted, union_by_name
from cartwheel.operators.purchases import purchase_revenue
from cartwheel.operators.series import count_rows_by_day
from cartwheel.plans.loading import read_events_for_days
from cartwheel.plans.merging import INSERTED, KEPT, UPDATED
from cartwheel.reports.funnels import conversion_rates, user_step_counts
from cartwheel.schema import EVENTS, ORDERS, PURCHASE
from cartwheel.session import small_tasks
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Store

USER_FUNNEL = "user_funnel"
DAILY_SUMMARY = "daily_summary"


def merge_into_user_funnel(store: Store, events: DataFrame, delivery_name: str) -> bool:
    """Merge a delivery's events into the stored per-user funnel, upserting only the affected users.

    The delivery name is committed with the counts, which makes the merge idempotent. Returns False
    without reading any events if a delivery with that name has already been merged.
    """
    applied_deliveries = store.current().notes.get(USER_FUNNEL, [])
    if delivery_name in applied_deliveries:
        return False
    count_columns = count_column_names()
    new_counts = user_step_counts(events).withColumn(
        "first_delivery", lit(delivery_name)
    )
    with store.change() as draft:
        totals = (
            _add_stored_counts(draft.read(USER_FUNNEL), new_counts)
            if USER_FUNNEL in draft
            else new_counts
        )
        totals = totals.withColumn("last_delivery", lit(delivery_name))
        draft.upsert(
            USER_FUNNEL,
            totals.select("*", *conversion_rates(count_columns)),
            ["user_id"],
        )
        draft.notes[USER_FUNNEL] = [*applied_deliveries, delivery_name]
    return True


def _add_stored_counts(stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add each user's stored counts to their new counts."""
    new_counts = materialize(new_counts, "counts")
    old_counts = semi_join_sorted(stored_counts, new_counts, "user_id")
    return (
        new_counts.alias("new")
        .join(old_counts.alias("old"), "user_id", "left")
        .select(
            "user_id",
            *[
                (col(f"new.{n}") + coalesce_zero(f"old.{n}")).alias(n)
                for n in count_column_names()
            ],
            coalesce("old.first_delivery", "new.first_delivery").alias(
                "first_delivery"
            ),
        )
    )


def get_user_funnel_with_change_type(store: Store, delivery_name: str) -> DataFrame:
    """Return the stored user funnel, marking each row as inserted, updated or kept by the delivery."""
    change_type = (
        when(col("first_delivery") == delivery_name, INSERTED)
        .when(col("last_delivery") == delivery_name, UPDATED)
        .otherwise(KEPT)
    )
    funnel = store.read(USER_FUNNEL).withColumn("change_type", change_type)
    return funnel.drop("first_delivery", "last_delivery")


def daily_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the event count, distinct users and purchase revenue by event date."""
    event_date = day_of().alias("event_date")
    activity = events.groupBy(event_date).agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("unique_users")
    )
    sales_by_date = purchase_revenue(events, orders, event_date).groupBy("event_date")
    return activity.join(
        sales_by_date.agg(F.sum("revenue").alias("revenue")), "event_date", "left"
    ).select(*activity.columns, to_report_amount("revenue").alias("revenue"))


def rebuild_daily_summary(store: Store, events: DataFrame, orders: DataFrame) -> None:
    """Recompute the daily summary in full and overwrite the stored table."""
    summary = daily_summary(events, orders).withColumn(
        "rewritten_by", lit(None).cast("string")
    )
    # The distinct user count keeps every (date, user) pair that a task reads in memory.
    with small_tasks(
        events.sparkSession, shuffled_rows=events.count()
    ), store.change() as draft:
        draft.replace(DAILY_SUMMARY, summary)


def backfill_daily_summary(
    store: Store, late_events: DataFrame, late_orders: DataFrame, delivery_name: str
) -> int:
    """Recompute only the days affected by late-arriving data, and return the number of days.

    The store's `events` and `orders` must already contain the late rows. A late order affects the
    days of its purchase events. Recomputed rows are tagged with `delivery_name`.

    Days are recomputed rather than incremented because distinct user counts are not additive. This
    also makes the backfill idempotent.
    """
    with store.change() as draft:
        purchases = draft.read(EVENTS.name).filter(is_event(PURCHASE))
        affected_purchases = semi_join_sorted(purchases, late_orders, "order_id")
        affected_days = count_rows_by_day(
            union_by_name(
                late_events.select("datetime"), affected_purchases.select("datetime")
            )
        )
        events = read_events_for_days(draft, affected_days)
        orders = semi_join_sorted(
            draft.read(ORDERS.name), events.filter(is_event(PURCHASE)), "order_id"
        )
        recomputed_df = daily_summary(events, orders).withColumn(
            "rewritten_by", lit(delivery_name)
        )
        with small_tasks(store.spark, shuffled_rows=events.count()):
            draft.upsert(DAILY_SUMMARY, recomputed_df, ["event_date"])
    return len(affected_days)


def get_daily_summary_with_rewrite_flag(store: Store, delivery_name: str) -> DataFrame:
    """Return the stored daily summary, flagging days last updated by the delivery as `rewritten`."""
    is_rewritten = col("rewritten_by").eqNullSafe(delivery_name)
    return (
        store.read(DAILY_SUMMARY)
        .withColumn("rewritten", is_rewritten)
        .drop("rewritten_by")
    )
