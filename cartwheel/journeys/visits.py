"""Sessionization: a visit is a sequence of a user's events with no gap longer than 30 minutes.

Window functions never run on raw events. A user's events in a time bucket as long as the
inactivity gap all belong to the same visit, so they are first aggregated into one partial visit per
bucket. Even the guest account has at most 48 partial visits a day, and only those are sorted and
merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    window,
)

from cartwheel.functions.dates import to_micros
from cartwheel.functions.events import count_column_names, is_event, step_counts
from cartwheel.functions.ratios import exact_mean, percent, to_report_amount
from cartwheel.functions.windows import preceding_frame, cumulative_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.purchases import purchase_revenue
from cartwheel.schema import PURCHASE

VISIT_GAP = timedelta(minutes=30)


def aggregate_partial_visits(
    events: DataFrame,
    *aggregates: Column,
    gap: timedelta = VISIT_GAP,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into partial visits: `started_at` to `ended_at` intervals within one visit.

    The `apart_by` columns are used as additional grouping keys.
    """
    bucket_start = window("datetime", f"{to_micros(gap)} microseconds")["start"]
    time_bounds = F.min("datetime").alias("started_at"), F.max("datetime").alias(
        "ended_at"
    )
    by_bucket = events.withColumn("_slot", bucket_start).groupBy(
        "user_id", "_slot", *apart_by
    )
    return by_bucket.agg(*time_bounds, *aggregates).drop("_slot")


def merge_partial_visits(
    partial_visits: DataFrame, *aggregates: Column, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Merge a user's partial visits that overlap or lie within `gap`, and assign a `visit_no`."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    continues_visit = col("started_at") <= F.max("ended_at").over(
        preceding_frame(user_window)
    ) + lit(gap)
    return (
        partial_visits.withColumn("_opens", ~coalesce(continues_visit, lit(False)))
        .withColumn("visit_no", count_if("_opens").over(cumulative_frame(user_window)))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
    )


def build_visits(
    events: DataFrame, orders: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return one row per visit, with event counts per funnel step and purchase revenue."""
    payments = purchase_revenue(events, orders, "user_id", "datetime")
    events_and_payments = union_by_name(
        events.select("user_id", "datetime", "event_name"),
        payments.select("user_id", "datetime", "revenue"),
    )
    partial_visits = aggregate_partial_visits(
        events_and_payments,
        count("event_name").alias("event_count"),
        *step_counts(),
        F.sum("revenue").alias("revenue"),
        gap=gap,
    )
    return merge_partial_visits(
        partial_visits,
        *[F.sum(name).alias(name) for name in ("event_count", *count_column_names())],
        to_report_amount(F.sum("revenue")).alias("revenue"),
        gap=gap,
    )


def landing_page_metrics(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute bounces, mean visit duration and conversion rate for each landing page.

    A bounce is a visit whose events all have the same timestamp. Ties for the landing page are
    broken by page name, in ascending order.
    """
    partial_visits = aggregate_partial_visits(
        events,
        F.min(struct("datetime", "page")).alias("first"),
        bool_or(is_event(PURCHASE)).alias("bought"),
        gap=gap,
    )
    visits = merge_partial_visits(
        partial_visits,
        F.min("first")["page"].alias("landing_page"),
        bool_or("bought").alias("bought"),
        gap=gap,
    )
    duration_seconds = (col("ended_at") - col("started_at")).cast("decimal(18,6)")
    return (
        visits.withColumn("seconds", duration_seconds)
        .groupBy("landing_page")
        .agg(
            count("*").alias("visits"),
            count_if(col("seconds") == 0).alias("bounces"),
            count_if("bought").alias("buying_visits"),
            percent(count_if("bought"), count("*")).alias("conversion_pct"),
            exact_mean("seconds").alias("mean_seconds"),
        )
    )
