"""Revenue over time, and reconciliation of reported and booked weekly revenue.

The weekly report is based on purchase events: an order is counted once for each purchase event that
references it, in that event's week. Booked revenue is based on the orders table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    date_add,
    explode,
    greatest,
    lag,
    struct,
    trunc,
    weekday,
    when,
)

from cartwheel.functions.dates import WEEK_KEYS, day_of, month_label, week_columns
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import coalesce_zero, to_report_amount, safe_divide
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.purchases import purchase_counts, purchase_revenue
from cartwheel.operators.series import fill_gaps
from cartwheel.schema import PURCHASE


def weekly_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute revenue for each week with a purchase, with a running total across all years.

    A week that spans two months produces one row, labelled with the month of its first purchase.
    """
    weekly_totals = (
        purchase_revenue(events, orders, day_of().alias("day"))
        .groupBy(*week_columns(col("day")))
        .agg(
            month_label(F.min("day")).alias("month_number"),
            F.sum("revenue").alias("revenue"),
        )
    )
    report = weekly_totals.select(
        "year_number", "month_number", "week_number", *weekly_and_cumulative_revenue()
    )
    return report.orderBy(*WEEK_KEYS)


def weekly_revenue_once(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute weekly revenue with each order counted once, in the week of its first purchase event."""
    purchases = events.filter(is_event(PURCHASE))
    weekly_totals = (
        purchases.groupBy("order_id")
        .agg(F.min("datetime").alias("datetime"))
        .join(orders.select("order_id", "revenue"), "order_id")
        .groupBy(*week_columns(day_of()))
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    return weekly_totals.select(
        *WEEK_KEYS, "order_count", *weekly_and_cumulative_revenue()
    ).orderBy(*WEEK_KEYS)


def weekly_and_cumulative_revenue() -> list[Column]:
    """Return the weekly and cumulative revenue columns, given one row per week with exact `revenue`."""
    running_total = F.sum("revenue").over(cumulative_frame(Window.orderBy(*WEEK_KEYS)))
    return [
        to_report_amount("revenue").alias("weekly_revenue"),
        to_report_amount(running_total).alias("cumulative_revenue"),
    ]


def weekly_restatement(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each week's revenue into on-time and late-arriving amounts.

    Revenue is on time if both the event and the order were delivered by that week's Sunday.
    """
    counts = purchase_counts(
        events, day_of().alias("day"), col("delivered_on").alias("came_on")
    )
    available_on = greatest("came_on", "delivered_on")
    is_on_time = available_on <= date_add("day", 6 - weekday("day"))
    return (
        counts.join(orders.select("order_id", "revenue", "delivered_on"), "order_id")
        .groupBy(*week_columns(col("day")))
        .agg(
            to_report_amount(
                F.sum(when(is_on_time, _purchase_weighted_revenue()))
            ).alias("on_time_revenue"),
            to_report_amount(
                F.sum(when(~is_on_time, _purchase_weighted_revenue()))
            ).alias("late_revenue"),
            to_report_amount(F.sum(_purchase_weighted_revenue())).alias(
                "weekly_revenue"
            ),
            F.max(available_on).alias("settled_on"),
        )
    )


def reconcile_weekly_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each week's booked revenue with the revenue in the weekly report.

    reported = booked - untracked (no purchase event) + counted_again (duplicate purchase events)
    - moved_out + moved_in (the event and its order fall in different weeks).
    """
    week = struct(*week_columns(day_of()))
    booked_orders = orders.select("order_id", "revenue", week.alias("order_week"))
    order_purchases = booked_orders.join(
        purchase_counts(events, week.alias("event_week")), "order_id", "left"
    )
    untracked_revenue = when(col("purchases").isNull(), col("revenue"))
    week_pair_totals = (
        union_by_name(
            booked_orders.select("order_week", col("revenue").alias("booked")),
            order_purchases.select(
                "order_week",
                "event_week",
                untracked_revenue.alias("untracked"),
                _purchase_weighted_revenue().alias("paired"),
            ),
        )
        .groupBy("order_week", "event_week")
        .agg(*[F.sum(name).alias(name) for name in ("booked", "untracked", "paired")])
    )

    affected_weeks = array_distinct(array_compact(array("order_week", "event_week")))
    is_order_week = col("week") == col("order_week")
    is_event_week = col("week") == col("event_week")

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column))))

    tracked_revenue = sum_if("booked", is_order_week) - sum_if(
        "untracked", is_order_week
    )
    metrics = {
        "booked": sum_if("booked", is_order_week),
        "untracked": sum_if("untracked", is_order_week),
        "counted_again": sum_if("paired", is_order_week) - tracked_revenue,
        "moved_out": sum_if("paired", is_order_week & ~is_event_week),
        "moved_in": sum_if("paired", is_event_week & ~is_order_week),
        "reported": sum_if("paired", is_event_week),
    }
    return (
        week_pair_totals.withColumn("week", explode(affected_weeks))
        .groupBy("week")
        .agg(
            *[to_report_amount(amount).alias(name) for name, amount in metrics.items()]
        )
        .select("week.*", *metrics)
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute booked revenue for every date, including dates without orders.

    Includes a 7-day moving average, the month-to-date total and the week-over-week change.
    """
    daily_totals = orders.groupBy(day_of().alias("order_date")).agg(
        count("*").alias("order_count"), F.sum("revenue").alias("amount")
    )
    date_window = Window.orderBy("order_date")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    month_to_date_window = cumulative_frame(
        Window.partitionBy(trunc("order_date", "month")).orderBy("order_date")
    )
    week_over_week_change = col("amount") - lag("amount", 7).over(date_window)
    return fill_gaps(daily_totals, "order_date").select(
        "order_date",
        "order_count",
        to_report_amount("amount").alias("revenue"),
        safe_divide(
            F.sum("amount").over(rolling_window), count("*").over(rolling_window)
        ).alias("mean_7_days"),
        to_report_amount(F.sum("amount").over(month_to_date_window)).alias(
            "month_to_date"
        ),
        week_over_week_change.cast("double").alias("change_from_week_before"),
    )


def _purchase_weighted_revenue() -> Column:
    return col("revenue") * col("purchases")
