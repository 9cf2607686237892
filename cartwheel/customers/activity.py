"""Active user counts and cohort retention.

Events are first reduced to one row per user and day or month, so the date range bounds the size of
every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lag,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from cartwheel.functions.dates import day_of, year_month_label
from cartwheel.functions.ratios import percent, to_report_amount, safe_divide
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.purchases import purchase_revenue
from cartwheel.operators.series import fill_gaps


def active_users(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count each date's new users and exact distinct users over trailing windows, sized in days.

    A user is counted on their first active day in a window, i.e. the day whose previous active day
    falls before the window. A daily histogram of activity gaps therefore covers all window sizes,
    without exploding user rows to every date they count towards.
    """
    max_window_size = max(window_sizes)
    user_days = events.select("user_id", day_of().alias("event_date")).distinct()
    previous_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_histogram = (
        user_days.withColumn("pause", datediff("event_date", previous_date))
        .groupBy("event_date", least("pause", lit(max_window_size)).alias("pause"))
        .agg(
            count("*").alias("users"),
            count_if(col("pause").isNull()).alias("new_users"),
        )
    )

    def count_active_users(window_size: int) -> Column:
        is_first_in_window = (col("age") < window_size) & (
            col("age") + col("pause") >= window_size
        )
        name = "users_1_day" if window_size == 1 else f"users_{window_size}_days"
        return F.sum(when(is_first_in_window, col("users")).otherwise(0)).alias(name)

    days_remaining = datediff(
        F.max("event_date").over(Window.partitionBy()), "event_date"
    )
    daily_counts = (
        gap_histogram.withColumn(
            "last_age", least(days_remaining, lit(max_window_size - 1))
        )
        .withColumn("age", explode(sequence(lit(0), "last_age")))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *map(count_active_users, window_sizes),
            F.sum(when(col("age") == 0, col("new_users")).otherwise(0)).alias(
                "new_users"
            ),
        )
    )
    return fill_gaps(daily_counts, "event_date")


def cohort_retention(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts of users first seen in the same month."""
    month_index = ((year(day_of()) - 1) * 12 + month(day_of()) - 1).alias("month_index")
    user_months = (
        union_by_name(
            events.select("user_id", month_index),
            purchase_revenue(events, orders, "user_id", month_index).drop(
                "order_id", "purchases"
            ),
        )
        .groupBy("user_id", "month_index")
        .agg(F.sum("revenue").alias("amount"))
    )
    cohort_months = (
        user_months.withColumn(
            "cohort", F.min("month_index").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "month_index")
        .agg(count("*").alias("active_users"), F.sum("amount").alias("amount"))
    )
    cohort_window = cumulative_frame(
        Window.partitionBy("cohort").orderBy("month_index")
    )
    cohort_size = first("active_users").over(cohort_window)
    cumulative_revenue = to_report_amount(F.sum("amount").over(cohort_window))
    cohort_start = add_months(lit("0001-01-01").cast("date"), "cohort")
    return fill_gaps(cohort_months, "month_index", by=["cohort"]).select(
        year_month_label(cohort_start).alias("cohort_month"),
        (col("month_index") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_users"),
        "active_users",
        percent(col("active_users"), cohort_size).alias("retention_pct"),
        to_report_amount("amount").alias("revenue"),
        safe_divide(cumulative_revenue, cohort_size).alias(
            "cumulative_revenue_per_user"
        ),
    )
