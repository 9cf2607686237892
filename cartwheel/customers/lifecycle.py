"""Customer lifecycle metrics: time to first purchase, and new versus returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    row_number,
    when,
)

from cartwheel.functions.dates import WEEK_KEYS, day_of, week_columns
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import percent, to_report_amount
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.purchases import purchase_revenue
from cartwheel.schema import PURCHASE


def days_to_first_purchase(events: DataFrame) -> DataFrame:
    """Count users by the number of `days` from their first event to their first purchase.

    `converted_pct` is the cumulative conversion rate over all users; the overall funnel shows only
    its final value. Users with no purchase are counted in a separate row with null `days`.
    """
    first_purchase_date = F.min(when(is_event(PURCHASE), day_of()))
    histogram = (
        events.groupBy("user_id")
        .agg(datediff(first_purchase_date, F.min(day_of())).alias("days"))
        .groupBy("days")
        .agg(count("*").alias("users"))
    )
    converted = F.sum("users").over(
        cumulative_frame(Window.orderBy(asc_nulls_last("days")))
    )
    converted_pct = percent(converted, F.sum("users").over(Window.partitionBy()))
    return histogram.withColumn("converted_pct", when(isnotnull("days"), converted_pct))


def new_and_returning_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Split the weekly report's buyers and revenue into new (first purchase week) and returning."""
    buyer_weeks = (
        purchase_revenue(events, orders, "user_id", day_of().alias("day"))
        .groupBy("user_id", *week_columns(col("day")))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "nth", row_number().over(Window.partitionBy("user_id").orderBy(*WEEK_KEYS))
        )
    )
    segments = {"new": col("nth") == 1, "returning": col("nth") > 1}
    return buyer_weeks.groupBy(*WEEK_KEYS).agg(
        *[
            count_if(condition).alias(f"{segment}_buyers")
            for segment, condition in segments.items()
        ],
        *[
            to_report_amount(F.sum(when(condition, col("revenue")))).alias(
                f"{segment}_revenue"
            )
            for segment, condition in segments.items()
        ],
    )
