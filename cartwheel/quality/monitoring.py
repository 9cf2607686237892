"""Monitoring for issues that row-level checks miss: late data, tracking outages, truncated exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    percentile,
    trunc,
    weekday,
    when,
)

from cartwheel.functions.dates import day_of, year_month_label
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import percent
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.series import fill_gaps
from cartwheel.schema import FUNNEL_STEPS, Dataset


def delivery_lags(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row count and cumulative percentage of rows for each delivery lag, in days.

    This shows how long to wait for late-arriving data before a day's metrics are reliable.
    """
    lag_counts = rows.groupBy(
        datediff("delivered_on", day_of()).alias("lag_days")
    ).count()
    cumulative_count = F.sum("count").over(cumulative_frame(Window.orderBy("lag_days")))
    return lag_counts.select(
        lit(dataset.name).alias("dataset"),
        "lag_days",
        col("count").alias("row_count"),
        percent(cumulative_count, F.sum("count").over(Window.partitionBy())).alias(
            "complete_pct"
        ),
    )


def volume_alerts(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    factor: float = 2.0,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Return the dates on which a step's event count is over `factor` times above or below baseline.

    The baseline is the median for the same weekday over the previous `lookback_weeks`. A date
    without events counts as 0. A difference within three Poisson standard deviations is treated
    as noise.
    """
    daily_counts = events.groupBy(day_of().alias("event_date")).agg(
        *[count_if(is_event(step)).alias(step) for step in steps]
    )
    step_counts = fill_gaps(daily_counts, "event_date").unpivot(
        "event_date", None, "step", "event_count"
    )
    weekday_window = Window.partitionBy("step", weekday("event_date")).orderBy(
        "event_date"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    median = percentile("event_count", 0.5).over(lookback_window)
    count = col("event_count")
    baseline = col("usual_count")
    direction = when(count > baseline * factor, "high").when(
        count * factor < baseline, "low"
    )
    return (
        step_counts.withColumn(
            "usual_count",
            when(F.count("*").over(lookback_window) == lookback_weeks, median),
        )
        .withColumn("direction", direction)
        .filter(
            col("direction").isNotNull()
            & ((count - baseline) ** 2 > 9 * (baseline + 1))
        )
    )


def replacement_preview(
    stored: DataFrame, incoming: DataFrame, dataset: Dataset
) -> DataFrame:
    """Compare monthly row and user counts between the stored data and an incoming refresh.

    A truncated export passes every row-level check, and a full refresh would then drop history.
    """

    def tag_source(rows: DataFrame, source_name: str) -> DataFrame:
        month = trunc(day_of(), "month").alias("month")
        return rows.select(month, "user_id", lit(1).alias(source_name))

    sources = ("stored", "incoming")
    return (
        union_by_name(*map(tag_source, (stored, incoming), sources))
        .groupBy("month", "user_id")
        .agg(*[F.count(name).alias(name) for name in sources])
        .groupBy(
            lit(dataset.name).alias("dataset"),
            year_month_label(col("month")).alias("year_month"),
        )
        .agg(
            *[F.sum(name).alias(f"{name}_rows") for name in sources],
            *[
                F.count(when(col(n) > 0, col("user_id"))).alias(f"{n}_users")
                for n in sources
            ],
            percent(F.sum("incoming"), F.sum("stored")).alias("incoming_pct"),
        )
    )
