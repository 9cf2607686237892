"""Top-down forecast of weekly revenue per product.

Sales of individual products are too sparse to forecast directly. Instead, shop-level revenue is
estimated from recent weeks and allocated in proportion to each product's exponentially decayed past
revenue. The decay half-life is selected by backtesting on the last weeks of the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    collect_list,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.dates import epoch_day
from cartwheel.functions.ratios import coalesce_zero, to_report_amount
from cartwheel.models.holdout import HOLDOUT_DAYS, holdout_start
from cartwheel.sources.scratch import materialize

HALF_LIVES_IN_WEEKS = (1, 2, 4, 8, 16, 52)


def product_revenue_forecast(
    orders: DataFrame, weeks: int = 4, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return forecast and actual revenue per holdout week for products with pre-holdout orders."""
    start = holdout_start(orders, holdout_days)
    weekly = orders.groupBy(
        "product_id", floor((epoch_day() - start) / 7).alias("week")
    ).agg(to_report_amount(F.sum("revenue")).alias("revenue"))
    history = map_from_entries(sort_array(collect_list(struct("week", "revenue"))))
    products = materialize(
        weekly.groupBy("product_id").agg(history.alias("history")), "history"
    )

    eligible_df = products.filter(array_min(map_keys("history")) < 0)
    (forecast,) = _forecasts(
        eligible_df, 0, weeks, [_best_half_life(eligible_df, weeks)]
    )
    return eligible_df.select(
        "*",
        forecast.alias("forecast_revenue"),
        explode(lit(list(range(weeks)))).alias("week"),
    ).select(
        "product_id",
        date_from_unix_date(start + 7 * F.col("week")).alias("week_start"),
        "forecast_revenue",
        _revenue_in_week(F.col("week")).alias("actual_revenue"),
    )


def _best_half_life(products: DataFrame, weeks: int) -> int:
    errors = [
        coalesce_zero(
            F.sum(
                sum(
                    F.abs(forecast - _revenue_in_week(week))
                    for week in range(-weeks, 0)
                )
            )
        )
        for forecast in _forecasts(products, -weeks, weeks, HALF_LIVES_IN_WEEKS)
    ]
    return min(zip(products.agg(*errors).first(), HALF_LIVES_IN_WEEKS))[1]


def _forecasts(
    products: DataFrame, origin: int, weeks: int, half_lives: Sequence[int]
) -> list[Column]:
    """Return a weekly product forecast column per half-life, using only weeks before `origin`."""
    weights = [_decayed_revenue(origin, half_life) for half_life in half_lives]
    recent_avg = (
        sum(_revenue_in_week(week) for week in range(origin - weeks, origin)) / weeks
    )
    level, *totals = products.agg(
        *[coalesce_zero(F.sum(col)) for col in (recent_avg, *weights)]
    ).first()
    return [
        weight * (max(level, 0.0) / total if total else 0.0)
        for weight, total in zip(weights, totals)
    ]


def _decayed_revenue(origin: int, half_life: int) -> Column:
    def add_week(acc: Column, entry: Column) -> Column:
        decay = F.pow(0.5, (origin - entry["key"]) / half_life)
        return acc + when(entry["key"] < origin, entry["value"] * decay).otherwise(0.0)

    return greatest(aggregate(map_entries("history"), lit(0.0), add_week), lit(0.0))


def _revenue_in_week(week: Column | int) -> Column:
    return to_report_amount(F.col("history")[week])
