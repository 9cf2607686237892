"""Conversion funnels whose steps are counted independently of each other.

Event order, time and product are ignored, so a rate can exceed 100%. See `journeys.ordered_funnel`
for a strictly ordered funnel. Distinct users are counted by first aggregating events to one row per
user, which needs a single shuffle of the users rather than a shuffle of the events for each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    get,
    inline,
    lit,
    lpad,
    month,
    struct,
    weekday,
)

from cartwheel.functions.dates import WEEKDAYS, day_of
from cartwheel.functions.events import count_column_names, is_event, step_counts
from cartwheel.functions.ratios import coalesce_zero, percent, to_report_amount
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.timeline import asof_join
from cartwheel.schema import ADD, PURCHASE, FUNNEL_STEPS


def unique_user_column_names(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    """Return the name of each step's distinct user count column, e.g. `unique_views` for `view`."""
    return [f"unique_{name}" for name in count_column_names(steps)]


def conversion_rates(
    count_columns: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS
) -> list[Column]:
    """Return the conversion percentages between consecutive steps and from the first to the last."""
    transitions = dict.fromkeys([*pairwise(range(len(steps))), (0, len(steps) - 1)])
    return [
        percent(col(count_columns[b]), col(count_columns[a])).alias(
            f"{steps[a]}_to_{steps[b]}_pct"
        )
        for a, b in transitions
    ]


def funnel_total(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Return a single row with each step's distinct user count and the conversion rates."""
    return funnel_by(events.filter(is_event(*steps)), [], steps)


def funnel_by(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the distinct-user funnel for each `keys` group with at least one event."""
    return _count_users_per_step(
        _aggregate_user_steps(events, keys, steps, unique_user_column_names(steps)),
        keys,
        steps,
    )


def funnel_by_day(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Compute the funnel per `event_date`; a user is counted on every date they are active."""
    return funnel_by(events.withColumn("event_date", day_of()), ["event_date"], steps)


def funnel_by_page(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the funnel per page, attributing each purchase to its add-to-cart page.

    Uses the buyer's latest add of the product within `lookback`, breaking ties by the first page
    name. A purchase with no matching add is attributed to its own page.
    """
    join_keys = ["user_id", "product_id"]
    purchases = events.filter(is_event(PURCHASE)).select(
        *join_keys, "datetime", "event_name", "page"
    )
    adds = events.filter(is_event(ADD)).select(
        *join_keys, "datetime", col("page").alias("added_on")
    )
    matched_adds = asof_join(
        purchases.dropna(), adds.dropna(), join_keys, lookback, detail="added_on"
    )
    attributed = purchases.distinct().join(
        matched_adds, [*join_keys, "datetime"], "left"
    )
    attributed = attributed.withColumn("page", coalesce("added_on", "page"))
    return funnel_by(
        union_by_name(events.filter(~is_event(PURCHASE)), attributed), ["page"]
    )


def funnel_by_product(
    events: DataFrame, orders: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the funnel, order count and booked revenue for each product in either table."""
    funnel = funnel_by(events.dropna(subset=["product_id"]), ["product_id"], steps)
    sales = orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"), F.sum("revenue").alias("revenue")
    )
    count_columns = unique_user_column_names(steps)
    return (
        funnel.join(sales, "product_id", "full")
        .fillna(0, count_columns)
        .select(
            "product_id",
            *count_columns,
            *conversion_rates(count_columns, steps),
            coalesce_zero("order_count").alias("order_count"),
            to_report_amount("revenue").alias("revenue"),
        )
    )


def funnel_calendar_cube(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the funnel by month, by weekday, by both and overall; subtotals are labelled `all`."""
    keys = ["month_number", "weekday"]
    flag_columns = unique_user_column_names(steps)
    dated_events = events.withColumns(
        {"month_number": month(day_of()), "weekday": weekday(day_of())}
    )
    grouping_sets = [["user_id", *level] for level in (keys, keys[:1], keys[1:], [])]
    user_steps = (
        _aggregate_user_steps(dated_events, keys, steps, flag_columns)
        .repartition("user_id")
        .groupingSets(grouping_sets, "user_id", *keys)
        .agg(*[bool_or(flag).alias(flag) for flag in flag_columns])
    )
    labels = {
        "month_number": lpad(col("month_number").cast("string"), 2, "0"),
        "weekday": get(lit(list(WEEKDAYS)), "weekday"),
    }
    return (
        _count_users_per_step(user_steps, keys, steps)
        .withColumns(labels)
        .fillna("all", keys)
    )


def user_step_counts(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count events per step for every user with at least one event."""
    return events.groupBy("user_id").agg(*step_counts(steps))


def funnel_by_user(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Compute each user's event counts and conversion rates, highest overall conversion first.

    If a previous report is passed as `earlier`, the new counts are added to it incrementally.
    """
    counts = user_step_counts(events, steps)
    count_columns = count_column_names(steps)
    if earlier is not None:
        counts = (
            union_by_name(counts, earlier)
            .groupBy("user_id")
            .agg(*[F.sum(c).alias(c) for c in count_columns])
        )
    funnel = counts.select("*", *conversion_rates(count_columns, steps))
    # The user id tie-breaker also avoids sort skew from the many users with a rate of 0.
    return funnel.orderBy(desc_nulls_last(funnel.columns[-1]), "user_id")


def funnel_total_from_users(
    user_funnel: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Derive the overall funnel from the per-user funnel, avoiding a second pass over the events."""
    step_flags = {
        flag: col(count) > 0
        for flag, count in zip(
            unique_user_column_names(steps), count_column_names(steps)
        )
    }
    return _count_users_per_step(
        user_funnel.dropna(subset=["user_id"]).withColumns(step_flags), [], steps
    )


def custom_funnel(
    events: DataFrame,
    user_column: str,
    step_column: str,
    steps: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a funnel over any event table, with one row per `by` group and step.

    `user_column` holds the user id and `step_column` the event name. Rows with a null user id or a
    null in any `by` column are ignored.
    """
    normalized_events = events.dropna(subset=[user_column, *by]).select(
        *by, col(user_column).alias("user_id"), col(step_column).alias("event_name")
    )
    flag_columns = [f"_step_{index}" for index in range(len(steps))]
    user_counts = [count_if(flag) for flag in flag_columns]
    zero = lit(0)
    step_structs = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(name).alias("step"),
            user_counts[index].alias("unique_users"),
            percent(
                user_counts[index], user_counts[index - 1] if index else zero
            ).alias("from_previous_pct"),
            percent(user_counts[index], user_counts[0] if index else zero).alias(
                "from_first_pct"
            ),
        )
        for index, name in enumerate(steps)
    ]
    funnel = (
        _aggregate_user_steps(normalized_events, by, steps, flag_columns)
        .groupBy(*by)
        .agg(array(*step_structs).alias("rows"))
    )
    return funnel.select(*by, inline("rows"))


def _aggregate_user_steps(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[str],
    flag_columns: Sequence[str],
) -> DataFrame:
    step_flags = [
        bool_or(is_event(step)).alias(flag) for step, flag in zip(steps, flag_columns)
    ]
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(*keys, "user_id")
        .agg(*step_flags)
    )


def _count_users_per_step(
    user_steps: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    count_columns = unique_user_column_names(steps)
    user_counts = user_steps.groupBy(*keys).agg(
        *[count_if(name).alias(name) for name in count_columns]
    )
    return user_counts.select("*", *conversion_rates(count_columns, steps))
