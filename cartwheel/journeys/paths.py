"""Daily journeys: a user's page views on one date, up to that date's first purchase."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cartwheel.functions.dates import day_of
from cartwheel.functions.events import is_event
from cartwheel.operators import timeline
from cartwheel.operators.combine import broadcast_if_small, union_by_name
from cartwheel.schema import PAGES, PURCHASE, VIEW
from cartwheel.sources.scratch import materialize
from cartwheel.sources.tables import small_table

_JOURNEY_KEYS = ["user_id", "day"]


def top_purchase_paths(events: DataFrame, top: int = 50) -> DataFrame:
    """Return the most common page sequences before a purchase, formatted as `search>pdp>cart`.

    Consecutive views of the same page count once. A purchase with no views has an empty path.
    """
    purchases = _first_purchases(events)
    page_changed = ~col("page").eqNullSafe(col("before.page"))
    ordered_pages = sort_array(collect_list(struct("datetime", "page")))["page"]
    paths = [
        views.filter(page_changed)
        .groupBy(_JOURNEY_KEYS)
        .agg(array_join(ordered_pages, ">").alias("page_path"))
        for views in _journey_views(events, purchases, "inner")
    ]
    sort_order = [desc("journeys"), asc("page_path")]
    return (
        purchases.join(union_by_name(*paths), _JOURNEY_KEYS, "left")
        .groupBy(coalesce("page_path", lit("")).alias("page_path"))
        .agg(F.count("*").alias("journeys"))
        .orderBy(*sort_order)
        .limit(top)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*")
    )


def removal_attribution(events: DataFrame, pages: Sequence[str] = PAGES) -> DataFrame:
    """Compute each page's removal effect: the share of conversions lost if journeys ended there.

    Spark counts the transitions across all journeys. The resulting Markov chain has one state per
    given page, so it is solved exactly as a small linear system.
    """
    start_state, purchase_state, exit_state = range(len(pages), len(pages) + 3)

    def state_index(page_col: str) -> Column:
        return array_position(lit(list(pages)), col(page_col)) - 1

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        return struct(
            source.alias("source"), target.alias("target"), count.alias("times")
        )

    final_state = when(col("first_purchase").isNotNull(), purchase_state).otherwise(
        exit_state
    )
    transitions = array(
        build_transition(
            coalesce(state_index("before.page"), lit(start_state)),
            state_index("page"),
            lit(1),
        ),
        build_transition(state_index("page"), state_index("page"), col("count") - 1),
        build_transition(
            state_index("page"), final_state, col("after").isNull().cast("int")
        ),
    )
    views = _journey_views(
        events.filter(col("page").isin(*pages)), _first_purchases(events), "left"
    )
    transition_counts = (
        union_by_name(*views)
        .select(inline(transitions))
        .groupBy("source", "target")
        .sum("times")
    )
    count_matrix = np.zeros((start_state + 1, exit_state + 1), dtype=np.int64)
    for source, target, count in transition_counts.collect():
        count_matrix[source, target] = count

    state_visits = count_matrix.sum(axis=1)
    transition_matrix = count_matrix / np.maximum(state_visits, 1)[:, None]

    def solve_purchase_probs(removed_state: int | None = None) -> np.ndarray:
        matrix = (
            transition_matrix * (np.arange(start_state + 1) != removed_state)[:, None]
        )
        return np.linalg.solve(
            np.eye(start_state + 1) - matrix[:, :purchase_state],
            matrix[:, purchase_state],
        )

    baseline_probs = solve_purchase_probs()
    rows = [
        (
            page,
            int(state_visits[index]),
            baseline_probs[index],
            (
                1
                - solve_purchase_probs(index)[start_state] / baseline_probs[start_state]
                if baseline_probs[start_state]
                else None
            ),
        )
        for index, page in enumerate(pages)
        if state_visits[index]
    ]
    schema = "page string, page_views bigint, purchase_probability double, removal_effect double"
    return small_table(events.sparkSession, rows, schema)


def _first_purchases(events: DataFrame) -> DataFrame:
    by_journey = events.filter(is_event(PURCHASE)).groupBy(
        "user_id", day_of().alias("day")
    )
    return materialize(
        by_journey.agg(F.min("datetime").alias("first_purchase")), "purchases"
    )


def _journey_views(
    events: DataFrame, purchases: DataFrame, how: str
) -> list[DataFrame]:
    """Return the journey views of regular and hot users; `inner` keeps only converting journeys.

    Each row represents `count` identical views and includes its journey's `first_purchase` and the
    adjacent views, `before` and `after`. Views outside a journey are filtered out before sorting,
    and a hot user's day is sorted in buckets.
    """
    views = events.filter(is_event(VIEW)).select(
        "user_id", day_of().alias("day"), "datetime", "page"
    )
    is_hot_user = timeline.busy_users(views, col("day"))
    regular_views, hot_views = timeline.split_known_hot_users(views, is_hot_user)
    in_journey = coalesce(col("datetime") <= col("first_purchase"), lit(True))
    regular_views = regular_views.join(
        purchases.hint("shuffle_hash"), _JOURNEY_KEYS, how
    ).filter(in_journey)
    hot_views = hot_views.join(
        broadcast_if_small(purchases.filter(is_hot_user)), _JOURNEY_KEYS, how
    ).filter(in_journey)
    return [
        timeline.with_neighbours(regular_views, _JOURNEY_KEYS, "page"),
        timeline.with_neighbours_bucketed(hot_views, _JOURNEY_KEYS, "page"),
    ]
