"""Approximate distinct user counts from sketches, which are mergeable, unlike exact counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from cartwheel.functions.dates import day_of, year_label, year_month_label
from cartwheel.functions.events import is_event
from cartwheel.operators.salting import merge_salt
from cartwheel.schema import PAGES, FUNNEL_STEPS, VIEW

# Sketches use 2^14 buckets, giving a standard error of about 0.8%.
PRECISION = 14


def daily_step_sketches(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute the exact event count and a HyperLogLog user sketch per date and funnel step."""
    return (
        events.filter(is_event(*steps))
        .groupBy(day_of().alias("event_date"), col("event_name").alias("step"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", PRECISION).alias("users"),
        )
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated distinct users per step by month, year and `all` time."""
    event_date = col("event_date")
    periods = array(year_month_label(event_date), year_label(event_date), lit("all"))
    return (
        daily_sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label", "step")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def audience_overlap(events: DataFrame, pages: Sequence[str] = PAGES) -> DataFrame:
    """Estimate the size of the union and intersection of viewers for each pair of pages.

    Builds a theta sketch per page in one pass. Unlike HyperLogLog, these support intersection.
    """
    partial_sketches = (
        events.filter(is_event(VIEW) & col("page").isin(*pages))
        .select("page", "user_id", merge_salt())
        .groupBy("page", "merge_group")
        .agg(theta_sketch_agg("user_id", PRECISION).alias("users"))
    )
    sketches = {
        page: theta_union_agg(when(col("page") == page, col("users")), PRECISION)
        for page in pages
    }

    def estimate_overlap(a: str, b: str) -> Column:
        union_size = theta_sketch_estimate(
            theta_union(sketches[a], sketches[b], PRECISION)
        )
        intersection_size = theta_sketch_estimate(
            theta_intersection(sketches[a], sketches[b])
        )
        return struct(
            lit(a).alias("page_a"),
            lit(b).alias("page_b"),
            union_size.alias("either_estimate"),
            least(intersection_size, union_size).alias("both_estimate"),
        )

    overlaps = array(
        *[estimate_overlap(a, b) for a, b in combinations(sorted(pages), 2)]
    )
    return partial_sketches.agg(overlaps.alias("rows")).select(inline("rows"))
