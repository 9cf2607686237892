"""Ordered funnel analysis: steps must occur in sequence within a conversion window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from cartwheel.functions.dates import day_of, epoch_micros, to_micros
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import percent
from cartwheel.functions.windows import preceding_frame
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.timeline import (
    assign_range_buckets,
    assign_time_slices,
    slice_window,
    split_hot_users,
)
from cartwheel.schema import FUNNEL_STEPS


def ordered_funnel(
    events: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the users who reach each step in order, at most `within` after the first step.

    Equal timestamps count as in order, and any first-step event may start a sequence. The sequence
    that started last has the most time left, so each step only needs the latest start that reaches
    it. A running maximum finds that start, avoiding a join of every view with every click.
    """
    step_index = coalesce(
        *[when(is_event(name), n) for n, name in enumerate(steps)]
    ).alias("step")
    step_events = events.filter(is_event(*steps)).select(
        "user_id", "datetime", step_index
    )
    regular_events, hot_events = split_hot_users(step_events, day_of().alias("day"))
    pruned = union_by_name(
        regular_events, _prune_funnel_events(hot_events, len(steps), within)
    )

    # Each pass propagates `start` to the next step and drops that step's rows with no start in the
    # conversion window. One row of the previous step is kept to record that the user reached it.
    preceding_rows = preceding_frame(slice_window(["user_id"], "step"))
    sequences = assign_time_slices(pruned, within, 32 * within).withColumn(
        "start", col("tick")
    )
    for index in range(1, len(steps)):
        is_current = col("step") == index
        is_previous = col("step") == index - 1
        latest_start = F.max(when(is_previous, col("start"))).over(preceding_rows)
        in_window = col("tick") - col("latest") <= to_micros(within)
        sequences = (
            sequences.withColumn("latest", latest_start)
            .filter(
                when(is_current, in_window)
                .when(is_previous, isnull("latest"))
                .otherwise(True)
            )
            .withColumn("start", col("latest"))
        )
    funnel_depths = sequences.groupBy("user_id").agg((F.max("step") + 1).alias("depth"))

    user_counts = [count_if(col("depth") > index) for index in range(len(steps))]
    step_rows = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(name).alias("step"),
            user_counts[index].alias("unique_users"),
            percent(user_counts[index], previous_count).alias("from_previous_pct"),
        )
        for index, (name, previous_count) in enumerate(
            zip(steps, [lit(0), *user_counts])
        )
    ]
    return funnel_depths.agg(array(*step_rows).alias("rows")).select(inline("rows"))


def _prune_funnel_events(
    hot_events: DataFrame, num_steps: int, within: timedelta
) -> DataFrame:
    """Reduce each bucket of a hot user's events to a few rows that preserve the funnel depth.

    For each run of steps in a bucket, a sequence needs only the earliest occurrence if it started
    before the bucket, and only the latest if it starts there. Buckets are split to at most `within`
    long, so a sequence inside one always fits the conversion window and the earliest is sufficient.
    """
    event_micros = col("tick")
    bucket_window = Window.partitionBy("user_id", "piece", "period")
    df = assign_range_buckets(hot_events, "step").withColumn(
        "tick", epoch_micros(col("datetime"))
    )
    df = df.withColumn(
        "period", event_micros - pmod(event_micros, lit(max(to_micros(within), 1)))
    )
    is_required = lit(False)
    for offset in range(num_steps):
        run_columns = {}
        for run, (start_step, direction) in enumerate(
            product(range(num_steps), (1, -1))
        ):
            if 0 <= (step := start_step + direction * offset) < num_steps:
                time = when(col("step") == step, direction * event_micros)
                next_time = (
                    when(time >= col(f"run_{run}_{offset - 1}"), time)
                    if offset
                    else time
                )
                run_columns[f"run_{run}_{offset}"] = F.min(next_time).over(
                    bucket_window
                )
                is_required |= time == col(f"run_{run}_{offset}")
        df = df.withColumns(run_columns)
    return df.filter(is_required).select(*hot_events.columns)
