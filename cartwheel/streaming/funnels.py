"""Streaming funnels. State is a few numbers per user, and there is no lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, getbit, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.events import count_column_names, is_event, step_counts
from cartwheel.functions.ratios import coalesce_zero
from cartwheel.operators.combine import semi_join_sorted, union_by_name
from cartwheel.reports.funnels import conversion_rates, unique_user_column_names
from cartwheel.schema import FUNNEL_STEPS
from cartwheel.session import run_concurrently
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Store
from cartwheel.streaming.sink import build_store_writer

LIVE_FUNNEL = "live_funnel"
LIVE_USER_FUNNEL = "live_user_funnel"

_USER_STEPS_TABLE = "steps_taken"


def live_funnel(events: DataFrame, store: Store) -> DataStreamWriter:
    """Publish the exact overall funnel after each batch, by adding the users new to each step.

    Each user's completed steps are stored as a bitmask, in the same commit as the totals.
    Deduplication would give the same result, but would shuffle all of a high-volume user's events
    to one task, whereas an aggregation combines them before the shuffle.
    """
    count_columns = unique_user_column_names()
    step_bit = coalesce(
        *[when(is_event(step), 1 << n) for n, step in enumerate(FUNNEL_STEPS)]
    )

    def aggregate_user_steps(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id").agg(bit_or(step_bit).alias("steps"))

    def apply_batch(draft: Draft, user_steps: DataFrame) -> None:
        existing = semi_join_sorted(
            draft.read_or_empty(_USER_STEPS_TABLE, user_steps), user_steps, "user_id"
        )
        joined = user_steps.join(
            existing.toDF("user_id", "before"), "user_id", "left"
        ).fillna(0, "before")
        merged = joined.withColumn("steps", col("steps").bitwiseOR(col("before")))
        updated_users = materialize(
            merged.filter(col("steps") != col("before")), "changed"
        )

        new_step_bits = col("steps") - col("before")
        increments = updated_users.select(
            *[
                getbit(new_step_bits, lit(n)).alias(c)
                for n, c in enumerate(count_columns)
            ]
        )
        combined = union_by_name(
            draft.read_or_empty(LIVE_FUNNEL, increments), increments
        )
        totals = combined.agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in count_columns]
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(
                _USER_STEPS_TABLE, updated_users.drop("before"), ["user_id"]
            ),
            lambda: draft.replace(
                LIVE_FUNNEL, totals.select("*", *conversion_rates(count_columns))
            ),
        )

    funnel_events = events.filter(is_event(*FUNNEL_STEPS) & col("user_id").isNotNull())
    return build_store_writer(
        funnel_events.select("user_id", "event_name"),
        store,
        LIVE_FUNNEL,
        apply_batch,
        aggregate_user_steps,
    )


def live_user_funnel(events: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each user's step counts, conversion rates and `last_seen`, upserting only changes."""
    user_counts = events.groupBy("user_id").agg(
        *step_counts(), F.max("datetime").alias("last_seen")
    )
    funnel = user_counts.select(
        "user_id",
        *count_column_names(),
        *conversion_rates(count_column_names()),
        "last_seen",
    )

    def apply_batch(draft: Draft, updated_users: DataFrame) -> None:
        draft.upsert(LIVE_USER_FUNNEL, updated_users, ["user_id"])

    return build_store_writer(funnel, store, LIVE_USER_FUNNEL, apply_batch)
