"""Streaming page views and visits. Events past the allowed lateness are counted and dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.dates import to_micros
from cartwheel.functions.events import is_event
from cartwheel.functions.ratios import coalesce_zero
from cartwheel.journeys.visits import (
    VISIT_GAP,
    merge_partial_visits,
    aggregate_partial_visits,
)
from cartwheel.operators.combine import semi_join, union_by_name
from cartwheel.schema import ADD, PURCHASE, VIEW
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import STORED_DAY, Draft, Store
from cartwheel.streaming.lateness import (
    ALLOWED_LATENESS_DAYS,
    is_too_late,
    record_late_rows,
)
from cartwheel.streaming.sink import build_store_writer

PAGE_VIEWS = "live_page_views"
VISITS = "live_visits"


def sliding_page_views(
    events: DataFrame,
    store: Store,
    slide: timedelta = timedelta(minutes=15),
    slides_per_window: int = 4,
    patience_days: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Maintain views per page over sliding windows; by default one hour, sliding every 15 minutes.

    Views are pre-aggregated per slide interval, so only those counts are exploded into windows.
    """
    key_columns = ["window_start", "page"]

    def count_views_per_slide(views: DataFrame) -> DataFrame:
        slide_start = window("datetime", f"{to_micros(slide)} microseconds")["start"]
        bucketed = views.withColumns(
            {"start": slide_start, "late": is_too_late(patience_days)}
        )
        return bucketed.groupBy("late", "start", "page").count()

    def apply_batch(draft: Draft, slide_counts: DataFrame) -> None:
        window_starts = [
            col("start") - lit(offset * slide) for offset in range(slides_per_window)
        ]
        late_count, day_filter = _get_late_count_and_day_filter(
            slide_counts, "count", window_starts[-1]
        )
        record_late_rows(draft, PAGE_VIEWS, late_count)
        increments = (
            slide_counts.filter(~col("late"))
            .withColumn("window_start", explode(array(*window_starts)))
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("page_views"))
        )
        existing = draft.read_or_empty(PAGE_VIEWS, increments, day_filter).toDF(
            *key_columns, "before"
        )
        total_views = (col("page_views") + coalesce_zero("before")).alias("page_views")
        totals = increments.join(existing, key_columns, "left").select(
            *key_columns, total_views
        )
        draft.upsert(PAGE_VIEWS, totals, key_columns, dated_by="window_start")

    return build_store_writer(
        events.filter(is_event(VIEW)),
        store,
        PAGE_VIEWS,
        apply_batch,
        count_views_per_slide,
    )


def live_visits(
    events: DataFrame,
    store: Store,
    gap: timedelta = VISIT_GAP,
    patience_days: int = ALLOWED_LATENESS_DAYS,
) -> DataStreamWriter:
    """Sessionize events into visits, including open ones, and merge visits a late event connects.

    Each batch is aggregated into partial visits, which are merged with the same users' recent visits.
    The result replaces those stored visits, so a visit that was merged into another is deleted.
    """

    def sessionize_batch(batch: DataFrame) -> DataFrame:
        return aggregate_partial_visits(
            batch.withColumn("late", is_too_late(patience_days)),
            count("*").alias("event_count"),
            count_if(is_event(PURCHASE)).alias("purchases"),
            F.max(when(is_event(ADD), col("datetime"))).alias("added_at"),
            F.max(when(is_event(PURCHASE), col("datetime"))).alias("purchased_at"),
            gap=gap,
            apart_by=["late"],
        )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        late_count, day_filter = _get_late_count_and_day_filter(
            batch, "event_count", col("started_at") - lit(gap)
        )
        record_late_rows(draft, VISITS, late_count)
        partial_visits = batch.filter(~col("late"))
        affected_visits = partial_visits.limit(0)
        if VISITS in draft:
            recent_visits = draft.read(VISITS, day_filter)
            affected_visits = materialize(
                semi_join(recent_visits, partial_visits, "user_id"), "touched"
            )
        merged_visits = merge_partial_visits(
            union_by_name(affected_visits, partial_visits),
            *[F.sum(name).alias(name) for name in ("event_count", "purchases")],
            *[F.max(name).alias(name) for name in ("added_at", "purchased_at")],
            gap=gap,
        )
        is_cart_abandoned = coalesce(
            col("added_at") > col("purchased_at"), isnotnull("added_at")
        )
        visits = merged_visits.drop("visit_no").withColumn(
            "cart_left", is_cart_abandoned
        )
        draft.upsert(
            VISITS,
            visits,
            ["user_id", "started_at"],
            remove=affected_visits,
            dated_by="ended_at",
        )

    projected_events = events.select(
        "user_id", "datetime", "event_name", "delivered_on"
    )
    return build_store_writer(
        projected_events, store, VISITS, apply_batch, sessionize_batch
    )


def read_live_visits(store: Store) -> DataFrame:
    """Read the live visits. `cart_left` flags those with an add-to-cart and no subsequent purchase."""
    return store.read(VISITS).drop("added_at", "purchased_at")


def _get_late_count_and_day_filter(
    batch: DataFrame, count_column: str, lower_bound: Column
) -> tuple[int, Column]:
    """Return an aggregated batch's late event count and a filter for the days its other rows affect.

    `lower_bound` is the earliest stored timestamp that a row can affect. Older days are not read.
    """
    late_count, first_day = batch.agg(
        coalesce_zero(F.sum(when(col("late"), col(count_column)))),
        F.min(when(~col("late"), unix_date(lower_bound.cast("date")))),
    ).first()
    return late_count, col(STORED_DAY) >= lit(first_day)
