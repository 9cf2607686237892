"""Streaming ingestion of events and orders into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.functions.ratios import to_report_amount, safe_divide
from cartwheel.operators.combine import semi_join_sorted, union_by_name
from cartwheel.operators.prepare import (
    MONTHLY_MEAN,
    get_latest_versions,
    typed,
    with_calendar,
)
from cartwheel.operators.screening import (
    LOADED,
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    clear_valid_raw_text,
)
from cartwheel.plans.merging import append_to_events, find_new_events
from cartwheel.plans.quarantine import quarantine_table_name
from cartwheel.quality.gate import require_columns
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.session import run_concurrently
from cartwheel.sources.deliveries import read_file_batch
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Store
from cartwheel.streaming.sink import build_store_writer

CURRENT_ORDERS = "current_orders"
MONTHLY_ORDERS = "monthly_orders"


def validated_events(file_paths: DataFrame, store: Store) -> DataStreamWriter:
    """Append valid events from the files of `stream_file_paths` to `events`; quarantine the rest.

    A batch of files is read like any other delivery, so large files are split across tasks. A file
    with malformed quoting or a missing column fails the stream, and none of its batch is committed.
    """

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        raw = read_file_batch(batch, EVENTS)
        require_columns({EVENTS: raw})
        validated = materialize(
            clear_valid_raw_text(validate_rows(raw, EVENTS)), "screened"
        )
        run_concurrently(
            draft.spark,
            lambda: append_to_events(draft, get_valid_rows(validated, EVENTS)),
            lambda: draft.append(
                quarantine_table_name(EVENTS), get_rejected_rows(validated, "line_no")
            ),
        )

    return build_store_writer(file_paths, store, "validated_events", apply_batch)


def ingest_summary(store: Store) -> DataFrame:
    """Count the loaded and quarantined events by outcome, month and weekday."""
    snapshot = store.current()
    loaded = snapshot.read(EVENTS.name).withColumn("reason", lit(LOADED))
    quarantined = with_calendar(
        typed(snapshot.read(quarantine_table_name(EVENTS)), EVENTS)
    )
    return (
        union_by_name(loaded, quarantined)
        .groupBy(col("reason").alias("outcome"), "month", "weekday")
        .agg(count("*").alias("row_count"), count("order_id").alias("with_order_id"))
    )


def distinct_events(events: DataFrame, store: Store) -> DataStreamWriter:
    """Append typed events to `events`, dropping duplicates however late they arrive.

    Events are deduplicated against the table itself, to avoid a second copy in streaming state.
    """

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        append_to_events(draft, find_new_events(draft, batch))

    return build_store_writer(
        events.select(*EVENTS.fields), store, "distinct_events", apply_batch
    )


def current_orders(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each order's latest valid version (highest `line_no`) and the monthly totals.

    Totals are updated incrementally: a correction retracts the old version from its original month.
    """

    def get_latest_valid_orders(batch: DataFrame) -> DataFrame:
        valid_orders = validate_rows(batch, ORDERS).filter(col("outcome") == LOADED)
        return with_calendar(
            get_latest_versions(
                valid_orders.select("line_no", *ORDERS.fields), "order_id"
            )
        )

    def apply_batch(draft: Draft, incoming: DataFrame) -> None:
        existing = semi_join_sorted(
            draft.read_or_empty(CURRENT_ORDERS, incoming), incoming, "order_id"
        )
        old_versions = existing.select(
            "order_id", struct("line_no", "month", "revenue").alias("old")
        )
        is_newer = col("old").isNull() | (col("line_no") > col("old.line_no"))
        changes = materialize(
            incoming.join(old_versions, "order_id", "left").filter(is_newer), "changes"
        )

        additions = changes.select("month", lit(1).alias("order_count"), "revenue")
        retractions = changes.dropna(subset="old").select(
            "old.month", lit(-1), -col("old.revenue")
        )
        monthly_totals = (
            union_by_name(
                draft.read_or_empty(MONTHLY_ORDERS, additions),
                additions.union(retractions),
            )
            .groupBy("month")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("revenue").alias("revenue"),
            )
            .filter(col("order_count") > 0)
            .withColumn(MONTHLY_MEAN, safe_divide(col("revenue"), col("order_count")))
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(CURRENT_ORDERS, changes.drop("old"), ["order_id"]),
            lambda: draft.replace(MONTHLY_ORDERS, monthly_totals),
        )

    return build_store_writer(
        raw, store, CURRENT_ORDERS, apply_batch, get_latest_valid_orders
    )


def monthly_orders(store: Store) -> DataFrame:
    """Read the current order count, revenue and mean revenue per month number."""
    return store.read(MONTHLY_ORDERS).withColumn("revenue", to_report_amount("revenue"))
