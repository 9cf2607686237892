"""Merge a delivery into the stored tables. Merges are idempotent, so a replayed delivery is a no-op."""

from __future__ import annotations

import logging
from bisect import bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from cartwheel.functions.dates import day_of
from cartwheel.operators.combine import (
    MAX_BROADCAST_KEYS,
    semi_join_sorted,
    union_by_name,
)
from cartwheel.operators.prepare import (
    MONTHLY_MEAN,
    enriched,
    get_latest_versions,
    with_calendar,
)
from cartwheel.operators.screening import LOADED, validate_rows
from cartwheel.operators.series import count_rows_by_day, filter_by_days
from cartwheel.plans.loading import TABLE_LAYOUTS, read_events_for_days, write_table
from cartwheel.plans.monthly_totals import EMPTY_TOTALS, MonthlyTotals
from cartwheel.plans.publishing import get_output_naming, publish_outputs
from cartwheel.quality.rules import WARN, Rule, RuleObservation
from cartwheel.schema import EVENTS, ORDERS, Dataset
from cartwheel.session import run_concurrently
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Store

log = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


@dataclass(frozen=True)
class MergeResult:
    """The rows that a delivery inserted or updated, and the number of rows rejected as invalid."""

    changes: DataFrame
    rejected_rows: int


def incremental_refresh(
    store: Store, raw_events: DataFrame, raw_orders: DataFrame
) -> list[MergeResult]:
    """Merge a delivery into both tables and republish the mart and reports in one atomic commit.

    Outputs keep their folders and headers. The funnels and the page report are updated
    incrementally from the new events. The mart is rebuilt in full, since each order changes a
    monthly mean that appears on many of its rows.
    """
    with store.change() as draft:
        merge_results = run_concurrently(
            store.spark,
            partial(_append_events, draft, raw_events),
            partial(_merge_orders, draft, raw_orders),
        )
        publish_outputs(draft, *get_output_naming(draft))
    return merge_results


def merge_orders(store: Store, raw: DataFrame) -> MergeResult:
    """Upsert orders by id, using the version with the highest `line_no` in the delivery.

    Only changed rows are written. The twelve monthly means are updated incrementally and applied
    to all orders at read time. The returned changes have a `change_type` column and exclude orders
    that were redelivered unchanged.
    """
    with store.change() as draft:
        return _merge_orders(draft, raw)


def _merge_orders(draft: Draft, raw: DataFrame) -> MergeResult:
    valid_orders, rejected_count = _filter_valid_rows(raw, ORDERS)
    order_struct = struct(*ORDERS.fields)
    latest_orders = get_latest_versions(valid_orders, "order_id").select(*ORDERS.fields)
    stored_orders = draft.read_or_empty(ORDERS.name, latest_orders).select(
        *ORDERS.fields
    )
    previous_versions = semi_join_sorted(
        stored_orders, valid_orders, "order_id"
    ).select("order_id", order_struct.alias("before"))
    change_type = when(col("before").isNull(), INSERTED).when(
        col("before") != order_struct, UPDATED
    )
    classified_orders = latest_orders.join(
        previous_versions, "order_id", "left"
    ).withColumn("change_type", change_type)
    changes = materialize(classified_orders.dropna(subset="change_type"), "changes")
    if ORDERS.name not in draft:
        write_table(draft, ORDERS, enriched(changes, ORDERS))
    elif not changes.isEmpty():
        _upsert_orders(
            draft, changes.select(*ORDERS.fields), changes.select("before.*")
        )
    return MergeResult(changes.select(*ORDERS.fields, "change_type"), rejected_count)


def _upsert_orders(
    draft: Draft, new_versions: DataFrame, previous_versions: DataFrame
) -> None:
    if stored_totals := draft.tables[ORDERS.name].notes:
        totals = MonthlyTotals(**stored_totals)
    else:
        totals = EMPTY_TOTALS.moved_by(draft.read(ORDERS.name), lit(1))
    deltas = union_by_name(
        new_versions.withColumn("sign", lit(1)),
        previous_versions.withColumn("sign", lit(-1)),
    )
    totals = totals.moved_by(with_calendar(deltas), col("sign"))
    enriched_orders = with_calendar(new_versions).withColumn(
        MONTHLY_MEAN, expr(totals.mean_sql())
    )
    draft.upsert(ORDERS.name, enriched_orders, [ORDERS.key])
    draft.amend(
        ORDERS.name, computed={MONTHLY_MEAN: totals.mean_sql()}, notes=totals._asdict()
    )


def get_orders_with_change_type(store: Store, merge_result: MergeResult) -> DataFrame:
    """Return all stored orders with their `change_type` in the merge: inserted, updated or kept."""
    return (
        store.read(ORDERS.name)
        .drop("month", "weekday")
        .join(
            merge_result.changes.select("order_id", "change_type"), "order_id", "left"
        )
        .fillna(KEPT, ["change_type"])
    )


def append_events(store: Store, raw: DataFrame) -> MergeResult:
    """Deduplicate the valid raw events and append those that are not already stored."""
    with store.change() as draft:
        return _append_events(draft, raw)


def _append_events(draft: Draft, raw: DataFrame) -> MergeResult:
    valid_events, rejected_count = _filter_valid_rows(raw, EVENTS)
    append_to_events(draft, find_new_events(draft, valid_events))
    return MergeResult(
        draft.last_appended(EVENTS.name).select(*EVENTS.fields), rejected_count
    )


def append_to_events(draft: Draft, events: DataFrame) -> None:
    """Add calendar columns to typed events and append them to the stored table."""
    draft.append(EVENTS.name, enriched(events, EVENTS), TABLE_LAYOUTS[EVENTS])


def find_new_events(
    draft: Draft, incoming_events: DataFrame, few: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the distinct incoming events that are not already stored, regardless of their age.

    `incoming_events` should be materialized. Only the days it covers are read from the store.
    Late-arriving events span many days with a few rows each. Up to `few` of them are broadcast as
    hashes, which keeps nearly all stored rows for those days out of the shuffle. The final
    comparison uses all event fields.
    """
    fields = list(EVENTS.fields)
    if EVENTS.name not in draft:
        return incoming_events.select(*fields).distinct()
    broadcast_days, shuffle_days = _split_days_by_size(
        count_rows_by_day(incoming_events), few
    )
    row_hash = xxhash64(*fields).alias("digest")
    incoming_hashes = broadcast(
        filter_by_days(incoming_events, broadcast_days).select(row_hash)
    )
    candidate_matches = (
        read_events_for_days(draft, broadcast_days)
        .select("*", row_hash)
        .join(incoming_hashes, "digest", "left_semi")
    )
    stored_events = union_by_name(
        candidate_matches, read_events_for_days(draft, shuffle_days)
    )
    return (
        union_by_name(
            incoming_events.select(*fields),
            stored_events.select(*fields, lit(1).alias("stored")),
        )
        .groupBy(*fields)
        .agg(count("stored").alias("stored"))
        .filter(col("stored") == 0)
        .drop("stored")
    )


def _split_days_by_size(
    counts_by_day: dict[int, int], few: int
) -> tuple[list[int], list[int]]:
    """Split days into those to broadcast and those to shuffle.

    All days are broadcast if they total at most `few` rows. Otherwise only sparse days (at most a
    tenth the size of the largest) are broadcast, smallest first, up to that limit.
    """
    days = sorted(counts_by_day, key=counts_by_day.get)
    counts = [counts_by_day[day] for day in days]
    split_index = bisect_right(list(accumulate(counts)), few)
    if split_index < len(days):
        split_index = min(split_index, bisect_right(counts, counts[-1] / 10))
    return days[:split_index], days[split_index:]


def daily_growth(before: DataFrame, added: DataFrame, after: DataFrame) -> DataFrame:
    """Return daily counts of the events stored before an append, added by it and stored after it."""
    events_by_stage = {"rows_before": before, "rows_added": added, "rows_after": after}
    event_date = day_of().alias("event_date")
    tagged_events = [
        events.select(event_date, lit(1).alias(name))
        for name, events in events_by_stage.items()
    ]
    return (
        union_by_name(*tagged_events)
        .groupBy("event_date")
        .agg(*[count(name).alias(name) for name in events_by_stage])
    )


def _filter_valid_rows(raw: DataFrame, dataset: Dataset) -> tuple[DataFrame, int]:
    rejection_rule = Rule("unusable", WARN, col("outcome") != LOADED)
    observation = RuleObservation(
        validate_rows(raw, dataset).drop("raw"), [rejection_rule]
    )
    valid_rows = materialize(
        observation.rows.filter(~rejection_rule.broken).drop("outcome"), "typed"
    )
    rejected_count = observation.counts[rejection_rule.name]
    if rejected_count:
        log.warning(
            "Rejected %d %s that cannot be loaded", rejected_count, dataset.name
        )
    return valid_rows, rejected_count
