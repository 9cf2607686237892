"""Load the `events` and `orders` tables. Quality checks enforce constraints, since Parquet does not."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartwheel.operators.combine import union_by_name
from cartwheel.operators.series import filter_by_days
from cartwheel.plans.monthly_totals import MonthlyTotals, monthly_sums
from cartwheel.quality import rules
from cartwheel.quality.audit import audit_report
from cartwheel.quality.rules import (
    ROW_COUNT_KEY,
    Rule,
    RuleObservation,
    ValidationResult,
)
from cartwheel.schema import DATASETS, EVENTS, ORDERS, Dataset
from cartwheel.session import run_concurrently, small_tasks
from cartwheel.sources.store import STORED_DAY, Draft, Layout, Snapshot, Store

AUDIT = "audit"

# These layouts let jobs skip most of the data when reading a few days of events or a few orders.
TABLE_LAYOUTS = {
    EVENTS: Layout(partition_by=["month"], dated_by="datetime"),
    ORDERS: Layout(sorted_by=["order_id"]),
}


def write_table(
    draft: Draft, dataset: Dataset, rows: DataFrame, checks: Sequence[Rule] = ()
) -> dict[str, int]:
    """Overwrite the dataset's table and return the `RuleObservation` counts for `checks`.

    Columns are matched by name and extra columns are dropped. Rows that fail a check are still written.
    """
    columns = [col(name).cast(data_type) for name, data_type in dataset.columns.items()]
    rule_observation = RuleObservation(rows.select(*columns), checks)
    if dataset is ORDERS:
        totals_observation = Observation()
        draft.replace(
            dataset.name,
            rule_observation.rows.observe(totals_observation, *monthly_sums(lit(1))),
            TABLE_LAYOUTS[ORDERS],
        )
        draft.amend(
            dataset.name, notes=MonthlyTotals.of(**totals_observation.get)._asdict()
        )
    else:
        draft.replace(dataset.name, rule_observation.rows, TABLE_LAYOUTS[dataset])
    return rule_observation.counts


def write_tables(draft: Draft, events: DataFrame, orders: DataFrame) -> list[int]:
    """Overwrite both tables without validation and return the row count of each input."""
    writes = [
        partial(write_table, draft, *pair) for pair in zip(DATASETS, (events, orders))
    ]
    return [counts[ROW_COUNT_KEY] for counts in run_concurrently(draft.spark, *writes)]


def value_rules(dataset: Dataset) -> list[Rule]:
    """Build the rules that check staged rows for nulls in required columns."""
    not_null_rules = [rules.not_null(name) for name in dataset.required_columns]
    return [*not_null_rules, rules.all_of("complete_row", not_null_rules)]


def read_events_for_days(snapshot: Snapshot, epoch_days: Collection[int]) -> DataFrame:
    """Read the events for the given epoch days, skipping other days' files and row groups."""
    return filter_by_days(
        snapshot.read(EVENTS.name, col(STORED_DAY).isin(list(epoch_days))), epoch_days
    )


def audit_tables(snapshot: Snapshot, event_count: int, order_count: int) -> DataFrame:
    """Audit both stored tables against their input row counts and return the combined report."""
    return union_by_name(
        audit_report(snapshot.read(EVENTS.name), EVENTS, event_count),
        audit_report(snapshot.read(ORDERS.name), ORDERS, order_count),
    )


def load_and_audit(
    store: Store, events: DataFrame, orders: DataFrame
) -> tuple[DataFrame, ValidationResult]:
    """Write all prepared rows to the workspace and return the audit report and validation result.

    If the audit passes, both tables atomically replace the published ones. Otherwise the published
    tables are unchanged, and the rejected tables remain in the workspace for inspection.
    """
    with store.workspace().change() as workspace_draft:
        event_count, order_count = write_tables(workspace_draft, events, orders)
        # Use small tasks: the duplicate check holds every order id that a task reads in memory.
        with small_tasks(store.spark, shuffled_rows=order_count):
            workspace_draft.replace(
                AUDIT, audit_tables(workspace_draft, event_count, order_count)
            )
    report = workspace_draft.read(AUDIT)
    validation = ValidationResult.of(report)
    if validation.passed:
        with store.change() as draft:
            draft.adopt(workspace_draft, [EVENTS.name, ORDERS.name])
    return report, validation


def replace_tables(store: Store, events: DataFrame, orders: DataFrame) -> None:
    """Replace both tables with prepared rows, or raise `QualityError` and change neither."""
    _, validation = load_and_audit(store, events, orders)
    validation.enforce()


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Return each stored table's row count and revenue by month and weekday."""
    tables = [
        snapshot.read(d.name).withColumn("table_name", lit(d.name)) for d in DATASETS
    ]
    return (
        union_by_name(*tables)
        .groupBy("table_name", "month", "weekday")
        .agg(
            count("*").alias("row_count"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.max("average_revenue_for_month").alias("average_revenue_for_month"),
        )
    )
