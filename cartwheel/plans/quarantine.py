"""A refresh that quarantines invalid rows, for when partial data is better than waiting for a clean delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartwheel.operators.combine import union_by_name
from cartwheel.operators.prepare import typed
from cartwheel.operators.screening import (
    LOADED,
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    mark_superseded_rows,
    clear_valid_raw_text,
)
from cartwheel.plans import loading, publishing
from cartwheel.quality.rules import ValidationResult
from cartwheel.reports.labels import Labels
from cartwheel.schema import DATASETS, EVENTS, ORDERS, Dataset
from cartwheel.session import run_concurrently
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Snapshot, Store

SUPERSEDED = "superseded"


def quarantine_table_name(dataset: Dataset) -> str:
    """Return the name of the table that holds the dataset's rejected rows."""
    return f"quarantined_{dataset.name}"


def refresh_with_quarantine(
    store: Store,
    raw_events: DataFrame,
    raw_orders: DataFrame,
    labels: Labels | None = None,
    names: Labels | None = None,
) -> ValidationResult:
    """Publish outputs from the valid raw rows, and quarantine the rest with their `line_no`.

    Valid rows are deduplicated by order id, keeping the last. If the audit still fails because an
    input has no valid rows, only the quarantine tables are published.
    """

    def load_and_quarantine(draft: Draft, dataset: Dataset, raw: DataFrame) -> int:
        validated_rows = validate_rows(raw, dataset)
        if dataset.key:
            validated_rows = mark_superseded_rows(
                SUPERSEDED, materialize(validated_rows, "screened"), dataset.key
            )
        validated_rows = materialize(clear_valid_raw_text(validated_rows), "screened")
        loaded_count, *_ = run_concurrently(
            draft.spark,
            validated_rows.filter(col("outcome") == LOADED).count,
            partial(
                draft.replace,
                quarantine_table_name(dataset),
                get_rejected_rows(validated_rows, "line_no"),
            ),
            partial(
                loading.write_table,
                draft,
                dataset,
                get_valid_rows(validated_rows, dataset),
            ),
        )
        return loaded_count

    with store.workspace().change() as workspace_draft:
        loaded_counts = run_concurrently(
            store.spark,
            partial(load_and_quarantine, workspace_draft, EVENTS, raw_events),
            partial(load_and_quarantine, workspace_draft, ORDERS, raw_orders),
        )
        validation = ValidationResult.of(
            loading.audit_tables(workspace_draft, *loaded_counts)
        )
        if validation.passed:
            publishing.publish_outputs(workspace_draft, labels, names)
    with store.change() as draft:
        draft.adopt(
            workspace_draft, [quarantine_table_name(dataset) for dataset in DATASETS]
        )
        draft.adopt(workspace_draft, publishing.OUTPUTS if validation.passed else [])
    return validation


def outcome_summary(snapshot: Snapshot) -> DataFrame:
    """Return the row count and revenue by dataset and outcome (loaded, or the quarantine reason)."""
    tagged_tables = []
    for dataset in DATASETS:
        dataset_name = lit(dataset.name)
        loaded = snapshot.read(dataset.name)
        quarantined = typed(snapshot.read(quarantine_table_name(dataset)), dataset)
        tagged_tables.append(
            loaded.withColumns({"dataset": dataset_name, "outcome": lit(LOADED)})
        )
        tagged_tables.append(
            quarantined.withColumns({"dataset": dataset_name, "outcome": col("reason")})
        )
    return (
        union_by_name(*tagged_tables)
        .groupBy("dataset", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
