"""Jobs that read the shop's tables from a folder, write under `root` and return the results.

If `root` is omitted, they write to scratch space as a dry run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.prepare import enriched, prepare_events, prepare_orders
from cartwheel.plans import loading, publishing, quarantine
from cartwheel.reports.labels import Labels
from cartwheel.schema import DATASETS
from cartwheel.sources import tables
from cartwheel.sources.scratch import create_scratch_folder, open_store


def export_mart(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Publish the mart as CSV, overwriting any previous export, and read it back."""
    with open_store(spark, root).change() as draft:
        publishing.publish_mart(
            draft,
            *map(enriched, tables.read_shop_tables(spark, folder), DATASETS),
            labels,
        )
    return draft.read(publishing.MART)


def export_reports(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Publish the four reports, overwriting any previous versions, and return the new manifest."""
    with open_store(spark, root).change() as draft:
        publishing.publish_reports(
            draft, *tables.read_shop_tables(spark, folder), labels
        )
    return publishing.report_manifest(draft)


def mart_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the recurring mart export by publishing twice to the same path, and read it back."""
    root = create_scratch_folder(spark, "rehearsal")
    export_mart(spark, folder, root)
    return export_mart(spark, folder, root)


def report_bundle_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the recurring report export by publishing twice to the same path, and return the manifest."""
    root = create_scratch_folder(spark, "rehearsal")
    export_reports(spark, folder, root)
    return export_reports(spark, folder, root)


def post_load_audit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the new delivery unfiltered, publish the tables if they pass the audit, and return its report."""
    events, orders = tables.read_raw_delivery(spark, folder)
    report, validation = loading.load_and_audit(
        open_store(spark, root), prepare_events(events), prepare_orders(orders)
    )
    validation.log("The load")
    return report


def quarantine_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    labels: Labels | None = None,
) -> DataFrame:
    """Refresh from the new delivery's valid rows, and summarize all of its rows by outcome."""
    store = open_store(spark, root)
    validation = quarantine.refresh_with_quarantine(
        store, *tables.read_raw_delivery(spark, folder), labels
    )
    validation.log("The load")
    return quarantine.outcome_summary(store.workspace().current())
