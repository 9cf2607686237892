"""Publish the mart and the four standard reports, and build manifests of the published outputs.

Each output is a folder of CSV part files with headers at `<root>/<name>`. Sorted reports keep their
order when the part files are read in filename order. Throughout this module, `names` maps outputs
to custom folder names, and `labels` maps columns to custom headers.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from cartwheel.functions.dates import WEEK_KEYS
from cartwheel.functions.events import count_column_names
from cartwheel.functions.ratios import to_report_amount
from cartwheel.operators.combine import union_by_name
from cartwheel.reports import funnels
from cartwheel.reports.labels import Labels, header_for
from cartwheel.reports.mart import event_order_mart
from cartwheel.reports.pages import page_popularity
from cartwheel.reports.revenue import weekly_revenue
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.session import run_concurrently, small_tasks
from cartwheel.sources.csv_files import CSV_OPTIONS
from cartwheel.sources.filesystem import literal
from cartwheel.sources.store import Draft, Snapshot
from cartwheel.sources.tables import small_table

MART = "mart"
REPORTS = ("funnel_total", "funnel_by_user", "weekly_revenue", "page_popularity")
FUNNEL_TOTAL, FUNNEL_BY_USER, WEEKLY_REVENUE, PAGE_POPULARITY = REPORTS
EXPORTS = (MART, *REPORTS)
OUTPUTS = (EVENTS.name, ORDERS.name, *EXPORTS)

_MANIFEST_SCHEMA = (
    "output_name string, published boolean, row_count bigint, total double"
)

# Reports that support incremental updates. Each records which event folders it has processed.
_ADDITIVE_REPORTS = (FUNNEL_BY_USER, PAGE_POPULARITY)
_PROCESSED_STATE_KEY = "counted"


def publish_mart(
    draft: Draft,
    events: DataFrame,
    orders: DataFrame,
    labels: Labels | None = None,
    names: Labels | None = None,
) -> None:
    """Build the mart from the given loaded tables and overwrite its CSV export."""
    with _size_tasks_for(events, orders):
        _export_output(draft, labels, names, MART, event_order_mart(events, orders))


def publish_reports(
    draft: Draft,
    events: DataFrame,
    orders: DataFrame,
    labels: Labels | None = None,
    names: Labels | None = None,
    added: DataFrame | None = None,
) -> None:
    """Replace the four reports. They become visible to readers atomically when the draft commits.

    If the current reports are only missing newly appended events, pass those as `added` to update
    the funnel and page reports incrementally.
    """
    export = partial(_export_output, draft, labels, names)
    if added is None:
        user_funnel, page_report = funnels.funnel_by_user(events), page_popularity(
            events
        )
    else:
        user_funnel = funnels.funnel_by_user(added, earlier=draft.read(FUNNEL_BY_USER))
        page_report = page_popularity(added, earlier=draft.read(PAGE_POPULARITY))

    def export_funnels() -> None:
        export(FUNNEL_BY_USER, user_funnel)
        export(
            FUNNEL_TOTAL, funnels.funnel_total_from_users(draft.read(FUNNEL_BY_USER))
        )

    with _size_tasks_for(events, orders):
        run_concurrently(
            draft.spark,
            export_funnels,
            partial(export, WEEKLY_REVENUE, weekly_revenue(events, orders)),
            partial(export, PAGE_POPULARITY, page_report),
        )


def publish_outputs(
    draft: Draft, labels: Labels | None = None, names: Labels | None = None
) -> None:
    """Republish the mart and the reports from the draft's events and orders tables."""
    tables = draft.read(EVENTS.name), draft.read(ORDERS.name)
    run_concurrently(
        draft.spark,
        partial(
            publish_reports,
            draft,
            *tables,
            labels,
            names,
            get_events_since_publish(draft),
        ),
        partial(publish_mart, draft, *tables, labels, names),
    )
    for report in _ADDITIVE_REPORTS:
        draft.amend(
            report,
            notes={_PROCESSED_STATE_KEY: list(draft.tables[EVENTS.name].folders)},
        )


def get_events_since_publish(snapshot: Snapshot) -> DataFrame | None:
    """Return the events appended since `publish_outputs` if they are the only change, otherwise None."""
    folders = list(snapshot.tables[EVENTS.name].folders)
    report_states = [
        snapshot.tables[name].notes if name in snapshot else {}
        for name in _ADDITIVE_REPORTS
    ]
    processed_count = len(report_states[0].get(_PROCESSED_STATE_KEY, folders))
    if processed_count < len(folders) and all(
        state == {_PROCESSED_STATE_KEY: folders[:processed_count]}
        for state in report_states
    ):
        return snapshot.last_appended(EVENTS.name, len(folders) - processed_count)
    return None


def get_output_naming(snapshot: Snapshot) -> tuple[Labels, Labels]:
    """Return the `labels` and `names` used by the currently published outputs."""
    labels, names = {}, {}
    for name in filter(snapshot.__contains__, EXPORTS):
        table = snapshot.tables[name]
        columns = [f"{name}.{field['name']}" for field in table.schema["fields"]]
        labels.update(zip(columns, table.export.header))
        names[name] = table.export.place
    return labels, names


def report_manifest(snapshot: Snapshot) -> DataFrame:
    """Read back each published report and return its row count, column count and control total."""
    control_totals = {
        FUNNEL_TOTAL: F.sum(sum(map(col, funnels.unique_user_column_names()))),
        FUNNEL_BY_USER: F.sum(sum(map(col, count_column_names()))),
        WEEKLY_REVENUE: max_by("cumulative_revenue", struct(*WEEK_KEYS)),
        PAGE_POPULARITY: F.sum("page_views"),
    }

    def summarize_report(report_no: int, name: str) -> DataFrame:
        report = snapshot.read(name)
        return report.agg(
            lit(report_no).alias("report_no"),
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(report.columns)).alias("column_count"),
            to_report_amount(control_totals[name]).alias("total"),
        )

    return union_by_name(
        *[
            summarize_report(report_no, name)
            for report_no, name in enumerate(REPORTS, start=1)
        ]
    )


def output_manifest(snapshot: Snapshot) -> DataFrame:
    """Read back both tables, the mart and the reports, and return their row counts and control totals."""
    return _build_manifest(
        snapshot.spark, {name: snapshot.read(name) for name in OUTPUTS}
    )


def folder_manifest(
    spark: SparkSession, root: str, names: Labels | None = None
) -> DataFrame:
    """Build a manifest of exports with default headers, reading them by path as an external tool would."""
    folders = {
        name: literal(f"{root}/{(names or {}).get(name, name)}") for name in EXPORTS
    }
    reads = [
        partial(spark.read.options(**CSV_OPTIONS).csv, folder)
        for folder in folders.values()
    ]
    return _build_manifest(spark, dict(zip(folders, run_concurrently(spark, *reads))))


def empty_manifest(spark: SparkSession) -> DataFrame:
    """Return the manifest for a run that published nothing."""
    return small_table(
        spark, [(name, False, None, None) for name in OUTPUTS], _MANIFEST_SCHEMA
    )


def _build_manifest(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    control_columns = {
        EVENTS.name: col("order_id").isNotNull().cast("int"),
        ORDERS.name: col("revenue"),
        MART: col("revenue"),
        FUNNEL_TOTAL: col("unique_purchases"),
        FUNNEL_BY_USER: col("purchases"),
        WEEKLY_REVENUE: col("weekly_revenue"),
        PAGE_POPULARITY: col("page_views"),
    }
    tagged_outputs = [
        rows.select(lit(name), lit(1), control_columns[name].cast("decimal(28,2)"))
        for name, rows in outputs.items()
    ]
    schema = "output_name string, row_count int, total decimal(28,2)"
    placeholder_rows = small_table(spark, [(name, 0, None) for name in outputs], schema)
    return (
        union_by_name(
            placeholder_rows,
            *[rows.toDF(*placeholder_rows.columns) for rows in tagged_outputs],
        )
        .groupBy("output_name", lit(True).alias("published"))
        .agg(
            F.sum("row_count").alias("row_count"),
            to_report_amount(F.sum("total")).alias("total"),
        )
    )


def _size_tasks_for(
    events: DataFrame, orders: DataFrame
) -> AbstractContextManager[None]:
    """Use small tasks, since grouping or joining by user or order id holds a task's input in memory."""
    return small_tasks(
        events.sparkSession, events.select().union(orders.select()).count()
    )


def _export_output(
    draft: Draft,
    labels: Labels | None,
    names: Labels | None,
    name: str,
    rows: DataFrame,
) -> None:
    draft.export(
        name,
        rows,
        header_for(name, rows.columns, labels or {}),
        (names or {}).get(name),
    )
