"""Erase accounts from a store's tables, its outputs and their earlier versions."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from cartwheel.functions.dates import day_of, year_month_label
from cartwheel.functions.parsing import to_id
from cartwheel.functions.ratios import coalesce_zero, to_report_amount
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.lookup import sparse_lookup_join
from cartwheel.operators.prepare import MONTHLY_MEAN, enriched
from cartwheel.plans import loading, publishing
from cartwheel.plans.compaction import entries, read_events_with_file_metadata
from cartwheel.schema import DATASETS, EVENTS, ORDERS, TEXT_TYPE
from cartwheel.session import run_concurrently
from cartwheel.sources.scratch import materialize, scratch_scope
from cartwheel.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """A monthly `summary` of retained and erased rows. `left` lists old copies still to be deleted."""

    summary: DataFrame
    left: list[str]


def find_dormant_accounts(
    events: DataFrame, orders: DataFrame, inactivity_days: int = 365
) -> DataFrame:
    """Return each `user_id` whose last event or order is over `inactivity_days` before the latest delivery."""
    activity = union_by_name(events, orders)
    latest_delivery_date = activity.agg(F.max("delivered_on")).scalar()
    last_seen = activity.groupBy("user_id").agg(F.max(day_of()).alias("last_seen"))
    return last_seen.filter(
        datediff(latest_delivery_date, "last_seen") > inactivity_days
    ).select("user_id")


def erase_accounts(store: Store, accounts: DataFrame) -> ErasureResult:
    """Delete the rows of any number of accounts from every table with a `user_id` column.

    Other accounts' rows are retained, including events that reference an erased order. The monthly
    means, the mart and the reports are rebuilt from the remaining rows. Incomplete and rejected
    loads are dropped, since they may also contain these accounts. Streaming checkpoints are not
    modified.

    Old copies are deleted only if this process wrote them. The rest are returned in `left`, and
    the erasure is not complete until the store's owner has deleted those paths.
    """
    stats_before = materialize(_get_monthly_stats(store.current(), "before"), "months")
    with scratch_scope(), store.change() as draft:
        accounts_to_erase = accounts.select(
            col("user_id").alias("_account"), lit(True).alias("_listed")
        )
        accounts_to_erase = materialize(
            accounts_to_erase.dropna().distinct(), "accounts"
        )
        exclude_erased = partial(_exclude_accounts, accounts=accounts_to_erase)
        orders = exclude_erased(draft.read(ORDERS.name))
        other_tables = {
            name: draft.read(name)
            for name in draft.tables.keys() - {*publishing.OUTPUTS}
        }
        run_concurrently(
            store.spark,
            partial(_erase_events, draft, accounts_to_erase),
            partial(loading.write_table, draft, ORDERS, enriched(orders, ORDERS)),
            *[
                partial(_rewrite_table, draft, name, exclude_erased(rows))
                for name, rows in other_tables.items()
                if "user_id" in rows.columns
            ],
        )
        publishing.publish_outputs(draft, *publishing.get_output_naming(draft))
    for unpublished_store in (store.staging(), store.workspace()):
        with unpublished_store.change() as cleanup_draft:
            cleanup_draft.drop(*cleanup_draft.tables)
    if undeleted_paths := store.free_superseded():
        log.warning(
            "%d old copies from earlier runs are still to be deleted",
            len(undeleted_paths),
        )
    return ErasureResult(
        _build_erasure_summary(stats_before, store.current()), undeleted_paths
    )


def _erase_events(draft: Draft, accounts: DataFrame) -> None:
    """Delete the accounts' events, rewriting only the files that contain them.

    A table with a key, computed columns or an export is rewritten in full, since its files cannot
    be handled independently.
    """
    name = EVENTS.name
    table = draft.tables[EVENTS.name]
    retained_paths = []
    if not (table.key or table.computed or table.export):
        matches_per_file = (
            _flag_accounts(read_events_with_file_metadata(draft), accounts)
            .groupBy("_file")
            .agg(count("_listed"))
            .collect()
        )
        replaced_files = [
            unquote(file) for file, match_count in matches_per_file if match_count
        ]
        retained_files = [
            unquote(file) for file, match_count in matches_per_file if not match_count
        ]
        if not replaced_files:
            return
        retained_paths = entries(
            retained_files, others=replaced_files, before=table.folders
        )
        draft.amend(
            name,
            folders=entries(
                replaced_files, others=retained_files, before=table.folders
            ),
        )
    _rewrite_table(draft, name, _exclude_accounts(draft.read(name), accounts))
    draft.amend(name, folders=[*retained_paths, *draft.tables[name].folders])


def _exclude_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        _flag_accounts(rows, accounts)
        .filter(col("_listed").isNull())
        .select(*rows.columns)
    )


def _flag_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    user_id = (
        to_id(col("user_id"))
        if dict(rows.dtypes)["user_id"] == TEXT_TYPE
        else col("user_id")
    )
    return sparse_lookup_join(
        rows.withColumn("_account", user_id), accounts, "_account"
    )


def _rewrite_table(draft: Draft, name: str, rows: DataFrame) -> None:
    table = draft.tables[name]
    if table.export:
        draft.export(name, rows, table.export.header, table.export.place)
    else:
        draft.replace(name, rows, table.layout)


def _get_monthly_stats(snapshot: Snapshot, suffix: str) -> DataFrame:
    count_columns = [f"{dataset.name}_{suffix}" for dataset in DATASETS]
    tagged_tables = [
        snapshot.read(d.name).withColumn(name, lit(1))
        for d, name in zip(DATASETS, count_columns)
    ]
    return (
        union_by_name(*tagged_tables)
        .groupBy(year_month_label(day_of()).alias("year_month"))
        .agg(
            *[count(name).alias(name) for name in count_columns],
            F.max(MONTHLY_MEAN).alias(MONTHLY_MEAN),
        )
    )


def _build_erasure_summary(stats_before: DataFrame, snapshot: Snapshot) -> DataFrame:
    year_month = year_month_label(day_of("visited_at")).alias("year_month")
    revenue = F.sum(col("revenue").cast("decimal(20,2)")).alias("revenue")
    monthly_stats = (
        stats_before.drop(MONTHLY_MEAN)
        .join(_get_monthly_stats(snapshot, "kept"), "year_month", "left")
        .join(
            snapshot.read(publishing.MART).groupBy(year_month).agg(revenue),
            "year_month",
            "left",
        )
    )
    count_columns = []
    for name in (EVENTS.name, ORDERS.name):
        retained_count = coalesce_zero(f"{name}_kept")
        count_columns += [
            retained_count.alias(f"{name}_kept"),
            (col(f"{name}_before") - retained_count).alias(f"{name}_erased"),
        ]
    return monthly_stats.select(
        "year_month",
        *count_columns,
        MONTHLY_MEAN,
        to_report_amount("revenue").alias("mart_revenue"),
    )
