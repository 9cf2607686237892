"""Test the on-disk state after account erasure and small-file compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwheel.operators import lookup
from cartwheel.plans.compaction import compact_events, get_monthly_file_stats
from cartwheel.plans.erasure import find_dormant_accounts, erase_accounts
from cartwheel.plans.merging import append_to_events
from cartwheel.plans.refresh import full_refresh
from cartwheel.reports.labels import RUSSIAN_OUTPUT_NAMES
from cartwheel.sources import filesystem
from cartwheel.sources.tables import small_table
from tests.deliveries import CLEAN_EVENTS, CLEAN_ORDERS, write_delivery
from tests.support import (
    make_timestamp,
    make_date,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    rows,
)
from tests.test_scale import collect_task_metrics

DELETED_USER_ID = 987654321


def test_account_is_dormant_only_after_more_than_a_year(spark):
    events = [
        make_event(make_timestamp(days=-366), user=1),
        make_event(make_timestamp(days=-365), user=2),
        make_event(make_timestamp(days=-400), user=3),
    ]
    orders = [
        make_order(1, make_timestamp(days=-300), user=3, delivered=make_date(0)),
        make_order(2, make_timestamp(days=-500), user=4),
    ]
    assert rows(
        find_dormant_accounts(
            create_events_df(spark, events), create_orders_df(spark, orders)
        )
    ) == [(1,), (4,)]


def test_erasure_removes_account_from_all_files(spark, store, tmp_path):
    purchase_lines = "".join(
        f"2023-02-05 00:00:00,{user_id},purchase,cart,1,900\n"
        for user_id in (DELETED_USER_ID, 2)
    )
    order_line = f"2023-02-05 00:00:00,{DELETED_USER_ID},1,900,500\n"
    paths = write_delivery(
        tmp_path, CLEAN_EVENTS + purchase_lines, CLEAN_ORDERS + order_line
    )
    full_refresh(spark, *paths, store.root, names=RUSSIAN_OUTPUT_NAMES)
    accounts_df = small_table(
        spark, [(DELETED_USER_ID,), (DELETED_USER_ID,), (None,)], "user_id bigint"
    )

    erasure = erase_accounts(store, accounts_df)
    assert (
        rows(erasure.summary)[1] == ("2023-02", 2, 1, 1, 1, 49.5, 49.5)
        and not erasure.left
    )
    file_contents = [
        part.read_text("utf-8") for part in Path(store.root).rglob("*.csv")
    ]
    file_contents += [
        str(pq.ParquetFile(p).read().to_pydict())
        for p in Path(store.root).rglob("*.parquet")
    ]
    assert len(file_contents) >= 7 and not any(
        str(DELETED_USER_ID) in text for text in file_contents
    )
    assert store.current().paths("mart") == [f"{store.root}/final_aggregated"]

    retained_rows = rows(store.read("events")), rows(store.read("orders"))
    erase_accounts(store, accounts_df)
    assert (rows(store.read("events")), rows(store.read("orders"))) == retained_rows


def test_erasure_rewrites_only_affected_event_files(
    spark, store, tmp_path, either_look_up
):
    view_lines = f"2023-06-05 00:00:00,{DELETED_USER_ID},view,pdp,1,\n"
    view_lines += (
        "2023-06-05 00:00:00,2,view,pdp,1,\n2023-07-05 00:00:00,2,view,pdp,1,\n"
    )
    full_refresh(
        spark,
        *write_delivery(tmp_path, CLEAN_EVENTS + view_lines, CLEAN_ORDERS),
        store.root,
    )
    july_files = {
        file for file in list_parquet_files(store) if file.parent.name == "month=7"
    }
    retained_rows = rows(store.read("events").filter(f"user_id != {DELETED_USER_ID}"))

    assert not erase_accounts(
        store, small_table(spark, [(DELETED_USER_ID,)], "user_id int")
    ).left
    assert (
        july_files
        and july_files <= list_parquet_files(store)
        and rows(store.read("events")) == retained_rows
    )
    assert store.read("mart").count() == len(retained_rows)
    assert not any(
        str(DELETED_USER_ID) in str(pq.ParquetFile(p).read().to_pydict())
        for p in list_parquet_files(store)
    )


def test_large_account_lookup_avoids_shuffling_unmatched_rows(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", 0)
    users_df = spark.range(50000).selectExpr("nullif(id, 1) AS user_id")
    lookup_df = spark.range(0, 50000, 100).selectExpr(
        "int(id) AS user_id", "true AS listed"
    )
    joined_df = lookup.sparse_lookup_join(users_df, lookup_df, "user_id")
    actual = []
    task_metrics = collect_task_metrics(
        spark, lambda: actual.extend(rows(joined_df.groupBy("listed").count()))
    )
    assert actual == [(None, 49500), (True, 500)]
    assert (
        sum(metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics)
        < 5000
    )


def append(store, records):
    with store.change() as transaction:
        append_to_events(
            transaction, create_events_df(store.spark, records).coalesce(1)
        )


def list_parquet_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def test_compaction_rewrites_only_unbalanced_partitions_and_is_crash_safe(
    store, monkeypatch
):
    append(
        store,
        [
            make_event(make_timestamp(days=31)),
            *[make_event(make_timestamp())] * 25,
            make_event(make_timestamp(days=365)),
        ],
    )
    (april_file,) = [
        file for file in list_parquet_files(store) if file.parent.name == "month=4"
    ]
    for days in (60, 61, 62):
        append(store, [make_event(make_timestamp(days=days))])
    rows_before = rows(store.read("events"))

    def simulate_outage(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("cartwheel.quality.rules.enforce", simulate_outage)
        compact_events(store, rows_per_file=10)
    assert rows(store.read("events")) == rows_before

    assert compact_events(store, rows_per_file=10) == (4, [])
    march_stats, *other_stats = rows(get_monthly_file_stats(store.current()))
    assert (
        march_stats[:2] == ("2024-03", 25)
        and 3 <= march_stats[2] <= 6
        and march_stats[3] <= 10
    )
    assert other_stats == [
        ("2024-04", 1, 1, 1),
        ("2024-05", 3, 1, 3),
        ("2025-03", 1, 1, 1),
    ]
    files_after = list_parquet_files(store)
    assert (
        april_file in files_after
        and len(files_after) == march_stats[2] + 3
        and rows(store.read("events")) == rows_before
    )
    assert (
        compact_events(store, rows_per_file=10) == (0, [])
        and list_parquet_files(store) == files_after
    )


def test_superseded_files_from_previous_process_are_reported_but_not_deleted(
    store, monkeypatch
):
    append(store, [make_event(make_timestamp()), make_event(make_timestamp(days=365))])
    original_files = list_parquet_files(store)
    monkeypatch.setattr(filesystem, "_made", set())
    (undeleted_path,) = compact_events(store).left
    assert (
        original_files == set(Path(undeleted_path).rglob("*.parquet"))
        and store.read("events").count() == 2
    )
