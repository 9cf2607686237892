"""Tests for the output and idempotency of staging, loading, merging and summaries."""

from decimal import Decimal

import pytest

from cartwheel.operators.prepare import enriched, prepare_events, prepare_orders, typed
from cartwheel.plans import loading, merging, publishing, quarantine, staging, summaries
from cartwheel.quality.rules import QualityError
from cartwheel.reports.funnels import funnel_by_user
from cartwheel.reports.labels import RUSSIAN_LABELS, RUSSIAN_OUTPUT_NAMES
from cartwheel.reports.pages import page_popularity
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.sources.store import Store
from tests.deliveries import (
    CLEAN_EVENTS,
    CLEAN_ORDERS,
    FAULTY_EVENTS,
    FAULTY_ORDERS,
    write_delivery,
)
from tests.support import (
    make_timestamp,
    make_date,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    create_raw_df,
    rows,
)


def load(store, events_csv=CLEAN_EVENTS, orders_csv=CLEAN_ORDERS):
    raw_events_df = create_raw_df(store.spark, EVENTS, events_csv)
    raw_orders_df = create_raw_df(store.spark, ORDERS, orders_csv)
    loading.replace_tables(
        store, prepare_events(raw_events_df), prepare_orders(raw_orders_df)
    )


def test_staging_keeps_dirty_rows_but_rejects_wrong_datetime_format(store, tmp_path):
    lines = "2024-03-31 02:30:00,abc,7.0,9007199254740993,1.005\nNA,1,1,1,5\n"
    staged_df = staging.stage_file(
        store, ORDERS, write_delivery(tmp_path, orders=lines)[1]
    )
    expected = [
        (1, 1, 1, Decimal("5"), None, None, None),
        (None, 7, 2**53 + 1, Decimal("1.01"), 3, "Sunday", 1.01),
    ]
    assert [row[1:] for row in rows(staged_df)] == expected
    with pytest.raises(QualityError, match="datetime_format"):
        staging.stage_file(
            store, ORDERS, write_delivery(tmp_path, orders="2024-03-31,1,1,1,5\n")[1]
        )
    assert rows(store.read("staged_orders")) == rows(staged_df)


def test_load_overwrites_tables_and_rejected_load_leaves_both_unchanged(store):
    load(store, CLEAN_EVENTS * 2)
    load(store)
    with pytest.raises(QualityError, match="unique_order_id"):
        load(store, CLEAN_EVENTS * 3, CLEAN_ORDERS * 2)
    for dataset, expected_count in ((EVENTS, 20), (ORDERS, 6)):
        df = store.read(dataset.name)
        assert df.count() == expected_count and df.dtypes == list(
            dataset.columns.items()
        )


def test_quarantine_records_line_number_raw_values_and_reason(spark, store):
    raw_dfs = create_raw_df(spark, EVENTS, FAULTY_EVENTS), create_raw_df(
        spark, ORDERS, FAULTY_ORDERS
    )
    for _ in range(2):
        assert quarantine.refresh_with_quarantine(store, *raw_dfs).passed
    assert rows(
        store.read("quarantined_orders"), "line_no", "datetime", "revenue", "reason"
    ) == [
        (1, "2024-03-01 10:03:00", "9.99", "superseded"),
        (4, None, "50.00", "bad_datetime"),
        (5, "not-a-date", None, "bad_datetime"),
    ]
    assert rows(store.read("weekly_revenue")) == [
        ("2024", "03", "09", 2000.02, 2000.02)
    ]

    invalid_orders_df = create_raw_df(spark, ORDERS, "soon,1,1,1,1")
    assert not quarantine.refresh_with_quarantine(
        store, raw_dfs[0], invalid_orders_df
    ).passed
    row_counts = [
        store.read(name).count() for name in ("quarantined_orders", "orders", "mart")
    ]
    assert row_counts == [1, 2, 8]


def test_publishing_replaces_all_reports(spark, store):
    orders_df = create_orders_df(spark, [make_order(1)])
    for records in (
        [make_event(make_timestamp(), "purchase", order=1)],
        [make_event(make_timestamp(), user=2)],
    ):
        with store.change() as txn:
            publishing.publish_reports(txn, create_events_df(spark, records), orders_df)
    manifest = rows(
        publishing.report_manifest(store.current()), "report_no", "row_count", "total"
    )
    assert manifest == [(1, 1, 1.0), (2, 1, 1.0), (3, 0, 0.0), (4, 1, 1.0)]


def test_merge_orders_updates_monthly_averages_and_is_idempotent(spark, store):
    load(store)
    lines = """
2023-02-01 00:00:00,1,10,101,999
2023-02-01 00:00:00,1,10,101.0,50.50
2023-02-01 00:00:00,1,10,101,free
2023-01-01 23:59:59,2,20,102,10
2024-05-01 00:00:00,1,1,107,7
"""
    first_result = merging.merge_orders(store, create_raw_df(spark, ORDERS, lines))
    merged_df = merging.get_orders_with_change_type(store, first_result).filter(
        "order_id IN (101, 102, 104, 107)"
    )
    assert rows(merged_df, "order_id", "average_revenue_for_month", "change_type") == [
        (101, 50.0, "updated"),
        (102, 100.0, "kept"),
        (104, 50.0, "kept"),
        (107, 7.0, "inserted"),
    ]
    rows_before_rerun = rows(store.read("orders"))
    second_result = merging.merge_orders(store, create_raw_df(spark, ORDERS, lines))
    assert (first_result.rejected_rows, second_result.changes.count()) == (1, 0)
    assert rows(store.read("orders")) == rows_before_rerun


def test_append_inserts_each_new_event_once(spark, store):
    load(store, CLEAN_EVENTS * 2)
    raw_df = create_raw_df(spark, EVENTS, CLEAN_EVENTS + FAULTY_EVENTS * 2)
    valid_df = typed(raw_df, EVENTS).dropna(subset=EVENTS.required_fields)
    rows_without_broadcast = rows(
        merging.find_new_events(store.current(), valid_df, few=0)
    )
    first_result = merging.append_events(store, raw_df)
    second_result = merging.append_events(store, raw_df)
    assert rows(first_result.changes) == rows_without_broadcast
    assert (
        first_result.rejected_rows,
        first_result.changes.count(),
        second_result.changes.count(),
    ) == (4, 8, 0)
    assert store.read("events").count() == 48


def test_detects_duplicates_on_high_and_low_volume_days(spark, store):
    current_events = [make_event(make_timestamp(seconds=n)) for n in range(100)]
    late_events = [
        make_event(make_timestamp(days=-n), user=user)
        for n in range(1, 4)
        for user in (1, 2)
    ]
    with store.change() as txn:
        merging.append_to_events(
            txn, create_events_df(spark, (current_events + late_events)[::2])
        )
    new_events_df = merging.find_new_events(
        txn, create_events_df(spark, current_events + late_events), few=5
    )
    assert rows(new_events_df) == sorted(
        record[:-1] for record in (current_events + late_events)[1::2]
    )


def test_delivery_is_merged_exactly_once_across_restarts(spark, store):
    deliveries = {
        "first": [
            make_event(make_timestamp(), user=1),
            make_event(make_timestamp(), user=2),
        ],
        "second": [
            make_event(make_timestamp(), "click", user=2),
            make_event(make_timestamp(), "scroll", user=3),
        ],
        "third": [
            make_event(make_timestamp(), "click", user=2),
            make_event(make_timestamp(), user=4),
        ],
    }
    for delivery_id, records in deliveries.items():
        assert summaries.merge_into_user_funnel(
            store, create_events_df(spark, records), delivery_id
        )
    restarted_store = Store(spark, store.root)
    assert not summaries.merge_into_user_funnel(
        restarted_store, create_events_df(spark, records), "second"
    )
    funnel_df = summaries.get_user_funnel_with_change_type(restarted_store, "third")
    expected_df = funnel_by_user(create_events_df(spark, sum(deliveries.values(), [])))
    assert rows(funnel_df.drop("change_type")) == rows(expected_df)
    assert [row[-1] for row in rows(funnel_df)] == [
        "kept",
        "updated",
        "kept",
        "inserted",
    ]


def test_backfill_writes_only_affected_dates(spark, store):
    existing_events = [
        make_event(make_timestamp(), "purchase", order=1),
        make_event(make_timestamp(days=1), order=1),
        make_event(make_timestamp(days=2)),
    ]
    late_events = [
        make_event(make_timestamp(days=2), user=2),
        make_event(make_timestamp(days=3)),
    ]
    orders_df = create_orders_df(spark, [make_order(1, make_timestamp(days=1), "25")])
    summaries.rebuild_daily_summary(
        store, create_events_df(spark, existing_events), orders_df.limit(0)
    )
    with store.change() as txn:
        all_events_df = enriched(
            create_events_df(spark, existing_events + late_events), EVENTS
        )
        loading.write_tables(txn, all_events_df, enriched(orders_df, ORDERS))
    for _ in range(2):
        assert (
            summaries.backfill_daily_summary(
                store, create_events_df(spark, late_events), orders_df, "a"
            )
            == 3
        )
    assert spark.read.parquet(store.current().paths("daily_summary")[-1]).count() == 3
    assert rows(summaries.get_daily_summary_with_rewrite_flag(store, "a")) == [
        (make_date(0), 1, 1, 25.0, True),
        (make_date(1), 1, 1, 0.0, False),
        (make_date(2), 2, 2, 0.0, True),
        (make_date(3), 1, 1, 0.0, True),
    ]
    summaries.backfill_daily_summary(
        store, create_events_df(spark, existing_events[1:2]), orders_df.limit(0), "b"
    )
    rewritten_df = summaries.get_daily_summary_with_rewrite_flag(store, "b").filter(
        "rewritten"
    )
    assert rows(rewritten_df, "event_date") == [(make_date(1),)]


def test_incremental_refresh_updates_published_reports_and_preserves_naming(
    spark, store
):
    load(store)
    with store.change() as txn:
        publishing.publish_outputs(txn, RUSSIAN_LABELS, RUSSIAN_OUTPUT_NAMES)
    merging.append_events(
        store, create_raw_df(spark, EVENTS, "2024-05-01 00:00:00,1,view,pdp,,")
    )
    assert publishing.get_events_since_publish(store.current()).count() == 1
    raw_dfs = create_raw_df(spark, EVENTS, FAULTY_EVENTS), create_raw_df(
        spark, ORDERS, FAULTY_ORDERS
    )
    merging.incremental_refresh(store, *raw_dfs)
    assert rows(store.read("funnel_by_user")) == rows(
        funnel_by_user(store.read("events"))
    )
    assert rows(store.read("page_popularity")) == rows(
        page_popularity(store.read("events"))
    )
    assert publishing.get_output_naming(
        store.current()
    ) == publishing.get_output_naming(txn)
