"""Tests for streaming jobs: output after each micro-batch and exactly-once crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from cartwheel.journeys.visits import build_visits
from cartwheel.reports.funnels import funnel_by_user, funnel_total
from cartwheel.reports.revenue import weekly_revenue
from cartwheel.schema import EVENTS, ORDERS
from cartwheel.sources import filesystem, tables
from cartwheel.sources.deliveries import stream_file_paths
from cartwheel.streaming import browsing, funnels, ingest, orders
from cartwheel.streaming.lateness import is_too_late, get_late_row_count
from cartwheel.streaming.sink import run_available_now
from tests.deliveries import CLEAN_EVENTS, FAULTY_EVENTS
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

CASES = {
    "distinct_events": (
        ingest.distinct_events,
        lambda store: store.read("events").select(*EVENTS.fields),
        lambda events_df, _: events_df.select(*EVENTS.fields).distinct(),
    ),
    "live_funnel": (
        funnels.live_funnel,
        lambda store: store.read(funnels.LIVE_FUNNEL),
        lambda events_df, _: funnel_total(events_df),
    ),
    "live_user_funnel": (
        funnels.live_user_funnel,
        lambda store: store.read(funnels.LIVE_USER_FUNNEL).drop("last_seen"),
        lambda events_df, _: funnel_by_user(events_df),
    ),
    "live_weekly_revenue": (
        orders.live_weekly_revenue,
        lambda store: orders.read_live_weekly_revenue(store).drop("purchases"),
        weekly_revenue,
    ),
    "live_visits": (
        browsing.live_visits,
        lambda store: browsing.read_live_visits(store).drop("cart_left"),
        lambda events_df, orders_df: build_visits(
            events_df.filter(~is_too_late(3)), orders_df
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_batch_result_despite_out_of_order_data_and_crashes(
    spark, store, feed, awkward, monkeypatch, name
):
    job, read_output, batch_query = CASES[name]
    shop_tables = tables.read_shop_tables(spark, awkward)
    sources = shop_tables if name == "live_weekly_revenue" else shop_tables[:1]
    commit = filesystem.create_text

    def crash_before_commit(*_):
        raise OSError("lost the cluster")

    def crash_after_commit(*args):
        commit(*args)
        raise OSError("lost the cluster")

    def get_batch(bucket):
        return [
            df.filter(pmod(F.hash("datetime", "delivered_on"), 3) == bucket)
            for df in sources
        ]

    feed(job, *get_batch(0))
    for crash, row_limit in ((crash_before_commit, 10**6), (crash_after_commit, 0)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "create_text", crash)
            feed(job, *[df.limit(row_limit) for df in get_batch(1)])
    feed(job, *get_batch(2))
    assert rows(read_output(store)) == rows(
        batch_query(*shop_tables), *read_output(store).columns
    )


def test_rows_from_incoming_files_are_loaded_or_quarantined(spark, store, tmp_path):
    inbox = Path(tmp_path / "inbox")
    inbox.mkdir()
    extra_fields_line = "2024-03-01 10:00:00,1,a,b,c,d,e"
    for file_index, lines in enumerate(
        [CLEAN_EVENTS, FAULTY_EVENTS + extra_fields_line]
    ):
        (inbox / f"{file_index}.csv").write_text(",".join(EVENTS.fields) + "\n" + lines)
        run_available_now(
            ingest.validated_events(stream_file_paths(spark, str(inbox)), store)
        )
    assert store.read("events").count() == 28 and store.read("events").columns == [
        *EVENTS.columns
    ]
    assert rows(store.read("quarantined_events"), "datetime", "reason") == [
        ("2024-03-01 10:00:00", "too_many_fields"),
        ("2024-03-01T10:08:00", "bad_datetime"),
        ("not-a-date", "bad_datetime"),
    ]


def test_correction_moves_order_to_new_month_and_stale_version_is_ignored(
    spark, store, feed
):
    def process_batch(lines, first_line):
        feed(ingest.current_orders, create_raw_df(spark, ORDERS, lines, first_line))
        return rows(ingest.monthly_orders(store))

    january_lines = "2024-01-01 00:00:00,1,1,7,10\n2024-01-01 00:00:00,1,1,8,20"
    assert process_batch(january_lines, 10) == [(1, 2, 30.0, 15.0)]
    corrected_totals = [(1, 1, 20.0, 20.0), (2, 1, 5.0, 5.0)]
    assert (
        process_batch("2024-02-01 00:00:00,1,1,7,5\nsoon,1,1,8,1", 20)
        == corrected_totals
    )
    assert process_batch("2024-03-01 00:00:00,1,1,7,99", 15) == corrected_totals
    assert rows(store.read(ingest.CURRENT_ORDERS), "order_id", "line_no") == [
        (7, 20),
        (8, 11),
    ]


def test_alerts_are_raised_when_due_and_updated_by_later_matches(spark, store, feed):
    def process_batch(event_records=(), order_records=()):
        feed(
            orders.order_alerts,
            create_events_df(spark, event_records),
            create_orders_df(spark, order_records),
        )
        return rows(store.read(orders.ALERTS), "order_id", "problem")

    initial_events = [
        make_event(make_timestamp(), "purchase", order=1),
        make_event(make_timestamp(days=3)),
    ]
    assert process_batch(initial_events, [make_order(2), make_order(3)]) == []
    assert process_batch(
        [make_event(make_timestamp(days=4), order=2)],
        [make_order(4, make_timestamp(days=4))],
    ) == [
        (1, "purchase_without_order"),
        (2, "order_without_purchase"),
        (3, "order_without_purchase"),
    ]
    updated_alerts = process_batch(
        [make_event(make_timestamp(days=2), "purchase", order=3)],
        [make_order(1, delivered=make_date(5))],
    )
    assert updated_alerts == [(1, "matched_late"), (2, "order_without_purchase")]
    orders.flush_pending_alerts(store)
    assert rows(store.read(orders.ALERTS))[-1] == (
        4,
        "order_without_purchase",
        None,
        make_date(4),
    )


def test_late_event_merges_two_published_visits(spark, store, feed):
    initial_events = [
        make_event(make_timestamp(), "add"),
        make_event(make_timestamp(hours=1), "purchase"),
    ]
    feed(browsing.live_visits, create_events_df(spark, initial_events))
    assert rows(browsing.read_live_visits(store), "started_at", "cart_left") == [
        (make_timestamp(), True),
        (make_timestamp(hours=1), False),
    ]
    late_events = [
        make_event(make_timestamp(minutes=30), delivered=make_date(3)),
        make_event(make_timestamp(minutes=61), "add", delivered=make_date(4)),
    ]
    feed(browsing.live_visits, create_events_df(spark, late_events))
    assert rows(browsing.read_live_visits(store)) == [
        (1, make_timestamp(), make_timestamp(hours=1), 3, 1, False)
    ]
    assert get_late_row_count(store.current(), browsing.VISITS) == 1


def test_future_dated_view_does_not_mark_subsequent_views_as_late(spark, store, feed):
    batches = [
        [
            make_event(make_timestamp()),
            make_event(make_timestamp(days=400), page="cart", delivered=make_date(0)),
        ],
        [make_event(make_timestamp(), delivered=make_date(4))] * 2,
        [make_event(make_timestamp(minutes=15), delivered=make_date(3))],
    ]
    for batch in batches:
        feed(browsing.sliding_page_views, create_events_df(spark, batch))
    result_df = store.read(browsing.PAGE_VIEWS).filter("page = 'pdp'")
    window_starts = [make_timestamp(minutes=minute) for minute in range(-45, 30, 15)]
    assert rows(result_df, "window_start", "page_views") == list(
        zip(window_starts, [1, 2, 2, 2, 1])
    )
    assert get_late_row_count(store.current(), browsing.PAGE_VIEWS) == 2


def test_events_after_midnight_update_previous_day_visits_and_windows(
    spark, store, feed
):
    def page_views_and_visits_job(events_df, store):
        run_available_now(browsing.sliding_page_views(events_df, store))
        return browsing.live_visits(events_df, store)

    for minutes in (-10, 10, 30):
        feed(
            page_views_and_visits_job,
            create_events_df(
                spark, [make_event(make_timestamp(hours=12, minutes=minutes))]
            ),
        )
    assert rows(browsing.read_live_visits(store), "event_count") == [(3,)]
    counts = rows(store.read(browsing.PAGE_VIEWS), "window_start", "page_views")
    assert [count for _, count in counts] == [1, 2, 2, 3, 2, 1, 1]


def test_restart_with_different_checkpoint_is_rejected(spark, store, feed, tmp_path):
    def job_with_new_checkpoint(events_df, store):
        writer = funnels.live_user_funnel(events_df, store)
        return writer.option("checkpointLocation", str(tmp_path / "new"))

    feed(
        funnels.live_user_funnel,
        create_events_df(spark, [make_event(make_timestamp())]),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed(
            job_with_new_checkpoint,
            create_events_df(spark, [make_event(make_timestamp(), user=2)]),
        )
