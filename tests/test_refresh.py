"""Test the full refresh end to end: outputs, validation failures and restarts."""

import csv
from pathlib import Path

import pytest

from cartwheel.plans import publishing
from cartwheel.plans.offending_ids import read_listings
from cartwheel.plans.refresh import RefreshBlocked, full_refresh, stage_report
from cartwheel.plans.steps import get_completed_steps
from cartwheel.quality.gate import open_delivery
from cartwheel.quality.listings import unloadable_rows
from cartwheel.quality.rules import QualityError
from cartwheel.reports.labels import RUSSIAN_LABELS
from cartwheel.schema import DATASETS
from cartwheel.sources.store import Store
from tests.deliveries import (
    CLEAN_EVENTS,
    CLEAN_ORDERS,
    FAULTY_EVENTS,
    FAULTY_ORDERS,
    write_delivery,
)
from tests.support import rows

MANIFEST = [
    ("events", True, 20, 6.0),
    ("funnel_by_user", True, 7, 6.0),
    ("funnel_total", True, 1, 4.0),
    ("mart", True, 20, 1449.5),
    ("orders", True, 6, 1449.5),
    ("page_popularity", True, 4, 8.0),
    ("weekly_revenue", True, 5, 1449.5),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    return full_refresh(
        spark, *write_delivery(base_dir), str(base_dir / "store"), labels=RUSSIAN_LABELS
    )


def read_output_parts(snapshot, name):
    """Read an output's CSV part files as an external tool would and return the header and data lines."""
    part_files = sorted(Path(snapshot.root, name).glob("part-*"))
    parsed_parts = [
        list(csv.reader(path.read_text("utf-8").splitlines())) for path in part_files
    ]
    return parsed_parts[0][0], [
        ",".join(record) for part in parsed_parts for record in part[1:]
    ]


def test_clean_delivery_publishes_all_outputs(refreshed):
    assert refreshed.business_rules.clean and not refreshed.skipped_steps
    assert rows(publishing.output_manifest(refreshed.published)) == MANIFEST
    monthly_means = refreshed.published.read("orders").select(
        "month", "average_revenue_for_month"
    )
    assert rows(monthly_means.distinct()) == [(1, 100.0), (2, 49.5), (12, 1000.0)]


def test_reports_contain_expected_lines_in_order(refreshed):
    lines = {
        name: read_output_parts(refreshed.published, name)[1]
        for name in publishing.REPORTS
    }
    assert lines == {
        "funnel_total": ["6,3,2,4,50.0,66.67,200.0,66.67"],
        "funnel_by_user": [
            "3,1,2,1,2,200.0,50.0,200.0,200.0",
            "4,1,1,0,1,100.0,0.0,,100.0",
            "1,3,1,1,2,33.33,100.0,200.0,66.67",
            "5,1,0,0,0,0.0,,,0.0",
            "6,1,0,0,0,0.0,,,0.0",
            "10000,1,0,0,0,0.0,,,0.0",
            "2,0,0,0,1,,,,",
        ],
        "weekly_revenue": [
            "2023,01,00,100.0,100.0",
            "2023,01,01,10.0,110.0",
            "2023,01,05,300.0,410.0",
            "2023,12,52,1000.0,1410.0",
            "2024,01,01,39.5,1449.5",
        ],
        "page_popularity": ["catalog,4", "main_page,2", "pdp,1", "search,1"],
    }


def test_mart_is_exported_as_plain_csv_with_custom_labels(refreshed):
    header, lines = read_output_parts(refreshed.published, "mart")
    assert header[:2] == ["ID_пользователя", "Дата_посещения_сайта"]
    assert "1,2023-01-01 09:00:00,Sunday,1,view,main_page,," in lines
    assert "2,2023-01-02 00:00:00,Monday,1,purchase,cart,10.0,100.0" in lines
    for name in publishing.REPORTS:
        assert set(read_output_parts(refreshed.published, name)[0]) <= set(
            RUSSIAN_LABELS.values()
        )


@pytest.mark.parametrize(
    "events, orders, stage, rule, faults",
    [
        (FAULTY_EVENTS, FAULTY_ORDERS, "raw_values", "revenue_present", 3),
        (
            "2024-01-01 00:00:00,1,view,a,b,1,2\n",
            CLEAN_ORDERS,
            "raw_values",
            "fits_header",
            1,
        ),
        ("2024-01-01T00:00:00,1,view,pdp,,\n" * 2, "", "staging", "not_empty", 3),
        (
            "2024-01-01 00:00:00,abc,view,pdp,,\n",
            "2024-01-01 00:00:00,1,,,5\n",
            "load",
            "user_id",
            2,
        ),
        (CLEAN_EVENTS, CLEAN_ORDERS * 2, "audit", "unique_order_id", 6),
    ],
    ids=[
        "missing_values",
        "long_record",
        "inexact_and_empty",
        "untypable",
        "repeated_ids",
    ],
)
def test_blocked_run_leaves_published_snapshot_unchanged(
    spark, refreshed, tmp_path, events, orders, stage, rule, faults
):
    store = Store(spark, refreshed.published.root)
    completed_steps = []
    with pytest.raises(RefreshBlocked, match=rule) as exc_info:
        full_refresh(
            spark,
            *write_delivery(tmp_path, events, orders),
            store.root,
            after_step=completed_steps.append
        )
    assert "export" not in completed_steps
    assert store.current() == refreshed.published
    failed_stages = stage_report(store, exc_info.value).filter("status = 'failed'")
    assert rows(failed_stages.drop("stage_no")) == [(stage, "failed", faults, 20, 6)]


def test_errors_list_all_missing_paths_and_columns(spark, store, tmp_path):
    events_path, orders_path = write_delivery(tmp_path)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        full_refresh(spark, events_path, str(tmp_path / "absent.csv"), store.root)
    with pytest.raises(
        QualityError, match="event_name, page; orders lacks the columns revenue"
    ):
        full_refresh(spark, orders_path, events_path, store.root)
    assert not store.current().tables


def test_interrupted_run_resumes_and_rerun_is_idempotent(spark, store, tmp_path):
    paths = write_delivery(tmp_path)
    attempted_steps = []

    def simulate_outage(step):
        attempted_steps.append(step)
        if step == "load_orders" or attempted_steps == ["inspect"]:
            raise OSError("disk unavailable")

    with pytest.raises(OSError):
        full_refresh(spark, *paths, store.root, after_step=simulate_outage)
    completed_steps = get_completed_steps(store)
    assert attempted_steps == [
        "inspect",
        *completed_steps,
        "load_orders",
        "load_orders",
    ]
    assert completed_steps[-1] == "load_events" and not store.current().tables

    resumed_steps = []
    resumed = full_refresh(spark, *paths, store.root, after_step=resumed_steps.append)
    assert (
        list(resumed.skipped_steps) == completed_steps
        and resumed_steps[0] == "load_orders"
    )
    assert rows(publishing.output_manifest(resumed.published)) == MANIFEST

    rerun = full_refresh(spark, *paths, store.root)
    assert not rerun.skipped_steps
    assert rows(publishing.output_manifest(rerun.published)) == MANIFEST
    assert rows(stage_report(store), "status", "faults") == [("passed", 0)] * 5


def test_corrected_input_reruns_all_steps_and_warnings_do_not_block(
    spark, store, tmp_path
):
    duplicate_orders = (
        CLEAN_ORDERS.replace(",106,", ",777,") + "2024-01-01 00:00:00,1,1,777.0,50\n"
    )
    with pytest.raises(
        RefreshBlocked, match="repeated_order_id: 1 listed in /"
    ) as exc_info:
        full_refresh(
            spark, *write_delivery(tmp_path, orders=duplicate_orders), store.root
        )
    assert rows(read_listings(spark, exc_info.value.listings)) == [
        ("order_without_purchase", 777, "warn", 2),
        ("purchase_without_order", 106, "warn", 1),
        ("repeated_order_id", 777, "block", 2),
    ]
    unmatched_order = "2024-01-01 00:00:00,1,1,999,5\n"
    corrected_paths = write_delivery(tmp_path, orders=CLEAN_ORDERS + unmatched_order)
    result = full_refresh(spark, *corrected_paths, store.root)
    assert not result.skipped_steps and store.read("orders").count() == 7
    warnings = [failure.rule for failure in result.business_rules.failures]
    assert warnings == ["order_without_purchase", "revenue_range"]
    assert rows(store.read("business_rules").filter("NOT passed"), "rule") == list(
        zip(warnings)
    )
    assert rows(read_listings(spark, result.listings), "order_id") == [(999,)]


def test_delivery_passes_after_removing_unloadable_rows(spark, store, tmp_path):
    raw_texts = (FAULTY_EVENTS, FAULTY_ORDERS)
    cleaned_texts = []
    for text, raw, dataset in zip(
        raw_texts, open_delivery(spark, *write_delivery(tmp_path, *raw_texts)), DATASETS
    ):
        invalid_line_nos = rows(unloadable_rows(raw, dataset), "line_no")
        lines = enumerate(text.splitlines(keepends=True), start=2)
        cleaned_texts.append(
            "".join(
                line for line_no, line in lines if (line_no,) not in invalid_line_nos
            )
        )
    full_refresh(spark, *write_delivery(tmp_path, *cleaned_texts), store.root)
    assert [store.read(name).count() for name in ("events", "orders")] == [8, 2]


def test_two_unclosed_quotes_fail_the_run(spark, store, tmp_path):
    malformed_line = '2024-01-01 00:00:00,1,view,"pdp,,\n'
    with pytest.raises(QualityError, match="events.csv, line 23"):
        full_refresh(
            spark,
            *write_delivery(tmp_path, malformed_line + CLEAN_EVENTS + malformed_line),
            store.root
        )
    assert not store.current().tables
