"""Test the command-line interface on synthetic CSV files."""

import csv
from pathlib import Path

import pytest

from cartwheel.cli import main
from cartwheel.plans.compaction import get_monthly_file_stats
from tests.deliveries import FAULTY_EVENTS, FAULTY_ORDERS, write_delivery
from tests.support import rows


@pytest.fixture
def written(spark, tmp_path_factory):
    """Provide a helper that runs a command with `--csv` and returns sorted rows of the selected columns."""

    def run_command(args, *columns):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        assert main([*args, "--csv", str(output_dir)]) == 0
        parts = [
            part.read_text("utf-8").splitlines() for part in output_dir.glob("part-*")
        ]
        records = [record for lines in parts for record in csv.DictReader(lines)]
        return sorted(" ".join(record[name] for name in columns) for record in records)

    return run_command


def test_refresh_then_sql_and_superseded_commands(store, tmp_path, capsys):
    assert main(["refresh", *write_delivery(tmp_path), store.root]) == 0
    assert f"mart {store.current().paths('mart')[0]}" in capsys.readouterr().out
    for from_clause in ("events JOIN orders USING (order_id)", "mart"):
        assert main(["sql", store.root, f"SELECT sum(revenue) FROM {from_clause}"]) == 0
        assert "1449.5" in capsys.readouterr().out
    assert main(["superseded", store.root]) == 0
    assert capsys.readouterr().out == ""


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["check", *write_delivery(tmp_path)]) == 0
    assert main(["check", *write_delivery(tmp_path, FAULTY_EVENTS)]) == 1
    assert "events.page_present (1)" in capsys.readouterr().err


def test_faults_command_reports_source_line_numbers(written, tmp_path):
    faults_args = ["faults", *write_delivery(tmp_path, FAULTY_EVENTS, FAULTY_ORDERS)]
    unloadable_rows = written(
        [*faults_args, "unloadable_rows"], "dataset", "line_no", "datetime"
    )
    assert unloadable_rows == [
        "events 10 2024-03-01T10:08:00",
        "events 11 not-a-date",
        "orders 2 2024-03-01 10:03:00",
        "orders 5 ",
        "orders 6 not-a-date",
    ]
    assert written([*faults_args, "repeated_order_ids"], "order_id", "last_line") == [
        "201 3"
    ]
    assert written([*faults_args, "unmatched_order_ids"], "order_id") == [
        "201",
        "203",
        "204",
        "205",
    ]
    revenue_range_option = '--expect={"revenue": [1, 999]}'
    violations = written(
        [*faults_args, "rule_violations", revenue_range_option], "found_text"
    )
    assert "1000.01" in violations and "9.99" not in violations


def test_salvage_then_update_then_compact_then_erase(store, tmp_path):
    extra_field_line = "2024-03-01 10:00:00,1,1,300,12,50\n"
    invalid_csv_paths = write_delivery(
        tmp_path, FAULTY_EVENTS, FAULTY_ORDERS + extra_field_line
    )
    assert main(["salvage", *invalid_csv_paths, store.root]) == 0
    assert rows(store.read("quarantined_orders"), "line_no", "reason") == [
        (2, "superseded"),
        (5, "bad_datetime"),
        (6, "bad_datetime"),
        (7, "too_many_fields"),
    ]
    for _ in range(2):
        assert main(["update", *write_delivery(tmp_path), store.root]) == 0
        assert [store.read(name).count() for name in ("events", "orders", "mart")] == [
            28,
            8,
            28,
        ]
    rows_before = rows(store.read("events"))
    assert main(["compact", store.root, "events"]) == 0
    assert rows(get_monthly_file_stats(store.current()), "file_count") == [(1,)] * 5
    assert (
        len(store.read("events").inputFiles()) == 5
        and rows(store.read("events")) == rows_before
    )
    rows_before = rows(store.read("orders"))
    assert main(["compact", store.root, "orders"]) == 0
    assert (
        len(store.current().paths("orders")) == 1
        and rows(store.read("orders")) == rows_before
    )

    (tmp_path / "leavers.csv").write_text("user_id\n7\n8.0\n")
    assert main(["erase", str(tmp_path / "leavers.csv"), store.root]) == 0
    row_counts = [
        store.read(name).count()
        for name in ("events", "orders", "mart", "quarantined_orders")
    ]
    assert row_counts == [22, 6, 22, 1]


def test_ingest_loads_each_file_exactly_once(store, tmp_path):
    write_delivery(tmp_path)
    for _ in range(2):
        assert main(["ingest", str(tmp_path / "events*.csv"), store.root]) == 0
        assert store.read("events").count() == 20


def test_inbox_command_validates_each_file(written, tmp_path):
    Path(tmp_path / "orders_1.csv").write_text(
        "datetime,user_id,product_id,order_id\n1,2,3,4,5\n"
    )
    Path(tmp_path / "notes.txt").write_text("hello\n")
    actual = written(["inbox", str(tmp_path)], "file_name", "status", "missing_columns")
    assert actual == ["notes.txt empty ", "orders_1.csv malformed revenue"]


def test_listed_query_can_be_exported_to_csv(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "page_popularity " in capsys.readouterr().out
    assert (
        main(["query", "page_popularity", awkward, "--csv", str(tmp_path / "out")]) == 0
    )
    assert (
        next(tmp_path.glob("out/part-*"))
        .read_text("utf-8")
        .startswith("page,page_views\n")
    )
