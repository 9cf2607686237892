"""Tests for file readers and writers. The malformed files are synthetic test data."""

import csv
import itertools
import random
from pathlib import Path

import pytest

from cartwheel.quality.gate import read_well_formed
from cartwheel.quality.uploads import file_audit
from cartwheel.schema import EVENTS, ORDERS, EXTRA_FIELDS_FLAG
from cartwheel.sources import scratch
from cartwheel.sources.csv_files import read_typed_csv, write_csv
from cartwheel.sources.deliveries import read_delivery
from cartwheel.sources.inbox import read_uploads, scan_inbox
from cartwheel.sources.tables import shop_events, small_table
from tests.support import rows

ORDER_HEADER = ",".join(ORDERS.fields)


@pytest.fixture(params=["128m", "23"], ids=["one_block", "many_blocks"])
def read(request, settings):
    """Return a delivery reader that uses either one split or splits smaller than a record."""
    settings({"spark.sql.files.maxPartitionBytes": request.param})
    return lambda *args: read_delivery(*args).drop("line_no")


def write_text_file(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(t)
        for n in range(max_length + 1)
        for t in itertools.product(alphabet, repeat=n)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [None, "NA", "🍐" * 9000, *generate_all_strings('\r\n"\\, a\0\ufeff#', 3)]
    records = [(text, index, text) for index, text in enumerate(texts)]
    df = small_table(spark, records, "a string, n int, b string")
    write_csv(df, str(tmp_path / "out"))
    assert rows(read_typed_csv(spark, str(tmp_path / "out"), df.schema)) == rows(df)


def test_missing_input_error_includes_path(spark, tmp_path):
    readers = [lambda s, path: read_delivery(s, path, ORDERS), scan_inbox, shop_events]
    for reader in readers:
        with pytest.raises(FileNotFoundError, match="nowhere"):
            reader(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    "text",
    [
        f"{ORDER_HEADER}\nt,u,p,o,r",
        f"\ufeff{ORDER_HEADER}\r\n\r\nt,u,p,o,r\r\n",
        '\n"revenue",note,order_id,product_id,user_id,datetime\nr,"x,y",o,p,"u",t\n',
        f"{ORDER_HEADER},a.`b\nt,u,p,o,r,other\n",
        f",User_ID,{ORDER_HEADER},revenue\n0,other,t,u,p,o,r,again\n",
    ],
)
def test_columns_are_resolved_by_name(spark, tmp_path, text, read):
    raw_df = read(spark, write_text_file(tmp_path / "my orders.csv", text), ORDERS)
    assert rows(raw_df) == [("t", "u", "p", "o", "r", False)]


def test_missing_fields_are_padded_and_extra_fields_flagged(spark, tmp_path, read):
    path = write_text_file(
        tmp_path / "o.csv", f'{ORDER_HEADER}\na,"1,2"\nb,1,2,3,4,\n"c\nd",1,2,3,4,5\n'
    )
    actual = rows(read(spark, path, ORDERS), "datetime", "revenue", EXTRA_FIELDS_FLAG)
    assert actual == [("a", None, False), ("b", "4", True), ("c\nd", "4", True)]


def test_file_without_header_has_no_data_columns(spark, tmp_path, read):
    assert read(spark, write_text_file(tmp_path / "o.csv", ""), ORDERS).columns == [
        EXTRA_FIELDS_FLAG
    ]


def test_part_files_with_different_column_order_are_aligned(spark, tmp_path, read):
    write_text_file(tmp_path / "a.csv", f"{ORDER_HEADER}\nt,u,p,o,r\n")
    write_text_file(
        tmp_path / "b.csv", "revenue,order_id,product_id,user_id,datetime\nr,o,p,u,t\n"
    )
    assert (
        rows(read(spark, str(tmp_path), ORDERS))
        == [("t", "u", "p", "o", "r", False)] * 2
    )


def test_column_missing_from_one_part_file_is_dropped_not_null_filled(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", f"{ORDER_HEADER}\n" + "t,u,p,o,r\n" * 9)
    write_text_file(
        tmp_path / "b.csv", "datetime,user_id,product_id,revenue\nt,u,p,r\n"
    )
    write_text_file(tmp_path / "c.csv", "\n")
    raw_df = read_delivery(spark, str(tmp_path), ORDERS)
    assert raw_df.columns == [
        "line_no",
        "datetime",
        "user_id",
        "product_id",
        "revenue",
        EXTRA_FIELDS_FLAG,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_with_multiline_fields_is_split(spark, tmp_path, settings, line_end):
    records = [
        (str(n), "u", t, "p", "q", t)
        for n, t in enumerate(generate_all_strings('\r\n", a', 4)[1:])
    ]
    with open(tmp_path / "e.csv", "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([EVENTS.fields, *records])
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    raw_df = read_delivery(spark, str(tmp_path / "e.csv"), EVENTS)
    assert rows(raw_df, *EVENTS.fields) == sorted(records)


def test_large_file_with_single_line_records_is_split(spark, tmp_path, settings):
    records = [
        (str(n), "u", t, "p", "q", t)
        for n, t in enumerate(generate_all_strings('\\", a', 4)[1:])
    ]
    with open(tmp_path / "e.csv", "w", newline="") as out:
        csv.writer(out).writerows([EVENTS.fields, *records])
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    raw_df = read_delivery(spark, str(tmp_path / "e.csv"), EVENTS)
    assert rows(raw_df, *EVENTS.fields) == sorted(records)
    assert raw_df.rdd.getNumPartitions() > 5


def test_line_numbers_continue_across_files_and_splits(spark, tmp_path, settings):
    data_lines = "".join(f"{line},u,p,o,r\n" for line in range(2, 400))
    write_text_file(tmp_path / "a.csv", f"{ORDER_HEADER}\n{data_lines}")
    write_text_file(
        tmp_path / "b.csv", f'{ORDER_HEADER}\n401,"x\n\ny",p,o,r\n\n405,u,p,o,r\n'
    )
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    actual = rows(read_delivery(spark, str(tmp_path), ORDERS), "line_no", "datetime")
    assert actual == [(line, str(line)) for line in [*range(2, 400), 401, 405]]


def test_unescaped_quote_does_not_consume_following_lines(spark, tmp_path, read):
    text = f'{ORDER_HEADER}\n5" disk,u,p,o,r\n"x\ny",u,p,o,r\n3" disk,u,p,o,r\n'
    actual = rows(
        read(spark, write_text_file(tmp_path / "a.csv", text), ORDERS), "datetime"
    )
    assert actual == [('3" disk',), ('5" disk',), ("x\ny",)]


def test_lines_inside_quoted_last_field_are_not_parsed_as_records(
    spark, tmp_path, read
):
    field_value = f"sale\n{ORDER_HEADER}\n\nfrom 10:00:00: milk,eggs,tea,jam,rice,oil"
    path = write_text_file(
        tmp_path / "a.csv", f'{ORDER_HEADER}\nt,u,p,o,"{field_value}"\nt,u,p,o,r\n'
    )
    assert rows(read(spark, path, ORDERS), "revenue", EXTRA_FIELDS_FLAG) == [
        ("r", False),
        (field_value, False),
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "701"])
def test_parses_mixed_quoting_and_line_endings(spark, tmp_path, settings, block_bytes):
    rng = random.Random(0)
    texts = generate_all_strings('\r\n", a', 4)
    records = [(str(n), *rng.choices(texts, k=4)) for n in range(500)]

    def escape_field(text: str) -> str:
        needs_quotes = text.startswith('"') or not set(text).isdisjoint(",\r\n")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line_endings = ["\n", "\r\n", "\r", "\n  \n", "\r\r"]
    text = "".join(
        ",".join(map(escape_field, r)) + rng.choice(line_endings)
        for r in [ORDERS.fields, *records]
    )
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    raw_df = read_delivery(spark, write_text_file(tmp_path / "o.csv", text), ORDERS)
    assert rows(raw_df, *ORDERS.fields) == sorted(records)


def test_inbox_scan_reports_malformed_lines_and_skipped_files(
    spark, tmp_path, settings
):
    data_lines = "".join(f"{n},u,p,NA,r\r\n" for n in range(300))
    write_text_file(
        tmp_path / "orders_a b+c%.csv",
        f"\r\n{ORDER_HEADER}\r\n{data_lines}1,2,3,4,5,6\r\n",
    )
    write_text_file(tmp_path / "orders_partial.csv", "datetime,revenue\nt,r\n")
    write_text_file(tmp_path / "orders_nothing.csv", "")
    write_text_file(tmp_path / "notes.txt", "hello\n")
    settings({"spark.sql.files.maxPartitionBytes": "500"})

    scan = scan_inbox(spark, str(tmp_path))
    expected = sorted(("orders_a b+c%.csv", str(n), None, "r") for n in range(300))
    assert (
        rows(scan.records, "file_name", "datetime", "order_id", "revenue") == expected
    )
    assert rows(scan.long_lines, "line_no", "line_text") == [(303, "1,2,3,4,5,6")]
    assert rows(scan.skipped_files, "file_name", "missing_columns") == [
        ("notes.txt", None),
        ("orders_nothing.csv", ORDER_HEADER),
        ("orders_partial.csv", "user_id,product_id,order_id"),
    ]
    statuses = rows(
        file_audit(read_uploads(spark, str(tmp_path))), "file_name", "status"
    )
    assert [status for _, status in statuses] == ["empty", "malformed", "empty", "ok"]


def test_headers_are_skipped_when_file_splits_change(spark, tmp_path, settings):
    """Spark sizes file splits by the core count, which changes when an executor is lost."""
    for file_index in range(6):
        write_text_file(
            tmp_path / f"orders_{file_index}.csv",
            f"{ORDER_HEADER}\n" + "t,u,p,o,r\n" * 50,
        )
    records_df = scan_inbox(spark, str(tmp_path)).records
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    assert rows(records_df, "revenue") == [("r",)] * 300


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    unscoped_dir = Path(scratch.create_scratch_folder(spark, "test"))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark, "test"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert checkpoint_dir is None or unscoped_dir.parent == Path(checkpoint_dir)


def test_scratch_on_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "test")
