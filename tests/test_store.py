"""Tests that the store commits changes atomically."""

import random
from pathlib import Path

import pytest

from cartwheel.sources import filesystem
from cartwheel.sources import store as store_module
from cartwheel.sources.store import Layout, Store
from cartwheel.sources.tables import small_table
from tests.support import rows


def create_id_value_df(spark, records):
    return small_table(spark, records, "id bigint, value int")


def test_failed_transaction_commits_nothing(spark, store):
    with store.change() as txn:
        txn.replace("a", create_id_value_df(spark, [(1, 1)]))
    with pytest.raises(OSError), store.change() as txn:
        txn.replace("a", create_id_value_df(spark, [(2, 2)]))
        txn.replace("b", create_id_value_df(spark, [(3, 3)]))
        assert rows(store.read("a")) == [(1, 1)]
        raise OSError
    assert rows(Store(spark, store.root).read("a")) == [(1, 1)]
    with pytest.raises(FileNotFoundError, match="No table b"):
        store.read("b")


def test_reader_keeps_its_snapshot_and_superseded_folders_are_listed(spark, store):
    with store.change() as first_txn:
        first_txn.replace("a", create_id_value_df(spark, [(1, 1)]))
    snapshot_df = store.read("a")
    with store.change() as txn:
        txn.replace("a", snapshot_df.union(snapshot_df))
    assert (snapshot_df.count(), store.read("a").count()) == (1, 2)
    assert store.superseded() == first_txn.paths("a")


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with store.change() as fast_txn:
            fast_txn.notes["writer"] = "fast"
    assert store.current().notes == {"writer": "fast"}


def test_append_resolves_columns_by_name_and_preserves_partitioning(spark, store):
    for records in ([], [(1, 7), (2, None)], []):
        with store.change() as txn:
            txn.append(
                "a", create_id_value_df(spark, records), Layout(partition_by=["value"])
            )
    with store.change() as txn:
        txn.append("a", create_id_value_df(spark, [(3, 8)]).select("value", "id"))
        txn.compact("a")
    assert rows(store.read("a")) == [(1, 7), (2, None), (3, 8)]
    assert all("/value=" in file for file in store.read("a").inputFiles())


def test_upserts_and_deletes_match_dict_semantics(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_BEFORE_COMPACTION", 4)
    rng, expected = random.Random(0), {}
    for version in range(10):
        upsert_ids, delete_ids = rng.sample(range(8), rng.randrange(4)), rng.sample(
            range(8), 3
        )
        with store.change() as txn:
            upserts_df, deletes_df = (
                create_id_value_df(spark, [(n, version) for n in ids])
                for ids in (upsert_ids, delete_ids)
            )
            txn.upsert("a", upserts_df, ["id"], remove=deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in delete_ids
        }
        expected |= dict.fromkeys(upsert_ids, version)
        assert rows(store.read("a")) == sorted(expected.items())
        assert len(txn.paths("a")) <= 4


def publish(store, value):
    with store.change() as txn:
        txn.export(
            "a", create_id_value_df(store.spark, [(1, value)]), place="Отчёт [1]"
        )


def read_exported_lines(store):
    part_files = Path(store.root, "Отчёт [1]").glob("*.csv")
    return [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]


def test_export_is_overwritten_in_place_and_old_versions_are_cleaned_up(spark, store):
    publish(store, 0)
    unmanaged_file = Path(store.root, "Отчёт [1]", "notes.txt")
    unmanaged_file.write_text("not ours")
    for value in range(1, 5):
        publish(store, value)
    with pytest.raises(OSError), store.change() as txn:
        txn.export("a", create_id_value_df(spark, [(1, 99)]), place="Отчёт [1]")
        raise OSError
    assert read_exported_lines(store) == ["1,4"] and rows(store.read("a")) == [(1, 4)]
    assert unmanaged_file.read_text() == "not ours"
    assert [
        len(list(Path(store.root).rglob(pattern)))
        for pattern in ("version=*", "*.json")
    ] == [2, 2]


def test_next_transaction_completes_interrupted_export_swap(store, monkeypatch):
    publish(store, 1)
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "move_matching", lambda *_: None)
        publish(store, 2)
    assert read_exported_lines(store) == ["1,1"] and rows(store.read("a")) == [(1, 2)]
    with store.change():
        assert read_exported_lines(store) == ["1,2"]


def test_folders_from_previous_process_are_listed_but_not_deleted(store, monkeypatch):
    publish(store, 0)
    monkeypatch.setattr(filesystem, "_made", set())
    for value in (1, 2, 3):
        publish(store, value)
    (retained_path,) = store.free_superseded()
    assert read_exported_lines(store) == ["1,3"]
    assert any(
        "1,0" in part_file.read_text()
        for part_file in Path(retained_path).glob("*.csv")
    )


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_BEFORE_COMPACTION", 3)
    for row_id in range(8):
        with store.change() as txn:
            txn.append("a", create_id_value_df(spark, [(row_id, 0)]))
    assert (
        rows(store.read("a"), "id") == list(zip(range(8))) and len(txn.paths("a")) <= 3
    )
