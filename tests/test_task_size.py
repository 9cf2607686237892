"""Tests that task count, not task size, grows with row count wherever tasks buffer their input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, timestamp_add

from cartwheel import session
from cartwheel.operators.prepare import enriched
from cartwheel.plans import loading, publishing, summaries
from cartwheel.plans.compaction import compact_events
from cartwheel.plans.erasure import erase_accounts
from cartwheel.plans.refresh import RefreshBlocked, full_refresh
from cartwheel.quality.duplicates import find_duplicate_events
from cartwheel.schema import DATASETS, EVENTS, ORDERS
from cartwheel.session import get_shuffle_partitions, small_tasks
from cartwheel.sources import filesystem
from cartwheel.sources.csv_files import write_csv
from cartwheel.sources.store import Layout
from tests.deliveries import CLEAN_EVENTS, CLEAN_ORDERS, write_delivery
from tests.support import rows
from tests.test_scale import collect_task_metrics

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NUM_ROWS = 64000


def test_session_config_is_restored_when_last_context_exits(spark):
    original_conf = spark.conf.getAll
    first_context = small_tasks(spark)
    second_context = small_tasks(spark, 50 * session.ROWS_PER_TASK)
    first_context.__enter__()
    with pytest.raises(OSError), second_context:
        first_context.__exit__(None, None, None)
        assert (
            int(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
            get_shuffle_partitions(spark),
        ) == (session.SPLIT_BYTES, 50)
        raise OSError("lost the cluster")
    assert spark.conf.getAll == original_conf


def test_stricter_session_config_is_preserved(spark, settings):
    settings({MAX_PARTITION_BYTES_KEY: "2m", "spark.sql.shuffle.partitions": "90"})
    with small_tasks(spark, 50 * session.ROWS_PER_TASK):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            get_shuffle_partitions(spark),
        ) == ("2m", 90)


@pytest.fixture
def history(spark, settings, monkeypatch, tmp_path):
    """Return Parquet-backed purchases, with the session configured to process them in one task."""
    id_col = col("id")
    path = str(tmp_path / "history")
    spark.range(NUM_ROWS, numPartitions=16).select(
        timestamp_add("minute", id_col, lit("2024-01-01").cast("timestamp_ntz")).alias(
            "datetime"
        ),
        *[id_col.alias(name) for name in ("user_id", "product_id", "order_id")],
        lit("purchase").alias("event_name"),
        lit("cart").alias("page"),
        lit(20).cast("decimal(18,2)").alias("revenue"),
        lit("2024-03-01").cast("date").alias("delivered_on"),
    ).write.parquet(path)
    settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setitem(vars(session), "SPLIT_BYTES", 200_000)
    monkeypatch.setitem(vars(session), "ROWS_PER_TASK", NUM_ROWS // 8)
    return spark.read.parquet(path)


def get_max_shuffle_rows(tasks):
    records_written = [task.shuffleWriteMetrics().recordsWritten() for task in tasks]
    return max(
        records_written + [task.shuffleReadMetrics().recordsRead() for task in tasks]
    )


def test_compaction_repartitions_in_small_tasks(spark, store, history):
    with store.change() as txn:
        txn.replace(EVENTS.name, history.repartition(16), Layout(dated_by="datetime"))
    tasks = collect_task_metrics(
        spark, lambda: compact_events(store, rows_per_file=NUM_ROWS // 8)
    )
    assert (
        0 < get_max_shuffle_rows(tasks) <= NUM_ROWS // 4
        and store.read(EVENTS.name).count() == NUM_ROWS
    )


def test_duplicate_detection_uses_small_tasks(spark, history):
    events_df = history.union(history.filter("user_id < 2"))
    duplicates = []
    tasks = collect_task_metrics(
        spark,
        lambda: duplicates.extend(
            rows(find_duplicate_events(events_df), "user_id", "copies")
        ),
    )
    assert 0 < get_max_shuffle_rows(tasks) <= NUM_ROWS // 4 and duplicates == [
        (0, 2),
        (1, 2),
    ]


def get_max_output_rows(tasks):
    return max(task.outputMetrics().recordsWritten() for task in tasks)


def populate_store(store, history_df):
    with store.change() as txn:
        loading.write_tables(
            txn, *[enriched(history_df, dataset) for dataset in DATASETS]
        )


def test_blocked_refresh_preserves_history_written_in_small_tasks(
    spark, store, history, tmp_path
):
    assert (
        0
        < get_max_output_rows(
            collect_task_metrics(spark, lambda: populate_store(store, history))
        )
        <= NUM_ROWS // 4
    )
    # The unparseable timestamp is synthetic test data.
    paths = write_delivery(
        tmp_path, CLEAN_EVENTS + "soon,1,view,pdp,1,\n", CLEAN_ORDERS
    )
    with pytest.raises(RefreshBlocked):
        full_refresh(spark, *paths, store.root)
    assert [store.read(dataset.name).count() for dataset in DATASETS] == [
        NUM_ROWS,
        NUM_ROWS,
    ]


def test_tables_are_replaced_in_small_tasks(spark, store, history):
    enriched_dfs = [enriched(history, dataset) for dataset in DATASETS]
    tasks = collect_task_metrics(
        spark, lambda: loading.replace_tables(store, *enriched_dfs)
    )
    assert 0 < get_max_output_rows(tasks) <= NUM_ROWS // 4
    assert [store.read(dataset.name).count() for dataset in DATASETS] == [
        NUM_ROWS,
        NUM_ROWS,
    ]


def test_daily_summary_counts_distinct_users_in_small_tasks(spark, store, history):
    views_df = history.withColumn("event_name", lit("view"))
    orders_df = history.limit(0)
    tasks = collect_task_metrics(
        spark, lambda: summaries.rebuild_daily_summary(store, views_df, orders_df)
    )
    assert 0 < get_max_shuffle_rows(tasks) <= NUM_ROWS // 4
    assert rows(store.read(summaries.DAILY_SUMMARY).agg(F.sum("unique_users"))) == [
        (NUM_ROWS,)
    ]


def test_history_written_in_small_tasks_is_fully_published(spark, store, history):
    assert (
        0
        < get_max_output_rows(
            collect_task_metrics(spark, lambda: populate_store(store, history))
        )
        <= NUM_ROWS // 4
    )
    with store.change() as txn:
        publishing.publish_outputs(txn)
    assert ("mart", True, NUM_ROWS, 20 * NUM_ROWS) in rows(
        publishing.folder_manifest(spark, store.root)
    )


def test_account_erasure_across_all_files_uses_small_tasks(spark, store, history):
    populate_store(store, history.repartition(16))
    users_to_erase_df = history.filter("user_id % 100 = 0").select("user_id")
    erase_accounts(store, users_to_erase_df)
    rows_per_file_df = store.read(EVENTS.name).groupBy(input_file_name()).count()
    max_file_rows, total_rows = rows_per_file_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert (
        max_file_rows <= NUM_ROWS // 4
        and total_rows == store.read(publishing.MART).count() == NUM_ROWS * 99 // 100
    )


def get_max_shuffle_read_rows(tasks):
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


def test_refresh_validates_order_ids_in_small_tasks(spark, store, history, tmp_path):
    paths = [str(tmp_path / dataset.name) for dataset in DATASETS]
    id_counts_by_problem = {}
    write_csv(history.filter("order_id >= 3").select(*EVENTS.fields), paths[0])
    write_csv(
        history.union(history.filter("order_id < 2")).select(*ORDERS.fields), paths[1]
    )

    def run_blocked_refresh():
        with pytest.raises(RefreshBlocked) as exc_info:
            full_refresh(spark, *paths, store.root)
        id_counts_by_problem.update(
            {listing.problem: listing.ids for listing in exc_info.value.listings}
        )

    assert (
        0
        < get_max_shuffle_read_rows(collect_task_metrics(spark, run_blocked_refresh))
        <= NUM_ROWS // 4
    )
    assert id_counts_by_problem == {"order_without_purchase": 3, "repeated_order_id": 2}


def test_load_audit_uses_small_tasks(spark, store, history):
    orders_df = history.union(history.filter("order_id < 2"))
    audit_results = []
    enriched_dfs = enriched(history, EVENTS), enriched(orders_df, ORDERS)
    tasks = collect_task_metrics(
        spark,
        lambda: audit_results.append(loading.load_and_audit(store, *enriched_dfs)[1]),
    )
    assert 0 < get_max_shuffle_read_rows(tasks) <= NUM_ROWS // 4
    assert [(f.rule, f.violations) for f in audit_results[0].failures] == [
        ("unique_order_id", 2)
    ]


def test_adaptive_execution_does_not_coalesce_small_tasks(spark, settings, history):
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    settings({"spark.sql.adaptive.enabled": "true"})
    settings(
        {
            f"{coalesce_prefix}.minPartitionNum": "1",
            f"{coalesce_prefix}.minPartitionSize": "12k",
        }
    )
    with small_tasks(spark, shuffled_rows=NUM_ROWS):
        tasks = collect_task_metrics(spark, history.distinct().count)
    assert 0 < get_max_shuffle_read_rows(tasks) <= NUM_ROWS // 4


def test_multi_day_backfill_uses_small_tasks(spark, store, history):
    views_df = history.withColumn("event_name", lit("view"))
    empty_df = history.limit(0)
    populate_store(store, views_df)
    summaries.rebuild_daily_summary(store, empty_df, empty_df)
    tasks = collect_task_metrics(
        spark,
        lambda: summaries.backfill_daily_summary(store, views_df, empty_df, "late"),
    )
    assert 0 < get_max_shuffle_read_rows(tasks) <= NUM_ROWS // 4
    assert rows(store.read(summaries.DAILY_SUMMARY).agg(F.sum("unique_users"))) == [
        (NUM_ROWS,)
    ]


def test_erasure_compresses_remaining_events_better_than_snappy(spark, store, history):
    populate_store(store, history)
    erase_accounts(store, history.filter("user_id % 100 = 0"))
    with store.change() as txn:
        txn.replace(
            "copy",
            txn.read(EVENTS.name),
            loading.TABLE_LAYOUTS[EVENTS],
            compression="snappy",
        )
    stored_bytes, snappy_bytes = (
        sum(filesystem.total_size(spark, path) for path in txn.paths(name))
        for name in (EVENTS.name, "copy")
    )
    assert (
        stored_bytes < 0.8 * snappy_bytes
        and store.read(EVENTS.name).count() == NUM_ROWS * 99 // 100
    )


def test_mart_and_reports_are_built_in_small_tasks(
    spark, store, history, either_look_up
):
    populate_store(store, history)
    with store.change() as txn:
        tasks = collect_task_metrics(spark, lambda: publishing.publish_outputs(txn))
    assert 0 < get_max_shuffle_read_rows(tasks) <= NUM_ROWS // 4
    assert set(rows(publishing.folder_manifest(spark, store.root))) == {
        ("mart", True, NUM_ROWS, 20 * NUM_ROWS),
        ("funnel_total", True, 1, NUM_ROWS),
        ("funnel_by_user", True, NUM_ROWS, NUM_ROWS),
        ("weekly_revenue", True, 7, 20 * NUM_ROWS),
        ("page_popularity", True, 0, 0),
    }
