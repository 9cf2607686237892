"""Test query plan properties that affect scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    timestamp_add,
    when,
)

from cartwheel.customers import queries as customers
from cartwheel.journeys import navigation, paths
from cartwheel.journeys import queries as journeys
from cartwheel.journeys.ordered_funnel import ordered_funnel
from cartwheel.journeys.visits import VISIT_GAP, aggregate_partial_visits
from cartwheel.operators import lookup, timeline
from cartwheel.operators.prepare import enriched
from cartwheel.operators.series import filter_by_days
from cartwheel.operators.timeline import user_timelines
from cartwheel.plans import merging, summaries
from cartwheel.plans.loading import read_events_for_days, write_table, write_tables
from cartwheel.quality import queries as quality
from cartwheel.quality.order_ids import purchase_order_mismatch
from cartwheel.reports import queries as reports
from cartwheel.reports.mart import event_order_mart
from cartwheel.schema import EVENTS, ORDERS, PAGES, FUNNEL_STEPS
from cartwheel.sources import tables
from cartwheel.sources.store import PARQUET_OPTIONS
from cartwheel.streaming import funnels, ingest
from cartwheel.streaming.orders import live_weekly_revenue
from tests.support import rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def lopsided(spark):
    """Return skewed events: a third are duplicates of one purchase and a third belong to the guest user."""
    n, bucket = col("id"), col("id") % 3
    seconds = when(bucket == 0, 0).otherwise(n * 10)
    start_time = lit("2024-01-01").cast("timestamp_ntz")
    return spark.range(90000, numPartitions=8).select(
        timestamp_add("second", seconds, start_time).alias("datetime"),
        when(bucket < 2, bucket).otherwise(n).alias("user_id"),
        lit("purchase").alias("event_name"),
        lit("cart").alias("page"),
        lit(1).cast("bigint").alias("product_id"),
        when(bucket == 0, 0).otherwise(n).alias("order_id"),
        lit(5).cast("decimal(18,2)").alias("revenue"),
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.funnel_by_product,
        reports.weekly_revenue,
        reports.revenue_reconciliation,
        reports.order_value_outliers,
        reports.products_bought_together,
        reports.page_popularity_unaudited,
        quality.csv_file_audit,
        quality.rule_violation_rows,
        journeys.visit_sessions,
        journeys.funnel_ordered,
        journeys.cart_abandonment,
        journeys.last_click_attribution,
        customers.active_users_rolling,
        customers.buyer_revenue_concentration,
        customers.user_profile,
    ],
)
def test_large_input_plans_avoid_broadcasts_nested_loops_and_python(
    spark, settings, awkward, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow", get_executed_plan(query(spark, awkward))
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (reports.funnel_total, "user_id:bigint,event_name:string"),
        (reports.page_popularity, "event_name:string,page:string"),
        (
            reports.weekly_revenue,
            "datetime:timestamp_ntz,event_name:string,order_id:bigint",
        ),
    ],
)
def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, usual, query, columns
):
    plan = get_executed_plan(query(spark, usual))
    assert re.search(r"PushedFilters: \[.*(EqualTo|In)\(event_name", plan)
    assert f"ReadSchema: struct<{columns}>" in plan and "Expand" not in plan


def count_rows_scanned(df):
    """Execute the DataFrame and return the number of rows its file scans output before filtering."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_single_day_read_prunes_partitions_and_row_groups(
    spark, store, usual, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setitem(PARQUET_OPTIONS, "parquet.block.row.count.limit", 100)
    events = tables.shop_events(spark, usual)
    with store.change() as transaction:
        write_table(
            transaction, EVENTS, enriched(events.orderBy("user_id").coalesce(1), EVENTS)
        )
    result = read_events_for_days(store.current(), [19800])
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 3", get_executed_plan(result)
    )
    assert (
        0
        < result.count()
        == filter_by_days(events, [19800]).count()
        >= count_rows_scanned(result) - 200
    )


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("join", [event_order_mart, purchase_order_mismatch])
def test_duplicate_purchases_do_not_skew_join_partitions(
    lopsided, settings, monkeypatch, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    events = enriched(lopsided, EVENTS)
    orders = enriched(lopsided.distinct().withColumn("product_id", lit(2)), ORDERS)
    assert count_rows_per_partition(
        join(events, orders).dropna()
    ) == count_rows_per_partition(events)

    monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", 0)
    partition_sizes = count_rows_per_partition(join(events, orders).dropna())
    assert sum(partition_sizes) == 90000 and max(partition_sizes) < 9000


def test_window_partitions_stay_small_for_hot_users(lopsided):
    timelines = user_timelines(lopsided.select("user_id", "datetime"), VISIT_GAP)
    assert (
        timelines.groupBy("user_id", "slice").count().agg(F.max("count")).first()[0]
        <= 300
    )
    assert (
        aggregate_partial_visits(lopsided)
        .groupBy("user_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 500
    )


def collect_task_metrics(spark, action):
    """Run `action` and return the metrics of each Spark task it triggers."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    task_lists = [
        context.statusStore().taskList(stage_id, 0, 1000) for stage_id in stage_ids
    ]
    metrics = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    return [option.get() for option in metrics if option.isDefined()]


@pytest.mark.parametrize(
    "analysis",
    [
        paths.top_purchase_paths,
        paths.removal_attribution,
        navigation.page_transitions,
        ordered_funnel,
    ],
)
def test_hot_user_burst_within_one_minute_is_split_across_tasks(
    spark, settings, monkeypatch, analysis
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    n = col("id")
    is_guest = n < 30000
    event_name = when(n == 29999, "purchase").when(is_guest, "view")
    events = spark.range(90000, numPartitions=8).select(
        timestamp_add("millisecond", n, lit("2024-01-01").cast("timestamp_ntz")).alias(
            "datetime"
        ),
        when(is_guest, 1).otherwise(n % 1999 + 2).alias("user_id"),
        event_name.otherwise(lit(list(FUNNEL_STEPS))[n % 4]).alias("event_name"),
        lit(list(PAGES))[floor(n / 50) % 6].alias("page"),
    )
    result_rows = []
    task_metrics = collect_task_metrics(
        spark, lambda: result_rows.extend(rows(analysis(events)))
    )
    assert (
        0
        < max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)
        < 15000
    )
    monkeypatch.setattr(timeline, "busy_users", lambda *_: lit(False))
    assert result_rows == rows(analysis(events))


@pytest.fixture
def sales(spark, monkeypatch):
    """Use small Parquet row groups and return a purchase factory for ranges of ~50,000 orders (100 per day)."""
    monkeypatch.setitem(PARQUET_OPTIONS, "parquet.block.row.count.limit", 200)
    n = col("id")
    start_time = lit("2024-01-01").cast("timestamp_ntz")
    return lambda start_id, end_id: spark.range(
        start_id, end_id, numPartitions=2
    ).select(
        timestamp_add("second", n * 864, start_time).alias("datetime"),
        *[n.alias(name) for name in ("line_no", "user_id", "product_id", "order_id")],
        lit("purchase").alias("event_name"),
        lit("cart").alias("page"),
        lit(end_id).cast("decimal(18,2)").alias("revenue"),
    )


def cast_to_strings(df):
    return df.withColumns(
        {c: col(c).cast("string") for c in df.columns if c != "line_no"}
    )


def count_rows_read(spark, action):
    return sum(
        metrics.inputMetrics().recordsRead()
        for metrics in collect_task_metrics(spark, action)
    )


MAINTENANCE_OPERATIONS = {
    "merge_orders": lambda store, late_df: merging.merge_orders(
        store, cast_to_strings(late_df)
    ),
    "append_events": lambda store, late_df: merging.append_events(
        store, cast_to_strings(late_df)
    ),
    "backfill": lambda store, late_df: summaries.backfill_daily_summary(
        store, late_df, late_df, "late"
    ),
}


@pytest.mark.parametrize("job", MAINTENANCE_OPERATIONS)
def test_maintenance_reads_small_fraction_of_history(spark, store, sales, job):
    with store.change() as transaction:
        write_tables(
            transaction,
            enriched(sales(0, 50000), EVENTS),
            enriched(sales(0, 50000), ORDERS),
        )
    assert (
        0
        < count_rows_read(
            spark, lambda: MAINTENANCE_OPERATIONS[job](store, sales(49990, 50010))
        )
        < 5000
    )


STREAMING_QUERIES = {
    "weekly_revenue": lambda feed, batch: feed(live_weekly_revenue, batch, batch),
    "current_orders": lambda feed, batch: feed(
        ingest.current_orders, cast_to_strings(batch)
    ),
    "funnel": lambda feed, batch: feed(funnels.live_funnel, batch),
}


@pytest.mark.parametrize("job", STREAMING_QUERIES)
def test_micro_batch_reads_small_fraction_of_stored_data(spark, feed, sales, job):
    STREAMING_QUERIES[job](feed, sales(0, 50000))
    assert (
        0
        < count_rows_read(
            spark, lambda: STREAMING_QUERIES[job](feed, sales(49990, 50010))
        )
        < 5000
    )
