"""Test sketch estimates against exact counts and samples against their source data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from cartwheel.schema import PAGES, FUNNEL_STEPS
from cartwheel.sketches import audiences, distributions, queries, sampling
from cartwheel.sources import tables
from tests.support import rows


def test_rollup_distinct_user_estimates_are_within_five_percent(spark, folder):
    events = tables.shop_events(spark, folder)
    users = defaultdict(list)
    for time, user, event_name in rows(events, "datetime", "user_id", "event_name"):
        for period in (
            (f"{time:%Y-%m}", f"{time:%Y}", "all") if event_name in FUNNEL_STEPS else ()
        ):
            users[period, event_name].append(user)
    result = rows(queries.approx_funnel_rollup(spark, folder))
    assert [row[:3] for row in result] == sorted(
        (*key, len(user_ids)) for key, user_ids in users.items()
    )
    for period, step, _, estimate in result:
        assert estimate == pytest.approx(len(set(users[period, step])), rel=0.05, abs=2)


def test_overlap_estimates_are_accurate_for_audiences_exceeding_sketch_size(spark):
    bounds = [(0, 300000), (200000, 400000), (0, 40), (10**6, 10**6 + 90000), (5, 9)]
    id_ranges = dict(zip(PAGES, bounds))
    views = spark.range(0).select(col("id").alias("user_id"), lit("").alias("page"))
    for page, id_range in id_ranges.items():
        views = views.union(spark.range(*id_range).select("id", lit(page)))
    duplicated_views = views.union(views).withColumn("event_name", lit("view"))
    result = rows(audiences.audience_overlap(duplicated_views))
    assert len(result) == 15
    for page_a, page_b, union_size, overlap_size in result:
        users_a, users_b = (
            set(range(*id_ranges.get(page, [0]))) for page in (page_a, page_b)
        )
        tolerance = max(0.05 * len(users_a | users_b), 2)
        assert page_a < page_b and 0 <= overlap_size <= union_size
        assert (union_size, overlap_size) == pytest.approx(
            (len(users_a | users_b), len(users_a & users_b)), abs=tolerance
        )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    amounts = defaultdict(list)
    for revenue, time in rows(tables.shop_orders(spark, folder), "revenue", "datetime"):
        amounts[time.month].append(float(revenue))
    result = rows(queries.approx_revenue_quantiles(spark, folder))
    assert len(result) == 5 * len(amounts)
    for month, pct, n, mean, estimate in result:
        min_rank = math.floor(n * (pct - 0.5) / 100)
        max_rank = math.ceil(n * (pct + 0.5) / 100)
        assert n == len(amounts[month]) and mean == pytest.approx(
            sum(amounts[month]) / n
        )
        assert (
            amounts[month][max(min_rank, 1) - 1]
            <= estimate
            <= amounts[month][max_rank - 1]
        )


def test_heavy_hitters_match_ids_with_at_least_one_percent_frequency(spark, folder):
    events = tables.shop_events(spark, folder)
    expected = []
    for column in ("product_id", "user_id"):
        counts = Counter(value for (value,) in rows(events.select(column).dropna()))
        total = counts.total()
        expected += [
            (column, value, total, n) for value, n in counts.items() if 100 * n >= total
        ]
    assert rows(queries.approx_heavy_hitters(spark, folder)) == expected


def test_heavy_hitters_are_detected_in_mostly_null_column(spark):
    value = when(col("id") % 10000 == 0, -1).when(col("id") % 100 == 0, col("id"))
    sparse_df = spark.range(10**6, numPartitions=7).select(value.alias("product_id"))
    result = distributions.heavy_hitters(sparse_df, ["product_id"])
    assert rows(result) == [("product_id", -1, 10000, 100)]


def test_heavy_hitters_are_detected_when_cardinality_exceeds_counters(spark):
    n = col("id")
    value = (
        when(n % 100 == 0, -1)
        .when(n % 250 == 1, -2)
        .when(n >= 900_000, -3)
        .otherwise(n)
    )
    high_cardinality_df = spark.range(10**6, numPartitions=7).select(
        value.alias("user_id")
    )
    result = dict(
        rows(
            distributions.heavy_hitters(high_cardinality_df, ["user_id"]),
            "id_value",
            "rows_estimate",
        )
    )
    assert result == pytest.approx({-1: 10_000, -3: 98_600}, abs=500)


def test_sample_includes_all_events_and_orders_of_sampled_users(spark, store, folder):
    events, orders = tables.read_shop_tables(spark, folder)
    result = rows(queries.sample_whole_users(spark, folder, store.root))
    order_ids_by_user = defaultdict(list)
    known_order_ids = {order_id for (order_id,) in rows(orders, "order_id")}
    for user, order_id in rows(events, "user_id", "order_id"):
        order_ids_by_user[user].append(order_id)
    assert (
        abs(len(result) - len(order_ids_by_user) / 10)
        <= 1.5 * math.sqrt(len(order_ids_by_user)) + 1
    )
    assert result == [
        (
            user,
            len(order_ids_by_user[user]),
            len(known_order_ids & {*order_ids_by_user[user]}),
        )
        for user, _, _ in result
    ]
    sampled_order_ids = known_order_ids & {
        order_id for user, _, _ in result for order_id in order_ids_by_user[user]
    }
    assert rows(store.read("orders"), "order_id") == sorted(zip(sampled_order_ids))


def test_sampling_depends_only_on_user_id_and_seed(spark):
    users = spark.range(20000).toDF("user_id")
    sampled_users = rows(sampling.sample_users(users))
    assert abs(len(sampled_users) - 2000) < 200
    subset_df = users.filter("user_id < 500").repartition(5)
    assert rows(sampling.sample_users(subset_df)) == [
        user for user in sampled_users if user < (500,)
    ]
    assert rows(sampling.sample_users(users, seed=1)) != sampled_users
