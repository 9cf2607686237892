"""Test the shared operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartwheel.operators import graph, ranking, timeline
from cartwheel.operators.combine import semi_join
from cartwheel.operators.lookup import lookup_join
from cartwheel.operators.prepare import get_latest_versions, with_group_mean
from cartwheel.sources.tables import small_table
from tests.support import rows


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_across_time_slices_and_epoch(spark, forward):
    rng = random.Random(1)
    tolerance = timedelta(seconds=5)
    epoch = datetime(1970, 1, 1)

    def generate_records():
        offsets = [
            (rng.choice([1, 1, 2]), rng.randrange(-200, 200)) for _ in range(150)
        ]
        return [(k, epoch + timedelta(seconds=s), rng.choice("ab")) for k, s in offsets]

    def find_nearest_match(key, time):
        candidates = [
            (ts - time if forward else time - ts, d, ts)
            for k, ts, d in right_rows
            if k == key
        ]
        within_tolerance = [
            candidate
            for candidate in candidates
            if timedelta() <= candidate[0] <= tolerance
        ]
        _, detail, ts = min(within_tolerance, default=[None] * 3)
        return ts, detail

    left_rows = generate_records()
    right_rows = generate_records()
    schema = "id int, datetime timestamp_ntz, detail string"
    dfs = [small_table(spark, records, schema) for records in (left_rows, right_rows)]
    result = timeline.asof_join(*dfs, ["id"], tolerance, forward, "detail")
    row_counts = Counter(row[:2] for row in left_rows)
    assert rows(result) == sorted(
        (*row, n, *find_nearest_match(*row)) for row, n in row_counts.items()
    )


def test_duplicates_are_aggregated_only_for_hot_users(spark):
    users = [7] * 3000 + [*range(100, 3100)] * 2
    regular_df, hot_df = timeline.split_hot_users(
        small_table(spark, zip(users), "user_id bigint")
    )
    assert (7, 3000) in rows(hot_df) and regular_df.count() > 5900
    assert dict(
        rows(regular_df.union(hot_df).groupBy("user_id").sum("count"))
    ) == Counter(users)


def test_low_share_user_is_hot_only_when_concentrated_in_one_period(spark, monkeypatch):
    user = (col("id") % 10).alias("user_id")
    df = spark.range(1_500_000).select(
        user, when(user != 7, col("id") % 11).alias("period")
    )
    regular_df, hot_df = timeline.split_hot_users(df, col("period"))
    assert rows(hot_df) == [(7, None, 150_000)] and regular_df.count() == 1_350_000

    monkeypatch.setattr(timeline, "_MOST_LISTED_USERS", 0)
    regular_df, hot_df = timeline.split_hot_users(df, col("period"))
    assert regular_df.isEmpty() and rows(hot_df.agg(count("*"), F.sum("count"))) == [
        (100, 1_500_000)
    ]


def test_running_totals_and_quantiles_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    records = [
        (rng.choice("aaaabc"), rng.choice([5, 5, rng.randrange(-9, 99)]), n)
        for n in range(500)
    ]
    records.append(("d", 1, 500))
    df = small_table(spark, records, "kind string, value int, id int")
    groups = {kind: sorted(r for r in records if r[0] == kind) for kind in "abcd"}

    result = ranking.with_running_totals(
        df, ["value", "id"], {"sum": col("value")}, ["kind"]
    )
    assert len(result.inputFiles()) > 4
    assert rows(result) == [
        (*record, sum(r[1] for r in group[: n + 1]), sum(r[1] for r in group))
        for group in groups.values()
        for n, record in enumerate(group)
    ]

    fractions = {f"q{n}": Fraction(n, 7) for n in range(1, 8)}
    assert rows(ranking.exact_quantiles(df, "value", fractions, ["kind"])) == [
        (kind, *[group[math.ceil(len(group) * p) - 1][1] for p in fractions.values()])
        for kind, group in groups.items()
    ]


@pytest.mark.parametrize("edges_per_block", [3, 10000])
def test_connected_components_of_long_chain_star_and_pair(
    spark, settings, monkeypatch, edges_per_block
):
    monkeypatch.setattr(graph, "_BATCHES_PER_BLOCK", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)})
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *[(900, leaf) for leaf in range(500, 800)]]
    edges += [(2**62, 1000), (1000, 2**62), (5000, 5000)]
    edges_df = small_table(spark, edges, "a bigint, b bigint")
    result = graph.connected_components(edges_df, "a", "b", edges_per_task=100)
    expected = dict.fromkeys(chain, -100) | dict.fromkeys([*range(500, 800), 900], 500)
    assert rows(result) == sorted((expected | {1000: 1000, 2**62: 1000}).items())


def test_page_rank_matches_stationary_distribution(spark):
    rng, num_nodes = random.Random(4), 12
    edges = [
        (rng.randrange(9), rng.randrange(11), rng.randint(1, 4)) for _ in range(300)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.ones(num_nodes) / num_nodes
            for row in weights
        ]
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges_and_nodes = edges + [(None, node, 1) for node in range(num_nodes)]
    df = small_table(spark, edges_and_nodes, "source bigint, target bigint, weight int")
    _, incoming_weights, scores = zip(*rows(graph.page_rank(df)))
    assert list(incoming_weights) == weights.sum(axis=0).tolist()
    assert scores == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("few, join", [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")])
def test_semi_join_broadcasts_keys_only_within_threshold(spark, settings, few, join):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = semi_join(
        spark.range(9), small_table(spark, zip([2, 2, 5, 99]), "id bigint"), "id", few
    )
    assert rows(result) == [(2,), (5,)]
    assert join in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.usefixtures("either_look_up")
def test_lookup_join_matches_standard_join_with_skewed_keys(spark, how):
    keys = [None] * 3000 + [1] * 3000 + [2] * 3000 + [3, 4, 4]
    left_df = small_table(spark, enumerate(keys), "position int, id bigint")
    notes = [(1, "a"), (1, "b"), (4, None), (None, "c")]
    lookup_df = small_table(spark, notes, "id bigint, note string")
    assert rows(lookup_join(left_df, lookup_df, "id", how == "left")) == rows(
        left_df.join(lookup_df, "id", how)
    )


def test_group_mean_preserves_precision_and_ignores_nulls(spark):
    records = [(1, 0), (1, 0), (1, 1), (1, None), (2, None), (None, 5)]
    df = small_table(spark, records, "kind int, value decimal(18,2)")
    result = with_group_mean(df, ["kind"], "value", "mean")
    assert rows(result, "kind", "mean") == [(None, None), *[(1, 1 / 3)] * 4, (2, None)]


def test_latest_version_preserves_nulls(spark):
    df = small_table(
        spark, [(1, 7, "old"), (2, 7, None)], "line_no int, id int, note string"
    )
    assert rows(get_latest_versions(df, "id")) == [(2, 7, None)]
