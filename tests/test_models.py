"""Test that models outperform naive baselines on holdout data without data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cartwheel.models import recommendations
from cartwheel.models.forecast import product_revenue_forecast
from cartwheel.models.propensity import purchase_propensity
from cartwheel.models.segments import behavior_segments
from cartwheel.models.unusual import unusual_visitor_scores
from cartwheel.sources import tables
from tests.support import (
    make_timestamp,
    get_data_dir,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    rows,
)


def split(df):
    """Return the training rows, the holdout rows (last 28 days) and the holdout start time."""
    pdf = df.toPandas()
    holdout_start = pdf.datetime.max().normalize() - timedelta(days=27)
    return (
        pdf[pdf.datetime < holdout_start],
        pdf[pdf.datetime >= holdout_start],
        holdout_start,
    )


def is_holdout(df):
    return col("datetime") >= lit(str(split(df)[2])).cast("timestamp_ntz")


def compute_roc_auc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_outperforms_recency_baseline_and_is_calibrated(spark, scale):
    events = tables.shop_events(spark, get_data_dir(scale))
    train, holdout, _ = split(events)
    result = purchase_propensity(events).toPandas().set_index("user_id").sort_index()
    last_seen = train.groupby("user_id").datetime.max()
    assert result.index.equals(last_seen.index)
    assert (
        result.bought
        == result.index.isin(holdout.user_id[holdout.event_name == "purchase"])
    ).all()
    assert compute_roc_auc(result.probability, result.bought) > compute_roc_auc(
        last_seen, result.bought
    )
    assert result.probability.mean() == pytest.approx(result.bought.mean(), abs=0.05)


def test_propensity_ignores_holdout_events(spark, usual):
    events = tables.shop_events(spark, usual)
    event_name = when(is_holdout(events), "purchase").otherwise(col("event_name"))
    original, perturbed = (
        rows(purchase_propensity(df), "user_id", "probability")
        for df in (events, events.withColumn("event_name", event_name))
    )
    assert np.allclose(original, perturbed)


def test_propensity_runs_after_spark_session_uses_observation(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    timestamps = [make_timestamp(days=-n) for n in range(0, 200, 10)]
    events = [
        make_event(t, name, user)
        for t in timestamps
        for user, name in enumerate(["view", "purchase"])
    ]
    non_buyer, buyer = rows(purchase_propensity(create_events_df(spark, events)))
    assert non_buyer == (0, pytest.approx(0, abs=0.05), False)
    assert buyer == (1, pytest.approx(1, abs=0.05), True)


def test_propensity_is_constant_without_training_data(spark):
    events = [make_event(make_timestamp(days=-n), user=n) for n in (28, 29)] + [
        make_event(make_timestamp(), "purchase", user=28)
    ]
    assert rows(purchase_propensity(create_events_df(spark, events))) == [
        (28, 0, True),
        (29, 0, False),
    ]


def test_recommendations_outperform_best_seller_baseline(spark):
    events, orders = tables.read_shop_tables(spark, get_data_dir("sf0.1"))
    train, holdout, _ = split(orders)
    purchased = train.groupby("user_id").product_id.agg(set)
    best_sellers = (
        train.groupby("product_id").user_id.nunique().sort_values(ascending=False).index
    )
    result = recommendations.recommend_products(events, orders).toPandas()
    recs_by_user = result.sort_values("rank_no").groupby("user_id").agg(list)

    assert (
        recs_by_user.index.equals(purchased.index)
        and result.product_id.isin(best_sellers).all()
    )
    for user, (ranks, products, scores) in recs_by_user.iterrows():
        assert ranks == [1, 2, 3, 4, 5] and scores == sorted(scores, reverse=True)
        assert len(set(products) - purchased[user]) == 5

    ground_truth = (
        holdout[holdout.user_id.isin(purchased.index)]
        .groupby("user_id")
        .product_id.agg(set)
    )
    hits = sum(
        not relevant.isdisjoint(recs_by_user.product_id[user])
        for user, relevant in ground_truth.items()
    )
    baseline_hits = sum(
        not relevant.isdisjoint(
            [product for product in best_sellers if product not in purchased[user]][:5]
        )
        for user, relevant in ground_truth.items()
    )
    assert hits > 2 * baseline_hits


def test_unknown_products_do_not_affect_recommendations(spark):
    events, orders = tables.read_shop_tables(spark, get_data_dir("sf0.001"))
    noise_events = create_events_df(
        spark,
        [make_event(make_timestamp(), user=2, product=10**6 + n) for n in range(5000)],
    )
    original, with_noise = (
        rows(recommendations.recommend_products(df, orders), "user_id", "product_id")
        for df in (events, events.union(noise_events))
    )
    assert original and original == with_noise


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    products_by_user = {1: [1, 2, 3], 2**40: [1], 3: [2, 3]}
    train_pairs = [
        (user, product)
        for user, products in products_by_user.items()
        for product in products
    ]
    orders = [
        make_order(n, make_timestamp(days=-28), user=u, product=p)
        for n, (u, p) in enumerate(train_pairs)
    ]
    orders += [
        make_order(98, make_timestamp(days=-27), user=3, product=1),
        make_order(99, user=4, product=9),
    ]
    events_df = create_events_df(
        spark, [make_event(make_timestamp(days=-40), user=5, product=8)]
    )
    orders_df = create_orders_df(spark, orders)
    result = recommendations.recommend_products(events_df, orders_df)
    assert rows(result, "user_id", "product_id") == [(3, 1), (2**40, 2), (2**40, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_inertia_no_worse_than_equal_size_bins(spark, scale):
    result = behavior_segments(
        tables.shop_events(spark, get_data_dir(scale))
    ).toPandas()
    counts = result[["views", "clicks", "adds", "purchases"]]
    points = np.log1p(counts.to_numpy())
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[result.index, result.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    bins = np.array_split(points[np.lexsort((result.user_id, counts.sum(axis=1)))], 5)
    assert (result.distance**2).sum() <= sum(
        ((b - b.mean(axis=0)) ** 2).sum() for b in bins
    )


@pytest.mark.parametrize("views", [[1], [1, 1, 7], [1] * 200 + [2, 3, 4, 5]])
def test_distinct_points_get_separate_segments_up_to_segment_limit(spark, views):
    events = [
        make_event(make_timestamp(), user=user)
        for user, count in enumerate(views)
        for _ in range(count)
    ]
    result = behavior_segments(create_events_df(spark, events)).toPandas()
    assert len(result) == len(views) and result.segment.nunique() == len(set(views))
    assert result.distance.max() < 1e-9


def test_forecast_outperforms_last_week_baseline(spark):
    orders = tables.shop_orders(spark, get_data_dir("sf0.1"))
    train, holdout, holdout_start = split(
        orders.withColumn("revenue", col("revenue").cast("double"))
    )
    result = product_revenue_forecast(orders).toPandas()

    week_start = holdout_start + pd.to_timedelta(
        (holdout.datetime - holdout_start).dt.days // 7 * 7, "D"
    )
    actual_revenue = holdout.groupby(["product_id", week_start.dt.date]).revenue.sum()
    product_weeks = list(zip(result.product_id, result.week_start))
    assert len(set(product_weeks)) == 4 * train.product_id.nunique()
    assert np.allclose(
        result.actual_revenue, [actual_revenue.get(key, 0) for key in product_weeks]
    )

    def get_trailing_revenue(days):
        recent = train[train.datetime >= holdout_start - timedelta(days)]
        return recent.groupby("product_id").revenue.sum()

    baseline = result.product_id.map(get_trailing_revenue(7)).fillna(0)
    forecasts = result.forecast_revenue, baseline
    errors = [(forecast - result.actual_revenue).abs().mean() for forecast in forecasts]
    assert errors[0] < errors[1] and result.forecast_revenue.min() >= 0
    assert result.forecast_revenue.sum() == pytest.approx(
        get_trailing_revenue(28).sum()
    )


def test_forecast_ignores_holdout_orders(spark, usual):
    orders = tables.shop_orders(spark, usual)
    inflated_revenue = when(is_holdout(orders), col("revenue") * 9).otherwise(
        col("revenue")
    )
    original, perturbed = (
        rows(product_revenue_forecast(df), "product_id", "forecast_revenue")
        for df in (orders, orders.withColumn("revenue", inflated_revenue))
    )
    assert np.allclose(original, perturbed)


def test_forecast_is_non_negative_with_refunds(spark):
    orders = create_orders_df(
        spark, [make_order(1, make_timestamp(days=-30), "-50"), make_order(2)]
    )
    assert rows(product_revenue_forecast(orders), "forecast_revenue") == [(0,)] * 4


def test_synthetic_crawler_and_guest_account_are_flagged_as_anomalies(spark, usual):
    crawler_events = [
        make_event(make_timestamp(seconds=n), user=-7, product=n % 500)
        for n in range(2000)
    ]
    events = tables.shop_events(spark, usual).unionByName(
        create_events_df(spark, crawler_events)
    )
    result = unusual_visitor_scores(events).toPandas().set_index("user_id")
    assert len(result) == events.select("user_id").distinct().count()
    assert (result.suspected[-7], result.suspected[1]) == ("crawler", "shared_account")
    assert result.score.idxmax() == -7 and result.suspected.notna().mean() < 0.02
