"""Test journey analyses at time window boundaries, using brute force where there is no SQL reference."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cartwheel.journeys import navigation, paths
from cartwheel.journeys.ordered_funnel import ordered_funnel
from cartwheel.operators import timeline
from cartwheel.reports.products import products_bought_together
from cartwheel.schema import PAGES, FUNNEL_STEPS
from cartwheel.sources.tables import shop_events
from tests.support import (
    make_timestamp,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    rows,
)


@pytest.mark.parametrize(
    "busy_rows", [1, 9, timeline.BUSY_ROWS], ids=["all", "some", "none"]
)
def test_ordered_funnel_matches_brute_force_at_any_skew_threshold(
    spark, monkeypatch, busy_rows
):
    monkeypatch.setattr(timeline, "BUSY_ROWS", busy_rows)
    rng = random.Random(busy_rows)
    hours_by_user = [
        [
            rng.choices(range(start_hour, start_hour + 72, 4), k=rng.randrange(5))
            for _ in FUNNEL_STEPS
        ]
        for start_hour in range(0, 2400, 4)
    ]

    def completes_steps(hours_by_step):
        sequences = itertools.product(*hours_by_step)
        return any(
            list(seq) == sorted(seq) and seq[-1] - seq[0] <= 24 for seq in sequences
        )

    events = [
        make_event(make_timestamp(hours=hour), step, user_id)
        for user_id, hours_by_step in enumerate(hours_by_user)
        for step, hours in zip(FUNNEL_STEPS, hours_by_step)
        for hour in hours
    ]
    expected = [
        (n, sum(completes_steps(hours_by_step[:n]) for hours_by_step in hours_by_user))
        for n in range(1, 5)
    ]
    assert (
        rows(ordered_funnel(create_events_df(spark, events)), "step_no", "unique_users")
        == expected
    )


@pytest.mark.parametrize("tables", ["usual", "awkward", "awkward_and_busy"])
def test_removal_effects_match_iterative_markov_chain_solution(spark, request, tables):
    events_df = shop_events(spark, request.getfixturevalue(tables))
    events_by_user_day = defaultdict(list)
    transitions = defaultdict(Counter)
    for timestamp, page, user_id, name in rows(
        events_df, "datetime", "page", "user_id", "event_name"
    ):
        events_by_user_day[user_id, timestamp.date()].append((timestamp, page, name))
    for day_events in events_by_user_day.values():
        first_purchase_at = min(
            (timestamp for timestamp, _, name in day_events if name == "purchase"),
            default=None,
        )
        viewed_pages = [
            p
            for t, p, n in day_events
            if n == "view" and p in PAGES and t <= (first_purchase_at or t)
        ]
        states = (
            ["start", *viewed_pages, "bought" if first_purchase_at else "left"]
            if viewed_pages
            else []
        )
        for source, target in itertools.pairwise(states):
            transitions[source][target] += 1

    def compute_conversion_probs(removed_page=None):
        probs = Counter(bought=1)
        for _, state in itertools.product(
            range(2000), transitions.keys() - {removed_page}
        ):
            outgoing = transitions[state]
            probs[state] = (
                sum(n * probs[t] for t, n in outgoing.items()) / outgoing.total()
            )
        return probs

    actual = rows(paths.removal_attribution(events_df))
    baseline_probs = compute_conversion_probs()
    assert [row[:2] for row in actual] == [
        (page, transitions[page].total()) for page in sorted(PAGES)
    ]
    for page, _, probability, effect in actual:
        assert probability == pytest.approx(baseline_probs[page])
        assert effect == pytest.approx(
            1 - compute_conversion_probs(page)["start"] / baseline_probs["start"]
        )


def test_removal_effect_is_null_without_purchases(spark):
    assert rows(
        paths.removal_attribution(
            create_events_df(spark, [make_event(make_timestamp())])
        )
    ) == [("pdp", 1, 0, None)]


@pytest.mark.parametrize("tables", ["usual", "awkward", "awkward_and_busy"])
def test_browse_ranks_are_pagerank_fixed_point(spark, request, tables):
    events_df = shop_events(spark, request.getfixturevalue(tables))
    product_views_df = events_df.filter(
        "event_name = 'view' AND product_id IS NOT NULL"
    )
    views = rows(product_views_df, "user_id", "datetime", "product_id")
    links = defaultdict(Counter)
    for prev, curr in itertools.pairwise(views):
        if (
            prev[0] == curr[0]
            and prev[2] != curr[2]
            and curr[1] - prev[1] <= timedelta(minutes=30)
        ):
            links[prev[2]][curr[2]] += 1

    actual = rows(navigation.product_browse_rank(events_df))
    scores = {product: score for product, _, score in actual}
    assert scores.keys() == {view[2] for view in views} and sum(
        scores.values()
    ) == pytest.approx(1)
    teleport_prob = (1 - 0.85 * sum(scores[source] for source in links)) / len(scores)
    rank_per_link = {
        source: 0.85 * scores[source] / targets.total()
        for source, targets in links.items()
    }
    for product, incoming_count, score in actual:
        assert incoming_count == sum(targets[product] for targets in links.values())
        assert score == pytest.approx(
            teleport_prob + sum(rank_per_link[s] * links[s][product] for s in links)
        )


@pytest.mark.parametrize("size", [32, 33, 34, 100])
def test_large_basket_yields_each_product_pair_once(spark, size):
    basket_df = create_orders_df(spark, [make_order(n, product=n) for n in range(size)])
    expected = [
        (*pair, 1, 1.0, 1.0, 1.0) for pair in itertools.combinations(range(size), 2)
    ]
    assert rows(products_bought_together(basket_df)) == expected
