"""Boundary-case tests for reports, using small inputs and hand-calculated expected results.

The base timestamp is noon on Monday, 4 March 2024, in week 10.
"""

from cartwheel.customers import accounts, activity, lifecycle, value
from cartwheel.journeys import attribution, paths, visits
from cartwheel.reports import funnels, pages, revenue
from tests.support import (
    make_timestamp,
    make_date,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    rows,
)


def make_purchase_event(timestamp, order_id=None, **fields):
    return make_event(
        timestamp, "purchase", order=order_id, **{"page": "cart", **fields}
    )


def test_purchase_is_attributed_to_add_to_cart_page(spark):
    events = [
        make_event(make_timestamp(days=-1), "add", page="pdp", product=1),
        make_event(make_timestamp(), "add", page="search", product=1),
        make_purchase_event(make_timestamp(days=7), product=1),
        make_event(make_timestamp(), "add", user=2, page="catalog", product=1),
        make_purchase_event(make_timestamp(days=7, seconds=1), user=2, product=1),
        make_purchase_event(make_timestamp(), user=3),
    ]
    result_df = funnels.funnel_by_page(create_events_df(spark, events))
    expected = [("cart", 0, 2), ("catalog", 1, 0), ("pdp", 1, 0), ("search", 1, 1)]
    assert rows(result_df, "page", "unique_adds", "unique_purchases") == expected


def test_cohorts_include_inactive_months_and_count_duplicate_purchases(spark):
    events = [make_event(make_timestamp(), user=user) for user in (1, 2, 3)]
    events += [make_purchase_event(make_timestamp(days=60), 1)] * 2 + [
        make_event(make_timestamp(days=30), "scroll", user=4)
    ]
    result_df = activity.cohort_retention(
        create_events_df(spark, events),
        create_orders_df(spark, [make_order(1, revenue="15")]),
    )
    assert rows(result_df) == [
        ("2024-03", 0, 3, 3, 100.0, 0.0, 0.0),
        ("2024-03", 1, 3, 0, 0.0, 0.0, 0.0),
        ("2024-03", 2, 3, 1, 33.33, 30.0, 10.0),
        ("2024-04", 0, 1, 1, 100.0, 0.0, 0.0),
        ("2024-04", 1, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_rfm_scores_are_equal_for_ties_and_include_refunds(spark):
    orders = [make_order(1, user=1), make_order(2, make_timestamp(hours=11), user=2)]
    orders += [
        make_order(3, make_timestamp(hours=-13), "30", user=3),
        make_order(4, make_timestamp(days=-9), "-35", user=3),
    ]
    assert rows(value.rfm_scores(create_orders_df(spark, orders))) == [
        (1, 0, 1, 10.0, 2, 1, 2),
        (2, 0, 1, 10.0, 2, 1, 2),
        (3, 1, 2, -5.0, 1, 4, 1),
    ]


def test_user_is_excluded_from_active_count_the_day_after_rolling_window_ends(spark):
    events = [
        make_event(make_timestamp()),
        make_event(make_timestamp(), user=2),
        make_event(make_timestamp(days=2), user=2),
        make_event(make_timestamp(days=28), user=3),
    ]
    counts_by_date = {
        row[0]: row[1:]
        for row in rows(activity.active_users(create_events_df(spark, events)))
    }
    assert len(counts_by_date) == 29
    assert [counts_by_date[make_date(n)] for n in (0, 2, 6, 7, 27, 28)] == [
        (2, 2, 2, 2),
        (1, 2, 2, 0),
        (0, 2, 2, 0),
        (0, 1, 2, 0),
        (0, 0, 2, 0),
        (1, 1, 2, 1),
    ]


def test_order_revenue_reconciles_with_weekly_report(spark):
    orders_df = create_orders_df(
        spark, [make_order(n, revenue=str(10**n)) for n in range(3)]
    )
    events = [
        make_purchase_event(make_timestamp(), 1),
        make_purchase_event(make_timestamp(days=7), 1),
        make_purchase_event(make_timestamp(days=7), 2),
        make_purchase_event(make_timestamp(), 9),
    ]
    events = create_events_df(spark, [*events, make_event(make_timestamp(), order=0)])
    assert rows(revenue.reconcile_weekly_revenue(events, orders_df)) == [
        ("2024", "10", 111.0, 1.0, 10.0, 110.0, 0.0, 10.0),
        ("2024", "11", 0.0, 0.0, 0.0, 0.0, 110.0, 110.0),
    ]
    assert rows(revenue.weekly_revenue_once(events, orders_df)) == [
        ("2024", "10", 1, 10.0, 10.0),
        ("2024", "11", 1, 100.0, 110.0),
    ]
    assert rows(lifecycle.new_and_returning_revenue(events, orders_df)) == [
        ("2024", "10", 1, 0, 10.0, 0.0),
        ("2024", "11", 0, 1, 0.0, 110.0),
    ]


def test_revenue_is_late_if_purchase_or_order_arrives_after_sunday(spark):
    events = [
        make_purchase_event(make_timestamp(), 0, delivered=make_date(6)),
        make_purchase_event(make_timestamp(), 1, delivered=make_date(7)),
        make_purchase_event(make_timestamp(), 2),
    ]
    orders = [
        make_order(0, revenue="1"),
        make_order(1),
        make_order(2, revenue="100", delivered=make_date(9)),
    ]
    result_df = revenue.weekly_restatement(
        create_events_df(spark, events), create_orders_df(spark, orders)
    )
    assert rows(result_df) == [("2024", "10", 1.0, 110.0, 111.0, make_date(9))]


def test_visit_uses_first_page_as_landing_page_and_allows_exact_30_minute_gap(spark):
    events = [
        make_event(make_timestamp(), page="search"),
        make_event(make_timestamp(), page="catalog"),
        make_purchase_event(make_timestamp(minutes=30)),
    ]
    events += [make_event(make_timestamp(minutes=60, seconds=1), page="catalog")] * 2
    assert rows(visits.landing_page_metrics(create_events_df(spark, events))) == [
        ("catalog", 2, 1, 1, 50.0, 900.0)
    ]


def test_cart_add_is_classified_as_purchased_abandoned_or_pending_at_window_boundary(
    spark,
):
    def make_add_event(user_id, **offset):
        return make_event(make_timestamp(**offset), "add", user_id, product=7)

    events = [
        make_add_event(1),
        make_add_event(1),
        make_purchase_event(make_timestamp(days=1), product=7),
        make_add_event(1, seconds=-1),
    ]
    events += [
        make_add_event(2),
        make_add_event(3, seconds=1),
        make_event(make_timestamp(), "add", 4),
    ]
    assert rows(attribution.cart_abandonment(create_events_df(spark, events))) == [
        (7, 5, 2, 1, 2, 50.0)
    ]


def test_purchase_path_spans_midnight_to_first_purchase(spark):
    views = [
        (-721, "main_page"),
        (0, "search"),
        (1, "search"),
        (2, "search"),
        (2, "pdp"),
        (3, "cart"),
    ]
    events = [
        make_event(make_timestamp(minutes=minutes), page=page)
        for minutes, page in views
    ]
    events += [
        make_purchase_event(make_timestamp(minutes=2)),
        make_purchase_event(make_timestamp(minutes=9)),
        make_event(make_timestamp(), user=4),
    ]
    events += [make_purchase_event(make_timestamp(), user=user) for user in (2, 3)]
    result_df = paths.top_purchase_paths(create_events_df(spark, events))
    assert rows(result_df) == [(1, "", 2), (2, "search>pdp>search", 1)]


def test_burst_requires_30_events_in_under_one_minute(spark):
    events = [make_event(make_timestamp(), user=user) for user in (1, 2)] * 29
    events += [
        make_event(make_timestamp(seconds=59)),
        make_event(make_timestamp(hours=1)),
        make_event(make_timestamp(seconds=60), user=2),
    ]
    assert rows(accounts.burst_users(create_events_df(spark, events))) == [
        (1, 30, make_timestamp(seconds=59), 31)
    ]


def test_page_reach_and_days_to_first_purchase(spark):
    events = [make_event(make_timestamp(), user=user) for user in (1, 1, 1, 2)]
    events = create_events_df(
        spark,
        [
            *events,
            make_purchase_event(make_timestamp(hours=12)),
            make_purchase_event(make_timestamp(), user=3),
        ],
    )
    assert rows(pages.page_reach(events)) == [("pdp", 4, 2, 75.0)]
    days_to_purchase = rows(lifecycle.days_to_first_purchase(events))
    assert days_to_purchase == [(None, 1, None), (0, 1, 33.33), (1, 1, 66.67)]
