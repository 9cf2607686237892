"""Test queries against their reference SQL, where available, on typical, edge-case and empty tables."""

import pytest

from cartwheel.named_queries import named_queries
from cartwheel.sql_files import sql_for
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if sql_for(query)
}
QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in named_queries().items()
    if name not in QUERIES_WITH_SQL
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, folder):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], folder)


@pytest.mark.parametrize(
    "name", ["funnel_ordered", "page_transitions", "top_purchase_paths", "burst_users"]
)
def test_query_matches_reference_sql_with_hot_users(spark, name, awkward_and_busy):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], awkward_and_busy)
