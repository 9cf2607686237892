"""Approximate and sampling queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import EVENTS, ORDERS
from cartwheel.sketches import audiences, distributions, sampling
from cartwheel.sources import tables
from cartwheel.sources.scratch import open_store


def approx_funnel_rollup(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store a sketch per day and step, then merge them to estimate distinct users per period."""
    store = open_store(spark, root)
    with store.change() as txn:
        txn.replace(
            "sketches", audiences.daily_step_sketches(tables.shop_events(spark, folder))
        )
    return audiences.roll_up_sketches(store.read("sketches"))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the combined reach and audience overlap for each pair of pages."""
    return audiences.audience_overlap(tables.shop_events(spark, folder))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly order value percentiles, which are robust to outliers."""
    return distributions.monthly_revenue_percentiles(tables.shop_orders(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users and products that account for at least 1% of traffic."""
    return distributions.heavy_hitters(tables.shop_events(spark, folder))


def sample_whole_users(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store events and orders for a deterministic 10% user sample and return per-user counts."""
    store = open_store(spark, root)
    sampling.write_user_sample(*tables.read_shop_tables(spark, folder), store)
    return sampling.sample_sizes(store.read(EVENTS.name), store.read(ORDERS.name))
