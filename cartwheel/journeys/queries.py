"""Entry points that run the journey analyses on a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.journeys import attribution, navigation, paths, visits
from cartwheel.journeys.ordered_funnel import ordered_funnel
from cartwheel.sources import tables


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events into visits, with funnel counts and revenue."""
    return visits.build_visits(*tables.read_shop_tables(spark, folder))


def landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounce, duration and conversion metrics for each landing page."""
    return visits.landing_page_metrics(tables.shop_events(spark, folder))


def funnel_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who view, click, add and purchase in that order within a day."""
    return ordered_funnel(tables.shop_events(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transitions from each page to the next."""
    return navigation.page_transitions(tables.shop_events(spark, folder))


def product_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by their centrality in the browsing graph."""
    return navigation.product_browse_rank(tables.shop_events(spark, folder))


def top_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 50 page sequences that most often lead to a purchase."""
    return paths.top_purchase_paths(tables.shop_events(spark, folder))


def page_removal_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's removal effect: the share of conversions lost without it."""
    return paths.removal_attribution(tables.shop_events(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each product is added to the cart but not purchased within a day."""
    return attribution.cart_abandonment(tables.shop_events(spark, folder))


def last_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to the page where its buyer last clicked the product within a week."""
    return attribution.last_click(*tables.read_shop_tables(spark, folder))
