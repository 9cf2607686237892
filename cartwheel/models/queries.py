"""Entry points that train and apply each model on a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.models import forecast, propensity, recommendations, segments, unusual
from cartwheel.sources import tables


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's purchase probability for the last four weeks from earlier activity."""
    return propensity.purchase_propensity(tables.shop_events(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per buyer, holding out the last four weeks from training."""
    return recommendations.recommend_products(*tables.read_shop_tables(spark, folder))


def user_behavior_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into five segments by their funnel counts."""
    return segments.behavior_segments(tables.shop_events(spark, folder))


def product_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's forecast and actual revenue for the last four weeks."""
    return forecast.product_revenue_forecast(tables.shop_orders(spark, folder))


def unusual_visitor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user for behavior typical of a crawler or a shared account."""
    return unusual.unusual_visitor_scores(tables.shop_events(spark, folder))
