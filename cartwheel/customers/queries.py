"""Named queries that run the customer analyses on a folder of the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.customers import accounts, activity, lifecycle, profile, value
from cartwheel.sources import tables


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact active users over rolling 1-, 7- and 28-day windows."""
    return activity.active_users(tables.shop_events(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of new users."""
    return activity.cohort_retention(*tables.read_shop_tables(spark, folder))


def days_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of days from a user's first event to their first purchase."""
    return lifecycle.days_to_first_purchase(tables.shop_events(spark, folder))


def new_and_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Split each week's revenue between first-time and returning buyers."""
    return lifecycle.new_and_returning_revenue(*tables.read_shop_tables(spark, folder))


def buyer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all buyers by revenue, with their cumulative share of the total."""
    return value.revenue_concentration(tables.shop_orders(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.rfm_scores(tables.shop_orders(spark, folder))


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each user's browsing and order history in one row."""
    return profile.user_profiles(*tables.read_shop_tables(spark, folder))


def burst_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that send thirty or more events within a minute."""
    return accounts.burst_users(tables.shop_events(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by purchases on each other's orders."""
    return accounts.linked_accounts(*tables.read_shop_tables(spark, folder))
