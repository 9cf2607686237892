"""Entry points that build the mart and the reports from a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.dates import day_of
from cartwheel.operators.prepare import enriched, typed
from cartwheel.reports import adhoc, funnels, mart, pages, products, revenue
from cartwheel.schema import DATASETS
from cartwheel.sources import tables

SIGNUP_STEPS = ("view", "click", "signup", "purchase")


def event_order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with calendar columns and its order's revenue and monthly mean revenue."""
    return mart.event_order_mart(
        *map(enriched, tables.read_shop_tables(spark, folder), DATASETS)
    )


def sql_over_loaded_tables(
    spark: SparkSession,
    folder: str,
    statement: str = adhoc.PURCHASES_BY_MONTH_AND_WEEKDAY,
) -> DataFrame:
    """Run ad hoc SQL on `events` and `orders`; defaults to sales by month and weekday."""
    loaded_tables = {
        d.name: enriched(df, d)
        for d, df in zip(DATASETS, tables.read_shop_tables(spark, folder))
    }
    return adhoc.run_sql(spark, loaded_tables, statement)


def funnel_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who view, click, add and purchase, with conversion rates between steps."""
    return funnels.funnel_total(tables.shop_events(spark, folder))


def funnel_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's events per step, highest overall conversion rate first."""
    return funnels.funnel_by_user(tables.shop_events(spark, folder))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel for each calendar day."""
    return funnels.funnel_by_day(tables.shop_events(spark, folder))


def funnel_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel per page, to distinguish pages that convert from those that only get views."""
    return funnels.funnel_by_page(tables.shop_events(spark, folder))


def funnel_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel and booked revenue for each product."""
    return funnels.funnel_by_product(*tables.read_shop_tables(spark, folder))


def funnel_calendar_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel by month and weekday, with subtotals that count each user once."""
    return funnels.funnel_calendar_cube(tables.shop_events(spark, folder))


def funnel_custom_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily sign-up funnel on the generic `events` table, which has its own schema."""
    events = tables.read_table(spark, folder, "events").withColumn(
        "event_date", day_of("ts")
    )
    return funnels.custom_funnel(
        events, "user_id", "event_type", SIGNUP_STEPS, by=["event_date"]
    )


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue by the week of the purchase event, with a running total."""
    return revenue.weekly_revenue(*tables.read_shop_tables(spark, folder))


def weekly_revenue_once(spark: SparkSession, folder: str) -> DataFrame:
    """Sum weekly revenue with purchase events deduplicated by order id."""
    return revenue.weekly_revenue_once(*tables.read_shop_tables(spark, folder))


def weekly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each week's revenue comes from data that arrived after the week closed."""
    return revenue.weekly_restatement(*tables.read_shop_tables(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each week's reported revenue with its booked revenue, to the cent."""
    return revenue.reconcile_weekly_revenue(*tables.read_shop_tables(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily booked revenue, including days without orders."""
    return revenue.daily_trend(tables.shop_orders(spark, folder))


def page_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pages by view count."""
    return pages.page_popularity(tables.shop_events(spark, folder))


def page_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a page's views come from many users or mostly from one."""
    return pages.page_reach(tables.shop_events(spark, folder))


def page_popularity_unaudited(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicate order ids in the new delivery would inflate page view counts."""
    return pages.page_popularity_unaudited(
        *map(typed, tables.read_raw_delivery(spark, folder), DATASETS)
    )


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """List each month's top ten products by revenue, with their rank in the previous month."""
    return products.top_products_by_month(tables.shop_orders(spark, folder))


def order_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag orders whose amount is an outlier for their product."""
    return products.order_value_outliers(tables.shop_orders(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts, confidence and lift for products bought in the same basket."""
    return products.products_bought_together(tables.shop_orders(spark, folder))
