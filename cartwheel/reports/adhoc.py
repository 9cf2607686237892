"""Ad hoc SQL queries over the loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Aggregate purchases before the join to avoid skew from an order id with many repeated events.
PURCHASES_BY_MONTH_AND_WEEKDAY = """
WITH sales AS (
    SELECT order_id, user_id, month, weekday, count(*) AS times
    FROM events
    WHERE event_name = 'purchase'
    GROUP BY order_id, user_id, month, weekday
)
SELECT s.month,
       s.weekday,
       sum(s.times) AS purchases,
       count(DISTINCT s.user_id) AS buyers,
       CAST(sum(s.times * o.revenue) AS DOUBLE) AS revenue,
       sum(s.times * o.average_revenue_for_month) / sum(s.times) AS average_revenue
FROM sales s
JOIN orders o USING (order_id)
GROUP BY s.month, s.weekday
"""


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str, **params
) -> DataFrame:
    """Run a SQL statement on `tables`, replacing any existing temp views with the same names.

    `params` are bound to the statement's `:name` parameter markers.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=params)
