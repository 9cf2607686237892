"""Customer value metrics: revenue concentration and RFM scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, unix_date

from cartwheel.functions.dates import day_of
from cartwheel.functions.ratios import to_report_amount, safe_divide
from cartwheel.operators.ranking import exact_quantiles, with_running_totals
from cartwheel.sources.scratch import materialize


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all buyers by revenue, with the running total and its share of total revenue."""
    buyers = orders.groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    ranked = with_running_totals(
        buyers,
        [desc("revenue"), "user_id"],
        {"rank_no": lit(1), "running": col("revenue")},
    )
    return ranked.select(
        "user_id",
        to_report_amount("revenue").alias("revenue"),
        "rank_no",
        to_report_amount("running").alias("cumulative_revenue"),
        safe_divide(col("running"), col("running_overall")).alias("cumulative_share"),
    )


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Score buyers from 1 to `levels` on recency, frequency and monetary value; ties score equally.

    Each exact quantile that a value exceeds adds one point, which avoids ranking the buyers.
    """
    buyers = materialize(
        orders.groupBy("user_id").agg(
            unix_date(F.max(day_of())).alias("recency"),
            count("*").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        ),
        "buyers",
    )
    measures = buyers.columns[1:]
    probabilities = {
        f"cut_{level}": Fraction(level, levels) for level in range(1, levels + 1)
    }
    unpivoted = buyers.unpivot([], measures, "measure", "value")
    quantiles = exact_quantiles(
        unpivoted, "value", probabilities, by=["measure"]
    ).collect()
    thresholds = dict.fromkeys(measures, [0]) | {
        measure: values for measure, *values in quantiles
    }

    def score(measure: str) -> Column:
        exceeded = [
            (col(measure) > threshold).cast("int") for threshold in thresholds[measure]
        ]
        return sum(exceeded, lit(1)).alias(f"{measure}_score")

    latest_day = int(thresholds["recency"][-1])
    return buyers.select(
        "user_id",
        (latest_day - col("recency")).alias("recency_days"),
        col("frequency").alias("order_count"),
        to_report_amount("monetary").alias("revenue"),
        *map(score, measures),
    )
