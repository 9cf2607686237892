"""Approximate percentiles and heavy hitters, without a full sort or exact per-key counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    month,
    percentile_approx,
    posexplode,
)

from cartwheel.functions.dates import day_of
from cartwheel.functions.ratios import exact_mean
from cartwheel.operators.salting import merge_salt


def monthly_revenue_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate revenue percentiles by month of year, with a rank error of at most 1 / accuracy."""
    quantiles = [percentile / 100 for percentile in percentiles]
    stats = orders.groupBy(month(day_of()).alias("month")).agg(
        count("*").alias("order_count"),
        exact_mean("revenue").alias("average_revenue_for_month"),
        percentile_approx(col("revenue").cast("double"), quantiles, accuracy).alias(
            "found"
        ),
    )
    return stats.select(
        "*", posexplode("found").alias("index", "revenue_estimate")
    ).select(
        "month",
        lit(list(percentiles))[col("index")].alias("pct"),
        "order_count",
        "average_revenue_for_month",
        "revenue_estimate",
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find IDs that account for at least `min_share` of a column's non-null rows, in one pass.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to
    overestimate an ID's share by at most `min_share` / 20.
    """
    max_items_tracked = math.ceil(100 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", "id_value", lit(max_items_tracked)
    )
    merged = call_function("approx_top_k_combine", "sketch")
    top_k = call_function(
        "approx_top_k_estimate", merged, lit(math.ceil(2 / min_share))
    )
    return (
        events.unpivot([], list(columns), "column_name", "id_value")
        .dropna()
        .select("*", merge_salt())
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select("*", inline("top").alias("id_value", "rows_estimate"))
        .filter(col("rows_estimate") / col("total_rows") >= min_share)
        .select("column_name", "id_value", "total_rows", "rows_estimate")
    )
