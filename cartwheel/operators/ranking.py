"""Running totals, ranks and exact quantiles for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cartwheel.functions.ratios import coalesce_zero
from cartwheel.functions.windows import preceding_frame, cumulative_frame
from cartwheel.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each of `totals` as a running sum in `order_by` order, and its total as `<name>_overall`.

    A running sum of 1 is a rank. Sums restart for each group of the non-null columns `by`.

    Rows are range-partitioned into roughly equal sizes, which may split a group or a run of ties.
    Each partition is summed independently, and only the subtotals go through a shared window.
    """
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")

    group_window = Window.partitionBy(*by)
    preceding_ranges = preceding_frame(group_window.orderBy("_range"))
    offsets = (
        materialized.groupBy(*by, "_range")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *by,
            "_range",
            *[
                coalesce_zero(F.sum(name).over(preceding_ranges)).alias(f"_{name}")
                for name in totals
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in totals
            ],
        )
    )
    range_window = cumulative_frame(
        Window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    running_totals = [
        (col(f"_{name}") + F.sum(value).over(range_window)).alias(name)
        for name, value in totals.items()
    ]
    overall_cols = [f"{name}_overall" for name in totals]
    return materialized.join(offsets, [*by, "_range"]).select(
        *df.columns, *running_totals, *overall_cols
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return nearest-rank quantiles per group: for each p, the value at sorted position ceil(n * p)."""
    counts = df.dropna(subset=[value_col]).groupBy(*by, value_col).count()
    positions = with_running_totals(counts, [value_col], {"position": col("count")}, by)

    def reaches_quantile(p: Fraction) -> Column:
        return col("position") * p.denominator >= col("position_overall") * p.numerator

    return positions.groupBy(*by).agg(
        *[
            F.min(when(reaches_quantile(p), col(value_col))).alias(name)
            for name, p in probabilities.items()
        ]
    )
