"""Time series helpers. A series has one row per day or month, so a window can safely span it."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when

from cartwheel.functions.dates import epoch_day


def fill_gaps(series: DataFrame, period_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a row of zeros for each period missing from `period_col`, a date or integer column.

    Each group of `by` runs from its own first period through the last period of any group.
    """
    gap_end = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col)) - 1
    fill_until = coalesce(gap_end, F.max(period_col).over(Window.partitionBy()))
    filled = series.withColumn("_until", fill_until).withColumn(
        "_period", explode(sequence(period_col, "_until"))
    )
    is_original = col("_period") == col(period_col)
    metric_cols = [name for name in series.columns if name not in (period_col, *by)]
    return filled.select(
        *by,
        col("_period").alias(period_col),
        *[
            when(is_original, col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ],
    )


def count_rows_by_day(df: DataFrame) -> dict[int, int]:
    """Return the row count for each date present in `datetime`, keyed by epoch day."""
    return dict(df.groupBy(epoch_day()).count().collect())


def filter_by_days(events: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter events to the given epoch days, with partition pruning on `month` where available."""
    predicate = epoch_day().isin(list(days))
    if "month" in events.columns:
        predicate &= col("month").isin(
            {(date(1970, 1, 1) + timedelta(day)).month for day in days}
        )
    return events.filter(predicate)
