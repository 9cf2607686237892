"""Order counts and revenue totals used to update the monthly mean revenue incrementally."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from cartwheel.functions.ratios import coalesce_zero

_MONTHS = range(1, 13)


class MonthlyTotals(NamedTuple):
    """The count of orders with non-null revenue and their total revenue in cents, by month number."""

    counts: list[int]
    cents: list[int]

    @classmethod
    def of(cls, counts: list, cents: list) -> MonthlyTotals:
        """Build totals from the results of the `monthly_sums` aggregates."""
        return cls(list(map(int, counts)), list(map(int, cents)))

    def moved_by(self, changes: DataFrame, sign: Column) -> MonthlyTotals:
        """Return the totals after adding (`sign` 1) or subtracting (`sign` -1) the changed orders."""
        deltas = MonthlyTotals.of(*changes.agg(*monthly_sums(sign)).first())
        return MonthlyTotals(
            *[list(map(sum, zip(*pair))) for pair in zip(self, deltas)]
        )

    def mean_sql(self) -> str:
        """Return a SQL expression that looks up the mean revenue for a row's `month`."""
        means = [
            f"double('{cents / 100 / count!r}')" if count else "double(NULL)"
            for count, cents in zip(*self)
        ]
        return f"get(array({', '.join(means)}), month - 1)"


EMPTY_TOTALS = MonthlyTotals([0] * len(_MONTHS), [0] * len(_MONTHS))


def monthly_sums(sign: Column) -> list[Column]:
    """Build the `counts` and `cents` aggregates for orders with `month` and `revenue` columns."""

    def sum_by_month(value: Column) -> Column:
        return array(
            *[
                coalesce_zero(F.sum(when(col("month") == month, value)))
                for month in _MONTHS
            ]
        )

    signed_count = when(col("revenue").isNotNull(), sign)
    signed_cents = (col("revenue") * 100 * sign).cast("decimal(28,0)")
    return [
        sum_by_month(signed_count).alias("counts"),
        sum_by_month(signed_cents).cast("array<string>").alias("cents"),
    ]
