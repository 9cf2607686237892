"""Ratios and monetary arithmetic that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for every bigint."""
    return call_function("div", dividend, lit(divisor))


def percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to two decimal places; null if `total` is 0.

    Rounding uses integer arithmetic, because with doubles 23 / 160 gives 14.37 or 14.38
    depending on the order of operations.
    """
    basis_points = integer_divide(count * 20000 + total, when(total != 0, total * 2))
    return basis_points / 100.0


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `divisor` is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def exact_mean(amount_col: str) -> Column:
    """Return the full-precision mean of a decimal column; Spark's `avg` keeps only six places."""
    return safe_divide(F.sum(amount_col), F.count(amount_col))


def to_report_amount(amount: Column | str) -> Column:
    """Cast an exact sum to a double for reporting, replacing null with 0."""
    return coalesce(amount, lit(0)).cast("double")


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))
