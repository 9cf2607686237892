"""Parsing of ids, amounts and timestamps from CSV fields.

Spark's casts are too permissive (`17d` is a valid double) and can lose precision, so values are
validated against a regex before casting. Invalid values become null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from cartwheel.schema import ID_TYPE, MONEY_TYPE, TIME_TYPE

# Tokens that spreadsheets and dataframe libraries write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ZERO = r"\A(?=[ +-]*+[0.]++(?!\d))" + _NUMBER
# An integer that fits a bigint has at most 19 digits, excluding leading and trailing zeros.
_SHORT_NUMBER = r"\A(?=[ +-]*+[0.]*+(?:\d\.?){0,19}+[0.]*+(?!\d))" + _NUMBER
_SIMPLE_ID = r"\A\d{1,18}(?:\.0)?\z"

_EXACT_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_LENIENT_TIME = (
    r"\A *(?!0000)\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?(:\d\d?(\.\d{1,6})?)?)? *\z"
)


def is_missing(text: Column) -> Column:
    """Return true for null, an empty string or a null token. Whitespace is not missing."""
    return text.isNull() | text.isin(*NULL_TOKENS)


def to_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return when(~text.isin(*NULL_TOKENS), text)


def to_id(text: Column) -> Column:
    """Parse an integer as a bigint without precision loss: `102.0`, `+102` and `1.02e2` are 102."""
    decimal_text = _to_decimal(text, "decimal(38,19)").cast("string")
    integer_part = regexp_extract(decimal_text, r"\A(-?[1-9]\d*)\.0+\z", 1)
    return (
        when(text.rlike(_SIMPLE_ID), substring_index(text, ".", 1).cast(ID_TYPE))
        .when(text.rlike(_ZERO), lit(0))
        .when(text.rlike(_SHORT_NUMBER), integer_part.try_cast(ID_TYPE))
    )


def to_amount(text: Column) -> Column:
    """Parse an amount and round it to cents, with ties rounded away from zero."""
    return when(text.rlike(_ZERO), lit(0).cast(MONEY_TYPE)).when(
        text.rlike(_NUMBER), _to_decimal(text, MONEY_TYPE)
    )


def to_exact_time(text: Column) -> Column:
    """Parse a valid timestamp in the strict format `yyyy-MM-dd HH:mm:ss`."""
    return when(text.rlike(_EXACT_TIME), text.try_cast(TIME_TYPE))


def to_readable_time(text: Column) -> Column:
    """Parse an ISO timestamp, allowing unpadded fields, a `T`, fractional seconds or truncation."""
    return coalesce(
        to_exact_time(text), when(text.rlike(_LENIENT_TIME), text.try_cast(TIME_TYPE))
    )


def is_number_between(text: Column, low: float, high: float) -> Column:
    """Return true if the text is a number in [`low`, `high`], at any precision; never null.

    Values are compared as doubles. If one rounds to a bound, its digits are checked instead.
    """
    rounded = text.try_cast("double")
    meets_min = (rounded > low) | (
        (rounded == low) & ~text.rlike(_beyond_bound_pattern(low, -1))
    )
    meets_max = (rounded < high) | (
        (rounded == high) & ~text.rlike(_beyond_bound_pattern(high, 1))
    )
    return when(text.rlike(_NUMBER), meets_min & meets_max).otherwise(False)


def _to_decimal(number: Column, decimal_type: str) -> Column:
    # Clamp the exponent: rounding 1e-999999999 would build a power of ten with a billion digits.
    clamped = regexp_replace(number, r"[eE]([+-]?)0*+\d{6,}", r"e$1\99999")
    return clamped.try_cast(decimal_type)


def _beyond_bound_pattern(bound: float, direction: int) -> str:
    """Build a regex for numbers below (-1) or above (1) the bound, given that they round to it.

    Values further from zero extend the bound's digits (1000.00...01). Values closer to zero start
    with different digits (999.99...9).
    """
    if bound == 0:
        return r"\A *-[0.]*+[1-9]" if direction < 0 else r"\A[ +]*+[0.]*+[1-9]"
    significant_digits = "".join(map(str, Decimal(str(bound)).as_tuple().digits)).strip(
        "0"
    )
    pattern = r"\.?".join(significant_digits)
    return r"\A[ +-]*+[0.]*+" + (
        f"{pattern}[0.]*+[1-9]" if bound * direction > 0 else f"(?!{pattern})"
    )
