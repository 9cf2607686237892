"""Parse and enrich raw text records to match the stored table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, month

from cartwheel.functions import parsing
from cartwheel.functions.dates import day_of, weekday_name
from cartwheel.functions.ratios import exact_mean
from cartwheel.schema import (
    EVENTS,
    ID_TYPE,
    MONEY_TYPE,
    ORDERS,
    TEXT_TYPE,
    TIME_TYPE,
    Dataset,
)

MONTHLY_MEAN = "average_revenue_for_month"

_PARSERS = {
    TIME_TYPE: parsing.to_exact_time,
    ID_TYPE: parsing.to_id,
    MONEY_TYPE: parsing.to_amount,
    TEXT_TYPE: parsing.to_text,
}


def parse_field(dataset: Dataset, name: str) -> Column:
    """Parse a raw field to its declared type, returning null if it is missing or malformed."""
    return _PARSERS[dataset.fields[name]](col(name))


def typed(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace each dataset field with its parsed value, preserving all rows and other columns."""
    return raw.withColumns(
        {name: parse_field(dataset, name) for name in dataset.fields}
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the `month` number and `weekday` name of `datetime`."""
    return rows.withColumns(
        {"month": month(day_of()), "weekday": weekday_name(day_of())}
    )


def with_group_mean(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group mean of `value_col` as `output_col`; null for rows with a null key.

    Means are aggregated and joined back, since a window would put each group in a single task.
    """
    return _join_group_means(
        rows, _group_means(rows, keys, value_col, output_col), keys, output_col
    )


def with_monthly_mean(orders: DataFrame) -> DataFrame:
    """Add the mean revenue of all orders with the same `month` number, across all years."""
    orders = orders.drop(MONTHLY_MEAN)
    monthly_means = _group_means(orders, ["month"], "revenue", MONTHLY_MEAN)
    return _join_group_means(orders, broadcast(monthly_means), ["month"], MONTHLY_MEAN)


def enriched(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Add derived columns to parsed rows and select exactly the stored table's columns."""
    rows = with_calendar(rows)
    if MONTHLY_MEAN in dataset.added:
        rows = with_monthly_mean(rows)
    return rows.select(*dataset.columns)


def prepare_events(raw: DataFrame) -> DataFrame:
    """Parse raw events and add the month and weekday."""
    return enriched(typed(raw, EVENTS), EVENTS)


def prepare_orders(raw: DataFrame) -> DataFrame:
    """Parse raw orders and add the month, weekday and monthly mean revenue."""
    return enriched(typed(raw, ORDERS), ORDERS)


def get_latest_versions(
    rows: DataFrame, key: str, version_col: str = "line_no"
) -> DataFrame:
    """Deduplicate by `key`, keeping the highest `version_col`; versions must be unique per key.

    Unlike a ranking window, an aggregation reduces a hot key's rows before the shuffle.
    """
    latest_values = [
        max_by(name, version_col).alias(name) for name in rows.columns if name != key
    ]
    return rows.groupBy(key).agg(*latest_values).select(*rows.columns)


def _group_means(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    return rows.groupBy(*keys).agg(exact_mean(value_col).alias(output_col))


def _join_group_means(
    rows: DataFrame, means: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return rows.join(means, list(keys), "left").select(*rows.columns, output_col)
