"""Listings of the lines and ids that failed validation, so the producer can fix a delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartwheel.operators.combine import union_by_name
from cartwheel.operators.screening import (
    get_rejected_rows,
    validate_rows,
    mark_superseded_rows,
)
from cartwheel.quality.business import Expectations, business_rule_violations
from cartwheel.quality.duplicates import find_duplicate_order_ids
from cartwheel.quality.order_ids import (
    REPEATED_ORDER_ID,
    sold_order_ids,
    unmatched_order_ids,
)
from cartwheel.schema import EVENTS, ORDERS, Dataset


def unloadable_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows that would block a refresh, with their `line_no` and `reason`.

    For valid orders with a duplicate id, all but the last are listed, so the rest can be loaded.
    """
    validated_df = validate_rows(raw, dataset).withColumn("dataset", lit(dataset.name))
    if dataset.key:
        validated_df = mark_superseded_rows(
            REPEATED_ORDER_ID, validated_df, dataset.key
        )
    return get_rejected_rows(validated_df, "dataset", "line_no")


def _list_unloadable_rows(
    events: DataFrame, orders: DataFrame, _: Expectations
) -> DataFrame:
    return union_by_name(
        unloadable_rows(events, EVENTS), unloadable_rows(orders, ORDERS)
    )


def _list_unmatched_ids(
    events: DataFrame, orders: DataFrame, _: Expectations
) -> DataFrame:
    return unmatched_order_ids(
        sold_order_ids(events, EVENTS), sold_order_ids(orders, ORDERS)
    )


def _list_duplicate_ids(
    _events: DataFrame, orders: DataFrame, _: Expectations
) -> DataFrame:
    return find_duplicate_order_ids(orders)


# Each listing function takes the raw events and orders (with line numbers) and the expectations.
LISTINGS: dict[str, Callable[[DataFrame, DataFrame, Expectations], DataFrame]] = {
    "unloadable_rows": _list_unloadable_rows,
    "repeated_order_ids": _list_duplicate_ids,
    "unmatched_order_ids": _list_unmatched_ids,
    "rule_violations": business_rule_violations,
}
