"""Business rules for raw deliveries. They only warn, and never fail a job or drop a row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartwheel import schema
from cartwheel.functions.dates import day_of
from cartwheel.functions.events import is_event
from cartwheel.functions.parsing import is_missing
from cartwheel.operators.combine import union_by_name
from cartwheel.quality import order_ids, rules
from cartwheel.quality.rules import BLOCK, WARN, Rule
from cartwheel.schema import DATASETS, EVENTS, ORDERS, PURCHASE, Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectations:
    """Expected ranges and allowed values for a delivery. Ranges are inclusive."""

    user_ids: tuple[float, float] = schema.USER_ID_RANGE
    product_ids: tuple[float, float] = schema.PRODUCT_ID_RANGE
    revenue: tuple[float, float] = schema.REVENUE_RANGE
    event_names: Sequence[str] = schema.FUNNEL_STEPS
    pages: Sequence[str] = schema.PAGES

    def row_rules(self, dataset: Dataset) -> list[Rule]:
        """Return the row-level rules for the dataset's raw data."""
        if dataset is ORDERS:
            return [
                rules.text_present("datetime", WARN),
                rules.text_in_range("revenue", *self.revenue),
            ]
        has_unexpected_order_id = ~is_missing(col("order_id")) & ~col(
            "event_name"
        ).eqNullSafe(PURCHASE)
        return [
            rules.exact_time_format("datetime", WARN),
            rules.text_in_range("user_id", *self.user_ids),
            rules.text_in_range("product_id", *self.product_ids),
            rules.text_in_set("event_name", self.event_names),
            rules.text_in_set("page", self.pages),
            Rule(
                "order_id_only_on_purchase", WARN, has_unexpected_order_id, "order_id"
            ),
        ]


DEFAULT_EXPECTATIONS = Expectations()


def business_rule_report(
    events: DataFrame, orders: DataFrame, expected: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Report violation counts for every rule on both raw inputs, including unmatched order ids.

    A missing column adds a `required_columns` warning and is treated as null in every row.
    """
    reports, order_id_dfs = [], []
    for dataset, raw_df in zip(DATASETS, (events, orders)):
        checks = expected.row_rules(dataset)
        missing_columns = rules.missing_columns(raw_df, dataset.fields)
        if missing_columns:
            log.warning(
                "%s lacks the columns %s", dataset.name, ", ".join(missing_columns)
            )
            checks = [rules.has_columns(raw_df, dataset.fields, WARN), *checks]
            raw_df = raw_df.withColumns(
                {name: lit(None).cast("string") for name in missing_columns}
            )
        reports.append(rules.rule_report(raw_df, dataset.name, checks))
        order_id_dfs.append(order_ids.sold_order_ids(raw_df, dataset))
    return union_by_name(*reports, order_ids.unmatched_report(*order_id_dfs))


def business_rule_violations(
    events: DataFrame, orders: DataFrame, expected: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Return each line that violates a rule, with the offending value, for the producer to fix."""
    return union_by_name(
        rules.violation_rows(events, EVENTS.name, expected.row_rules(EVENTS)),
        rules.violation_rows(orders, ORDERS.name, expected.row_rules(ORDERS)),
    )


def stored_row_rules() -> tuple[list[Rule], list[Rule]]:
    """Return the rules monitored on the stored events and orders, respectively."""
    not_from_future = Rule("not_from_future", WARN, day_of() > col("delivered_on"))
    event_rules = [
        Rule(
            "purchase_has_order_id", WARN, is_event(PURCHASE) & col("order_id").isNull()
        ),
        Rule(
            "product_id_range",
            WARN,
            ~col("product_id").between(*schema.PRODUCT_ID_RANGE),
        ),
        not_from_future,
    ]
    return event_rules, [
        not_from_future,
        Rule("revenue_positive", BLOCK, col("revenue") <= 0),
    ]


def rules_by_delivery(
    events: DataFrame,
    orders: DataFrame,
    event_rules: Sequence[Rule],
    order_rules: Sequence[Rule],
) -> DataFrame:
    """Evaluate the given rules on the stored tables by delivery date, to show when a rule failed."""
    validation_targets = [(EVENTS, events, event_rules), (ORDERS, orders, order_rules)]
    return union_by_name(
        *[
            rules.rule_report(df, dataset.name, checks, by=["delivered_on"])
            for dataset, df, checks in validation_targets
            if checks
        ]
    )
