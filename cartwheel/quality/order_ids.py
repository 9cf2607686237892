"""Reconciliation of purchase events and orders by order id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from cartwheel.functions.dates import day_of
from cartwheel.functions.events import is_event
from cartwheel.functions.parsing import to_id
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.lookup import lookup_join
from cartwheel.quality.rules import WARN, Rule, rule_report
from cartwheel.schema import DATASETS, EVENTS, ORDERS, PURCHASE, Dataset

ORDER_WITHOUT_PURCHASE = "order_without_purchase"
PURCHASE_WITHOUT_ORDER = "purchase_without_order"
REPEATED_ORDER_ID = "repeated_order_id"


def sold_order_ids(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the parsed `order_id` of each raw order or purchase event.

    Ids are cast to integers, so `102.0` in one file matches `102` in the other.
    """
    sales = raw if dataset is ORDERS else raw.filter(is_event(PURCHASE))
    return sales.select(to_id(col("order_id")).alias("order_id"))


def unmatched_order_ids(
    purchase_order_ids: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Return the parsed ids found only in purchases or only in orders, with their row counts."""
    combined_df = union_by_name(
        purchase_order_ids.select("order_id", lit(False).alias("is_order")),
        order_ids.select("order_id", lit(True).alias("is_order")),
    )
    counts = combined_df.groupBy("order_id").agg(
        count("order_id").alias("row_count"), count_if("is_order").alias("order_rows")
    )
    mismatch_type = when(col("order_rows") == 0, PURCHASE_WITHOUT_ORDER).when(
        col("order_rows") == col("row_count"), ORDER_WITHOUT_PURCHASE
    )
    return counts.select(
        "order_id", mismatch_type.alias("problem"), "row_count"
    ).filter(col("problem").isNotNull() & (col("row_count") > 0))


def has_counterpart(dataset: Dataset) -> Rule:
    """Return the warning rule that flags this dataset's ids in the `unmatched_order_ids` output."""
    mismatch_type = (
        ORDER_WITHOUT_PURCHASE if dataset is ORDERS else PURCHASE_WITHOUT_ORDER
    )
    return Rule(mismatch_type, WARN, col("problem") == mismatch_type)


def unmatched_report(purchase_order_ids: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Report the number of unmatched ids in each direction, as two warnings."""
    checks = list(map(has_counterpart, DATASETS))
    report = rule_report(
        unmatched_order_ids(purchase_order_ids, order_ids), EVENTS.name, checks
    )
    dataset_name = when(col("rule") == ORDER_WITHOUT_PURCHASE, ORDERS.name).otherwise(
        EVENTS.name
    )
    return report.withColumn("dataset", dataset_name)


def purchase_order_mismatch(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return typed purchases whose order has a different user, product or date, and which differ."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "order_id",
            col("datetime").alias(f"{prefix}_at"),
            col("user_id").alias(f"{prefix}_user_id"),
            col("product_id").alias(f"{prefix}_product_id"),
        )

    differences = concat_ws(
        ",",
        when(col("event_user_id") != col("order_user_id"), "user"),
        when(~col("event_product_id").eqNullSafe(col("order_product_id")), "product"),
        when(day_of("event_at") != day_of("order_at"), "date"),
    )
    purchases = prefix_columns(events.filter(is_event(PURCHASE)), "event")
    joined_df = lookup_join(purchases, prefix_columns(orders, "order"), "order_id")
    return joined_df.select(
        "order_id",
        "event_at",
        "order_at",
        "event_user_id",
        "order_user_id",
        "event_product_id",
        "order_product_id",
        differences.alias("differences"),
    ).filter(col("differences") != "")
