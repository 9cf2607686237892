"""Entry points that run the data quality checks on a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.combine import union_by_name
from cartwheel.operators.prepare import typed
from cartwheel.quality import (
    business,
    duplicates,
    listings,
    monitoring,
    order_ids,
    profiles,
    uploads,
)
from cartwheel.quality.rules import ValidationResult
from cartwheel.schema import DATASETS
from cartwheel.sources import tables
from cartwheel.sources.scratch import materialize


def business_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Warn about invalid formats, ranges, names and order ids in the new delivery."""
    return _check_report(
        business.business_rule_report(*tables.read_raw_delivery(spark, folder)),
        "The delivery",
    )


def rule_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List each line of the new delivery that violates a business rule, with the invalid value."""
    return business.business_rule_violations(*tables.read_raw_delivery(spark, folder))


def unloadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw line of the new delivery that would block a refresh, with the reason."""
    return union_by_name(
        *map(
            listings.unloadable_rows, tables.read_raw_delivery(spark, folder), DATASETS
        )
    )


def custom_rules_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the shop's custom rules on the stored tables, grouped by delivery date."""
    report = business.rules_by_delivery(
        *tables.read_shop_tables(spark, folder), *business.stored_row_rules()
    )
    return _check_report(report, "The stored tables")


def unmatched_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the export's orders without a purchase event, and its purchases without an order."""
    ids_from_events, ids_from_orders = map(
        order_ids.sold_order_ids, tables.export(spark, folder), DATASETS
    )
    return order_ids.unmatched_order_ids(ids_from_events, ids_from_orders)


def purchase_order_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """List stored purchases whose order has a different user, product or date."""
    return order_ids.purchase_order_mismatch(*tables.read_shop_tables(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate order ids in the new delivery, as exact duplicates or conflicting versions."""
    return duplicates.find_duplicate_order_ids(tables.order_intake(spark, folder))


def repeated_events(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate stored events, which inflate views and revenue."""
    return duplicates.find_duplicate_events(tables.shop_events(spark, folder))


def numeric_coercion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ids and amounts in the new delivery that a load would coerce to null."""
    return union_by_name(
        *map(
            profiles.numeric_profile, tables.read_raw_delivery(spark, folder), DATASETS
        )
    )


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the new delivery's timestamps by how well they parse."""
    return union_by_name(
        *map(profiles.time_profile, tables.read_raw_delivery(spark, folder), DATASETS)
    )


def unknown_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """List unrecognized event names and pages in the stored events, with the likely intended value."""
    return profiles.find_unknown_values(tables.shop_events(spark, folder))


def csv_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the required columns missing from each uploaded file's header."""
    return uploads.header_report(tables.inbox_lines(spark, folder))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded files that are empty or whose field counts do not match their header."""
    return uploads.file_audit(tables.inbox_lines(spark, folder))


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many days it takes for all of a day's events and orders to arrive."""
    return union_by_name(
        *map(monitoring.delivery_lags, tables.read_shop_tables(spark, folder), DATASETS)
    )


def daily_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a drop or spike in a funnel step's volume suggests a tracking problem."""
    return monitoring.volume_alerts(tables.shop_events(spark, folder))


def replacement_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the export with the stored tables it would replace, by month."""
    incoming = map(typed, tables.export(spark, folder), DATASETS)
    stored = tables.read_shop_tables(spark, folder)
    return union_by_name(
        *map(monitoring.replacement_preview, stored, incoming, DATASETS)
    )


def _check_report(report: DataFrame, subject: str) -> DataFrame:
    report = materialize(report, "report")
    ValidationResult.of(report).log(subject)
    return report
