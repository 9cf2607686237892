"""Quality gate that validates a raw delivery before it enters the pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, coalesce, col, lit, size, when

from cartwheel.functions.parsing import to_readable_time, to_text
from cartwheel.operators.combine import union_by_name
from cartwheel.quality import rules
from cartwheel.quality.rules import (
    BLOCK,
    RuleFailure,
    QualityError,
    Rule,
    ValidationResult,
)
from cartwheel.schema import DATASETS, EVENTS, ORDERS, EXTRA_FIELDS_FLAG, Dataset
from cartwheel.session import run_concurrently
from cartwheel.sources.deliveries import (
    read_delivery_records,
    parse_named_fields,
    read_delivery,
)
from cartwheel.sources.records import MalformedCsv
from cartwheel.sources.scratch import materialize

# Values that are present but invalid pass the gate, and are caught after type casting.
_NON_NULL_FIELDS = {EVENTS: ("user_id", "event_name", "page"), ORDERS: ("revenue",)}


def require_columns(inputs: dict[Dataset, DataFrame]) -> None:
    """Raise a `QualityError` listing all required columns missing from the inputs, if any."""
    missing = {
        d.name: rules.missing_columns(raw_df, d.fields) for d, raw_df in inputs.items()
    }
    missing = {dataset: columns for dataset, columns in missing.items() if columns}
    if missing:
        raise QualityError(
            [
                RuleFailure(name, "required_columns", BLOCK, len(missing[name]))
                for name in missing
            ],
            "; ".join(
                f"{name} lacks the columns {', '.join(missing[name])}"
                for name in missing
            ),
        )


def open_delivery(
    spark: SparkSession, events_path: str, orders_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw events and orders CSVs, checking that both exist and have the required columns."""
    events, orders = run_concurrently(
        spark,
        partial(read_delivery, spark, events_path, EVENTS),
        partial(read_delivery, spark, orders_path, ORDERS),
    )
    require_columns({EVENTS: events, ORDERS: orders})
    return events, orders


def read_well_formed(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a CSV input's fields as strings, with missing values as null.

    Raises `MalformedCsv`, with the file and line number, for malformed quoting, a header with a
    missing column, or a record with more fields than its header.
    """
    records = read_delivery_records(spark, path, dataset)
    raw_df = parse_named_fields(records)
    if missing_columns := rules.missing_columns(raw_df, dataset.fields):
        invalid_headers = records.headers.filter(
            size(array_except(lit(missing_columns), "header")) > 0
        )
        (line_no,) = invalid_headers.agg(F.min("header_line")).first()
        message = f"the header lacks the columns {', '.join(missing_columns)}"
        raise (
            records.fault_at(line_no, message)
            if line_no
            else MalformedCsv(dataset.name, path, 1, message)
        )
    (line_no,) = raw_df.filter(col(EXTRA_FIELDS_FLAG)).agg(F.min("line_no")).first()
    if line_no:
        raise records.fault_at(line_no, "a record has more fields than the header")
    return raw_df.select(*[to_text(col(name)).alias(name) for name in dataset.fields])


def raw_value_rules(dataset: Dataset) -> list[Rule]:
    """Return the gate's rules: a parseable timestamp, the values reports need, and no extra fields."""
    is_unparseable = to_readable_time(col("datetime")).isNull()
    return [
        Rule("datetime_readable", BLOCK, is_unparseable, "datetime"),
        *map(rules.text_present, _NON_NULL_FIELDS[dataset]),
        fits_header(),
    ]


def fits_header() -> Rule:
    """Return a rule rejecting records with more fields than the header, which misaligns columns."""
    return Rule("fits_header", BLOCK, col(EXTRA_FIELDS_FLAG))


def raw_value_report(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the quality gate report for a raw delivery, with the `column_name` each rule checks."""
    reports = []
    for dataset, raw_df in zip(DATASETS, (events, orders)):
        checks = raw_value_rules(dataset)
        column_name = coalesce(
            *[when(col("rule") == rule.name, rule.field) for rule in checks]
        )
        report = rules.rule_report(raw_df, dataset.name, checks)
        reports.append(report.withColumn("column_name", column_name))
    return union_by_name(*reports)


def validate_delivery(
    spark: SparkSession, events_path: str, orders_path: str
) -> tuple[DataFrame, ValidationResult]:
    """Validate both CSV inputs, and return per-column violation counts and the overall result."""
    report = materialize(
        raw_value_report(*open_delivery(spark, events_path, orders_path)), "gate"
    )
    column_report = report.select(
        "dataset", "column_name", "violations", "passed"
    ).dropna()
    return column_report, ValidationResult.of(report)
