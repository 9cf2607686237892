"""Test data quality rules, validation results and audits."""

import pytest
from pyspark.sql.functions import col, lit

from cartwheel.operators.prepare import prepare_orders
from cartwheel.quality import business, gate, monitoring
from cartwheel.quality.audit import audit_report
from cartwheel.quality.rules import BLOCK, WARN, QualityError, Rule, ValidationResult
from cartwheel.schema import EVENTS, ORDERS
from tests.deliveries import (
    CLEAN_EVENTS,
    CLEAN_ORDERS,
    FAULTY_EVENTS,
    FAULTY_ORDERS,
    write_delivery,
)
from tests.support import (
    make_timestamp,
    make_date,
    make_event,
    create_events_df,
    make_order,
    create_orders_df,
    create_raw_df,
    rows,
)


def broken(report):
    return {
        failure.rule: failure.violations
        for failure in ValidationResult.of(report).failures
    }


def test_quality_gate_counts_violations_per_column_and_blocks(spark, tmp_path):
    report, result = gate.validate_delivery(
        spark, *write_delivery(tmp_path, FAULTY_EVENTS, FAULTY_ORDERS)
    )
    assert rows(report.drop("passed")) == [
        ("events", "datetime", 1),
        ("events", "event_name", 1),
        ("events", "page", 1),
        ("events", "user_id", 1),
        ("orders", "datetime", 2),
        ("orders", "revenue", 1),
    ]
    with pytest.raises(QualityError, match=r"orders.datetime_readable \(2\)"):
        result.enforce()


@pytest.mark.parametrize("ending", ['"pdp,1,', 'pdp,"1,', 'pdp,1,"7'])
def test_unclosed_quote_spanning_later_lines_is_rejected(spark, tmp_path, ending):
    # The malformed line is synthetic test data.
    events = f"2023-01-01 08:00:00,1,view,{ending}\n{CLEAN_EVENTS * 100}"
    with pytest.raises(
        QualityError, match="line 2: a quoted field is never closed"
    ) as exc_info:
        gate.validate_delivery(spark, *write_delivery(tmp_path, events))
    assert [failure.rule for failure in exc_info.value.failures] == ["well_formed_csv"]


def test_business_rules_only_warn(spark):
    report = business.business_rule_report(
        create_raw_df(spark, EVENTS, FAULTY_EVENTS),
        create_raw_df(spark, ORDERS, FAULTY_ORDERS),
    )
    assert ValidationResult.of(report).passed
    assert broken(report) == {
        "datetime_format": 2,
        "user_id_range": 2,
        "product_id_range": 2,
        "event_name_allowed": 2,
        "page_allowed": 2,
        "order_id_only_on_purchase": 2,
        "purchase_without_order": 1,
        "datetime_present": 1,
        "revenue_range": 2,
        "order_without_purchase": 3,
    }


def test_missing_columns_warn_and_expectations_are_configurable(spark):
    report = business.business_rule_report(
        create_raw_df(spark, EVENTS, CLEAN_EVENTS).drop("product_id", "datetime"),
        create_raw_df(spark, ORDERS, CLEAN_ORDERS),
        business.Expectations(user_ids=(1, 5)),
    )
    assert ValidationResult.of(report).passed
    assert broken(report) == {"required_columns": 2, "user_id_range": 2}


def test_custom_rules_fail_validation_only_at_block_severity(spark):
    events = create_events_df(
        spark, [make_event(make_timestamp(days=n)) for n in range(3)]
    )
    orders = create_orders_df(spark, [make_order(1, revenue="0")])
    event_rules = [
        Rule("noisy", WARN, lit(True)),
        Rule("unknown", BLOCK, col("product_id") > 1),
    ]
    order_rules = [Rule("free", BLOCK, col("revenue") == 0)]
    result = ValidationResult.of(
        business.rules_by_delivery(events, orders, event_rules, [])
    )
    assert result.passed and list(map(str, result.failures)) == ["events.noisy (3)"]
    assert not ValidationResult.of(
        business.rules_by_delivery(events, orders, event_rules, order_rules)
    ).passed
    with pytest.raises(ValueError, match="severity"):
        Rule("odd", "fatal", lit(True))


def test_audit_detects_missing_rows_and_columns(spark):
    orders = prepare_orders(create_raw_df(spark, ORDERS, CLEAN_ORDERS))
    assert broken(audit_report(orders, ORDERS, 6)) == {}
    missing_columns_df = orders.drop("weekday", "order_id")
    assert broken(audit_report(missing_columns_df, ORDERS, 9)) == {
        "row_count": 3,
        "required_columns": 2,
    }
    assert broken(audit_report(orders.limit(0), ORDERS, 0)) == {"not_empty": 1}


def test_day_without_events_triggers_volume_alert(spark):
    baseline_events = [
        make_event(make_timestamp(days=n)) for n in range(40) if n != 30
    ] * 20
    alerts = monitoring.volume_alerts(
        create_events_df(
            spark, baseline_events + [make_event(make_timestamp(days=35), "add")] * 5
        )
    )
    assert rows(alerts) == [
        (make_date(30), "view", 0, 20.0, "low"),
        (make_date(35), "add", 5, 0.0, "high"),
    ]
