"""Post-load audit of a stored table. All audit rules are blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cartwheel.quality import rules
from cartwheel.quality.duplicates import find_duplicate_keys
from cartwheel.quality.rules import BLOCK, TableRule
from cartwheel.schema import Dataset


def audit_report(df: DataFrame, dataset: Dataset, input_row_count: int) -> DataFrame:
    """Audit a table for a row count mismatch, emptiness, missing columns, nulls and duplicate keys.

    A missing column is reported under `required_columns`, and its other rules are skipped.
    """
    actual_columns = df.columns
    checks = [
        rules.row_count_is(input_row_count),
        rules.not_empty(),
        rules.has_columns(df, dataset.columns),
        *[
            rules.not_null(name)
            for name in dataset.required_columns
            if name in actual_columns
        ],
    ]
    report = rules.rule_report(df, dataset.name, checks)
    if dataset.key not in actual_columns:
        return report
    unique_key_rule = TableRule(f"unique_{dataset.key}", BLOCK, count(dataset.key))
    duplicates_df = find_duplicate_keys(df, [dataset.key])
    return report.union(
        rules.rule_report(duplicates_df, dataset.name, [unique_key_rule])
    )
