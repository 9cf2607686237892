"""Data quality rules, violation reports and validation results.

Every check returns a report with the columns `REPORT_COLUMNS`. Reports can be unioned, stored and
evaluated. A failed `block` rule stops a job; a failed `warn` rule is only reported.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cartwheel.functions import parsing

log = logging.getLogger(__name__)

BLOCK = "block"
WARN = "warn"
REPORT_COLUMNS = ("dataset", "rule", "severity", "violations", "passed")
ROW_COUNT_KEY = "rows"


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level rule, violated where `broken` is true; a null result counts as passing.

    `field` names the column whose value is shown when violations are listed.
    """

    name: str
    severity: str
    broken: Column
    field: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in (BLOCK, WARN):
            raise ValueError(
                f"{self.name}: severity is {BLOCK} or {WARN}, not {self.severity}"
            )

    @property
    def violations(self) -> Column:
        """The aggregate expression that counts violating rows."""
        return count_if(self.broken)


@dataclass(frozen=True, eq=False)
class TableRule:
    """A table-level rule; `violations` is an aggregate or a constant."""

    name: str
    severity: str
    violations: Column


def not_null(column: str, severity: str = BLOCK) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"not_null_{column}", severity, col(column).isNull(), column)


def text_present(field: str, severity: str = BLOCK) -> Rule:
    """Require the raw field to be neither empty nor a missing-value placeholder."""
    return Rule(f"{field}_present", severity, parsing.is_missing(col(field)), field)


def text_in_range(
    field: str, min_value: float, max_value: float, severity: str = WARN
) -> Rule:
    """Require the raw field, if present, to be a number between `min_value` and `max_value`."""
    text = col(field)
    is_valid = parsing.is_missing(text) | parsing.is_number_between(
        text, min_value, max_value
    )
    return Rule(f"{field}_range", severity, ~is_valid, field)


def text_in_set(field: str, allowed: Sequence[str], severity: str = WARN) -> Rule:
    """Require the field to exactly match an allowed value; a missing value is a violation."""
    is_valid = coalesce(col(field).isin(*allowed), lit(False))
    return Rule(f"{field}_allowed", severity, ~is_valid, field)


def exact_time_format(field: str, severity: str) -> Rule:
    """Require the raw field, if present, to be a timestamp in the only format the loader accepts."""
    text = col(field)
    is_invalid = ~parsing.is_missing(text) & parsing.to_exact_time(text).isNull()
    return Rule(f"{field}_format", severity, is_invalid, field)


def all_of(name: str, rules: Iterable[Rule], severity: str = BLOCK) -> Rule:
    """Combine rules into one that counts a row once, however many of them it violates."""
    return Rule(name, severity, reduce(operator.or_, [rule.broken for rule in rules]))


def not_empty(severity: str = BLOCK) -> TableRule:
    """Require the table to have at least one row."""
    return TableRule("not_empty", severity, count("*") == 0)


def row_count_is(expected: int, severity: str = BLOCK) -> TableRule:
    """Require exactly `expected` rows; each extra or missing row is a violation."""
    return TableRule("row_count", severity, F.abs(count("*") - expected))


def missing_columns(rows: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required column names with no exact match in the schema. No data is read."""
    existing_columns = rows.columns
    return [name for name in required if name not in existing_columns]


def has_columns(
    rows: DataFrame, required: Iterable[str], severity: str = BLOCK
) -> TableRule:
    """Require the given columns to exist; each missing column is a violation."""
    return TableRule(
        "required_columns", severity, lit(len(missing_columns(rows, required)))
    )


def rule_report(
    rows: DataFrame,
    dataset: str,
    rules: Sequence[Rule | TableRule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the violations of all rules in one pass, returning one row per rule and `by` group.

    A grouped report also includes the `by` columns and each group's `row_count`.
    """
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.severity).alias("severity"),
            rule.violations.cast("bigint").alias("violations"),
        )
        for rule in rules
    ]
    violation_counts = rows.groupBy(*by).agg(
        count("*").alias("row_count"), array(*rule_structs).alias("findings")
    )
    return violation_counts.select(*by, "row_count", inline("findings")).select(
        lit(dataset).alias("dataset"),
        *by,
        "rule",
        "severity",
        *(["row_count"] if by else []),
        "violations",
        (col("violations") == 0).alias("passed"),
    )


class RuleObservation:
    """Counts `rows` and their rule violations during a write, avoiding a second pass.

    There must be no shuffle between the observation and the write: Spark counts final-stage tasks
    once, but counts upstream tasks again if their output is lost and recomputed.
    """

    def __init__(self, rows: DataFrame, rules: Iterable[Rule | TableRule] = ()):
        metrics = {
            rule.name: rule.violations.cast("bigint").alias(rule.name) for rule in rules
        }
        self._seen = Observation()
        self.rows = rows.observe(
            self._seen, count("*").alias(ROW_COUNT_KEY), *metrics.values()
        )

    @property
    def counts(self) -> dict[str, int]:
        """The row count (`ROW_COUNT_KEY`) and violations per rule. Blocks until the write finishes."""
        return self._seen.get


def violation_rows(
    rows: DataFrame, dataset: str, rules: Sequence[Rule], id_column: str = "line_no"
) -> DataFrame:
    """Return one row per input row and violated rule, with the field's text (null if missing)."""

    def build_violation(rule: Rule) -> Column:
        text = (col(rule.field) if rule.field else lit(None)).cast("string")
        violation = struct(
            lit(rule.name).alias("rule"), parsing.to_text(text).alias("found_text")
        )
        return when(rule.broken, violation)

    findings = rows.select(
        id_column, explode(array(*map(build_violation, rules))).alias("finding")
    )
    return findings.filter(col("finding").isNotNull()).select(
        lit(dataset).alias("dataset"), id_column, "finding.*"
    )


@dataclass(frozen=True, order=True)
class RuleFailure:
    """A failed rule and its violation count."""

    dataset: str
    rule: str
    severity: str
    violations: int

    def __str__(self) -> str:
        return f"{self.dataset}.{self.rule} ({self.violations})"


@dataclass(frozen=True)
class ValidationResult:
    """The overall result of a quality report."""

    failures: tuple[RuleFailure, ...] = ()

    @classmethod
    def of(cls, report: DataFrame) -> ValidationResult:
        """Evaluate a report. Only one row per failed rule is collected to the driver."""
        failed = report.filter(~col("passed")).groupBy("dataset", "rule", "severity")
        return cls(
            tuple(
                sorted(RuleFailure(*row) for row in failed.sum("violations").collect())
            )
        )

    @classmethod
    def of_counts(
        cls, dataset: str, rules: Iterable[Rule | TableRule], counts: Mapping[str, int]
    ) -> ValidationResult:
        """Evaluate the given rules using the counts from a `RuleObservation`."""
        failed = [rule for rule in rules if counts[rule.name]]
        return cls(
            tuple(
                sorted(
                    RuleFailure(dataset, r.name, r.severity, counts[r.name])
                    for r in failed
                )
            )
        )

    @property
    def blocking(self) -> tuple[RuleFailure, ...]:
        """The failures that stop a job."""
        return tuple(failure for failure in self.failures if failure.severity == BLOCK)

    @property
    def passed(self) -> bool:
        """Whether all blocking rules passed. Warnings are ignored."""
        return not self.blocking

    @property
    def clean(self) -> bool:
        """Whether all rules passed, including `warn` rules."""
        return not self.failures

    def enforce(self) -> None:
        """Raise `QualityError` if a blocking rule failed."""
        if self.blocking:
            raise QualityError(self.blocking)

    def log(self, subject: str) -> None:
        """Log a one-line validation summary for `subject`."""
        if self.clean:
            log.info("%s: all rules hold", subject)
        else:
            outcome = "passed with warnings" if self.passed else "blocked"
            log.warning(
                "%s %s: %s", subject, outcome, ", ".join(map(str, self.failures))
            )


def enforce(rows: DataFrame, dataset: str, rules: Sequence[Rule | TableRule]) -> None:
    """Validate the rows in one pass, raising `QualityError` with any failed blocking rules."""
    ValidationResult.of(rule_report(rows, dataset, rules)).enforce()


class QualityError(ValueError):
    """A non-retryable error raised when data violates a blocking rule."""

    def __init__(self, failures: Sequence[RuleFailure], message: str | None = None):
        self.failures = tuple(failures)
        super().__init__(message or "Blocked by " + ", ".join(map(str, failures)))
