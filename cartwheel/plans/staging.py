"""Staging: convert raw rows into a typed, validated table with derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.prepare import MONTHLY_MEAN, enriched, typed
from cartwheel.plans.loading import value_rules, write_table
from cartwheel.quality import gate, rules
from cartwheel.quality.rules import BLOCK, Rule, RuleObservation, ValidationResult
from cartwheel.schema import Dataset
from cartwheel.sources.deliveries import read_delivery
from cartwheel.sources.scratch import materialize
from cartwheel.sources.store import Draft, Store


def staging_rules() -> list[Rule]:
    """Return the rules that raw rows must pass to be staged.

    An invalid id or amount is cast to null and validated at load time. A timestamp in any other
    format is rejected here, since it means the source format changed and rows would be misdated.
    """
    return [rules.exact_time_format("datetime", BLOCK), gate.fits_header()]


def stage_table(draft: Draft, dataset: Dataset, raw_df: DataFrame) -> dict[str, int]:
    """Stage raw rows that have passed `staging_rules`, and return their `value_rules` counts.

    The rows are written in their final layout, so the load does not need to copy them.
    """
    counts = write_table(
        draft, dataset, _prepare_rows(raw_df, dataset), value_rules(dataset)
    )
    _check_staged(draft.read(dataset.name), dataset)
    return counts


def stage_file(store: Store, dataset: Dataset, path: str) -> DataFrame:
    """Overwrite the CSV `<root>/staged_<dataset>` from a raw CSV input, and return the staged rows.

    Violations are counted during a single write, which is only committed if validation passes.
    Raises `QualityError`, and leaves the previous staging CSV in place, if a check fails.
    """
    raw_df = read_delivery(store.spark, path, dataset)
    output_name = f"staged_{dataset.name}"
    gate.require_columns({dataset: raw_df})
    observation = RuleObservation(raw_df, staging_rules())
    with store.change() as draft:
        draft.export(output_name, _prepare_rows(observation.rows, dataset))
        ValidationResult.of_counts(
            dataset.name, staging_rules(), observation.counts
        ).enforce()
        _check_staged(draft.read(output_name), dataset)
    return draft.read(output_name)


def _prepare_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast and enrich the raw rows.

    The monthly mean needs an extra pass, so its input is materialized to avoid casting twice.
    """
    typed_df = typed(raw_df, dataset).select(*dataset.fields)
    return enriched(
        materialize(typed_df, "typed") if MONTHLY_MEAN in dataset.added else typed_df,
        dataset,
    )


def _check_staged(staged_df: DataFrame, dataset: Dataset) -> None:
    """Read back one row to verify that the output exists, is non-empty and has the derived columns."""
    not_empty_rule = rules.not_empty()
    columns_rule = rules.has_columns(staged_df, dataset.added)
    missing_columns = rules.missing_columns(staged_df, dataset.added)
    counts = {
        not_empty_rule.name: int(staged_df.isEmpty()),
        columns_rule.name: len(missing_columns),
    }
    ValidationResult.of_counts(
        dataset.name, [not_empty_rule, columns_rule], counts
    ).enforce()
