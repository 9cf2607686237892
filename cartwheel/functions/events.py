"""Expressions over event names. Matching is always exact, including case and whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from cartwheel.schema import FUNNEL_STEPS


def is_event(*names: str) -> Column:
    """Return true for events with one of the given names."""
    return col("event_name").isin(*names)


def count_column_names(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    """Return the name of each funnel step's count column, e.g. `views` for `view`."""
    return [f"{step}s" for step in steps]


def step_counts(steps: Sequence[str] = FUNNEL_STEPS) -> list[Column]:
    """Return one event count aggregate per funnel step."""
    return [
        count_if(is_event(step)).alias(name)
        for step, name in zip(steps, count_column_names(steps))
    ]
