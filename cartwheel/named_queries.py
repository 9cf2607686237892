"""Registry of named queries that run against a directory of the shop's tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cartwheel.customers import queries as customers
from cartwheel.journeys import queries as journeys
from cartwheel.models import queries as models
from cartwheel.plans import queries as plans
from cartwheel.quality import queries as quality
from cartwheel.reports import queries as reports
from cartwheel.sketches import queries as sketches

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (reports, quality, journeys, customers, sketches, models, plans)


def named_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
