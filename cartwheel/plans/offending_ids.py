"""Export the order ids that blocked a refresh or triggered a warning to CSV as part of the run."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartwheel.quality.duplicates import find_duplicate_keys
from cartwheel.quality.order_ids import (
    REPEATED_ORDER_ID,
    has_counterpart,
    unmatched_order_ids,
)
from cartwheel.quality.rules import BLOCK, WARN, Rule, RuleObservation
from cartwheel.schema import DATASETS
from cartwheel.sources.csv_files import read_typed_csv
from cartwheel.sources.filesystem import literal
from cartwheel.sources.store import Draft
from cartwheel.sources.tables import small_table

_LISTING_SCHEMA = "problem string, order_id bigint, severity string, row_count bigint"


class Listing(NamedTuple):
    """A problem, the number of affected `ids`, and the folder of CSV files (with headers) listing them all."""

    problem: str
    ids: int
    path: str

    def __str__(self) -> str:
        return f"{self.problem}: {self.ids} listed in {self.path}"


def write_unmatched_ids(
    draft: Draft, purchases: DataFrame, orders: DataFrame
) -> list[Listing]:
    """Export the typed order ids that appear in either purchases or orders, but not both."""
    unmatched_ids = unmatched_order_ids(purchases, orders).withColumn(
        "severity", lit(WARN)
    )
    return _write_listings(
        draft,
        "unmatched_order_ids",
        unmatched_ids,
        list(map(has_counterpart, DATASETS)),
    )


def write_duplicate_ids(draft: Draft, orders: DataFrame) -> list[Listing]:
    """Export the typed order ids that appear more than once in `orders`."""
    duplicate_ids = find_duplicate_keys(
        orders.dropna(subset="order_id"), ["order_id"]
    ).withColumns(
        {
            "problem": lit(REPEATED_ORDER_ID),
            "severity": lit(BLOCK),
            "row_count": col("copies"),
        }
    )
    return _write_listings(
        draft,
        "repeated_order_ids",
        duplicate_ids,
        [Rule(REPEATED_ORDER_ID, BLOCK, lit(True))],
    )


def read_listings(spark: SparkSession, listings: Sequence[Listing]) -> DataFrame:
    """Read each listed `problem` and `order_id`, with its `severity` and the id's `row_count`."""
    paths = sorted({literal(listing.path) for listing in listings})
    if not paths:
        return small_table(spark, [], _LISTING_SCHEMA)
    return read_typed_csv(spark, paths, StructType.fromDDL(_LISTING_SCHEMA))


def _write_listings(
    draft: Draft, name: str, offending_ids: DataFrame, rules: Sequence[Rule]
) -> list[Listing]:
    observation = RuleObservation(
        offending_ids.select(*StructType.fromDDL(_LISTING_SCHEMA).names), rules
    )
    draft.export(name, observation.rows)
    (path,), counts = draft.paths(name), observation.counts
    return [
        Listing(rule.name, counts[rule.name], path)
        for rule in rules
        if counts[rule.name]
    ]
