"""Column profiling, for inspecting values before a load casts the invalid ones to null."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)

from cartwheel.functions import parsing
from cartwheel.operators.prepare import parse_field
from cartwheel.schema import ID_TYPE, MONEY_TYPE, PAGES, FUNNEL_STEPS, Dataset

TIME_KINDS = ("missing", "exact", "readable", "unreadable")
CATEGORIES = {"event_name": FUNNEL_STEPS, "page": PAGES}

# Wide enough to hold any id or amount without losing precision.
_WIDE_DECIMAL_TYPE = "decimal(21,2)"


def numeric_profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each numeric column: counts of missing, parsed and unparseable values, min and max."""
    numeric_columns = [
        name
        for name, data_type in dataset.fields.items()
        if data_type in (ID_TYPE, MONEY_TYPE)
    ]
    parsed_df = raw.select(
        *[
            parsing.is_missing(col(name)).alias(f"{name}_missing")
            for name in numeric_columns
        ],
        *[
            parse_field(dataset, name).alias(f"{name}_value")
            for name in numeric_columns
        ],
    )

    def build_profile(name: str) -> Column:
        missing_count = count_if(f"{name}_missing")
        parsed_count = count(f"{name}_value")
        return struct(
            lit(name).alias("column_name"),
            missing_count.alias("missing_rows"),
            parsed_count.alias("converted_rows"),
            (count("*") - missing_count - parsed_count).alias("lost_rows"),
            F.min(f"{name}_value").cast(_WIDE_DECIMAL_TYPE).alias("lowest"),
            F.max(f"{name}_value").cast(_WIDE_DECIMAL_TYPE).alias("highest"),
        )

    return _aggregate_profiles(
        parsed_df, dataset, [build_profile(name) for name in numeric_columns]
    )


def time_profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row count and time range for each timestamp parse status in `TIME_KINDS`."""
    raw_timestamp = col("datetime")
    missing, exact, readable, unreadable = TIME_KINDS
    parse_status = (
        when(parsing.is_missing(raw_timestamp), missing)
        .when(col("time").isNull(), unreadable)
        .when(parsing.to_exact_time(raw_timestamp).isNull(), readable)
        .otherwise(exact)
    )
    parsed_df = raw.withColumn(
        "time", parsing.to_readable_time(raw_timestamp)
    ).withColumn("kind", parse_status)

    def build_profile(status: str) -> Column:
        timestamp = when(col("kind") == status, col("time"))
        return struct(
            lit(status).alias("kind"),
            count_if(col("kind") == status).alias("row_count"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )

    return _aggregate_profiles(
        parsed_df, dataset, [build_profile(status) for status in TIME_KINDS]
    )


def find_unknown_values(
    events: DataFrame, categories: Mapping[str, Sequence[str]] = CATEGORIES
) -> DataFrame:
    """Return values outside each column's allowed set, with occurrence stats and a suggested fix.

    The suggestion is the allowed value that matches after trimming spaces and lowercasing A to Z.
    """
    unknown_values = [
        when(
            ~col(name).isin(*allowed),
            struct(lit(name).alias("column_name"), col(name).alias("found_text")),
        )
        for name, allowed in categories.items()
    ]
    normalized = translate(
        trim("found_text"), string.ascii_uppercase, string.ascii_lowercase
    )
    suggestions = [
        when((col("column_name") == name) & normalized.isin(*allowed), normalized)
        for name, allowed in categories.items()
    ]
    return (
        events.filter(coalesce(*unknown_values).isNotNull())
        .select("user_id", "datetime", inline(array(*unknown_values)))
        .filter(col("column_name").isNotNull())
        .groupBy("column_name", "found_text")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("unique_users"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
        .withColumn("suggestion", coalesce(*suggestions))
    )


def _aggregate_profiles(
    df: DataFrame, dataset: Dataset, profiles: Sequence[Column]
) -> DataFrame:
    return df.agg(array(*profiles).alias("profiles")).select(
        lit(dataset.name).alias("dataset"), inline("profiles")
    )
