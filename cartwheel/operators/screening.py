"""Validate raw rows and split them into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cartwheel.operators.prepare import enriched, typed
from cartwheel.schema import EXTRA_FIELDS_FLAG, Dataset

LOADED = "loaded"


def validate_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse rows, keeping the original text in a `raw` struct and adding a validation `outcome`.

    The outcome is `too_many_fields` for a record with more fields than its header, `bad_<field>`
    for the first required field that parses to null, and `loaded` otherwise.
    """
    errors = [
        when(col(name).isNull(), f"bad_{name}") for name in dataset.required_fields
    ]
    if EXTRA_FIELDS_FLAG in raw.columns:
        errors.insert(0, when(col(EXTRA_FIELDS_FLAG), "too_many_fields"))
    with_raw_text = raw.withColumn("raw", struct(*dataset.fields))
    return typed(with_raw_text, dataset).withColumn(
        "outcome", coalesce(*errors, lit(LOADED))
    )


def mark_superseded_rows(outcome: str, df: DataFrame, key: str) -> DataFrame:
    """Set `outcome` on valid rows that are superseded by a later valid line with the same `key`."""
    is_valid = col("outcome") == LOADED
    last_lines = df.filter(is_valid).groupBy(key).agg(F.max("line_no").alias("line_no"))
    # Join on the unique line number, since the key may be heavily skewed.
    marked = df.join(
        last_lines.select("line_no", lit(True).alias("last")), "line_no", "left"
    )
    updated_outcome = when(is_valid & col("last").isNull(), outcome).otherwise(
        col("outcome")
    )
    return marked.withColumn("outcome", updated_outcome).drop("last")


def clear_valid_raw_text(df: DataFrame) -> DataFrame:
    """Set `raw` to null on valid rows, since only quarantined rows need the original text."""
    return df.withColumn("raw", when(col("outcome") != LOADED, col("raw")))


def get_valid_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that passed validation, with the stored table's columns."""
    return enriched(df.filter(col("outcome") == LOADED), dataset)


def get_rejected_rows(df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the rejected rows with their original raw text and the rejection `reason`."""
    rejected = df.filter(col("outcome") != LOADED)
    return rejected.select(*lineage_cols, col("outcome").alias("reason"), "raw.*")
