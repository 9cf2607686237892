"""Read and write UTF-8 CSV with a header row, escaping embedded quotes as `""`."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.schema import TIME_FORMAT

# These options round-trip any string losslessly, including whitespace and backslashes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "timestampNTZFormat": TIME_FORMAT,
}

# Multiline CSV is not splittable (one task reads each file), so cap the rows per part file.
ROWS_PER_PART = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write part files with headers to a new directory. Nulls are empty; empty strings are `""`."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_PART).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str | Sequence[str], schema: StructType, **options
) -> DataFrame:
    """Read the output of `write_csv`, distinguishing nulls from empty strings."""
    # Spark also reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST", nullValue=uuid4().hex, **options
    )
    return reader.schema(schema).csv(path)
