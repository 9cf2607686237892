"""Pre-load validation of uploaded files. Each check takes the raw lines read from an inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_if,
    get,
    size,
    when,
)

from cartwheel.functions.csv_fields import count_fields, split_fields
from cartwheel.operators.combine import union_by_name
from cartwheel.sources.inbox import upload_headers
from cartwheel.sources.lines import data_lines, headers
from cartwheel.sources.scratch import materialize


def header_report(lines: DataFrame) -> DataFrame:
    """Report the missing columns and the number of extra columns in each events or orders file."""
    extra_columns = F.filter("header", lambda name: ~array_contains("needs", name))
    return (
        upload_headers(lines)
        .filter(col("dataset").isNotNull())
        .select(
            "file_name",
            "dataset",
            array_join("lacking", ",").alias("missing_columns"),
            size(extra_columns).alias("extra_columns"),
            (size("lacking") == 0).alias("passed"),
        )
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Count each file's repeated headers and lines with fewer or more fields than the header.

    A file is `empty` if it has no data lines and `malformed` if any line has too many fields.
    Lines with too few fields can be padded.
    """
    file_headers = materialize(headers(lines), "headers")
    text, header = col("line_text"), col("header")
    field_count_diff = count_fields(text) - size(header)
    # Only split lines that could be a header: those starting with a quote or the first column name.
    is_header_candidate = text.startswith('"') | text.startswith(get(header, 0))
    line_stats = data_lines(lines, file_headers).select(
        "file_name",
        field_count_diff.alias("surplus"),
        (is_header_candidate & (split_fields(text) == header)).alias("repeats_header"),
    )
    status = (
        when(col("data_lines") == 0, "empty")
        .when(col("long_lines") > 0, "malformed")
        .otherwise("ok")
    )
    return (
        union_by_name(
            file_headers.select("file_name", size(header).alias("width")), line_stats
        )
        .groupBy("file_name")
        .agg(
            F.max("width").alias("header_fields"),
            count("surplus").alias("data_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
            count_if(col("surplus") > 0).alias("long_lines"),
            count_if("repeats_header").alias("repeated_headers"),
        )
        .withColumn("status", status)
    )
