"""Line-level CSV parsing on DataFrames of `file_name`, `line_no` and `line_text`.

Spark's CSV reader applies one file's header to all files and does not expose line numbers. This
module joins each line to the header of its own file instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    left,
    length,
    monotonically_increasing_id,
    regexp_replace,
    size,
    trim,
    when,
    xxhash64,
)

from cartwheel.functions import csv_fields
from cartwheel.functions.windows import cumulative_frame
from cartwheel.operators.combine import broadcast_if_small
from cartwheel.schema import EXTRA_FIELDS_FLAG
from cartwheel.sources.scratch import materialize

_LINE_KEY = ["file_name", "line_no"]


def with_line_numbers(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Assign 1-based line numbers within each file of a text scan.

    The scan is materialized because file splits depend on the core count, so rescanning after an
    executor is added or lost would change the row IDs. Lines are not shuffled: row IDs are
    consecutive within a block, so only a per-block offset needs to be computed.
    """
    path = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    scan = text_df.select(
        file_name.alias("file_name"),
        path.alias("path"),
        start.alias("start"),
        xxhash64(path, start).alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line_text"),
    )
    lines = materialize(scan, "lines")
    file_window = Window.partitionBy("file_name").orderBy("path", "start")
    offset = F.sum("lines").over(cumulative_frame(file_window)) - col("last_row")
    block_offsets = (
        lines.groupBy("file_name", "path", "start", "block")
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .select("block", offset.alias("shift"))
    )
    return lines.join(
        broadcast_if_small(materialize(block_offsets, "blocks")), "block"
    ).select("file_name", (col("row") + col("shift")).alias("line_no"), "line_text")


def strip_carriage_returns(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return left by CRLF line endings."""
    text = col("line_text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines.withColumn("line_text", stripped)


def headers(lines: DataFrame) -> DataFrame:
    """Extract each file's `header` fields and `header_line` from its first non-blank line."""
    first_line_no = F.min(when(_is_not_blank(), col("line_no"))).alias("line_no")
    keys = materialize(lines.groupBy("file_name").agg(first_line_no), "starts")
    candidates = lines.filter(col("line_no") <= keys.agg(F.max("line_no")).scalar())
    text = regexp_replace("line_text", rf"\A{csv_fields.BYTE_ORDER_MARK}", "")
    return keys.join(
        candidates.join(keys, _LINE_KEY, "left_semi"), _LINE_KEY, "left"
    ).select(
        "file_name",
        coalesce(csv_fields.split_fields(text), array()).alias("header"),
        col("line_no").alias("header_line"),
    )


def data_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, joined to that header.

    Pass materialized headers so that Spark has size statistics. It can then broadcast them if they
    are small, or otherwise split the skewed shuffle partitions of a very large file.
    """
    is_after_header = col("line_no") > col("header_line")
    return (
        lines.filter(_is_not_blank())
        .join(file_headers, "file_name")
        .filter(is_after_header)
    )


def with_field_positions(file_headers: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each header's field positions and field count, as required by `with_fields`.

    Duplicate column names resolve to the first occurrence.
    """
    positions = [array_position("header", name).cast("int") - 1 for name in names]
    return file_headers.withColumns(
        {"_positions": array(*positions), "_width": size("header")}
    )


def with_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a string column per name, and `EXTRA_FIELDS_FLAG` to mark records with too many fields.

    `records` must already be joined to the output of `with_field_positions` for the same names.
    Fields missing from the header or from a short record are null.
    """
    columns = {
        name: csv_fields.unquote(get("_fields", col("_positions")[index]))
        for index, name in enumerate(names)
    }
    split_df = records.withColumn(
        "_fields", csv_fields.split_raw_fields(col("line_text"))
    )
    return split_df.withColumns(
        {**columns, EXTRA_FIELDS_FLAG: size("_fields") > col("_width")}
    )


def _is_not_blank() -> Column:
    return trim("line_text") != ""
