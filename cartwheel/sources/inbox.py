"""Read an inbox directory of CSV uploads with varying headers. Multiline fields are unsupported."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    lit,
    replace,
    transform,
    url_decode,
    when,
)

from cartwheel.functions.csv_fields import count_fields
from cartwheel.functions.parsing import to_text
from cartwheel.schema import DATASETS, Dataset
from cartwheel.session import run_concurrently
from cartwheel.sources import filesystem
from cartwheel.sources.lines import (
    data_lines,
    headers,
    with_line_numbers,
    with_fields,
    with_field_positions,
    strip_carriage_returns,
)
from cartwheel.sources.scratch import materialize
from cartwheel.sources.tables import small_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InboxScan:
    """Result of an inbox scan: parsed records, skipped files and lines with too many fields."""

    records: DataFrame
    skipped_files: DataFrame
    long_lines: DataFrame


def scan_inbox(spark: SparkSession, folder: str) -> InboxScan:
    """Parse a directory of uploads by header, logging a warning if files or lines are skipped."""
    scan = scan_by_header(read_uploads(spark, folder))
    skipped_counts = run_concurrently(
        spark, scan.skipped_files.count, scan.long_lines.count
    )
    if any(skipped_counts):
        log.warning(
            "%s: skipped %d files and %d over-long lines", folder, *skipped_counts
        )
    return scan


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all uploads in a directory as numbered lines.

    Uploads are either all plain files or all `file_name=<name>` partitions, with part files ordered
    by name. A zero-byte file yields one empty line, so it is reported like any other blank file.
    """
    filesystem.require_path(spark, folder)
    text_df = spark.read.text(folder, lineSep="\n")
    if "file_name" in text_df.columns:
        file_name = F.col("file_name").cast("string")
    else:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    empty_files = [
        (file, "")
        for file, size in filesystem.child_sizes(spark, folder).items()
        if size == 0 and not file.startswith(("_", "."))
    ]
    return strip_carriage_returns(with_line_numbers(text_df, file_name)).unionByName(
        small_table(spark, empty_files, "file_name string, line_text string"),
        allowMissingColumns=True,
    )


def upload_headers(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return each file's header, `dataset`, and expected (`needs`) and missing (`lacking`) columns.

    Files are matched to datasets by file name prefix, e.g. `events_0042.csv`.
    """
    matchers = [(d, F.col("file_name").startswith(f"{d.name}_")) for d in datasets]
    dataset = coalesce(*[when(is_match, d.name) for d, is_match in matchers])
    expected = coalesce(
        *[when(is_match, lit(list(d.fields))) for d, is_match in matchers]
    )
    return headers(lines).withColumns(
        {
            "dataset": dataset,
            "needs": expected,
            "lacking": array_except(expected, "header"),
        }
    )


def scan_by_header(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> InboxScan:
    """Align all files to a common schema of string columns, matching columns by name.

    Extra columns are dropped; missing values and missing trailing fields become null. Skips files
    that match no dataset, files with missing columns, and lines with more fields than their header.
    """
    files = materialize(upload_headers(lines, datasets), "headers")
    is_valid = F.col("dataset").isNotNull() & (F.size("lacking") == 0)
    masked_header = transform(
        "header", lambda col: when(array_contains("needs", col), col)
    )
    names = list(dict.fromkeys(name for dataset in datasets for name in dataset.fields))
    layouts = with_field_positions(
        files.filter(is_valid).withColumn("header", masked_header), names
    )
    parsed = with_fields(data_lines(lines, layouts), names)
    has_no_extra_fields = count_fields(F.col("line_text")) <= F.size("header")
    return InboxScan(
        records=parsed.filter(has_no_extra_fields).select(
            "file_name",
            "dataset",
            *[to_text(F.col(name)).alias(name) for name in names],
        ),
        skipped_files=files.filter(~is_valid).select(
            "file_name", "dataset", array_join("lacking", ",").alias("missing_columns")
        ),
        long_lines=parsed.filter(~has_no_extra_fields).select(
            "file_name", "line_no", "line_text"
        ),
    )
