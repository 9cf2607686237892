"""Compact the small files that deliveries leave in the events table into a few files per month."""

from __future__ import annotations

from itertools import dropwhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from cartwheel.functions.dates import day_of, year_month_label
from cartwheel.functions.ratios import coalesce_zero, integer_divide
from cartwheel.functions.windows import preceding_frame
from cartwheel.operators.combine import broadcast_if_small
from cartwheel.quality import rules
from cartwheel.schema import EVENTS
from cartwheel.sources.filesystem import parent_paths
from cartwheel.sources.scratch import materialize, scratch_scope
from cartwheel.sources.store import Snapshot, Store

ROWS_PER_FILE = 10_000_000


class CompactionResult(NamedTuple):
    """The number of files replaced. `left` lists those not deleted because earlier runs wrote them."""

    replaced_files: int
    left: list[str]


def compact_events(
    store: Store, rows_per_file: int = ROWS_PER_FILE
) -> CompactionResult:
    """Rewrite calendar months that have too many files, oversized files or files spanning months.

    A month may have up to twice the minimum number of files without being rewritten, so a second
    run is a no-op. The new files atomically replace the old ones after their row count is
    validated. Old files are then deleted only if this process wrote them.
    """
    table_name = EVENTS.name
    with scratch_scope():
        file_day_counts = (
            read_events_with_file_metadata(store.current())
            .groupBy("_file", day_of().alias("day"))
            .count()
        )
        file_day_counts = materialize(
            file_day_counts.withColumn("year_month", year_month_label(col("day"))),
            "files",
        )
        months_to_compact = _find_months_to_compact(file_day_counts, rows_per_file)
        if not months_to_compact:
            return CompactionResult(0, [])
        needs_compaction = col("year_month").isin(months_to_compact)
        files = file_day_counts.select("_file", needs_compaction).distinct().collect()
        replaced_files = sorted(
            unquote(file) for file, needs_rewrite in files if needs_rewrite
        )
        retained_files = sorted(
            unquote(file) for file, needs_rewrite in files if not needs_rewrite
        )

        with store.change() as draft:
            table = draft.tables[table_name]
            draft.amend(
                table_name,
                folders=entries(
                    replaced_files, others=retained_files, before=table.folders
                ),
            )
            day_offsets = materialize(
                _compute_day_offsets(
                    file_day_counts.filter(needs_compaction), rows_per_file
                ),
                "days",
            )
            row_count, num_partitions = day_offsets.agg(
                F.sum("_rows"), F.max("_parts_so_far")
            ).first()
            events_with_offsets = read_events_with_file_metadata(draft).join(
                broadcast_if_small(day_offsets), day_of() == col("_date")
            )
            compacted = events_with_offsets.repartitionById(
                num_partitions, _partition_id()
            ).select(*draft.read(table_name).columns)
            draft.replace(
                table_name, compacted, table.layout, maxRecordsPerFile=rows_per_file
            )
            rules.enforce(
                draft.read(table_name), table_name, [rules.row_count_is(row_count)]
            )
            retained_paths = entries(
                retained_files, others=replaced_files, before=table.folders
            )
            draft.amend(
                table_name, folders=[*retained_paths, *draft.tables[table_name].folders]
            )
    return CompactionResult(len(replaced_files), store.free_replaced())


def get_monthly_file_stats(snapshot: Snapshot, *extra_aggs: Column) -> DataFrame:
    """Return the event count, `extra_aggs`, file count and maximum rows per file by `year_month`."""
    events = read_events_with_file_metadata(snapshot).withColumn(
        "year_month", year_month_label(day_of())
    )
    row_stats = events.groupBy("year_month").agg(
        count("*").alias("row_count"), *extra_aggs
    )
    files_by_month = events.groupBy("year_month", "_file").count().groupBy("year_month")
    file_stats = files_by_month.agg(
        count("*").alias("file_count"), F.max("count").alias("largest_file_rows")
    )
    return row_stats.join(file_stats, "year_month")


def read_events_with_file_metadata(snapshot: Snapshot) -> DataFrame:
    """Read events with `_file` (path relative to the table folder) and `_row` (index in that file)."""
    events = snapshot.scan(EVENTS.name, snapshot.paths(EVENTS.name))
    depth = len(snapshot.tables[EVENTS.name].layout.partition_by) + 2
    relative_path = substring_index("_metadata.file_path", "/", -depth)
    return events.withColumns(
        {"_file": relative_path, "_row": col("_metadata.row_index")}
    )


def _find_months_to_compact(
    file_day_counts: DataFrame, rows_per_file: int
) -> list[str]:
    file_month_counts = file_day_counts.groupBy("_file", "year_month").agg(
        F.sum("count").alias("rows")
    )
    spans_months = count("*").over(Window.partitionBy("_file")) > 1
    has_too_many_files = count("*") > 2 * _ceil_div(F.sum("rows"), rows_per_file)
    needs_compaction = (
        bool_or("mixed") | (F.max("rows") > rows_per_file) | has_too_many_files
    )
    months = (
        file_month_counts.withColumn("mixed", spans_months)
        .groupBy("year_month")
        .agg(needs_compaction)
    )
    return [month for month, should_compact in months.collect() if should_compact]


def _compute_day_offsets(file_day_counts: DataFrame, rows_per_file: int) -> DataFrame:
    """Compute each `_date`'s row count and offset within its month's equal-sized partitions."""
    daily_counts = file_day_counts.groupBy("year_month", col("day").alias("_date")).agg(
        F.sum("count").alias("_rows")
    )
    month_window = Window.partitionBy("year_month")
    partitions_at_month_start = when(col("_before") == 0, col("_parts"))
    return (
        daily_counts.withColumn(
            "_before",
            coalesce_zero(
                F.sum("_rows").over(preceding_frame(month_window.orderBy("_date")))
            ),
        )
        .withColumn("_total", F.sum("_rows").over(month_window))
        .withColumn("_parts", _ceil_div(col("_total"), rows_per_file))
        .withColumn(
            "_parts_so_far",
            F.sum(partitions_at_month_start).over(Window.orderBy("_date")),
        )
        .drop("year_month")
    )


def _partition_id() -> Column:
    """Assign partition ids in date order, spreading a large day evenly even if all its rows are duplicates."""
    row_offset = col("_before") + pmod(xxhash64("_file", "_row"), col("_rows"))
    partition_in_month = integer_divide(
        row_offset, _ceil_div(col("_total"), col("_parts"))
    )
    return (col("_parts_so_far") - col("_parts") + partition_in_month).cast("int")


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return integer_divide(dividend + divisor - 1, divisor)


def entries(files: list[str], others: list[str], before: list[str]) -> list[str]:
    """Collapse `files` into parent folders that are fully covered by `before` and contain no `others`."""
    previous_paths = set(before)
    shared_folders = {folder for file in others for folder in parent_paths(file)}

    def collapse_path(file: str) -> str:
        covered_folders = dropwhile(
            lambda folder: folder not in previous_paths, parent_paths(file)
        )
        return next(
            (folder for folder in covered_folders if folder not in shared_folders), file
        )

    return sorted(set(map(collapse_path, files)))
