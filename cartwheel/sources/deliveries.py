"""Read CSV deliveries as string columns by header name. See `functions.csv_fields` for the grammar.

Each file is parsed with its own header, so column order may vary. Duplicate column names resolve to
the first occurrence, extra columns are dropped, blank lines are skipped and short records are
padded with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import EXTRA_FIELDS_FLAG, Dataset
from cartwheel.sources.filesystem import literal, require_path
from cartwheel.sources.lines import with_fields, with_field_positions
from cartwheel.sources.records import Records, read_records

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_delivery(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Parse a file, directory or glob into named columns. Raises `MalformedCsv` on bad quoting."""
    return parse_named_fields(read_delivery_records(spark, path, dataset))


def read_delivery_records(spark: SparkSession, path: str, dataset: Dataset) -> Records:
    """Read records from a file, directory or glob. Raises `FileNotFoundError` if it is missing."""
    require_path(spark, path)
    return _read_dataset_records(spark, [path], dataset)


def parse_named_fields(records: Records) -> DataFrame:
    """Parse records into `line_no`, the fields common to all headers, and `EXTRA_FIELDS_FLAG`.

    Downstream jobs use the line number to identify the latest version of an order.
    """
    layouts = with_field_positions(records.headers, records.names)
    parsed = with_fields(records.data.join(layouts, "header_line"), records.names)
    return parsed.select("line_no", *records.names, EXTRA_FIELDS_FLAG)


def stream_file_paths(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream the `path` of each new file in a directory or glob, without reading its contents."""
    require_path(spark, path)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.options(**options).load(path).select("path")


def read_file_batch(batch_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Read the files in a micro-batch from `stream_file_paths` as a single delivery."""
    paths = [literal(path) for (path,) in batch_df.select("path").collect()]
    return parse_named_fields(
        _read_dataset_records(batch_df.sparkSession, paths, dataset)
    )


def list_input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List each input file's `path`, `length` and `modificationTime` without opening it."""
    for path in paths:
        require_path(spark, path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def _read_dataset_records(
    spark: SparkSession, paths: Sequence[str], dataset: Dataset
) -> Records:
    return read_records(spark, paths, dataset.name, list(dataset.fields))
