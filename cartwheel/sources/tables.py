"""Readers for the shop's Parquet tables, each stored as `<folder>/<name>.parquet`.

`shop_*` is the typed history that reports read. `*_export` is a full export and `*_intake` a new,
unvalidated delivery; both hold raw CSV fields as strings and each record's source line number.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.schema import EVENTS, ORDERS, TEXT_TYPE, Dataset
from cartwheel.sources.filesystem import require_path


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet table from `folder`. Passing `columns` avoids a schema inference job."""
    path = f"{folder}/{name}.parquet"
    require_path(spark, path)
    reader = spark.read
    if columns:
        reader = reader.schema(
            ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
        )
    return reader.parquet(path)


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read all user events with their delivery dates."""
    return read_table(
        spark, folder, "shop_events", {**EVENTS.fields, "delivered_on": "date"}
    )


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all orders, one row per order, with their delivery dates."""
    return read_table(
        spark, folder, "shop_orders", {**ORDERS.fields, "delivered_on": "date"}
    )


def read_shop_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed events and orders."""
    return shop_events(spark, folder), shop_orders(spark, folder)


def export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw events and orders from the full export."""
    return _read_raw_table(spark, folder, "event_export", EVENTS), _read_raw_table(
        spark, folder, "order_export", ORDERS
    )


def event_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw events from the new delivery."""
    return _read_raw_table(spark, folder, "event_intake", EVENTS)


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw orders from the new delivery."""
    return _read_raw_table(spark, folder, "order_intake", ORDERS)


def read_raw_delivery(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw events and orders from the new delivery."""
    return event_intake(spark, folder), order_intake(spark, folder)


def inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of uploaded files, with the schema that `sources.inbox` expects."""
    columns = {"file_name": TEXT_TYPE, "line_no": "bigint", "line_text": TEXT_TYPE}
    return read_table(spark, folder, "inbox_lines", columns)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_raw_table(
    spark: SparkSession, folder: str, name: str, dataset: Dataset
) -> DataFrame:
    columns = {"line_no": "bigint", **dict.fromkeys(dataset.fields, TEXT_TYPE)}
    return read_table(spark, folder, name, columns)
