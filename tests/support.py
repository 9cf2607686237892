"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import Dataset
from cartwheel.sources.tables import small_table
from cartwheel.sql_files import sql_for

EVENT_SCHEMA = (
    "datetime timestamp_ntz, user_id bigint, event_name string, page string, "
    "product_id bigint, order_id bigint, delivered_on date"
)
ORDER_SCHEMA = (
    "order_id bigint, datetime timestamp_ntz, user_id bigint, product_id bigint, "
    "revenue decimal(18,2), delivered_on date"
)
BASE_TIMESTAMP = datetime(2024, 3, 4, 12)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_timestamp(**offset) -> datetime:
    """Return `BASE_TIMESTAMP` (noon on a Monday) plus the given offset."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_date(offset_days: int) -> date:
    return make_timestamp(days=offset_days).date()


def make_event(
    timestamp, name="view", user=1, page="pdp", product=None, order=None, delivered=None
) -> tuple:
    return (timestamp, user, name, page, product, order, delivered or timestamp.date())


def make_order(
    order_id, timestamp=BASE_TIMESTAMP, revenue="10", user=1, product=1, delivered=None
) -> tuple:
    return (
        order_id,
        timestamp,
        user,
        product,
        Decimal(revenue),
        delivered or timestamp.date(),
    )


def create_events_df(spark: SparkSession, records) -> DataFrame:
    return small_table(spark, records, EVENT_SCHEMA)


def create_orders_df(spark: SparkSession, records) -> DataFrame:
    return small_table(spark, records, ORDER_SCHEMA)


def create_raw_df(
    spark: SparkSession, dataset: Dataset, csv_text: str, first_line_no: int = 1
) -> DataFrame:
    """Create a raw DataFrame from unquoted CSV lines without a header."""
    records = [
        (line_no, *[field or None for field in line.split(",")])
        for line_no, line in enumerate(
            csv_text.strip().splitlines(), start=first_line_no
        )
    ]
    columns_ddl = ", ".join(f"{name} string" for name in dataset.fields)
    return small_table(spark, records, f"line_no bigint, {columns_ddl}")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df, *columns), key=_nulls_first_key)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_duckdb_query(sql_for(query), data_dir)
    )


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
