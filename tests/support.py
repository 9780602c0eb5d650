"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waymark.runtime import MAX_BROADCAST_ROWS, MAX_TASK_ROWS, MIN_SLICE_ROWS, TILE_ROWS
from waymark.schemas import SCHEMAS

INPUT_TABLES = (
    "users",
    "activities",
    "trackpoints",
    "user_folders",
    "labeled_ids",
    "label_files",
    "trajectory_files",
    "staged_points",
    "time_probes",
    "places",
)
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Force a few hundred rows through the slicing, shuffle and iteration code paths used for billions.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS.key: 1,
    MAX_TASK_ROWS.key: 50,
    MAX_BROADCAST_ROWS.key: 0,
    TILE_ROWS.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}

BASE_TIMESTAMP = datetime(2008, 6, 1, 12)


def timestamp_at(seconds: int | None) -> datetime | None:
    """Return `BASE_TIMESTAMP` offset by `seconds`, or None if `seconds` is None."""
    return None if seconds is None else BASE_TIMESTAMP + timedelta(seconds=seconds)


def build_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples of its leading columns or dicts of any subset."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables in `folder` loaded by name."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM read_parquet(?)",
            [f"{folder}/{table_name}.parquet"],
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match `expected`, ignoring order and floating-point rounding errors."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB statement."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(df, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by the non-float columns first, so that rounding errors cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
