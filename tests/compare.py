"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from gainboard.schema import ALL_TABLES

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str):
    """Return a DuckDB connection with one view per table, converting NaN to null."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        columns = ", ".join(
            (
                f"if(isnan({name}), NULL, {name}) AS {name}"
                if sql_type == "double"
                else name
            )
            for name, sql_type in table.columns.items()
        )
        path = f"{data_dir}/{table.name}.parquet"
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT {columns} FROM '{path}'"
        )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected = connect(data_dir).sql(sql)
    expected_types = (
        SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()
