"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lotwise.queries.statements import build_statement

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, in the order Spark returns them."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by doubles last, so rounding errors can't reorder rows that differ in other columns."""
    exact_values = [
        () if value is None else (0 if isinstance(value, float) else value,)
        for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_same_value, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, query_name: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of the named SQL query."""
    expected = connection.sql(build_statement(query_name))
    types = (str(dtype).lower() for dtype in expected.types)
    expected_dtypes = [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected.fetchall())
