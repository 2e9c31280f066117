"""Assertion helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paxwatch.sources import tables

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in tables.ALL:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, tolerating floating-point differences from summation order."""
    if isinstance(actual, DataFrame) and isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as a DuckDB query over ``data_dir``."""
    with open_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert_same_rows(df, result.fetchall())
