"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement against the input tables and return the rows as dicts."""
    result = connect(data_dir).sql(statement)
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, converting through Arrow to keep timestamps in UTC."""
    return df.toArrow().to_pylist()


def _flatten(value) -> list:
    if isinstance(value, dict):
        return [
            leaf for key, child in value.items() for leaf in (key, *_flatten(child))
        ]
    if isinstance(value, list | tuple):
        return [leaf for child in value for leaf in _flatten(child)]
    return ["NaN" if isinstance(value, float) and math.isnan(value) else value]


def _sort_key(leaves: list) -> tuple:
    non_float_key = [
        (leaf is None, str(leaf)) for leaf in leaves if not isinstance(leaf, float)
    ]
    return non_float_key, [
        float(f"{leaf:.9g}") for leaf in leaves if isinstance(leaf, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"\n{row}\n{expected_row}"
    assert len(actual) == len(expected)
