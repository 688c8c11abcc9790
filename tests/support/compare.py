"""Compare Spark results against DuckDB queries or expected rows computed in Python."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as tuples."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive datetimes in the session time zone."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that both inputs have the same rows, ignoring order and float rounding error."""
    left, right = (
        sorted(
            (
                collect_rows(side)
                if isinstance(side, DataFrame)
                else map(_normalize_value, side)
            ),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row!r:.900}\nwanted {expected_row!r:.900}"
    assert len(left) == len(right)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def assert_proportion(count: int, total: int, probability: float) -> None:
    """Assert that ``count / total`` is within five standard errors of ``probability``."""
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _flatten(value):
    if isinstance(value, tuple):
        for item in value:
            yield from _flatten(item)
    else:
        yield value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error rarely affects row order."""
    leaves = list(_flatten(row))
    floats = [leaf for leaf in leaves if isinstance(leaf, float)]
    return repr([leaf for leaf in leaves if not isinstance(leaf, float)]), floats


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
