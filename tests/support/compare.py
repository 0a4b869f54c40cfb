"""Assertions for comparing tables, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def to_tuples(table: DataFrame | pd.DataFrame | Iterable[Sequence[Any]]) -> list[tuple]:
    """Convert a table to a list of tuples. For non-Spark inputs, NaN is treated as null."""
    if isinstance(table, DataFrame):
        return list(zip(*(column.to_pylist() for column in table.toArrow().columns)))
    if isinstance(table, pd.DataFrame):
        table = table.astype(object).itertuples(index=False)
    return [
        tuple(None if _is_missing(value) else value for value in row) for row in table
    ]


def assert_same_rows(
    actual, expected, *, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates, with floats equal within `tolerance`."""
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"\n     got {left}\nexpected {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `sql` on the same tables."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def assert_declared_types(actual: DataFrame, job_name: str) -> None:
    """The result has the columns and types that `result_types.txt` lists for the job."""
    lines = Path(__file__).with_name("result_types.txt").read_text().splitlines()
    expected_schema = dict(line.split(": ") for line in lines)[job_name]
    assert ", ".join(map(" ".join, actual.dtypes)) == expected_schema


def _is_missing(value: Any) -> bool:
    return not isinstance(value, (list, tuple, dict)) and pd.isna(value)


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value: Any) -> tuple:
        if isinstance(value, int):
            return 1, value, ""
        if isinstance(value, float):
            # The small offset keeps values with few decimals away from rounding boundaries.
            return 1, round(value + 1.234e-8, 6), ""
        return (0, 0, "") if value is None else (2, 0, str(value))

    return [value_key(value) for value in row]
