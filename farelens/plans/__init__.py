"""Ride-sharing queries and batch jobs.

A query takes a SparkSession and the input data directory, and returns a DataFrame. A job also
takes an output directory and writes its results there.

Unless a docstring says otherwise, rows are not deduplicated, city names are compared without
normalization, and timestamps are local wall-clock times.
"""

from __future__ import annotations

from importlib import resources


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL by query name, for queries that SQL can express."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
