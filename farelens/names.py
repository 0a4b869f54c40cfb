"""Helpers that treat column names literally, including any dots, spaces and backticks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Names = str | Sequence[str]
ColumnOrName = Column | str


def as_list(names: Names | None) -> list[str]:
    """Convert a single name, a sequence of names or None to a list."""
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def quote(name: str) -> str:
    """Quote a name with backticks so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Apply `quote` to each name."""
    return [quote(name) for name in names]


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return an existing Column unchanged."""
    return col(quote(value)) if isinstance(value, str) else value


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise KeyError for missing columns, which Spark's `drop` and rename calls silently ignore."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise KeyError(
            f"no such column: {', '.join(missing)}; the table has {', '.join(available)}"
        )
