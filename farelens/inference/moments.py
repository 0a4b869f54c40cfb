"""Per-group sufficient statistics for least squares: counts, means and centred cross-products.

These are built-in aggregates, so each task shuffles one row per group and a streaming query can
keep them as state. Values are centred during accumulation, so large offsets do not lose precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from farelens.names import quote_all
from farelens.workspace import CheckpointedTable


@dataclass(frozen=True)
class SqlRepeater:
    """Expands SQL templates once per index in `range(count)`, replacing `#` with the index."""

    count: int

    def __call__(self, *templates: str) -> list[str]:
        return [
            template.replace("#", str(i))
            for template in templates
            for i in range(self.count)
        ]

    def named(self, prefix: str, template: str) -> dict[str, str]:
        """Map each name `<prefix><i>` to the template expanded for index i."""
        return dict(zip(self(f"{prefix}#"), self(template)))

    def metric(self, checkpoint: CheckpointedTable, prefix: str) -> np.ndarray:
        """Return a checkpointed table's `<prefix><i>` metrics, or zeros if the table is empty."""
        return np.array([checkpoint.metrics[key] or 0.0 for key in self(f"{prefix}#")])


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the (i, j) indices of a square matrix's upper triangle, including the diagonal."""
    return list(combinations_with_replacement(range(size), 2))


def mean_sql(column: str) -> str:
    """Build SQL for a mean that has no rounding error when all values are equal."""
    return f"if(min({column}) = max({column}), min({column}), avg({column}))"


def scatter_sql(left: str, right: str) -> str:
    """Build SQL for a centred sum of products that is exactly 0 if either column is constant."""
    is_constant = f"min({left}) = max({left}) OR min({right}) = max({right})"
    return f"if({is_constant}, 0D, covar_pop({left}, {right}) * count({left}))"


def sum_aggregates(exprs: Mapping[str, str]) -> list[Column]:
    """Build a sum aggregate for each SQL expression, aliased to its key."""
    return [expr(f"sum({sql}) AS {name}") for name, sql in exprs.items()]


def group_moments(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute each group's count `_n`, means `_mean<i>` and cross-products `_scatter<i>_<j>`."""
    columns = quote_all(values)
    agg_exprs = [f"{mean_sql(column)} AS _mean{i}" for i, column in enumerate(columns)]
    agg_exprs += [
        f"{scatter_sql(columns[i], columns[j])} AS _scatter{i}_{j}"
        for i, j in upper_triangle_indices(len(columns))
    ]
    return df.groupBy(quote_all(keys)).agg(
        expr("count(1) AS _n"), *map(expr, agg_exprs)
    )


def group_means(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Compute each group's count `_n` and means `_mean<i>`, shuffling only counts and sums."""
    means = [
        avg(column).alias(f"_mean{i}") for i, column in enumerate(quote_all(values))
    ]
    return df.groupBy(quote_all(keys)).agg(expr("count(1) AS _n"), *means)


@dataclass(frozen=True)
class Moments:
    """The output of `group_moments` as NumPy arrays, indexed by group along the first axis."""

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, n_values: int) -> Moments:
        """Read the moments of `n_values` value columns from an Arrow table."""
        return cls(
            table["_n"].to_numpy(),
            extract_vectors(table, "_mean", n_values),
            extract_matrices(table, "_scatter", n_values),
        )

    def of(self, indices: Sequence[int]) -> Moments:
        """Select the moments of the value columns at `indices`."""
        return Moments(
            self.n, self.mean[:, indices], self.scatter[:, indices][:, :, indices]
        )


def extract_vectors(table: pa.Table, prefix: str, size: int) -> np.ndarray:
    """Stack the columns `<prefix><i>` into one vector per row."""
    return np.column_stack(
        [table[f"{prefix}{i}"].to_numpy() for i in range(size)]
    ).astype(float)


def extract_matrices(table: pa.Table, prefix: str, size: int) -> np.ndarray:
    """Assemble the columns `<prefix><i>_<j>` into one symmetric matrix per row."""
    matrices = np.zeros((table.num_rows, size, size))
    for i, j in upper_triangle_indices(size):
        matrices[:, i, j] = matrices[:, j, i] = table[f"{prefix}{i}_{j}"].to_numpy()
    return matrices


def summed_matrix(df: DataFrame, template: str, size: int) -> np.ndarray:
    """Sum a SQL template with placeholders for i and j over all rows, giving a symmetric matrix."""
    totals = sum_aggregates(
        {
            f"_total{i}_{j}": template.format(i, j)
            for i, j in upper_triangle_indices(size)
        }
    )
    return extract_matrices(df.agg(*totals).fillna(0).toArrow(), "_total", size)[0]
