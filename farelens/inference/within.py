"""Least squares with unit fixed effects (the within estimator), for any number of units.

The effects are absorbed by demeaning every column within its unit, which gives the same slopes as
one dummy per unit (Frisch and Waugh 1933; Lovell 1963). The table is scanned once and aggregated to
moments per unit and cell. No table with a row per unit is ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelens.inference.algebra import (
    LeastSquares,
    gram_root,
    least_squares,
    append_outcome_column,
)
from farelens.inference.coefficients import (
    Coefficients,
    cluster_correction,
    divide_or_nan,
)
from farelens.inference.design import INTERCEPT, Design
from farelens.inference.group_products import expand_by_basis, sum_group_products
from farelens.inference.moments import (
    group_means,
    group_moments,
    upper_triangle_indices,
    extract_matrices,
    sum_aggregates,
    extract_vectors,
)
from farelens.inference.rowwise import CellEvaluator
from farelens.inference.terms import Model
from farelens.workspace import cached

# A difference this small relative to its operands loses 4 of a double's 16 digits to cancellation.
MIN_WITHIN_VARIANCE_RATIO = 1e-4


@dataclass(frozen=True)
class WithinFit:
    """Slopes from a regression with unit fixed effects.

    Attributes:
        classical: The coefficients with classical standard errors.
        clustered: The same coefficients with standard errors clustered by unit.
        rank: The rank of the full design matrix, including the unit effects.
    """

    design: Design
    solution: LeastSquares
    classical: Coefficients
    clustered: Coefficients
    n: int
    n_units: int
    rank: int

    @property
    def dropped(self) -> list[str]:
        """The terms dropped for collinearity with the unit effects and earlier terms."""
        return [name for name in self.classical.dropped if name != INTERCEPT]

    def evaluator(self) -> CellEvaluator:
        """Return an evaluator covering every combination of known factor levels."""
        zero_centre = np.zeros(len(self.design.model.variables))
        return CellEvaluator(self.design, self.design.grid(), zero_centre)


def fit_within(df: DataFrame, model: Model, unit: str) -> WithinFit:
    """Fit the model with one fixed effect per value of `unit`. Singleton units are kept.

    The cost is quadratic in the number of model columns. Use `fit_crossed` to absorb a second
    factor whose coefficients are not needed.
    """
    with cached(unit_cell_moments(df, model, unit)) as moments:
        return fit_from_moments(moments, model)


def unit_cell_moments(
    df: DataFrame, model: Model, unit: str, scatter: bool = True
) -> DataFrame:
    """Aggregate the complete rows to moments per `_unit` and cell, partitioned by unit."""
    complete_df = model.complete_rows(df, _unit=unit)
    value_cols = [*model.variable_columns, "_y"]
    aggregate = group_moments if scatter else group_means
    return aggregate(
        complete_df, ["_unit", *model.factor_columns], value_cols
    ).repartition("_unit")


@contextmanager
def pooled_entries(
    df: DataFrame, model: Model, unit: str, many_units: bool
) -> Iterator[tuple[DataFrame, pa.Table]]:
    """Yield cached `unit_cell_moments` and their `pool_units`, for fits needing no per-unit scatter.

    The scatter matrix is most of the data shuffled per unit. With `many_units` and only numeric
    terms it is omitted, and its total comes from an extra scan that emits one row per task. If
    that total would be imprecise, this falls back to computing the scatter per unit.
    """
    if many_units and not model.factors:
        with cached(unit_cell_moments(df, model, unit, scatter=False)) as moments:
            cells = _pool_by_difference(
                model.complete_rows(df, _unit=unit), moments, model
            )
            if cells is not None:
                yield moments, cells
                return
    with cached(unit_cell_moments(df, model, unit)) as moments:
        yield moments, pool_units(moments, model).toArrow()


def unit_means(
    moments: DataFrame, fit: WithinFit, linear_forms: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return each `_unit`'s row count `_n`, fixed `_effect`, and `<name>_mean` per linear form."""
    evaluator = fit.evaluator()
    value_cols = [*fit.design.model.variable_columns, "_y"]
    mean_rows = moments.withColumnsRenamed(
        {f"_mean{i}": name for i, name in enumerate(value_cols)}
    )
    evaluated = evaluator.evaluate(
        evaluator.locate(mean_rows), {"_slopes": fit.solution.coef, **linear_forms}
    )
    exprs_by_alias = {"_effect": "(_y - _slopes)"} | {
        f"{name}_mean": name for name in linear_forms
    }
    weighted_means = [
        f"sum(_n * {expr}) / sum(_n) AS {name}" for name, expr in exprs_by_alias.items()
    ]
    return evaluated.groupBy("_unit").agg(
        *map(F.expr, ["sum(_n) AS _n", *weighted_means])
    )


def fit_from_moments(
    moments: DataFrame,
    model: Model,
    cells: pa.Table | None = None,
    clustered: bool = True,
) -> WithinFit:
    """Run `fit_within` on cached `unit_cell_moments`, reusing their `pool_units` if provided.

    Setting `clustered=False` saves one pass and leaves the clustered standard errors as NaN.
    """
    n_values = len(model.variables) + 1
    cells = pool_units(moments, model).toArrow() if cells is None else cells
    design = Design(replace(model, intercept=True), cells, blocked=False)
    basis = append_outcome_column(design.basis(design.codes(cells)))
    n_columns = basis.shape[2]
    cell_indexer = _make_cell_indexer(design, cells)

    def demean_rows(batch: pa.Table, unit_starts: np.ndarray) -> np.ndarray:
        """Return each unit-cell's mean design row minus its unit's mean, weighted by sqrt(n)."""
        n = batch["_n"].to_numpy()[:, None]
        means = np.column_stack(
            [np.ones(len(n)), extract_vectors(batch, "_mean", n_values)]
        )
        rows = expand_by_basis(basis, cell_indexer(batch), means)
        unit_mean_rows = np.add.reduceat(n * rows, unit_starts) / np.add.reduceat(
            n, unit_starts
        )
        return np.sqrt(n) * (
            rows
            - np.repeat(unit_mean_rows, np.diff(unit_starts, append=len(n)), axis=0)
        )

    between_cells = 0
    n_units = int(cells["_entries"].to_numpy().sum())
    if model.factors:
        between_cells, n_units = sum_group_products(
            moments, "_unit", demean_rows, n_columns
        )
    within_cells = extract_matrices(cells, "_scatter", n_values) @ basis[:, 1:]
    gram = between_cells + np.tensordot(
        basis[:, 1:], within_cells, axes=([0, 1], [0, 1])
    )
    sums_of_squares = np.column_stack(
        [cells["_n"].to_numpy(), extract_vectors(cells, "_squares", n_values)]
    )
    column_norms = np.sqrt(np.einsum("cv,cvk->k", sums_of_squares, basis))
    solution = least_squares(gram_root(gram), np.sqrt(np.diag(gram)), column_norms)
    residual_weights = np.append(-solution.coef, 1) * (solution.ssr > 0)
    whitener = solution.whitener

    def compute_unit_scores(batch: pa.Table, unit_starts: np.ndarray) -> np.ndarray:
        """Sum design row times residual per unit, adding the between- and within-cell parts."""
        cell_indices = cell_indexer(batch)
        rows = demean_rows(batch, unit_starts)
        within_scores = (
            extract_matrices(batch, "_scatter", n_values)
            @ (basis[:, 1:] @ residual_weights)[cell_indices, :, None]
        )
        scores = rows * (rows @ residual_weights)[:, None] + expand_by_basis(
            basis[:, 1:], cell_indices, within_scores[:, :, 0]
        )
        return np.add.reduceat(scores, unit_starts)[:, :-1] @ whitener

    def build_coefficients(whitened_covariance: np.ndarray) -> Coefficients:
        estimates = solution.coef, solution.variances(whitened_covariance)
        return Coefficients(
            design.names, *estimates, solution.kept, solution.identified
        )

    n = int(cells["_n"].to_numpy().sum())
    rank = n_units + solution.rank
    classical_covariance = divide_or_nan(solution.ssr, n - rank) * np.eye(solution.rank)
    clustered_covariance = classical_covariance * np.nan
    if clustered:
        score_products, _ = sum_group_products(
            moments, "_unit", compute_unit_scores, solution.rank
        )
        clustered_covariance = cluster_correction(n_units, n, rank) * score_products
    classical = replace(build_coefficients(classical_covariance), degrees=n - rank)
    return WithinFit(
        design,
        solution,
        classical,
        build_coefficients(clustered_covariance),
        n,
        n_units,
        rank,
    )


def pool_units(moments: DataFrame, model: Model) -> DataFrame:
    """Sum over units to get each cell's row count, within-unit scatter and raw sums of squares."""
    n_values = len(model.variables) + 1
    summands = {
        name: name for name in moments.columns if name.startswith(("_n", "_scatter"))
    }
    summands |= {
        f"_squares{i}": f"_scatter{i}_{i} + _n * _mean{i} * _mean{i}"
        for i in range(n_values)
    }
    pooled = moments.groupBy(model.factor_columns).agg(
        *sum_aggregates(summands | {"_entries": "1"})
    )
    return pooled.where("_n > 0")


def _pool_by_difference(
    complete_df: DataFrame, means: DataFrame, model: Model
) -> pa.Table | None:
    """Compute `pool_units`, deriving within-unit scatter as total minus between-unit scatter.

    Returns None if the subtraction loses too much precision for some linear combination of columns,
    as with a collinear term, a perfect fit, a large offset, or widely separated unit means.
    """
    n_values = len(model.variables) + 1
    overall = group_moments(complete_df, [], [*model.variable_columns, "_y"]).first()
    n = overall["_n"]
    if n == 0:
        return None
    deviations = [col(f"_mean{i}") - overall[f"_mean{i}"] for i in range(n_values)]
    scatter_cols = {
        f"_scatter{i}_{j}": col("_n")
        * (overall[f"_scatter{i}_{j}"] / n - deviations[i] * deviations[j])
        for i, j in upper_triangle_indices(n_values)
    }
    cells = pool_units(means.withColumns(scatter_cols), model).toArrow()
    with np.errstate(all="ignore"):
        column_norms = np.sqrt(extract_vectors(cells, "_squares", n_values)[0])
        scaled_scatter = extract_matrices(cells, "_scatter", n_values)[0] / np.outer(
            column_norms, column_norms
        )
    min_eigenvalue = (
        np.linalg.eigvalsh(scaled_scatter)[0]
        if np.isfinite(scaled_scatter).all()
        else 0
    )
    return cells if min_eigenvalue >= MIN_WITHIN_VARIANCE_RATIO else None


def _make_cell_indexer(
    design: Design, cells: pa.Table
) -> Callable[[pa.Table], np.ndarray]:
    """Return a function, for use on executors, that maps each row to its index in `cells`."""
    levels_by_column = dict(zip(design.model.factor_columns, design.levels))

    def encode_cell_keys(table: pa.Table) -> np.ndarray:
        keys = np.zeros(table.num_rows, dtype=np.int64)
        for column, levels in levels_by_column.items():
            keys = keys * len(levels) + pc.index_in(table[column], levels).to_numpy()
        return keys

    cell_keys = encode_cell_keys(cells)
    order = np.argsort(cell_keys)
    return lambda table: order[
        np.searchsorted(cell_keys, encode_cell_keys(table), sorter=order)
    ]
