"""Least squares with two-way fixed effects, for high-cardinality units and periods."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from farelens.inference.absorb import AbsorptionResult, absorb_two_way
from farelens.inference.algebra import LeastSquares, gram_root, least_squares
from farelens.inference.coefficients import Coefficients, cluster_correction
from farelens.inference.moments import (
    group_moments,
    upper_triangle_indices,
    summed_matrix,
    sum_aggregates,
)
from farelens.inference.terms import Model
from farelens.workspace import measure, stage, transient

logger = logging.getLogger(__name__)

TOLERANCE = 1e-9


@dataclass(frozen=True)
class TwoWayFit:
    """Slopes from a two-way fixed effects regression, with standard errors clustered by unit.

    Attributes:
        uncorrected: The coefficients with the clustered covariance and no small-sample correction.
        clustered: The same coefficients with the covariance multiplied by `variance_factor`.
        variance_factor: G/(G-1) * (n-1)/(n-k), for G units and k slopes and period effects. Unit
            effects are nested within the clusters and so are not counted (Cameron and Miller 2015).
    """

    uncorrected: Coefficients
    clustered: Coefficients
    variance_factor: float
    n: int
    n_units: int
    n_periods: int


@dataclass(frozen=True)
class DemeanedFit:
    """A regression on demeaned values.

    Attributes:
        net: The result of absorbing the fixed effects.
        unit_filling: The meat of the sandwich estimator: the sum over units of the outer products
            of their whitened scores.
    """

    names: list[str]
    net: AbsorptionResult
    solution: LeastSquares
    unit_filling: np.ndarray

    @property
    def residual(self) -> list[float]:
        """The weights that combine the variables and the outcome into the residual."""
        return [*(-self.solution.coef).tolist(), 1.0]

    def coefficients(self, whitened_covariance: np.ndarray) -> Coefficients:
        """Return the slopes with standard errors derived from the given covariance."""
        solution = self.solution
        variances = self.solution.variances(whitened_covariance)
        return Coefficients(
            self.names, solution.coef, variances, solution.kept, solution.identified
        )


def fit_two_way(
    df: DataFrame,
    model: Model,
    unit_col: str,
    period_col: str,
    *,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> TwoWayFit:
    """Fit numeric terms with fixed effects for `unit_col` and `period_col`.

    The panel may be unbalanced or disconnected, a unit may have many rows in a period, and
    singletons (the only row in their unit or period) are kept. The table is scanned once and
    aggregated to moments per unit and period.

    Args:
        tolerance: How much of the fixed effects may remain in a column, relative to its spread.
        max_steps: If given, raise `ConvergenceError` when an iterative solve needs more steps.
    """
    if model.factors:
        raise ValueError(
            "fit_two_way takes numeric terms only; use fit_within for small factors"
        )
    complete_df = model.complete_rows(df, _unit=unit_col, _period=period_col)
    pair_moments = group_moments(
        complete_df, ["_unit", "_period"], [*model.variable_columns, "_y"]
    )
    with transient(df.sparkSession):
        fit = fit_pairs(stage(pair_moments), model, tolerance, max_steps)

    n_units = fit.net.n_levels["_unit"]
    n_periods = fit.net.n_levels["_period"]
    variance_factor = cluster_correction(
        n_units, fit.net.n, n_periods + fit.solution.rank
    )
    logger.info(
        "variance factor G/(G-1) * (n-1)/(n-k), with k = slopes + periods: %.6g",
        variance_factor,
    )
    uncorrected, corrected = (
        fit.coefficients(fit.unit_filling * scale) for scale in (1, variance_factor)
    )
    return TwoWayFit(
        uncorrected, corrected, variance_factor, fit.net.n, n_units, n_periods
    )


def fit_pairs(
    pair_moments: DataFrame,
    model: Model,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> DemeanedFit:
    """Fit the model from a materialised table of `group_moments` by `_unit` and `_period`."""
    n_values = len(model.variables) + 1
    demeaned = absorb_two_way(
        pair_moments, ["_unit", "_period"], n_values, tolerance, max_steps
    )
    cross_products = {
        f"_product{i}_{j}": f"_scatter{i}_{j} + _n * _net{i} * _net{j}"
        for i, j in upper_triangle_indices(n_values)
    }
    # Grouping directly by the join key would stop Spark from splitting a skewed unit in the join.
    unit_products = measure(
        demeaned.pairs.groupBy(struct("_unit").alias("_key")).agg(
            *sum_aggregates(cross_products)
        )
    ).table

    gram = summed_matrix(unit_products, "_product{0}_{1}", n_values)
    solution = least_squares(
        gram_root(gram), np.sqrt(demeaned.variation), np.sqrt(demeaned.squares)
    )
    scores = _unit_scores(
        unit_products, residual=np.append(-solution.coef, 1) * (solution.ssr > 0)
    )
    meat_matrix = summed_matrix(scores, "_score{0} * _score{1}", n_values - 1)
    names = [":".join(variable) for variable in model.variables]
    return DemeanedFit(
        names, demeaned, solution, solution.whitener.T @ meat_matrix @ solution.whitener
    )


def _unit_scores(unit_products: DataFrame, residual: np.ndarray) -> DataFrame:
    """Sum each term times the residual per unit. `residual` weights the demeaned values."""

    def score_sql(i: int) -> str:
        summands = (
            f"{w}D * _product{min(i, j)}_{max(i, j)}"
            for j, w in enumerate(residual.tolist())
        )
        return f"{' + '.join(summands)} AS _score{i}"

    return unit_products.selectExpr(*map(score_sql, range(len(residual) - 1)))
