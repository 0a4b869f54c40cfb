"""Least squares with one dummy per factor level, keeping the per-level table in Spark."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, when

from farelens.inference.algebra import LeastSquares, gram_root, least_squares
from farelens.inference.blocks import EIGENVALUE_TOLERANCE
from farelens.inference.coefficients import CONFIDENCE, divide_or_nan
from farelens.inference.levels import (
    LevelCovariance,
    LevelPredictor,
    dot_sql,
    level_factor,
    matrix_sum_aggregates,
    matrix_from_metrics,
    number_sql,
    add_test_statistics,
)
from farelens.inference.moments import SqlRepeater, group_moments, summed_matrix
from farelens.inference.sandwich import LEVERAGE_POWERS, robust_weight_sql
from farelens.inference.terms import Model
from farelens.operators.missing import drop_missing
from farelens.workspace import measure


@dataclass(frozen=True)
class LevelOls:
    """An OLS fit equivalent to `fit_ols`, with the level effects stored in a DataFrame.

    Attributes:
        mean: The mean of the outcome.
        degrees: Degrees of freedom for t-tests, or infinity to use the normal distribution.
    """

    predictor: LevelPredictor
    covariance: LevelCovariance
    mean: float
    degrees: float

    @classmethod
    def from_moments(cls, moments_df: DataFrame, model: Model) -> LevelOls:
        """Fit with classical standard errors, using only the output of `level_moments`."""
        predictor = _solve(moments_df, model)
        dof = predictor.n - predictor.rank
        covariance = predictor.classical(divide_or_nan(predictor.solution.ssr, dof))
        mean = divide_or_nan(predictor.levels.metrics["total"], predictor.n)
        return cls(predictor, covariance, mean, dof)

    @property
    def n(self) -> int:
        """The number of rows used."""
        return self.predictor.n

    def terms(self, confidence: float = CONFIDENCE) -> DataFrame:
        """Return the regression table, excluding dropped terms."""
        return add_test_statistics(
            self.predictor.terms(self.covariance), self.degrees, confidence
        )

    @cached_property
    def r_squared(self) -> float:
        """The proportion of the outcome's variance explained by the model."""
        levels = self.predictor.levels
        solution = self.predictor.solution
        between_ss_sql = f"sum(_weight * pow(_height - {number_sql(self.mean)}, 2))"
        between_ss_df = levels.table.selectExpr(
            f"if(min(_height) < max(_height), {between_ss_sql}, 0D)"
        )
        explained_ss = between_ss_df.collect()[0][0] + float(
            solution.rotated @ solution.rotated
        )
        return divide_or_nan(explained_ss, explained_ss + solution.ssr)

    @cached_property
    def f_stat(self) -> float:
        """The Wald statistic that all non-intercept terms are 0, divided by their count.

        NaN with clustered standard errors, which make every pair of levels correlated.
        """
        n_restrictions = self.predictor.rank - 1
        covariance = self.covariance
        if (
            n_restrictions < 1
            or covariance.n_clusters is not None
            or not self.predictor.solution.ssr
        ):
            return math.nan
        return (
            _wald_statistic(covariance, self.predictor.solution.rotated)
            / n_restrictions
        )


def fit_level_ols(
    df: DataFrame,
    model: Model,
    *,
    robust: str | None = None,
    cluster: str | None = None,
) -> LevelOls:
    """Fit OLS like `fit_ols`, for numeric terms and one factor of any cardinality.

    The fit takes one pass, plus another for robust or clustered standard errors. The factor must be
    the first or last term, and terms collinear with earlier ones are dropped. A variable that is
    constant within each level is therefore dropped if the factor is first; otherwise a dummy is.
    """
    if robust is not None and (cluster is not None or robust not in LEVERAGE_POWERS):
        raise ValueError(
            f"choose either cluster, or robust as one of {', '.join(LEVERAGE_POWERS)}"
        )
    if cluster is not None:
        df = drop_missing(df, cluster)
    fit = LevelOls.from_moments(level_moments(df, model), model)
    if robust is None and cluster is None:
        return fit

    predictor = fit.predictor
    cluster_keys = {} if cluster is None else {"_cluster": cluster}
    fitted_df = predictor.evaluate(model.complete_rows(df, **cluster_keys))
    if not predictor.solution.ssr:
        # For a perfect fit, the second-pass residuals are only rounding error.
        fitted_df = fitted_df.withColumn("_fit", col("_y"))
    if cluster is not None:
        return replace(
            fit,
            covariance=predictor.clustered(fitted_df, "(_y - _fit)"),
            degrees=math.inf,
        )
    leverage_sql = " + ".join(
        ["1 / _weight", *SqlRepeater(predictor.solution.rank)("_axis# * _axis#")]
    )
    fitted_df = fitted_df.selectExpr("*", f"{leverage_sql} AS _leverage")
    covariance = predictor.robust(fitted_df, robust_weight_sql(robust))
    return replace(fit, covariance=covariance, degrees=math.inf)


def level_moments(df: DataFrame, model: Model) -> DataFrame:
    """Compute `group_moments` of the complete rows by level `_f0`, with the outcome last."""
    level_factor(model)
    return group_moments(
        model.complete_rows(df), ["_f0"], [*model.variable_columns, "_y"]
    )


def _solve(moments_df: DataFrame, model: Model) -> LevelPredictor:
    factor = level_factor(model)
    per_variable = SqlRepeater(len(model.variables))
    per_value = SqlRepeater(per_variable.count + 1)
    level_exprs = ["_f0 AS _key", "string(_f0) AS _level", "double(_n) AS _weight"]
    level_exprs += [
        *per_variable("_mean# AS _centre#"),
        f"_mean{per_variable.count} AS _height",
    ]
    is_baseline_candidate = (
        lit(True) if factor.baseline is None else col("_key") == lit(factor.baseline)
    )
    sums_of_squares = map(F.expr, per_value("sum(_scatter#_# + _n * _mean# * _mean#)"))
    levels = measure(
        moments_df.selectExpr("*", *level_exprs).drop("_f0"),
        n=F.sum("_n"),
        total=F.expr("sum(_n * _height)"),
        baseline=min_by("_level", when(is_baseline_candidate, col("_key"))),
        **dict(zip(per_value("_squares#"), sums_of_squares)),
        **matrix_sum_aggregates("_gram", "_scatter{0}_{1}", per_value.count),
    )
    baseline = levels.metrics["baseline"]
    n = levels.metrics["n"] or 0
    if factor.baseline is not None and baseline is None:
        raise ValueError(
            f"no usable row has the baseline {factor.name} {factor.baseline!r}"
        )

    gram = matrix_from_metrics(levels, "_gram", per_value.count)
    column_norms = np.sqrt(per_value.metric(levels, "_squares"))

    def solve_gram() -> LeastSquares:
        return least_squares(gram_root(gram), np.sqrt(np.diag(gram)), column_norms)

    within_fit = solve_gram()
    predictor = LevelPredictor(
        model, levels, within_fit.coef, within_fit.whitener, within_fit, n, baseline
    )
    while (
        n
        and predictor.is_factor_last
        and (merge_result := _merge_last_redundant_level(predictor))
    ):
        predictor, between_scatter = merge_result
        gram += between_scatter
        refit = replace(solve_gram(), identified=within_fit.identified)
        predictor = replace(
            predictor, slopes=refit.coef, whitener=refit.whitener, solution=refit
        )
    return predictor


def _merge_last_redundant_level(
    predictor: LevelPredictor,
) -> tuple[LevelPredictor, np.ndarray] | None:
    """Drop the last collinear dummy by merging its level into the baseline.

    This is the last level that differs from the baseline in a linear combination of variables that
    is constant within every level. Returns the updated predictor and the scatter matrix between the
    two levels, or None if there is no such level.
    """
    levels = predictor.levels
    relations = predictor.solution.relations
    if not relations.size or len(predictor.merged) == len(predictor.slopes):
        return None
    centre_cols = SqlRepeater(len(predictor.slopes))("_centre#")
    baseline_row = levels.table.where(predictor.is_baseline).collect()[0]
    offsets = [f"({name} - {number_sql(baseline_row[name])})" for name in centre_cols]
    differs_sql = " OR ".join(
        f"abs({dot_sql(offsets, relation)}) > 1" for relation in relations.T
    )
    last_row = levels.table.where(differs_sql).orderBy(desc("_key")).first()
    if last_row is None:
        return None

    mean_cols = [*centre_cols, "_height"]
    total_weight = baseline_row["_weight"] + last_row["_weight"]
    deltas = [last_row[name] - baseline_row[name] for name in mean_cols]
    fraction = last_row["_weight"] / total_weight
    pooled_means = {
        name: baseline_row[name] + fraction * delta
        for name, delta in zip(mean_cols, deltas)
    }
    updates = {
        name: when(predictor.is_baseline, value).otherwise(col(name))
        for name, value in (pooled_means | {"_weight": total_weight}).items()
    }
    merged_df = levels.table.where(col("_level") != last_row["_level"]).withColumns(
        updates
    )
    remaining_levels = replace(levels, table=merged_df, rows=levels.rows - 1)
    merged_predictor = replace(
        predictor,
        levels=remaining_levels,
        merged=(*predictor.merged, last_row["_level"]),
    )
    return merged_predictor, baseline_row["_weight"] * fraction * np.outer(
        deltas, deltas
    )


def _wald_statistic(covariance: LevelCovariance, rotated_slopes: np.ndarray) -> float:
    """Return the minimum squared Mahalanobis distance to a fit with zero slopes and equal heights.

    The heights (fitted values at the level centres) are uncorrelated, so they are eliminated by
    aggregating over levels, and only their Schur complement for the slopes is inverted.
    """
    per_axis = SqlRepeater(len(rotated_slopes))
    variance_sql = "_own * _weight"
    extremes_df = covariance.levels.selectExpr(
        f"max({variance_sql})", f"min_by(_height, {variance_sql})"
    )
    max_variance, reference_height = extremes_df.collect()[0]
    variance_floor = EIGENVALUE_TOLERANCE * np.diag(covariance.shared).max(
        initial=max_variance or 0
    )
    if not variance_floor > 0:
        return math.nan

    # Centre on the lowest-variance height, so a zero-variance one causes no numerical cancellation.
    is_degenerate = f"{variance_sql} < {number_sql(variance_floor)}"
    unscaled_exprs = [
        f"_height - {number_sql(reference_height)}",
        "1D",
        *per_axis("_cross#"),
    ]
    se_sql = f"sqrt(if({is_degenerate}, {number_sql(variance_floor)} / _weight, _own))"
    scaled_exprs = [
        *(f"({expr}) / {se_sql}" for expr in unscaled_exprs),
        f"double({is_degenerate})",
    ]
    scaled_df = covariance.levels.selectExpr(
        *(f"{sql} AS _v{i}" for i, sql in enumerate(scaled_exprs))
    )
    gram = summed_matrix(scaled_df, "_v{0} * _v{1}", len(scaled_exprs))

    eigenvalues, eigenvectors = np.linalg.eigh(covariance.shared - gram[2:-1, 2:-1])
    slope_block = (
        np.column_stack([rotated_slopes, np.zeros_like(rotated_slopes)])
        - gram[2:-1, :2]
    )
    slope_block = (
        eigenvectors.T
        @ slope_block
        / np.sqrt(eigenvalues.clip(variance_floor))[:, None]
    )
    estimate, intercept = np.vstack([gram_root(gram[:2, :2]), slope_block]).T
    # The common height is not tested, so it can absorb one zero-variance direction.
    n_degenerate_levels = gram[-1, -1]
    degenerate_axes = eigenvalues < variance_floor
    squared_norm = intercept @ intercept
    can_absorb = (
        n_degenerate_levels > 0
        or (slope_block[degenerate_axes, 1] ** 2).sum() > squared_norm / 2
    )
    if n_degenerate_levels + degenerate_axes.sum() > can_absorb:
        return math.nan
    residual = estimate - intercept * (estimate @ intercept) / squared_norm
    return float(residual @ residual)
