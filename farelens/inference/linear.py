"""Ordinary least squares in one pass, plus another for robust or clustered standard errors."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from farelens.inference.algebra import BlockLeastSquares, gram_root
from farelens.inference.coefficients import (
    Coefficients,
    cluster_correction,
    divide_or_nan,
)
from farelens.inference.distributions import f_upper_tail
from farelens.inference.sandwich import (
    LEVERAGE_POWERS,
    clustered_covariance,
    robust_covariance,
)
from farelens.inference.summary import CellSummary, summarise_models
from farelens.inference.terms import Model
from farelens.operators.missing import drop_missing


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, holding aggregates and coefficients but no row-level data.

    Attributes:
        rotated_covariance: The covariance of `solution.rotated`, in the solution's block layout.
        use_t: Whether tests and intervals use Student's t instead of the normal distribution.
        n_clusters: The number of clusters, if the standard errors are clustered.
    """

    summary: CellSummary
    solution: BlockLeastSquares
    rotated_covariance: np.ndarray
    use_t: bool = True
    n_clusters: int | None = None

    @classmethod
    def from_summary(cls, summary: CellSummary) -> LinearFit:
        """Fit with classical standard errors, using only the summary."""
        solution = summary.solve()
        variance = divide_or_nan(solution.ssr, summary.n - solution.rank)
        kept_mask = solution.blocks.spread(solution.kept)
        return cls(
            summary,
            solution,
            variance * np.eye(kept_mask.shape[1]) * kept_mask[:, None],
        )

    @property
    def model(self) -> Model:
        """The model that was fitted."""
        return self.summary.design.model

    @property
    def n(self) -> int:
        """The number of rows used."""
        return self.summary.n

    @property
    def n_dropped(self) -> int:
        """The number of rows dropped because a model variable was missing."""
        return self.summary.n_dropped

    @property
    def rank(self) -> int:
        """The number of linearly independent design columns."""
        return self.solution.rank

    @property
    def residual_variance(self) -> float:
        """The sum of squared residuals divided by n - rank."""
        return divide_or_nan(self.solution.ssr, self.n - self.rank)

    @cached_property
    def coefficients(self) -> Coefficients:
        """The coefficient estimates and their variances."""
        solution = self.solution
        return Coefficients(
            self.summary.design.names,
            solution.coef,
            solution.variances(self.rotated_covariance),
            solution.kept,
            solution.identified,
            self._error_degrees if self.use_t else math.inf,
        )

    @property
    def covariance_root(self) -> np.ndarray | None:
        """A matrix M such that |x M|^2 is the variance of a fitted value, or None if unknown."""
        if not np.isfinite(self.rotated_covariance).all():
            return None
        return self.solution.whitener @ gram_root(self.rotated_covariance).mT

    @property
    def r_squared(self) -> float:
        """The proportion of variance explained; uncentred if the model has no intercept."""
        if self._outcome_is_constant and self.model.intercept:
            return math.nan
        _, slopes = self.summary.split_off_mean(self.solution)
        explained_ss = (
            self.solution.blocks.dot(slopes, slopes) if self._n_slopes else 0.0
        )
        return divide_or_nan(explained_ss, explained_ss + self.solution.ssr)

    @property
    def adj_r_squared(self) -> float:
        """R squared, adjusted for the number of terms."""
        dof_ratio = divide_or_nan(self.n - self.model.intercept, self.n - self.rank)
        return 1 - (1 - self.r_squared) * dof_ratio

    @property
    def f_stat(self) -> float:
        """The Wald statistic that all non-intercept terms are 0, divided by their count.

        With classical standard errors this is the usual F statistic. With clustered standard errors
        and a factor it is NaN, unless the model was fitted with `joint_test`.
        """
        blocks = self.solution.blocks
        covariance = self.rotated_covariance
        is_partial_covariance = self.n_clusters is not None and blocks.own
        if (
            is_partial_covariance
            or not self._n_slopes
            or not np.isfinite(covariance).all()
        ):
            return math.nan
        whitening = blocks.whiten(covariance, self.solution.kept)
        mean, slopes = (
            blocks.transposed_times(whitening.transform, vector)
            for vector in self.summary.split_off_mean(self.solution)
        )
        # The intercept is not tested, so it can absorb one zero-variance direction.
        squared_norm = blocks.dot(mean, mean)
        can_absorb = blocks.dot(mean, mean * whitening.flat) > squared_norm / 2
        if blocks.dot(whitening.flat, whitening.flat) > can_absorb:
            return math.nan
        slopes = slopes - mean * blocks.dot(slopes, mean) / (squared_norm or 1)
        return blocks.dot(slopes, slopes) / self._n_slopes

    @property
    def f_p(self) -> float:
        """The upper-tail p-value of `f_stat`."""
        return f_upper_tail(self.f_stat, self._n_slopes, self._error_degrees)

    @property
    def _n_slopes(self) -> int:
        return max(self.rank - self.model.intercept, 0)

    @property
    def _error_degrees(self) -> int:
        return self.n - self.rank if self.n_clusters is None else self.n_clusters - 1

    @property
    def _outcome_is_constant(self) -> bool:
        moments = self.summary.moments
        return (
            not moments.scatter[:, -1, -1].any() and len(set(moments.mean[:, -1])) < 2
        )


def fit_ols(
    df: DataFrame,
    model: Model,
    *,
    robust: str | None = None,
    cluster: str | None = None,
    use_t: bool | None = None,
    joint_test: bool = False,
) -> LinearFit:
    """Fit OLS on the rows where all model variables are non-null and finite.

    Columns collinear with earlier ones are dropped and listed in `coefficients.dropped`.

    Args:
        robust: HC0, HC2 or HC3, for heteroskedasticity-robust standard errors.
        cluster: The column to cluster standard errors by; rows where it is missing are dropped.
        use_t: Whether to use Student's t instead of the normal distribution. Defaults to True for
            classical standard errors and False otherwise.
        joint_test: Keep the covariances between factor levels, which `f_stat` needs with clustered
            standard errors. This makes the cost quadratic in the number of levels.
    """
    if robust is not None and (cluster is not None or robust not in LEVERAGE_POWERS):
        raise ValueError(
            f"choose either cluster, or robust as one of {', '.join(LEVERAGE_POWERS)}"
        )
    if cluster is not None:
        df = drop_missing(df, cluster)
    (summary,) = summarise_models(df, [model], blocked=not joint_test)
    is_classical = robust is None and cluster is None
    fit = replace(
        LinearFit.from_summary(summary), use_t=is_classical if use_t is None else use_t
    )
    if is_classical or not fit.n:
        return replace(fit, n_clusters=None if cluster is None else 0)

    n_clusters = None
    if cluster is None:
        covariance = robust_covariance(
            model.complete_rows(df), summary, fit.solution, robust
        )
    else:
        evaluator = summary.evaluator()
        whitener = fit.solution.whitener
        located_df = evaluator.locate(model.complete_rows(df, _cluster=cluster))
        fitted_df = evaluator.evaluate(located_df, {"_fit": fit.solution.coef})
        covariance, n_clusters = clustered_covariance(
            fitted_df, evaluator, whitener, "(_y - _fit)"
        )
        covariance = covariance * cluster_correction(n_clusters, fit.n, fit.rank)
    # For a perfect fit, the second-pass residuals are only rounding error.
    covariance = covariance * (fit.solution.ssr > 0)
    return replace(fit, rotated_covariance=covariance, n_clusters=n_clusters)


def fit_ols_models(df: DataFrame, models: Mapping[str, Model]) -> dict[str, LinearFit]:
    """Fit several models with classical errors in a single scan, each on its own complete rows."""
    summaries = summarise_models(df, list(models.values()))
    return {
        name: LinearFit.from_summary(summary)
        for name, summary in zip(models, summaries)
    }
