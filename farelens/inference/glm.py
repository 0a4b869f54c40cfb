"""Generalised linear models fitted by Newton's method, with one Spark aggregation per iteration.

Standard errors use the observed information at the maximum (Nelder and Wedderburn 1972 use the
expected information, which is identical for logit and Poisson but not for probit). Families that
estimate their dispersion use the expected information, scaled by the Pearson dispersion estimate.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, expr, lit, xxhash64

from farelens.inference.algebra import BlockLeastSquares
from farelens.inference.blocks import Whitening, batch_matvec
from farelens.inference.coefficients import (
    CONFIDENCE,
    Coefficients,
    Estimate,
    cluster_correction,
    divide_or_nan,
)
from farelens.inference.families import LOGIT, Family, Logit
from farelens.inference.rowwise import CellEvaluator, sum_by_cell
from farelens.inference.sandwich import clustered_covariance, weighted_products
from farelens.inference.summary import CellSummary, summarise_models
from farelens.inference.terms import Model
from farelens.operators.missing import drop_missing
from farelens.workspace import cached, transient

# Convergence requires the next step to be smaller than this many standard errors.
_STEP_TOLERANCE_SE = 1e-7
# The step must also change no row's linear predictor by more than this. Under separation the
# standard errors diverge, so the first criterion passes even though the steps never shrink.
_STEP_TOLERANCE_PREDICTOR = 1e-4

# Merge duplicate rows before iterating only if the distinct-to-total row ratio is at most this.
_MAX_DISTINCT_RATIO = 0.5

_TOTALS = ("log_likelihood", "deviance", "pearson")


class ConvergenceWarning(UserWarning):
    """The likelihood has no unique finite maximum, so the estimates should not be used."""


@dataclass(frozen=True)
class OddsEstimate(Estimate):
    """An estimate with its odds ratio and exponentiated confidence bounds."""

    odds_ratio: float = math.nan
    or_low: float = math.nan
    or_high: float = math.nan


@dataclass(frozen=True)
class GlmFit:
    """A fitted generalised linear model. Stores aggregates and coefficients, not row-level data.

    Attributes:
        finite_maximum: Whether Newton's method converged. False under separation, for example
            when every outcome within a factor level is the same.
        null_deviance: The deviance of the intercept-only model.
        dispersion: The dispersion parameter, which is 1 unless the family estimates it.
        standardised: The solution in whitened coordinates, where the information is the identity.
        n_clusters: The number of clusters, if the standard errors are clustered.
    """

    summary: CellSummary
    family: Family
    coefficients: Coefficients
    finite_maximum: bool
    steps: int
    log_likelihood: float
    deviance: float
    null_deviance: float
    pearson_chi2: float
    dispersion: float
    standardised: BlockLeastSquares
    n_clusters: int | None = None

    @property
    def n(self) -> int:
        """The number of rows used."""
        return self.summary.n

    @property
    def converged(self) -> bool:
        """Whether the maximum is finite and unique, which also rules out redundant terms."""
        return self.finite_maximum and not self.coefficients.dropped

    def estimates(self, confidence: float = CONFIDENCE) -> list[Estimate]:
        """Return an estimate for every term. Dropped terms are included without statistics."""
        by_term = {
            estimate.term: estimate
            for estimate in self.coefficients.estimates(confidence)
        }
        return [by_term.get(name, Estimate(name)) for name in self.coefficients.names]

    def odds_ratios(self, confidence: float = CONFIDENCE) -> list[OddsEstimate]:
        """Return `estimates` with odds ratios added. Only valid for logit models."""
        if not isinstance(self.family, Logit):
            raise ValueError(
                "only the coefficients of a logit are logarithms of odds ratios"
            )
        with np.errstate(over="ignore"):
            return [
                OddsEstimate(
                    *astuple(e), *np.exp([e.coef, e.ci_low, e.ci_high]).tolist()
                )
                for e in self.estimates(confidence)
            ]

    def with_robust_errors(self, df: DataFrame) -> GlmFit:
        """Return the fit with HC0 standard errors, using another pass over its input `df`."""
        if not self.finite_maximum:
            return self
        evaluator = self.summary.evaluator()
        whitener = self.standardised.whitener
        meat = weighted_products(
            self._terms(df, evaluator), evaluator, whitener, "_score * _score"
        )
        return self._with_covariance(meat)

    def with_clustered_errors(self, df: DataFrame, cluster: str) -> GlmFit:
        """Return the fit with clustered standard errors. `cluster` must have no missing values."""
        if not self.standardised.rank:
            return replace(self, n_clusters=0)
        evaluator = self.summary.evaluator()
        whitener = self.standardised.whitener
        contributions_df = self._terms(df, evaluator, _cluster=cluster)
        meat, n_clusters = clustered_covariance(
            contributions_df, evaluator, whitener, "_score"
        )
        correction = cluster_correction(n_clusters, self.n, self.standardised.rank)
        return replace(self._with_covariance(correction * meat), n_clusters=n_clusters)

    def _with_expected_errors(self, df: DataFrame) -> GlmFit:
        evaluator = self.summary.evaluator()
        solution = self.standardised
        expected_info = weighted_products(
            self._terms(df, evaluator), evaluator, solution.whitener, "_expected"
        )
        inv_sqrt = solution.blocks.whiten(expected_info, solution.kept).transform
        return self._with_covariance(self.dispersion * inv_sqrt @ inv_sqrt.mT)

    def _terms(
        self, df: DataFrame, evaluator: CellEvaluator, **key_cols: str
    ) -> DataFrame:
        indexed_df = evaluator.locate(
            self.summary.design.model.complete_rows(df, **key_cols)
        )
        predictions_df = evaluator.evaluate(
            indexed_df, {"_eta": self.coefficients.values}
        )
        return self.family.contributions(predictions_df)

    def _with_covariance(self, covariance: np.ndarray) -> GlmFit:
        variances = self.standardised.variances(covariance)
        return replace(
            self, coefficients=replace(self.coefficients, variances=variances)
        )


@dataclass(frozen=True)
class _LikelihoodState:
    """The log-likelihood and its derivatives at the rotated coefficients of `solution`.

    Attributes:
        least_curvature: Minimum reference scale for the singularity check. Information far below
            this is treated as zero, even if it is equally small in every direction.
    """

    solution: BlockLeastSquares
    score: np.ndarray
    information: np.ndarray
    least_curvature: float = 1.0
    dispersion: float = 1.0
    log_likelihood: float = math.nan
    deviance: float = math.nan
    pearson: float = math.nan

    @cached_property
    def whitening(self) -> Whitening:
        """The whitening transform that maps the information matrix to the identity."""
        solution = self.solution
        return solution.blocks.whiten(
            self.information, solution.kept, self.least_curvature
        )

    @cached_property
    def slope(self) -> np.ndarray:
        """The score in whitened coordinates, where it equals the Newton step."""
        return self.solution.blocks.transposed_times(
            self.whitening.transform, self.score
        )

    @property
    def is_flat(self) -> bool:
        """Whether the information matrix is singular or not finite."""
        is_valid = self.solution.rank and np.isfinite(self.information).all()
        return not is_valid or bool(self.whitening.flat.any())

    @property
    def has_overshot(self) -> bool:
        """Whether the information is singular because some rows are confidently mispredicted.

        The gradient is then non-zero along a flat direction, whereas under separation it vanishes.
        """
        flat_gradients = self.slope[self.whitening.flat] * math.sqrt(
            self.whitening.floor
        )
        return bool((np.abs(flat_gradients) > 1e-6).any())


def fit_glm(
    df: DataFrame,
    model: Model,
    family: Family = LOGIT,
    *,
    robust: bool = False,
    cluster: str | None = None,
    max_steps: int = 100,
) -> GlmFit:
    """Fit a GLM by unpenalised maximum likelihood, using rows whose variables are all finite.

    Emits a `ConvergenceWarning` and sets `converged` to False if there is no unique finite
    maximum. Raises `ValueError` if an outcome is outside the family's support.

    Args:
        robust: Use sandwich standard errors, which remain valid if the variance is misspecified.
        cluster: Column to cluster standard errors by. Rows where it is missing are dropped.
    """
    if robust and cluster is not None:
        raise ValueError("choose either robust or cluster")
    if cluster is not None:
        df = drop_missing(df, cluster)
    fit = _maximise_likelihood(df, model, family, max_steps)
    if not fit.converged:
        dropped = fit.coefficients.dropped
        reason = (
            f"redundant terms {dropped}" if fit.finite_maximum else "no finite maximum"
        )
        warnings.warn(
            f"the model of {model.outcome} has {reason}",
            ConvergenceWarning,
            stacklevel=2,
        )
    if cluster is not None:
        return fit.with_clustered_errors(df, cluster)
    if robust:
        return fit.with_robust_errors(df)
    if family.estimates_dispersion and fit.finite_maximum:
        return fit._with_expected_errors(df)
    return fit


def should_merge_duplicates(used: DataFrame, n_rows: int) -> bool:
    """Check whether there are enough duplicates to justify caching distinct rows with counts."""
    n_distinct = used.agg(approx_count_distinct(xxhash64(*used.columns), 0.1)).first()[
        0
    ]
    return n_distinct <= _MAX_DISTINCT_RATIO * n_rows


def is_small_step(sq_norm: float) -> bool:
    """Check whether a step's squared norm on the predictor scale is too small to backtrack."""
    return not sq_norm > _STEP_TOLERANCE_PREDICTOR**2


def has_converged(sq_norm: float, sq_norm_se: float, dispersion: float) -> bool:
    """Check convergence from a step's squared norms on the predictor and standard error scales."""
    within_se_tolerance = sq_norm_se / np.fmax(dispersion, 1) < _STEP_TOLERANCE_SE**2
    return bool(within_se_tolerance and sq_norm < _STEP_TOLERANCE_PREDICTOR**2)


def _maximise_likelihood(
    df: DataFrame, model: Model, family: Family, max_steps: int
) -> GlmFit:
    (summary,) = summarise_models(df, [model])
    linear = summary.solve()
    null_log_likelihood = summary.n * family.null_log_likelihood(
        float(summary.means[-1])
    )
    empty_state = _LikelihoodState(
        linear, linear.rotated, linear.whitener, dispersion=math.nan
    )
    state = empty_state
    finite_maximum = False
    steps = 0
    if linear.rank:
        initial_params, step = _initial_step(summary, linear, family)
        with _likelihood_evaluator(
            model.complete_rows(df), summary, linear, family
        ) as evaluate:
            state, finite_maximum, steps = _run_damped_newton(
                evaluate, initial_params, null_log_likelihood, step, max_steps
            )

    nan_whitener = linear.whitener * math.nan
    whitener = (
        nan_whitener if state.is_flat else linear.whitener @ state.whitening.transform
    )
    standardised = replace(linear, whitener=whitener)
    variances = standardised.variances(state.dispersion * np.eye(linear.blocks.width))
    names = summary.design.names
    values = state.solution.coef
    return GlmFit(
        summary,
        family,
        Coefficients(names, values, variances, linear.kept, linear.identified),
        finite_maximum,
        steps,
        state.log_likelihood,
        state.deviance,
        null_deviance=state.deviance + 2 * (state.log_likelihood - null_log_likelihood),
        pearson_chi2=state.pearson,
        dispersion=state.dispersion,
        standardised=standardised,
    )


def _initial_step(
    summary: CellSummary, linear: BlockLeastSquares, family: Family
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept-only parameters and the first Newton step, derived from the OLS fit."""
    intercept_axis, slopes = summary.split_off_mean(linear)
    eta, link_derivative = family.link(float(summary.means[-1]))
    return (
        eta * math.sqrt(summary.n) * intercept_axis,
        link_derivative * slopes * summary.design.model.intercept,
    )


@contextmanager
def _likelihood_evaluator(
    used: DataFrame, summary: CellSummary, linear: BlockLeastSquares, family: Family
) -> Iterator[Callable[[np.ndarray], _LikelihoodState]]:
    """Yield a function that evaluates the likelihood in one pass over the cached rows.

    Discretised data, such as minutes to one decimal place, has few distinct rows. Such data is
    deduplicated and cached with counts, so the cost per iteration stops growing with the input.
    """
    evaluator = summary.evaluator()
    indexed_df = evaluator.locate(used)
    weighted_df = indexed_df.withColumn("_n", lit(1))
    if should_merge_duplicates(used, summary.n):
        weighted_df = indexed_df.groupBy(indexed_df.columns).agg(count("*").alias("_n"))
    agg_exprs = [
        expr(f"count_if(NOT ({family.support})) AS _invalid"),
        *(expr(f"sum(_n * _{name}) AS {name}") for name in _TOTALS),
        *evaluator.vector_sums("_n * _score"),
        *evaluator.matrix_sums("_n * _information"),
    ]

    # Sums can overflow for extreme trial parameters, in which case the step is rejected.
    @np.errstate(invalid="ignore", over="ignore")
    def evaluate(params: np.ndarray) -> _LikelihoodState:
        solution = replace(linear, rotated=params)
        with transient(used.sparkSession):
            predictions_df = evaluator.evaluate(weighted_df, {"_eta": solution.coef})
            cell_sums = sum_by_cell(family.contributions(predictions_df), agg_exprs)
        if cell_sums["_invalid"].to_numpy().any():
            constraint = family.support.replace("_y", summary.design.model.outcome)
            raise ValueError(f"a {type(family).__name__} model needs {constraint}")
        totals = {name: float(cell_sums[name].to_numpy().sum()) for name in _TOTALS}
        if family.estimates_dispersion:
            dispersion = divide_or_nan(totals["pearson"], summary.n - linear.rank)
            totals |= {"dispersion": dispersion, "least_curvature": 0.0}
        score = evaluator.vector_total(cell_sums, linear.whitener)
        return _LikelihoodState(
            solution,
            score,
            evaluator.matrix_total(cell_sums, linear.whitener),
            **totals,
        )

    with cached(weighted_df):
        yield evaluate


def _run_damped_newton(
    evaluate: Callable[[np.ndarray], _LikelihoodState],
    params: np.ndarray,
    log_likelihood: float,
    step: np.ndarray,
    max_steps: int,
) -> tuple[_LikelihoodState, bool, int]:
    """Run Newton's method with backtracking, starting from `params` and their `log_likelihood`.

    Returns the final state, whether it is a finite maximum, and the number of iterations.
    """
    for iteration in range(1, max_steps + 1):
        state = evaluate(params + step)
        dot = state.solution.blocks.dot
        is_ascent = state.log_likelihood >= log_likelihood - 1e-10 * abs(log_likelihood)
        if not is_small_step(dot(step, step)) and (not is_ascent or state.has_overshot):
            step = step / 4
            continue
        if state.is_flat:
            return state, False, iteration
        params = state.solution.rotated
        log_likelihood = state.log_likelihood
        step = batch_matvec(state.whitening.transform, state.slope)
        if has_converged(
            dot(step, step), dot(state.slope, state.slope), state.dispersion
        ):
            final_solution = replace(state.solution, rotated=params + step)
            return replace(state, solution=final_solution), True, iteration
    return state, False, max_steps
