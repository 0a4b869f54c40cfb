"""Generalised linear models with one fixed effect per factor level, kept distributed in Spark.

The Newton step is exact. Each pass centres every level at its mean under the current weights, which
reduces the step to one division per level and a small linear solve for the slopes
(Chamberlain 1980).
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, exp, expr, lit

from farelens.functions.numeric import finite
from farelens.inference.blocks import EIGENVALUE_TOLERANCE
from farelens.inference.coefficients import CONFIDENCE, divide_or_nan
from farelens.inference.families import LOGIT, Family, Logit
from farelens.inference.glm import (
    ConvergenceWarning,
    has_converged,
    is_small_step,
    should_merge_duplicates,
)
from farelens.inference.level_ols import LevelOls, fit_level_ols
from farelens.inference.levels import (
    LevelCovariance,
    LevelPredictor,
    matrix_sum_aggregates,
    matrix_from_metrics,
    number_sql,
    add_test_statistics,
)
from farelens.inference.moments import (
    SqlRepeater,
    upper_triangle_indices,
    sum_aggregates,
)
from farelens.inference.terms import Model
from farelens.operators.missing import drop_missing
from farelens.workspace import IntermediateFolders, cached, measure

_TOTALS = ("log_likelihood", "deviance", "pearson")
# A gradient above this along a zero-curvature direction indicates overshooting, not separation.
_FLATNESS_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LevelGlm:
    """A fitted GLM equivalent to the result of `fit_glm`, with level effects in a DataFrame."""

    predictor: LevelPredictor
    covariance: LevelCovariance
    family: Family
    finite_maximum: bool = False
    steps: int = 0
    dispersion: float = math.nan
    log_likelihood: float = math.nan
    deviance: float = math.nan
    pearson_chi2: float = math.nan

    @property
    def n(self) -> int:
        """The number of rows used."""
        return self.predictor.n

    @property
    def converged(self) -> bool:
        """Whether the maximum is finite and unique, which also rules out redundant terms."""
        return self.finite_maximum and not self.predictor.dropped

    def terms(self, confidence: float = CONFIDENCE) -> DataFrame:
        """Return the regression table. Dropped terms are included without statistics.

        Logit models also include `odds_ratio` and its confidence bounds `or_low` and `or_high`.
        """
        estimates_df = self.predictor.terms(self.covariance, with_dropped=True)
        result_df = add_test_statistics(estimates_df, confidence=confidence)
        if not isinstance(self.family, Logit):
            return result_df
        odds_cols = {"odds_ratio": "coef", "or_low": "ci_low", "or_high": "ci_high"}
        return result_df.withColumns(
            {name: finite(exp(log_col)) for name, log_col in odds_cols.items()}
        )

    def with_robust_errors(self, df: DataFrame) -> LevelGlm:
        """Return the fit with HC0 standard errors, using another pass over its input `df`."""
        return replace(
            self, covariance=self.predictor.robust(self._scored(df), "_score * _score")
        )

    def with_clustered_errors(self, df: DataFrame, cluster: str) -> LevelGlm:
        """Return the fit with clustered standard errors. `cluster` must have no missing values."""
        contributions_df = self._scored(df, _cluster=cluster)
        return replace(
            self, covariance=self.predictor.clustered(contributions_df, "_score")
        )

    def _scored(self, df: DataFrame, **key_cols: str) -> DataFrame:
        complete_df = self.predictor.model.complete_rows(df, **key_cols)
        return _contributions(complete_df, self.predictor, self.family)


@dataclass(frozen=True)
class _NewtonState:
    """A predictor and its Newton step, stored in `_rise` for each level and `turn` for the slopes.

    Attributes:
        length: The squared norm of the step on the linear predictor scale.
        in_errors: The squared norm of the step on the standard error scale.
        curvature: The maximum information per row. Values far below this are treated as zero.
        is_flat: Whether the information matrix is singular or not finite.
        has_overshot: Whether the gradient is non-zero along a flat direction. Under separation
            it vanishes.
    """

    predictor: LevelPredictor
    turn: np.ndarray
    log_likelihood: float
    length: float = math.inf
    in_errors: float = math.inf
    curvature: float = 0.0
    is_flat: bool = False
    has_overshot: bool = False

    def moved(self, step_size: float) -> LevelPredictor:
        """Return the predictor after applying the Newton step scaled by `step_size`."""
        levels = self.predictor.levels
        slopes = self.predictor.slopes + step_size * self.turn
        levels_df = levels.table.withColumn(
            "_height", expr(f"_height + {number_sql(step_size)} * _rise")
        )
        return replace(
            self.predictor, levels=replace(levels, table=levels_df), slopes=slopes
        )


def fit_level_glm(
    df: DataFrame,
    model: Model,
    family: Family = LOGIT,
    *,
    robust: bool = False,
    cluster: str | None = None,
    max_steps: int = 100,
) -> LevelGlm:
    """Fit a GLM like `fit_glm`, for numeric terms and one factor of any cardinality.

    Each iteration scans the cached rows once and writes one row per level to the shared folder.
    """
    if robust and cluster is not None:
        raise ValueError("choose either robust or cluster")
    if cluster is not None:
        df = drop_missing(df, cluster)
    ols_fit = fit_level_ols(df, model)
    fit = LevelGlm(ols_fit.predictor, ols_fit.covariance, family)
    if ols_fit.n:
        complete_df = model.complete_rows(df)
        weighted_df = complete_df.withColumn("_n", lit(1))
        if should_merge_duplicates(complete_df, ols_fit.n):
            weighted_df = complete_df.groupBy(complete_df.columns).agg(
                count("*").alias("_n")
            )
        with cached(weighted_df):
            fit = _run_damped_newton(
                weighted_df, _initial_step(ols_fit, family), family, max_steps
            )
            is_classical = not robust and cluster is None
            if is_classical and family.estimates_dispersion and fit.finite_maximum:
                fit = _with_expected_errors(weighted_df, fit)

    if not fit.converged:
        dropped = fit.predictor.dropped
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
    return fit.with_robust_errors(df) if robust else fit


def _initial_step(ols_fit: LevelOls, family: Family) -> _NewtonState:
    """Return the intercept-only model and the first Newton step, derived from the OLS fit."""
    (intercept, link_derivative), ols_predictor = (
        family.link(ols_fit.mean),
        ols_fit.predictor,
    )
    level_step = expr(
        f"{number_sql(link_derivative)} * (_height - {number_sql(ols_fit.mean)})"
    )
    levels_df = ols_predictor.levels.table.withColumns(
        {"_rise": level_step, "_height": lit(float(intercept))}
    )
    null_predictor = replace(
        ols_predictor,
        levels=replace(ols_predictor.levels, table=levels_df),
        slopes=0 * ols_predictor.slopes,
    )
    log_likelihood = ols_fit.n * family.null_log_likelihood(ols_fit.mean)
    return _NewtonState(
        null_predictor, link_derivative * ols_predictor.slopes, log_likelihood
    )


def _run_damped_newton(
    df: DataFrame, state: _NewtonState, family: Family, max_steps: int
) -> LevelGlm:
    """Run Newton's method with backtracking, retaining only the latest table of levels."""
    step_size = 1.0
    converged = False
    previous_folders = IntermediateFolders(df.sparkSession)
    # For a constant outcome, the null log-likelihood is unattainable from any finite start.
    log_likelihood = state.log_likelihood or -math.inf
    for iteration in range(1, max_steps + 1):
        with IntermediateFolders(df.sparkSession).collecting() as trial_folders:
            trial = _evaluate_likelihood(
                df, state.moved(step_size), family, state.curvature
            )
        is_ascent = trial.log_likelihood >= log_likelihood - 1e-10 * abs(log_likelihood)
        can_backtrack = iteration < max_steps and not is_small_step(
            step_size**2 * state.length
        )
        if can_backtrack and (not is_ascent or trial.has_overshot):
            step_size /= 4
            trial_folders.release()
            continue
        previous_folders.release()
        state = trial
        log_likelihood = trial.log_likelihood
        step_size = 1.0
        previous_folders = trial_folders
        dispersion = _dispersion(state.predictor, family)
        converged = not state.is_flat and has_converged(
            state.length, state.in_errors, dispersion
        )
        if converged or state.is_flat:
            break

    predictor = state.moved(1) if converged else state.predictor
    covariance = predictor.classical(math.nan if state.is_flat else dispersion)
    totals = (_get_metric(predictor, name) for name in _TOTALS)
    return LevelGlm(
        predictor, covariance, family, converged, iteration, dispersion, *totals
    )


def _with_expected_errors(df: DataFrame, fit: LevelGlm) -> LevelGlm:
    predictor = _evaluate_likelihood(
        df, fit.predictor, fit.family, information="_expected"
    ).predictor
    return replace(
        fit, predictor=predictor, covariance=predictor.classical(fit.dispersion)
    )


def _evaluate_likelihood(
    df: DataFrame,
    at: LevelPredictor,
    family: Family,
    curvature: float = 0.0,
    information: str = "_information",
) -> _NewtonState:
    """Evaluate the log-likelihood and its derivatives in one pass.

    `curvature` sets the scale of the threshold below which information is treated as zero.
    """
    repeat_sql = SqlRepeater(len(at.slopes))
    min_curvature = float(not family.estimates_dispersion)
    floor = EIGENVALUE_TOLERANCE * max(curvature, min_curvature)
    is_flat = f"NOT _weight > {number_sql(floor)} * _n"
    metric_exprs = {
        name: f"sum({name})"
        for name in [*_TOTALS, "invalid", *repeat_sql("_gradient#")]
    } | {
        "length": "sum(_n * _rise * _rise)",
        "in_errors": "sum(_pull * _rise)",
        "curvature": "max(_weight / _n)",
        "flat_slope": f"max(if({is_flat}, abs(_pull) / sqrt(_n), NULL))",
    }
    levels = measure(
        _recentre_levels(_contributions(df, at, family), at, family, information),
        **{name: expr(sql) for name, sql in metric_exprs.items()},
        **matrix_sum_aggregates(
            "_within", "_second{0}_{1} - _first{0} * _shift{1}", repeat_sql.count
        ),
    )
    if levels.metrics["invalid"]:
        constraint = family.support.replace("_y", at.model.outcome)
        raise ValueError(f"a {type(family).__name__} model needs {constraint}")
    return _newton_step(replace(at, levels=levels), floor)


def _recentre_levels(
    contributions_df: DataFrame, at: LevelPredictor, family: Family, information: str
) -> DataFrame:
    """Aggregate row contributions by level and recentre each level at its weighted mean."""
    repeat_sql = SqlRepeater(len(at.slopes))
    weight = f"_n * {information}"
    summands = {"_n": "_n", "_weight": weight, "_pull": "_n * _score"}
    summands |= {name: f"_n * _{name}" for name in _TOTALS}
    summands |= {"invalid": f"int(NOT ({family.support}))"}
    summands |= dict(zip(repeat_sql("_push#"), repeat_sql("_n * _score * _offset#")))
    summands |= dict(zip(repeat_sql("_first#"), repeat_sql(f"{weight} * _offset#")))
    for i, j in upper_triangle_indices(repeat_sql.count):
        summands[f"_second{i}_{j}"] = f"{weight} * _offset{i} * _offset{j}"
    levels_df = contributions_df.groupBy("_key").agg(
        *at.carried(*repeat_sql("_slope#")), *sum_aggregates(summands)
    )
    shifted_df = levels_df.selectExpr(
        "*", *repeat_sql("coalesce(try_divide(_first#, _weight), 0D) AS _shift#")
    )
    return shifted_df.selectExpr(
        "_key",
        "string(_key) AS _level",
        *summands,
        " + ".join(["_height", *repeat_sql("_slope# * _shift#")]) + " AS _height",
        "coalesce(try_divide(_pull, _weight), 0D) AS _rise",
        *repeat_sql("_shift#", "_centre# + _shift# AS _centre#"),
        *repeat_sql("_push# - _pull * _shift# AS _gradient#"),
    )


# Sums can overflow for extreme trial parameters, in which case the step is rejected.
@np.errstate(invalid="ignore", over="ignore")
def _newton_step(at: LevelPredictor, floor: float) -> _NewtonState:
    """Solve for the Newton step of the slopes in the whitened coordinates of the OLS fit."""
    repeat_sql = SqlRepeater(len(at.slopes))
    ols_whitener = at.solution.whitener
    metrics = at.levels.metrics
    information = (
        ols_whitener.T
        @ matrix_from_metrics(at.levels, "_within", repeat_sql.count)
        @ ols_whitener
    )
    gradient = repeat_sql.metric(at.levels, "_gradient") @ ols_whitener
    singular_predictor = replace(at, whitener=ols_whitener * math.nan)
    singular_state = _NewtonState(
        singular_predictor,
        0 * at.slopes,
        _get_metric(at, "log_likelihood"),
        is_flat=True,
    )
    if not np.isfinite(
        [*information.flat, *gradient, _get_metric(at, "curvature")]
    ).all():
        return singular_state

    eigenvalues, eigenvectors = np.linalg.eigh(information)
    flat_gradients = np.abs(gradient @ eigenvectors)[eigenvalues <= floor].tolist()
    flat_gradients += [] if metrics["flat_slope"] is None else [metrics["flat_slope"]]
    if flat_gradients:
        return replace(
            singular_state, has_overshot=max(flat_gradients) > _FLATNESS_TOLERANCE
        )
    inv_sqrt = eigenvectors / np.sqrt(eigenvalues)
    whitened_gradient = gradient @ inv_sqrt
    step = inv_sqrt @ whitened_gradient
    return _NewtonState(
        replace(at, whitener=ols_whitener @ inv_sqrt),
        ols_whitener @ step,
        singular_state.log_likelihood,
        length=metrics["length"] + float(step @ step),
        in_errors=metrics["in_errors"] + float(whitened_gradient @ whitened_gradient),
        curvature=float(eigenvalues.max(initial=metrics["curvature"])),
    )


def _contributions(
    df: DataFrame, predictor: LevelPredictor, family: Family
) -> DataFrame:
    return family.contributions(
        predictor.evaluate(df).withColumnRenamed("_fit", "_eta")
    )


def _dispersion(predictor: LevelPredictor, family: Family) -> float:
    if not family.estimates_dispersion:
        return 1.0
    return divide_or_nan(
        _get_metric(predictor, "pearson"), predictor.n - predictor.rank
    )


def _get_metric(predictor: LevelPredictor, name: str) -> float:
    value = predictor.levels.metrics[name]
    return math.nan if value is None else value
