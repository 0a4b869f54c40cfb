"""Score rows with a fitted model, using the factor levels and computed columns from training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, sqrt, when

from farelens.functions.numeric import finite_literal
from farelens.inference.coefficients import CONFIDENCE
from farelens.inference.distributions import critical_value
from farelens.inference.effects import AbsorbedFit
from farelens.inference.glm import GlmFit
from farelens.inference.level_glm import LevelGlm
from farelens.inference.linear import LinearFit
from farelens.inference.terms import Model
from farelens.names import quote_all

# Values of the `status` column. A row that is not OK gets null predictions; in particular, a
# level not seen in training is not scored as the baseline.
OK = "ok"
INCOMPLETE = "incomplete"
UNSEEN_LEVEL = "unseen_level"


def predict(
    fit: LinearFit | AbsorbedFit, df: DataFrame, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add a `status`, the predicted `mean`, and its standard error and intervals to every row.

    `mean_se`, `mean_ci_lower` and `mean_ci_upper` describe the mean; `obs_ci_lower` and
    `obs_ci_upper` give the prediction interval for a new observation. All are null if the
    prediction is not estimable, such as for a new value of a variable that was constant in training.
    """
    scored_df = _score_linear(fit, df, with_outcome=False)
    return add_intervals(
        df, scored_df, fit.residual_variance, fit.coefficients.degrees, confidence
    )


def add_intervals(
    df: DataFrame,
    scored_df: DataFrame,
    residual_variance: float,
    dof: float,
    confidence: float,
) -> DataFrame:
    """Build the `predict` output from rows of `df` scored with `_fit`, `_variance` and `_breach`."""
    mean, variance = (
        expr(f"if(_breach <= 1, {name}, NULL)") for name in ("_fit", "_variance")
    )
    mean_se = sqrt(variance)
    obs_se = sqrt(variance + finite_literal(residual_variance))
    t_critical = finite_literal(critical_value(confidence, dof))
    predictions = {
        "status": _scoring_status(),
        "mean": mean,
        "mean_se": mean_se,
        "mean_ci_lower": mean - t_critical * mean_se,
        "mean_ci_upper": mean + t_critical * mean_se,
        "obs_ci_lower": mean - t_critical * obs_se,
        "obs_ci_upper": mean + t_critical * obs_se,
    }
    return _select_output_columns(df, scored_df, predictions)


def predict_glm(fit: GlmFit | LevelGlm, df: DataFrame) -> DataFrame:
    """Add a `status` and the predicted `mean` (a probability for a binary outcome) to every row."""
    if isinstance(fit, LevelGlm):
        scored_df = fit.predictor.evaluate(encode_for_scoring(fit.predictor.model, df))
    else:
        evaluator = fit.summary.evaluator(for_new_rows=True)
        indexed_df = evaluator.locate(encode_for_scoring(fit.summary.design.model, df))
        scored_df = evaluator.evaluate(indexed_df, {"_fit": fit.coefficients.values})
    return _select_output_columns(
        df, scored_df, {"status": _scoring_status(), "mean": fit.family.mean("_fit")}
    )


def residuals(fit: LinearFit | AbsorbedFit, df: DataFrame) -> DataFrame:
    """Return the rows that are complete for the model, with `fitted` and `residual` columns."""
    scored_df = _score_linear(fit, df, with_outcome=True).where(
        "NOT _incomplete AND _y IS NOT NULL"
    )
    return _select_output_columns(
        df, scored_df, {"fitted": col("_fit"), "residual": expr("_y - _fit")}
    )


def _score_linear(
    fit: LinearFit | AbsorbedFit, df: DataFrame, with_outcome: bool
) -> DataFrame:
    """Add `_fit`, its `_variance`, and `_breach`, which exceeds 1 if the fit is not estimable."""
    if isinstance(fit, AbsorbedFit):
        scored_df = fit.evaluate(
            encode_for_scoring(fit.model, df, with_outcome, keys=[fit.unit])
        )
        return scored_df.withColumn(
            "_variance", col("_leverage") * finite_literal(fit.residual_variance)
        )

    solution = fit.solution
    evaluator = fit.summary.evaluator(for_new_rows=True)
    indexed_df = evaluator.locate(encode_for_scoring(fit.model, df, with_outcome))
    quadratic = {"_breach": solution.relations}
    if (covariance_root := fit.covariance_root) is not None:
        quadratic["_variance"] = covariance_root
    else:
        indexed_df = indexed_df.withColumn("_variance", finite_literal(np.nan))
    return evaluator.evaluate(indexed_df, {"_fit": solution.coef}, quadratic)


def encode_for_scoring(
    model: Model, df: DataFrame, with_outcome: bool = False, keys: Sequence[str] = ()
) -> DataFrame:
    """Encode the rows and flag them `_incomplete` if a predictor or any of the `keys` is null."""
    required_columns = [
        *quote_all(keys),
        *model.factor_columns,
        *model.variable_columns,
    ]
    is_incomplete = expr(
        " OR ".join(["false", *(f"{column} IS NULL" for column in required_columns)])
    )
    return model.encode(df, with_outcome=with_outcome).withColumn(
        "_incomplete", is_incomplete
    )


def _scoring_status() -> Column:
    failure_status = when(col("_incomplete"), INCOMPLETE).when(
        isnull("_fit"), UNSEEN_LEVEL
    )
    return failure_status.otherwise(OK)


def _select_output_columns(
    df: DataFrame, scored_df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of `df` plus `new_columns` from `scored_df`, dropping temporary ones."""
    passthrough_columns = quote_all(
        name for name in df.columns if name not in new_columns
    )
    return scored_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )
