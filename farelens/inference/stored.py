"""Export a fitted linear model as a table that other jobs can use to score rows independently."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from farelens.inference.algebra import gram_root
from farelens.inference.coefficients import CONFIDENCE, divide_or_nan
from farelens.inference.level_ols import LevelOls
from farelens.inference.levels import dot_sql, number_sql
from farelens.inference.linear import LinearFit
from farelens.inference.moments import SqlRepeater
from farelens.inference.scoring import encode_for_scoring, add_intervals
from farelens.inference.terms import Model
from farelens.operators.keys import join_on_keys
from farelens.workspace import measure

_PER_CELL_COLUMNS = ["centre", "weights", "spread"]


def model_table(spark: SparkSession, fit: LinearFit | LevelOls) -> DataFrame:
    """Return one row per combination of factor levels seen in training, with its row count `n`.

    With z = (1, variables - `centre`), the prediction is `weights` times z, and its variance is
    the squared norm of `spread` times z. `residual_variance` and `degrees` (of freedom) apply to
    the whole fit. Values that could not be estimated are NaN.
    """
    if isinstance(fit, LevelOls):
        return _level_table(fit)
    design = fit.summary.design
    evaluator = fit.summary.evaluator()
    codes, cell_ids = np.unique(fit.summary.codes, axis=0, return_inverse=True)
    vector_type = pa.list_(pa.float64())
    covariance_root = fit.covariance_root
    cell_roots = (
        np.full((len(codes), 1, evaluator.width), np.nan)
        if covariance_root is None
        else evaluator.root(covariance_root)
    )
    columns = {
        name: design.levels[i].take(codes[:, i])
        for i, name in enumerate(fit.model.factors)
    }
    columns |= {
        "n": np.bincount(cell_ids.ravel(), fit.summary.moments.n).astype(np.int64),
        "centre": pa.array([fit.summary.means[:-1].tolist()] * len(codes), vector_type),
        "weights": pa.array(evaluator.weights(fit.solution.coef).tolist(), vector_type),
        "spread": pa.array(cell_roots.tolist(), pa.list_(vector_type)),
        "residual_variance": np.full(len(codes), fit.residual_variance),
        "degrees": np.full(len(codes), float(fit.coefficients.degrees)),
    }
    return spark.createDataFrame(pa.table(columns))


def predict_stored(
    model_df: DataFrame, model: Model, df: DataFrame, confidence: float = CONFIDENCE
) -> DataFrame:
    """Score rows like `predict`, using a stored `model_table`. Dropped terms count as zero."""
    aliases = [
        *model.factor_columns,
        *(f"_{name}" for name in _PER_CELL_COLUMNS),
        "_noise",
        "_degrees",
    ]
    cells = measure(
        model_df.select(
            *model.factors, *_PER_CELL_COLUMNS, "residual_variance", "degrees"
        ).toDF(*aliases),
        noise=first("_noise"),
        degrees=first("_degrees"),
    )
    residual_variance, dof = (
        math.nan if value is None else value for value in cells.metrics.values()
    )

    def build_dot_sql(weights: str) -> str:
        z_exprs = [
            "1D",
            *(f"(_x{i} - _centre[{i}])" for i in range(len(model.variables))),
        ]
        return " + ".join(f"{weights}[{i}] * {expr}" for i, expr in enumerate(z_exprs))

    variance_sql = (
        f"aggregate(_spread, 0D, (sum, row) -> sum + pow({build_dot_sql('row')}, 2))"
    )
    encoded_df = encode_for_scoring(model, df)
    scored_df = join_on_keys(
        encoded_df, cells.for_join(), model.factor_columns, "left"
    ).selectExpr(
        "*",
        f"{build_dot_sql('_weights')} AS _fit",
        f"nanvl({variance_sql}, NULL) AS _variance",
        "0D AS _breach",
    )
    return add_intervals(df, scored_df, residual_variance, dof, confidence)


def _level_table(fit: LevelOls) -> DataFrame:
    """Build the `model_table` output as a projection of the fit's per-level table."""
    predictor = fit.predictor
    shared_covariance = fit.covariance.shared
    per_slope = SqlRepeater(len(predictor.slopes))
    per_axis = SqlRepeater(len(shared_covariance))

    def build_array_sql(*items: str) -> str:
        return f"cast(array({', '.join(items)}) AS ARRAY<DOUBLE>)"

    # The first row of `spread` holds the part of the level intercept's error that is uncorrelated
    # with the slopes. The other rows hold the slopes' error and the intercept's correlated part.
    covariance_root = gram_root(np.nan_to_num(shared_covariance))
    cross_terms = [
        dot_sql(per_axis("_cross#"), row) for row in np.linalg.pinv(covariance_root.T)
    ]
    conditional_variance = " - ".join(
        ["coalesce(_own, double('nan'))", *(f"pow({x}, 2)" for x in cross_terms)]
    )
    root_rows = [
        build_array_sql(f"sqrt(greatest({conditional_variance}, 0D))", *per_slope("0D"))
    ] + [
        build_array_sql(cross_term, *map(number_sql, row))
        for cross_term, row in zip(cross_terms, covariance_root @ predictor.whitener.T)
    ]
    return fit.covariance.levels.select(
        col("_key").alias(predictor.model.factors[0]),
        F.expr("bigint(_weight) AS n"),
        F.expr(f"{build_array_sql(*per_slope('_centre#'))} AS centre"),
        F.expr(
            f"{build_array_sql('_height', *map(number_sql, predictor.slopes))} AS weights"
        ),
        F.expr(f"array({', '.join(root_rows)}) AS spread"),
        lit(divide_or_nan(predictor.solution.ssr, fit.n - predictor.rank)).alias(
            "residual_variance"
        ),
        lit(float(fit.degrees)).alias("degrees"),
    )
