"""Least squares with crossed fixed effects for a unit and a second factor, with exact design rank.

Both factors may have any number of levels, connected in any pattern. A low-cardinality second
factor is solved directly, and any other iteratively by `absorb`; the results are the same.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from farelens.inference.coefficients import (
    Coefficients,
    cluster_correction,
    divide_or_nan,
)
from farelens.inference.network import node_id
from farelens.inference.terms import Factor, Model
from farelens.inference.two_way import DemeanedFit, fit_pairs
from farelens.inference.within import (
    fit_from_moments,
    pool_units,
    unit_cell_moments,
    unit_means,
)
from farelens.operators.components import connected_components
from farelens.workspace import IntermediateFolders, cached, measure, stage

# Up to this many levels, a dense solve is faster than iterating.
DIRECT_LEVELS = 200


@dataclass(frozen=True)
class CrossedFit:
    """The slopes of a model's numeric terms after absorbing both sets of fixed effects.

    Attributes:
        classical: The coefficients with classical standard errors.
        clustered: The same coefficients with standard errors clustered by unit.
        rank: The rank of the full design matrix, including all fixed effects.
        unit_effects: If requested, one row per `unit` with its row count `n` and its `effect`.
            The effect is the unit's intercept at the factor's first level or, if that level is
            in a different connected component, at the last level in the unit's component.
    """

    classical: Coefficients
    clustered: Coefficients
    n: int
    n_units: int
    n_levels: int
    rank: int
    unit_effects: DataFrame | None


def fit_crossed(
    df: DataFrame, model: Model, unit: str, factor: str, *, with_effects: bool = False
) -> CrossedFit:
    """Fit numeric terms with fixed effects for `unit` and `factor`, scanning `df` once."""
    if model.factors:
        raise ValueError("fit_crossed takes numeric terms only")
    factor_model = replace(model, terms=[Factor(factor), *model.terms])
    with cached(unit_cell_moments(df, factor_model, unit)) as moments_df:
        cells = pool_units(moments_df, factor_model).limit(DIRECT_LEVELS + 1).toArrow()
        if cells.num_rows > DIRECT_LEVELS:
            return _fit_iteratively(
                moments_df.withColumnRenamed("_f0", "_period"), model, with_effects
            )
        fit, effects_df = fit_from_moments(moments_df, factor_model, cells), None
        if with_effects:
            effects_df = measure(unit_means(moments_df, fit, {})).table.toDF(
                "unit", "n", "effect"
            )
    slopes = (coefs.last(len(model.terms)) for coefs in (fit.classical, fit.clustered))
    return CrossedFit(*slopes, fit.n, fit.n_units, cells.num_rows, fit.rank, effects_df)


def _fit_iteratively(
    pairs_df: DataFrame, model: Model, with_effects: bool
) -> CrossedFit:
    with IntermediateFolders(pairs_df.sparkSession).collecting() as intermediates:
        pairs_df = stage(pairs_df)
        fit = fit_pairs(pairs_df, model)
        edges_df = pairs_df.select(
            node_id("_unit").alias("left"), node_id("_period").alias("right")
        )
        components_df = connected_components(edges_df)
    n_components = components_df.select("component").distinct().count()
    effects_df = stage(_unit_effects(fit, components_df)) if with_effects else None
    intermediates.release()

    n = fit.net.n
    n_units = fit.net.n_levels["_unit"]
    n_levels = fit.net.n_levels["_period"]
    # The two sets of effects are identified only up to one constant per connected component.
    rank = n_units + n_levels - n_components + fit.solution.rank
    covariance = divide_or_nan(fit.solution.ssr, n - rank) * np.eye(fit.solution.rank)
    classical = replace(fit.coefficients(covariance), degrees=n - rank)
    clustered = fit.coefficients(
        cluster_correction(n_units, n, rank) * fit.unit_filling
    )
    return CrossedFit(classical, clustered, n, n_units, n_levels, rank, effects_df)


def _unit_effects(fit: DemeanedFit, parts: DataFrame) -> DataFrame:
    def compute_effects(factor: str) -> DataFrame:
        effect_sql = " + ".join(
            f"{weight}D * _effect{i}" for i, weight in enumerate(fit.residual)
        )
        effects_df = fit.net.effects[factor].withColumns(
            {"node": node_id(factor), "_own": expr(effect_sql)}
        )
        return effects_df.join(parts, "node")

    levels_df = compute_effects("_period")
    is_first = (
        col("_period") == fit.net.effects["_period"].select(F.min("_period")).scalar()
    )
    ranked_df = levels_df.withColumn("_preference", struct(is_first, "_period"))
    baselines_df = ranked_df.groupBy("component").agg(
        max_by("_own", "_preference").alias("_anchor")
    )
    units_df = compute_effects("_unit").join(
        measure(baselines_df).for_join(), "component"
    )
    return units_df.selectExpr("_unit AS unit", "_n AS n", "_own + _anchor AS effect")
