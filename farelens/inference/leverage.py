"""Robust standard errors for two-way fixed effects, using exact leverage in the full design."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelens.inference import tiles
from farelens.inference.algebra import LeastSquares, gram_root, least_squares
from farelens.inference.coefficients import Coefficients
from farelens.inference.moments import (
    SqlRepeater,
    group_moments,
    upper_triangle_indices,
    extract_matrices,
    sum_aggregates,
)
from farelens.inference.network import build_edges, node_id, reduce_network
from farelens.inference.sandwich import (
    LEVERAGE_ONE_THRESHOLD,
    LEVERAGE_POWERS,
    robust_weight_sql,
)
from farelens.inference.terms import Model
from farelens.workspace import (
    CheckpointedTable,
    measure,
    run_concurrently,
    stage,
    transient,
)

_KEYS = ["_unit", "_level"]


@dataclass(frozen=True)
class RobustCrossedFit:
    """The slopes of a model's numeric terms, with heteroskedasticity-robust standard errors.

    Attributes:
        n_leverage_one: The number of rows fitted exactly regardless of their outcome, such as a
            unit's only row, or the only row connecting two parts of the panel. These rows do not
            contribute to the standard errors.
        rank: The rank of the full design matrix, including all fixed effects.
    """

    coefficients: Coefficients
    n: int
    n_leverage_one: int
    rank: int


def fit_crossed_robust(
    df: DataFrame, model: Model, unit: str, factor: str, cov_type: str = "HC3"
) -> RobustCrossedFit:
    """Fit numeric terms with fixed effects for `unit` and `factor`, in two scans.

    `cov_type` is HC0, HC2 or HC3. The solution is direct and exact, and no per-level data is
    returned to the caller. The cost is roughly linear in the number of levels if they are sparsely
    connected, or if one factor has at most a thousand levels. Otherwise it is cubic in the number
    of densely connected levels.
    """
    if model.factors or cov_type not in LEVERAGE_POWERS:
        raise ValueError(
            f"this fit takes numeric terms, and one of {', '.join(LEVERAGE_POWERS)}"
        )
    value_cols = [*model.variable_columns, "_y"]
    complete_df = model.complete_rows(df, _unit=unit, _level=factor)
    per_value = SqlRepeater(len(value_cols))
    with transient(df.sparkSession):
        demeaned_df, effects_rank = _demean_pairs(
            stage(group_moments(complete_df, _KEYS, value_cols)), per_value
        )
        pairs, solution = _slopes(demeaned_df, per_value)
        totals = _sandwich_meat(
            complete_df.join(pairs.for_join(), _KEYS), value_cols, solution, cov_type
        )

    # For a perfect fit, the second-scan residuals are only rounding error.
    meat = extract_matrices(totals, "_total", solution.rank)[0] * (solution.ssr > 0)
    names = [":".join(variable) for variable in model.variables]
    estimates = solution.coef, solution.variances(meat)
    coefficients = Coefficients(names, *estimates, solution.kept, solution.identified)
    counts = (totals[name][0].as_py() for name in ("n", "n_leverage_one"))
    return RobustCrossedFit(coefficients, *counts, effects_rank + solution.rank)


def _most_arms(nodes: int) -> int:
    """Return the maximum degree at which a node is worth eliminating.

    Eliminating a node costs the square of its degree, while keeping it costs the square of the node
    count. A dense tile entry is about a thousand times cheaper than a DataFrame row.
    """
    return min(max(nodes // 32, 16), 1024)


def _demean_pairs(pairs_df: DataFrame, per_value: SqlRepeater) -> tuple[DataFrame, int]:
    """Remove both fixed effects from the means of each (unit, level) pair.

    Returns the pairs with their demeaned values (`_net<i>`) and effective `resistance`, and the
    rank of the fixed effects.
    """
    edges = build_edges(pairs_df, *_KEYS, "_mean", per_value)
    reduction = reduce_network(edges, per_value, tiles.TILE_NODES, _most_arms)
    core = tiles.InvertedNetwork(reduction.core, reduction.core_nodes, per_value)
    back_substitutions = {
        "potentials": lambda: reduction.potentials(stage(core.potentials())),
        "resistances": lambda: reduction.resistances(stage(core.resistances())),
    }
    potentials_df, resistances_df = run_concurrently(
        pairs_df.sparkSession, back_substitutions
    ).values()
    for key in _KEYS:
        effects_df = potentials_df.toDF(f"{key}_node", *per_value(f"{key}#"))
        pairs_df = pairs_df.withColumn(f"{key}_node", node_id(key)).join(
            effects_df, f"{key}_node", "left"
        )
    demeaned_df = pairs_df.selectExpr(
        "*",
        "least(_unit_node, _level_node) AS a",
        "greatest(_unit_node, _level_node) AS b",
        *per_value("_mean# - coalesce(_unit#, 0D) + coalesce(_level#, 0D) AS _net#"),
    )
    demeaned_df = demeaned_df.join(resistances_df, ["a", "b"])
    temp_cols = ["a", "b", "_unit_node", "_level_node", *per_value("_unit#", "_level#")]
    return demeaned_df.drop(*temp_cols), reduction.eliminated + core.rank


def _slopes(
    demeaned_df: DataFrame, per_value: SqlRepeater
) -> tuple[CheckpointedTable, LeastSquares]:
    """Checkpoint the demeaned pairs and solve for the slopes from sums taken in the same pass."""
    sum_exprs = {
        f"gram{i}_{j}": f"_scatter{i}_{j} + _n * _net{i} * _net{j}"
        for i, j in upper_triangle_indices(per_value.count)
    }
    sum_exprs |= zip(per_value("total#"), per_value("_n * _mean#"))
    sum_exprs |= zip(
        per_value("squares#"), per_value("_scatter#_# + _n * _mean# * _mean#")
    )
    pairs = measure(
        demeaned_df, n=F.sum("_n"), **dict(zip(sum_exprs, sum_aggregates(sum_exprs)))
    )

    gram = np.zeros((per_value.count, per_value.count))
    for i, j in upper_triangle_indices(per_value.count):
        gram[i, j] = gram[j, i] = pairs.metrics[f"gram{i}_{j}"] or 0.0
    raw_ss = per_value.metric(pairs, "squares")
    totals = per_value.metric(pairs, "total")
    centred_ss = np.maximum(raw_ss - totals**2 / (pairs.metrics["n"] or 1), 0)
    return pairs, least_squares(gram_root(gram), np.sqrt(centred_ss), np.sqrt(raw_ss))


def _sandwich_meat(
    joined_df: DataFrame, value_cols: list[str], solution: LeastSquares, cov_type: str
) -> pa.Table:
    """Compute the sandwich meat `_total<i>_<j>` and row counts from rows joined to their pairs."""

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            ["0D", *(f"{w}D * {x}" for w, x in zip(weights.tolist(), value_cols))]
        )

    demeaned_exprs = [
        f"{column} - _mean{i} + _net{i} AS {column}"
        for i, column in enumerate(value_cols)
    ]
    axes = {
        f"_axis{i}": weighted_sum_sql(axis)
        for i, axis in enumerate(solution.whitener.T)
    }
    linear_exprs = axes | {"_fit": weighted_sum_sql(solution.coef)}
    leverage_sql = " + ".join(["resistance", *(f"{axis} * {axis}" for axis in axes)])
    weighted_df = (
        joined_df.selectExpr("resistance", *demeaned_exprs)
        .withColumns({name: expr(sql) for name, sql in linear_exprs.items()})
        .withColumn("_leverage", expr(leverage_sql))
        .withColumn("_weight", expr(robust_weight_sql(cov_type)))
    )
    sum_exprs = {
        f"_total{i}_{j}": f"_weight * _axis{i} * _axis{j}"
        for i, j in upper_triangle_indices(len(axes))
    }
    count_exprs = [
        "count(1) AS n",
        f"count_if(_leverage >= {LEVERAGE_ONE_THRESHOLD}D) AS n_leverage_one",
    ]
    return weighted_df.agg(
        *map(expr, count_exprs), *sum_aggregates(sum_exprs)
    ).toArrow()
