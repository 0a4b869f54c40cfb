"""Heteroskedasticity-robust and cluster-robust sandwich covariances, computed in an extra pass.

These functions work in coordinates where the `whitener` makes the bread matrix the identity, so
the covariance equals the meat matrix. Its entries are returned as arranged by `BlockLayout`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelens.inference.algebra import BlockLeastSquares
from farelens.inference.blocks import batch_matvec
from farelens.inference.group_products import expand_by_basis, sum_over_groups
from farelens.inference.moments import upper_triangle_indices, extract_vectors
from farelens.inference.rowwise import CellEvaluator, sum_by_cell
from farelens.inference.summary import CellSummary

# The power of (1 - leverage) by which each covariance type divides the squared residual.
LEVERAGE_POWERS = {"HC0": 0, "HC2": 1, "HC3": 2}
# Rows this close to leverage 1 are fitted exactly, so they carry no information on error variance.
LEVERAGE_ONE_THRESHOLD = 1 - 1e-9


def robust_weight_sql(cov_type: str) -> str:
    """Build SQL for a row's robust covariance weight from `_y`, `_fit` and `_leverage`."""
    denominator = " * ".join(["1D", *["(1 - _leverage)"] * LEVERAGE_POWERS[cov_type]])
    return f"if(_leverage < {LEVERAGE_ONE_THRESHOLD}D, (_y - _fit) * (_y - _fit) / ({denominator}), 0D)"


def robust_covariance(
    complete_df: DataFrame,
    summary: CellSummary,
    solution: BlockLeastSquares,
    cov_type: str,
) -> np.ndarray:
    """Compute the heteroskedasticity-consistent OLS covariance (MacKinnon and White 1985)."""
    if not summary.design.model.variables:
        return _covariance_from_cell_moments(
            summary, solution, LEVERAGE_POWERS[cov_type]
        )
    evaluator = summary.evaluator()
    indexed_df = evaluator.locate(complete_df)
    evaluated_df = evaluator.evaluate(
        indexed_df, {"_fit": solution.coef}, {"_leverage": solution.whitener}
    )
    return weighted_products(
        evaluated_df, evaluator, solution.whitener, robust_weight_sql(cov_type)
    )


def weighted_products(
    df: DataFrame, evaluator: CellEvaluator, whitener: np.ndarray, weight_sql: str
) -> np.ndarray:
    """Sum the outer products x x' over evaluated rows, weighted by `weight_sql`."""
    weighted_df = df.withColumn("_weight", expr(weight_sql))
    return evaluator.matrix_total(
        sum_by_cell(weighted_df, evaluator.matrix_sums("_weight")), whitener
    )


def clustered_covariance(
    df: DataFrame, evaluator: CellEvaluator, whitener: np.ndarray, score_sql: str
) -> tuple[np.ndarray, int]:
    """Return the sum of s s' over clusters and the cluster count (Liang and Zeger 1986).

    The score s is the sum of x times `score_sql` over the evaluated rows of one `_cluster`.
    """
    scores = df.groupBy("_cluster", "_cell").agg(*evaluator.vector_sums(score_sql))
    if len(evaluator.basis) == 1:
        pairs = upper_triangle_indices(evaluator.width)
        product_exprs = [
            f"sum(_vector{i} * _vector{j}) AS _matrix{i}_{j}" for i, j in pairs
        ]
        sums = scores.selectExpr(
            "0 AS _cell", "count(1) AS _clusters", *product_exprs
        ).toArrow()
        return evaluator.matrix_total(sums, whitener), sums["_clusters"][0].as_py()

    blocks = evaluator.blocks
    cell_levels = evaluator.levels
    width = evaluator.width
    basis = evaluator.basis @ whitener[cell_levels]
    local_width = evaluator.blocks.own

    def sum_outer_products(batch: pa.Table, offsets: np.ndarray) -> np.ndarray:
        cell_ids = batch["_cell"].to_numpy()
        cell_scores = expand_by_basis(
            basis, cell_ids, extract_vectors(batch, "_vector", width)
        )
        shared_scores = np.add.reduceat(cell_scores, offsets)[:, local_width:]
        cluster_ids = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(cell_ids))
        )
        pair_keys, pair_indices = np.unique(
            cluster_ids * blocks.count + cell_levels[cell_ids], return_inverse=True
        )
        level_scores = np.zeros((len(pair_keys), blocks.width))
        np.add.at(level_scores, pair_indices, cell_scores)
        level_scores[:, local_width:] = shared_scores[pair_keys // blocks.count]
        outer_products = level_scores[:, :local_width, None] * level_scores[:, None]
        return np.append(
            blocks.level_sums(pair_keys % blocks.count, outer_products),
            shared_scores.T @ shared_scores,
        )

    local_size = blocks.count * local_width * blocks.width
    shared_width = blocks.width - local_width
    sums, n_clusters = sum_over_groups(
        scores.repartition("_cluster"),
        "_cluster",
        sum_outer_products,
        local_size + shared_width**2,
    )
    covariance = np.zeros((blocks.count, blocks.width, blocks.width))
    covariance[:, :local_width] = sums[:local_size].reshape(
        blocks.count, local_width, blocks.width
    )
    covariance[:, local_width:, :local_width] = covariance[
        :, :local_width, local_width:
    ].mT
    covariance[:, local_width:, local_width:] = sums[local_size:].reshape(
        shared_width, shared_width
    )
    return covariance, n_clusters


def _covariance_from_cell_moments(
    summary: CellSummary, solution: BlockLeastSquares, power: int
) -> np.ndarray:
    """Compute the robust covariance of a factor-only model from its cell moments.

    All rows in a cell have the same fitted value and leverage, so no extra pass is needed.
    """
    levels = summary.design.block_of(summary.codes)
    moments = summary.moments
    whitened_rows = batch_matvec(
        solution.whitener[levels].mT, summary.design.basis(summary.codes)[:, 0]
    )
    leverage = (whitened_rows * whitened_rows).sum(axis=1)
    mean_residual = moments.mean[:, 0] - (whitened_rows * solution.rotated[levels]).sum(
        axis=1
    )
    cell_ssr = moments.scatter[:, 0, 0] + moments.n * mean_residual**2
    is_informative = leverage < LEVERAGE_ONE_THRESHOLD
    weights = (
        is_informative * cell_ssr / np.where(is_informative, 1 - leverage, 1) ** power
    )
    return solution.blocks.total(
        levels,
        weights[:, None, None] * whitened_rows[:, :, None] * whitened_rows[:, None],
    )
