"""Absorb two-way (crossed) fixed effects from a set of columns.

The factor with more levels is removed exactly by within-group demeaning. The other factor's effects
then solve a sparse linear system, which preconditioned conjugate gradients handle in a few dozen
iterations where alternating demeaning (Gaure 2013) can take thousands. All vectors stay in Spark
and are checkpointed at each iteration; only dot products are collected. The rows are partitioned
once (see `parts`), so each iteration shuffles only per-level values.

Each iteration propagates information across one edge, so a long chain of levels would need one
iteration per edge. If convergence stalls, low-degree nodes are eliminated exactly (see `network`).
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr

from farelens.inference import tiles
from farelens.inference.moments import SqlRepeater, sum_aggregates
from farelens.inference.network import (
    to_directed_edges,
    build_edges,
    node_id,
    reduce_network,
)
from farelens.inference.parts import GroupPartitions
from farelens.workspace import (
    IntermediateFolders,
    CheckpointedTable,
    broadcast_if_small,
    cached,
    can_broadcast,
    measure,
    run_concurrently,
    stage,
)

logger = logging.getLogger(__name__)

# The solver has stalled if, after the warm-up iterations, the average ratio of successive squared
# residuals exceeds this threshold. These settings only select the solver and don't affect results.
_FIRST_STEPS, _SLOWEST_DECLINE = 10, 0.65
# After a stall: the maximum degree of an eliminated node, and the maximum number of blocks of
# remaining nodes to solve by direct inversion.
_MOST_ARMS, _DIRECT_BLOCKS = 32, 4
# Bytes per row of a factor summary, excluding the key.
_COUNTS_BYTES = 16


class ConvergenceError(RuntimeError):
    """Raised when the fixed effects do not converge within the caller's iteration limit."""


@dataclass(frozen=True)
class AbsorptionResult:
    """Moments after absorbing two-way fixed effects.

    Attributes:
        pairs: The input plus `_net<i>`, each mean minus both of its fixed effects.
        effects: For each factor, a table of its levels with row count `_n` and each `_effect<i>`.
        n_levels: The number of levels of each factor.
        variation: Each value's sum of squares about the group means of the larger factor.
        squares: Each value's uncentred sum of squares.
    """

    pairs: DataFrame
    effects: dict[str, DataFrame]
    n: int
    n_levels: dict[str, int]
    variation: np.ndarray
    squares: np.ndarray


def absorb_two_way(
    pairs: DataFrame,
    factors: Sequence[str],
    n_values: int,
    tolerance: float,
    max_steps: int | None,
) -> AbsorptionResult:
    """Remove the least-squares fixed effects of two factors from each of `n_values` value columns.

    `pairs` is the materialised output of `group_moments`, grouped by both factors.
    """
    spark = pairs.sparkSession
    repeater = SqlRepeater(n_values)
    tasks = {factor: partial(_summarise_groups, pairs, factor) for factor in factors}
    summaries = run_concurrently(spark, tasks)
    within_ss, uncentred_ss = _sums_of_squares(pairs, repeater)
    n_levels = {factor: summary.rows for factor, summary in summaries.items()}
    level_col, group_col = sorted(factors, key=n_levels.get)
    group_summary = summaries[group_col]
    parts = GroupPartitions.of_groups(group_summary, group_col)
    aliases = {level_col: "_level", group_col: "_group"}
    pairs = pairs.withColumnsRenamed(aliases)

    def demean(df: DataFrame, input_prefix: str, output_prefix: str) -> DataFrame:
        terms = {"_group_n": "_n", **repeater.named("_total", f"_n * {input_prefix}#")}
        summed_df = parts.with_sums(parts.deal(df), terms)
        return summed_df.selectExpr(
            "*", *repeater(f"{input_prefix}# - _total# / _group_n AS {output_prefix}#")
        )

    # Demeaning alone removes both effects from a group that contains only one level.
    means_df = pairs.select("_level", "_group", "_n", *repeater("_mean#"))
    links = demean(means_df, "_mean", "_value").where("_n < _group_n")
    links = links.drop(*repeater("_mean#", "_total#"))
    key_bytes = summaries[level_col].size_bytes - _COUNTS_BYTES * n_levels[level_col]
    system = _NormalEquations(links, parts, repeater, n_levels[level_col], key_bytes)

    def run_solver(
        system: _NormalEquations, allow_stall: bool = True
    ) -> tuple[DataFrame | None, np.ndarray]:
        with cached(system.links):
            return system.solve(
                within_ss, uncentred_ss, tolerance, max_steps, allow_stall
            )

    solution_df, variation = run_solver(system, allow_stall=False)
    if solution_df is None:
        solution_df = stage(_solve_by_elimination(links, repeater, run_solver))

    adjusted_df = system.with_vector(pairs, solution_df, "left").selectExpr(
        "*", *repeater("_mean# - coalesce(_own#, 0D) AS _rest#")
    )
    net_df = demean(adjusted_df, "_rest", "_net").withColumnsRenamed(
        {aliases[name]: name for name in aliases}
    )

    group_aggs = map(
        expr, ["sum(_n) AS _n", *repeater("sum(_n * _rest#) / sum(_n) AS _effect#")]
    )
    levels_df = summaries[level_col].table.join(
        solution_df.withColumnRenamed("_level", level_col), level_col, "left"
    )
    effects = {
        level_col: levels_df.selectExpr(
            level_col, "_group_n AS _n", *repeater("coalesce(_own#, 0D) AS _effect#")
        ),
        group_col: adjusted_df.groupBy(col("_group").alias(group_col)).agg(*group_aggs),
    }
    return AbsorptionResult(
        net_df,
        effects,
        group_summary.metrics["n"] or 0,
        n_levels,
        variation,
        uncentred_ss,
    )


def _summarise_groups(pairs: DataFrame, factor: str) -> CheckpointedTable:
    groups_df = pairs.groupBy(factor).agg(
        *sum_aggregates({"_group_n": "_n", "_pairs": "1"})
    )
    return measure(
        groups_df, n=F.sum("_group_n"), pairs=F.sum("_pairs"), widest=F.max("_pairs")
    )


def _sums_of_squares(pairs: DataFrame, repeater: SqlRepeater) -> np.ndarray:
    """Return each value's within-pair and uncentred sums of squares."""
    sum_exprs = repeater("sum(_scatter#_#)", "sum(_scatter#_# + _n * _mean# * _mean#)")
    return np.reshape(
        [total or 0.0 for total in pairs.selectExpr(*sum_exprs).first()], (2, -1)
    )


def _solve_by_elimination(
    links: DataFrame,
    repeater: SqlRepeater,
    run_solver: Callable[[_NormalEquations], tuple[DataFrame, np.ndarray]],
) -> DataFrame:
    """Compute the same effects as `_NormalEquations.solve`, eliminating low-degree nodes first."""
    edges = build_edges(links, "_level", "_group", "_value", repeater)
    reduction = reduce_network(
        edges, repeater, tiles.TILE_NODES, lambda n_nodes: _MOST_ARMS
    )
    n_nodes = reduction.core_nodes
    logger.info(
        "eliminated %d levels exactly, which leaves %d", reduction.eliminated, n_nodes
    )
    if n_nodes <= _DIRECT_BLOCKS * tiles.TILE_NODES:
        core_potentials = stage(
            tiles.InvertedNetwork(reduction.core, n_nodes, repeater).potentials()
        )
    else:
        # Model each edge as a group of two levels, each with twice its weight and half its gap.
        half_edges = to_directed_edges(reduction.core, repeater).selectExpr(
            "node AS _level",
            "(least(node, other), greatest(node, other)) AS _group",
            "4 * weight AS _group_n",
            "2 * weight AS _n",
            *repeater("gap# / 2 AS _value#"),
        )
        parts = GroupPartitions.holding(links.sparkSession, half_edges.count())
        partitioned_df = parts.deal(half_edges).sortWithinPartitions("_part", "_group")
        solution_df, _ = run_solver(
            _NormalEquations(
                partitioned_df, parts, repeater, n_nodes, key_bytes=16 * n_nodes
            )
        )
        core_potentials = solution_df.toDF("node", *repeater("potential#"))
    levels_df = links.select("_level").distinct().withColumn("node", node_id("_level"))
    level_potentials = levels_df.join(reduction.potentials(core_potentials), "node")
    return level_potentials.selectExpr("_level", *repeater("potential# AS _own#"))


class _NormalEquations:
    """Normal equations for the `_level` effects after demeaning by `_group`.

    Attributes:
        links: One row per (level, group) pair with its row count `_n`, excluding single-level
            groups. Rows are partitioned by `parts` and sorted by group within each partition.
    """

    def __init__(
        self,
        links: DataFrame,
        parts: GroupPartitions,
        repeater: SqlRepeater,
        levels: int,
        key_bytes: int,
    ) -> None:
        """`levels` is an upper bound on the level count; `key_bytes` is the total size of the keys."""
        self.links = links
        self._parts = parts
        self._each = repeater
        self._levels = levels
        self._key_bytes = key_bytes

    def solve(
        self,
        within_ss: np.ndarray,
        uncentred_ss: np.ndarray,
        tolerance: float,
        max_steps: int | None,
        allow_stall: bool,
    ) -> tuple[DataFrame | None, np.ndarray]:
        """Return each linked level's effect `_own<i>` and each value's within-group sum of squares.

        `within_ss` is the within-pair component of that sum. This uses the conjugate gradient
        variant of Chronopoulos and Gear (1989), which computes both dot products of an iteration in
        one pass. Only the latest checkpoint is retained. If convergence stalls and `allow_stall` is
        false, the solver stops early and returns None for the effects.
        """
        spark = self.links.sparkSession
        with IntermediateFolders(spark).collecting() as prev_folders:
            state, between_ss = self._initial_state()
        variation = residual_ss = within_ss + between_ss
        noise_floor = 1e-8 * variation + 1e-10 * uncentred_ss
        prev_norm = prev_alpha = stall_threshold = np.full(self._each.count, np.inf)
        is_broadcastable = can_broadcast(self._bytes(self._each.count))
        with nullcontext() if is_broadcastable else cached(self._routes()) as routes:
            for step in itertools.islice(itertools.count(), max_steps):
                with IntermediateFolders(spark).collecting() as current_folders:
                    checkpoint = self._apply(state, routes)
                prev_folders.release()
                prev_folders = current_folders
                norm, energy = (
                    self._each.metric(checkpoint, name) for name in ("norm", "energy")
                )
                unconverged = norm > tolerance**2 * np.maximum(residual_ss, noise_floor)
                if not unconverged.any():
                    logger.info("two-way effects absorbed in %d steps", step)
                    effects = checkpoint.table.selectExpr(
                        "_level", *self._each("_effect# AS _own#")
                    )
                    effects = stage(effects)
                    current_folders.release()
                    return effects, variation
                stall_threshold = (
                    norm if step == 0 else stall_threshold * _SLOWEST_DECLINE
                )
                if (
                    not allow_stall
                    and step >= _FIRST_STEPS
                    and (norm > stall_threshold)[unconverged].any()
                ):
                    current_folders.release()
                    return None, variation
                with np.errstate(divide="ignore", invalid="ignore"):
                    beta = np.where(unconverged, norm / prev_norm, 0)
                    alpha = np.where(
                        unconverged, norm / (energy - beta * norm / prev_alpha), 0
                    )
                state = self._advance(checkpoint.table, beta.tolist(), alpha.tolist())
                residual_ss = residual_ss - alpha * norm
                prev_norm, prev_alpha = norm, alpha
        raise ConvergenceError(
            f"the two-way effects did not converge within {max_steps} steps"
        )

    def with_vector(
        self, df: DataFrame, vector: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-level solver state on `_level`, broadcasting it if it is small enough."""
        size_bytes = self._bytes(len(vector.columns) - 1)
        return df.join(broadcast_if_small(vector, size_bytes), "_level", how)

    def _bytes(self, n_columns: int) -> int:
        """Estimate the size in bytes of a per-level table with `n_columns` numeric columns."""
        return self._key_bytes + 8 * n_columns * self._levels

    def _routes(self) -> DataFrame:
        """Build a routing table from each level to the partitions (`_parts`) containing its links."""
        level_partitions = (
            self.links.select("_part", "_level").distinct().repartition("_level")
        )
        return level_partitions.groupBy("_level").agg(
            collect_list("_part").alias("_parts")
        )

    def _initial_state(self) -> tuple[DataFrame, np.ndarray]:
        """Return the zero-effect state and each value's between-pair sum of squares within groups."""
        repeater = self._each
        diagonal_expr = "sum(_n * ((_group_n - _n) / _group_n)) AS _diagonal"
        sum_exprs = repeater(
            "sum(_n * _value#) AS _residual#", "sum(_n * _value# * _value#) AS between#"
        )
        level_stats = self.links.groupBy("_level").agg(
            *map(expr, [diagonal_expr, *sum_exprs])
        )
        level_stats = measure(
            level_stats, **{name: F.sum(name) for name in repeater("between#")}
        )
        zero_exprs = repeater("0D AS _effect#", "0D AS _direction#", "0D AS _image#")
        return level_stats.table.selectExpr("*", *zero_exprs), repeater.metric(
            level_stats, "between"
        )

    def _apply(self, state: DataFrame, routes: DataFrame | None) -> CheckpointedTable:
        """Add the preconditioned residual `_own<i>` and its matrix-vector product `_response<i>`."""
        repeater = self._each
        state = state.selectExpr("*", *repeater("_residual# / _diagonal AS _own#"))
        vector = state.select("_level", *repeater("_own#"))
        if routes is None:
            links = self.with_vector(self.links, vector)
        else:
            # The vector is too large to broadcast, so send each partition only the levels it needs.
            routed_vector = vector.join(routes, "_level").withColumn(
                "_part", explode("_parts")
            )
            partitioned_vector = self._parts.send(routed_vector.drop("_parts"))
            links = self.links.join(
                partitioned_vector.hint("shuffle_hash"), ["_part", "_level"]
            )
        links = self._parts.with_sums(
            links, repeater.named("_shared", "_n * _own# / _group_n")
        )
        response_aggs = map(
            expr, repeater("sum(_n * (_own# - _shared#)) AS _response#")
        )
        dot_products = map(
            expr, repeater("sum(_own# * _residual#)", "sum(_own# * _response#)")
        )
        return measure(
            self.with_vector(links.groupBy("_level").agg(*response_aggs), state),
            **dict(zip(repeater("norm#", "energy#"), dot_products)),
        )

    def _advance(
        self, state: DataFrame, beta: list[float], alpha: list[float]
    ) -> DataFrame:
        """Update each search direction using `beta`, then take a step of size `alpha` along it."""
        update_exprs = []
        for i in range(self._each.count):
            direction = f"(_own{i} + {beta[i]}D * _direction{i})"
            image = f"(_response{i} + {beta[i]}D * _image{i})"
            update_exprs += [
                f"{direction} AS _direction{i}",
                f"{image} AS _image{i}",
                f"_effect{i} + {alpha[i]}D * {direction} AS _effect{i}",
                f"_residual{i} - {alpha[i]}D * {image} AS _residual{i}",
            ]
        return state.selectExpr("_level", "_diagonal", *update_exprs)
