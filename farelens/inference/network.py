"""Two-way fixed effects as a weighted graph, with exact elimination of low-degree nodes.

Each level of either factor is a node. The rows shared by two levels form an edge from `a` to `b`,
with the row count as its `weight` and each value's mean as `gap<i>`. Least squares then solves for
the node potentials `potential<i>` whose differences best match the gaps. The fixed effects'
contribution to a row's leverage is the effective `resistance` across its edge.

Replacing a node with edges between its neighbours preserves both potentials and resistances. This
is the star-mesh transform, equivalent to one step of Gaussian elimination. Each round eliminates
an independent set of low-degree nodes, so leaves, paths and ladders shrink by a constant fraction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from farelens.inference.moments import SqlRepeater
from farelens.workspace import stage

# A round must eliminate at least this fraction of the nodes to justify its passes over the data.
_MIN_ELIMINATION_FRACTION = 1 / 16


def node_id(factor: str) -> Column:
    """Hash the factor's column name and level into a node ID."""
    return xxhash64(lit(factor), factor)


def build_edges(
    pairs: DataFrame,
    first_factor: str,
    second_factor: str,
    gap_prefix: str,
    repeat_sql: SqlRepeater,
) -> DataFrame:
    """Build the edge list from each level pair's row count `_n` and means `<gap_prefix><i>`.

    Potentials are the effects of `first_factor` and the negated effects of `second_factor`.
    """
    endpoints = pairs.withColumns(
        {"_from": node_id(first_factor), "_to": node_id(second_factor)}
    )
    return endpoints.selectExpr(
        "least(_from, _to) AS a",
        "greatest(_from, _to) AS b",
        "double(_n) AS weight",
        *repeat_sql(f"if(_from < _to, {gap_prefix}#, -{gap_prefix}#) AS gap#"),
    )


def to_directed_edges(edges: DataFrame, repeat_sql: SqlRepeater) -> DataFrame:
    """Expand each edge into two directed edges from `node` to `other`, one per direction."""
    directed = edges.selectExpr(
        "*", "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    return directed.selectExpr(
        "node", "other", "weight", *repeat_sql("if(node = a, gap#, -gap#) AS gap#")
    )


@dataclass(frozen=True)
class NetworkReduction:
    """The `core` edges left after elimination, and the state needed for back-substitution.

    Attributes:
        rounds: One DataFrame per round, holding each eliminated `node`, its incident edges
            (`arms`) and their `total` weight.
        eliminated: The number of eliminated nodes. Each adds one to the rank of the effects.
    """

    core: DataFrame
    core_nodes: int
    rounds: list[DataFrame]
    eliminated: int
    each: SqlRepeater

    def potentials(self, core_potentials: DataFrame) -> DataFrame:
        """Extend the core's potentials to all nodes. A node without a row has potential 0."""
        solved = core_potentials
        weighted_means = self.each(
            "sum(weight / total * (gap# + coalesce(potential#, 0D))) AS potential#"
        )
        for stars in reversed(self.rounds):
            incident_edges = stars.select("node", "total", inline("arms"))
            joined = incident_edges.join(
                solved.withColumnRenamed("node", "other"), "other", "left"
            )
            solved = solved.unionByName(
                stage(joined.groupBy("node").agg(*map(expr, weighted_means)))
            )
        return solved

    def resistances(self, core_resistances: DataFrame) -> DataFrame:
        """Extend the effective resistances of the core's edges to all edges.

        Uses the recurrence of Takahashi, Fagan and Chen (1973). It needs the resistances between
        a node's neighbours, which are available because eliminating the node connected them.
        """
        solved = core_resistances
        for stars in reversed(self.rounds):
            pairs = _neighbour_pairs(stars).selectExpr(
                "node",
                "total",
                "one.other",
                "one.weight / total AS share",
                "two.weight / total AS far_share",
                "least(one.other, two.other) AS a",
                "greatest(one.other, two.other) AS b",
            )
            pairs = pairs.join(solved, ["a", "b"], "left")
            mean_resistance = expr("sum(far_share * coalesce(resistance, 0D)) AS mean")
            incident_edges = pairs.groupBy("node", "total", "other", "share").agg(
                mean_resistance
            )
            new_resistances = incident_edges.selectExpr(
                "least(node, other) AS a",
                "greatest(node, other) AS b",
                "1 / total + mean - sum(share * mean) OVER (PARTITION BY node) / 2 AS resistance",
            )
            solved = solved.unionByName(stage(new_resistances))
        return solved


def reduce_network(
    edges: DataFrame,
    repeat_sql: SqlRepeater,
    target_nodes: int,
    max_degree: Callable[[int], int],
) -> NetworkReduction:
    """Eliminate nodes until at most `target_nodes` remain or the graph is too dense to continue.

    `max_degree` maps the number of remaining nodes to the highest degree eligible for elimination.
    This bounds the work per node: high-degree nodes stay in the core.
    """
    rounds, n_eliminated = [], 0
    while True:
        edges = stage(edges)
        degrees = stage(
            to_directed_edges(edges, repeat_sql)
            .groupBy("node")
            .agg(count("*").alias("degree"))
        )
        n_nodes = degrees.count()
        if n_nodes <= target_nodes:
            break
        selected = _select_independent_set(
            degrees.where(col("degree") <= max_degree(n_nodes)), edges, len(rounds)
        )
        incident_edges = to_directed_edges(edges, repeat_sql).join(
            selected, "node", "left_semi"
        )
        adjacency_list = collect_list(struct(*incident_edges.columns[1:])).alias("arms")
        stars = stage(
            incident_edges.groupBy("node").agg(
                F.sum("weight").alias("total"), adjacency_list
            )
        )
        if (n_selected := stars.count()) < _MIN_ELIMINATION_FRACTION * n_nodes:
            break
        rounds.append(stars)
        edges = _apply_star_mesh(stars, edges, repeat_sql)
        n_eliminated = n_eliminated + n_selected
    return NetworkReduction(edges, n_nodes, rounds, n_eliminated, repeat_sql)


def _select_independent_set(
    candidates: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Select non-adjacent candidates, preferring lower degree and breaking ties by seeded hash."""
    priorities = candidates.select(
        "node", struct("degree", xxhash64("node", lit(seed)))
    )
    conflicts = edges.join(priorities.toDF("a", "lot_a"), "a").join(
        priorities.toDF("b", "lot_b"), "b"
    )
    excluded = conflicts.selectExpr("if(lot_a < lot_b, b, a) AS node")
    return candidates.join(excluded, "node", "left_anti")


def _neighbour_pairs(stars: DataFrame) -> DataFrame:
    """Explode each star into all ordered pairs of its incident edges, including self-pairs."""
    return stars.withColumn("one", explode("arms")).withColumn("two", explode("arms"))


def _apply_star_mesh(
    stars: DataFrame, edges: DataFrame, repeat_sql: SqlRepeater
) -> DataFrame:
    """Apply the star-mesh transform to every star and merge parallel edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(
            stars.select(col("node").alias(endpoint)), endpoint, "left_anti"
        )
    pairs = _neighbour_pairs(stars).where("one.other < two.other")
    mesh_edges = pairs.selectExpr(
        "one.other AS a",
        "two.other AS b",
        "one.weight * two.weight / total AS weight",
        *repeat_sql("two.gap# - one.gap# AS gap#"),
    )
    merge_exprs = [
        "sum(weight) AS weight",
        *repeat_sql("sum(weight * gap#) / sum(weight) AS gap#"),
    ]
    return (
        edges.unionByName(mesh_edges)
        .where("weight > 0")
        .groupBy("a", "b")
        .agg(*map(expr, merge_exprs))
    )
