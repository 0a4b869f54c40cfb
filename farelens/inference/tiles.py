"""Direct solver for a densely connected `network`, using block Gauss-Jordan elimination on tiles.

Nodes are partitioned into blocks, and a tile holds the matrix entries between two blocks. A task
loads at most four tiles, so memory is independent of the node count. Total work is cubic in it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, posexplode

from farelens.inference.moments import SqlRepeater
from farelens.inference.network import to_directed_edges
from farelens.workspace import IntermediateFolders, measure

# Average number of nodes per block. At this size a tile takes 8 MB.
TILE_NODES = 1024

# Index of the tile column that holds the right-hand sides, and the potentials once solved.
_RHS_TILE_COLUMN = -1
_TILE_SCHEMA = "row BIGINT, column BIGINT, tile BINARY, row_sums BINARY, rank BIGINT"


class InvertedNetwork:
    """The inverse of a network's Laplacian, with one node per connected component fixed at 0.

    Attributes:
        rank: The number of nodes minus the number of connected components.
    """

    def __init__(self, edges: DataFrame, n_nodes: int, repeater: SqlRepeater) -> None:
        self._links = edges
        self._each = repeater
        self._blocks = -(-n_nodes // TILE_NODES)
        with IntermediateFolders(edges.sparkSession).collecting() as previous_folders:
            tiles = measure(self._equations()).table
        for pivot in range(self._blocks - 1):
            with IntermediateFolders(
                edges.sparkSession
            ).collecting() as current_folders:
                tiles = measure(self._sweep(tiles, pivot)).table
            previous_folders.release()
            previous_folders = current_folders
        inverse = measure(self._sweep(tiles, self._blocks - 1), rank=F.sum("rank"))
        previous_folders.release()
        self._tiles = inverse.table
        self.rank = inverse.metrics["rank"] or 0

    def potentials(self) -> DataFrame:
        """Return one row per `node` with its `potential<i>` columns."""
        column_names = ["node", *self._each("potential#")]

        def extract_potentials(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for tile in _deserialise_tiles(batch).values():
                    yield tile.reset_index().set_axis(column_names, axis=1)

        schema = ", ".join(["node BIGINT", *self._each("potential# DOUBLE")])
        return self._tiles.where(col("column") == _RHS_TILE_COLUMN).mapInPandas(
            extract_potentials, schema
        )

    def resistances(self) -> DataFrame:
        """Return each edge's endpoints `a` and `b`, and the effective `resistance` between them."""

        def compute_resistances(
            key: tuple, edges: pd.DataFrame, serialised: pd.DataFrame
        ) -> pd.DataFrame:
            (i, j), a, b, tiles = (
                key,
                edges["a"],
                edges["b"],
                _deserialise_tiles(serialised),
            )
            diagonal_sum = _entries(tiles[i, i], a, a) + _entries(tiles[j, j], b, b)
            return edges[["a", "b"]].assign(
                resistance=diagonal_sum - 2 * _entries(tiles[i, j], a, b)
            )

        other_blocks_sql = (
            f"if(row = column, sequence(0, {self._blocks - 1}), array(column))"
        )
        replicated = self._tiles.where("row <= column").selectExpr(
            "*", f"explode({other_blocks_sql}) AS other"
        )
        replicated = replicated.selectExpr(
            "*", "least(row, other) AS i", "greatest(row, other) AS j"
        )
        directed_edges = to_directed_edges(self._links, self._each).selectExpr(
            "node AS a", "other AS b"
        )
        directed_edges = directed_edges.withColumns(
            {"i": self._block("a"), "j": self._block("b")}
        )
        grouped_edges = directed_edges.where("i < j OR i = j AND a < b").groupBy(
            "i", "j"
        )
        schema = "a BIGINT, b BIGINT, resistance DOUBLE"
        result = grouped_edges.cogroup(replicated.groupBy("i", "j")).applyInPandas(
            compute_resistances, schema
        )
        return result.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "resistance"
        )

    def _block(self, node_col: str) -> Column:
        return pmod(node_col, lit(max(self._blocks, 1)))

    def _equations(self) -> DataFrame:
        """Build the initial tiles: edge weights, and per-node weighted gap sums as the RHS."""

        def to_tile(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
            return _serialise_tile(
                key, entries.set_index(["node", "other"])["value"].unstack(fill_value=0)
            )

        directed_edges = to_directed_edges(self._links, self._each)
        weights = directed_edges.select("node", "other", col("weight").alias("value"))
        weighted_gaps = posexplode(array(*map(expr, self._each("weight * gap#"))))
        rhs = (
            directed_edges.select("node", weighted_gaps)
            .groupBy("node", "pos")
            .agg(F.sum("col"), lit(_RHS_TILE_COLUMN))
        )
        entries = weights.withColumn("column", self._block("other")).union(rhs)
        keyed_entries = entries.withColumn("row", self._block("node"))
        return keyed_entries.groupBy("row", "column").applyInPandas(
            to_tile, _TILE_SCHEMA
        )

    def _sweep(self, tiles: DataFrame, pivot: int) -> DataFrame:
        """Solve for the pivot block in terms of later blocks and substitute into all other tiles."""

        def invert_pivot(serialised: pd.DataFrame) -> pd.DataFrame:
            by_position = _deserialise_tiles(serialised)
            nodes = by_position[pivot, _RHS_TILE_COLUMN].index
            trailing_sums = [sums for (_, j), sums in by_position.items() if j > pivot]
            aligned_sums = [
                sums.reindex(nodes, fill_value=0).to_numpy() for sums in trailing_sums
            ]
            weights = by_position[pivot, pivot].reindex(
                index=nodes, columns=nodes, fill_value=0.0
            )
            inverse = grounded_inverse(
                weights.to_numpy(), sum(aligned_sums, np.zeros(len(nodes)))
            )
            return _serialise_tile((pivot, pivot), pd.DataFrame(inverse, nodes, nodes))

        def update_tile(key: tuple, serialised: pd.DataFrame) -> pd.DataFrame:
            (i, j), by_position = key, _deserialise_tiles(serialised)
            tile = by_position[pivot, pivot]
            if i != pivot:
                tile = by_position[i, pivot] @ tile.loc[by_position[i, pivot].columns]
            if j != pivot:
                tile = tile[by_position[pivot, j].index] @ by_position[pivot, j]
            if pivot not in key:
                tile = tile.add(by_position[i, j], fill_value=0).fillna(0)
            return _serialise_tile(key, tile)

        payload_sql = f"if(column = {pivot}, tile, row_sums) AS tile"
        pivot_row = tiles.where(col("row") == pivot).selectExpr(
            "row", "column", payload_sql
        )
        inverse = pivot_row.groupBy("row").applyInPandas(invert_pivot, _TILE_SCHEMA)
        last_block = self._blocks - 1
        rows_sql = (
            f"explode(if(row = {pivot}, sequence(0, {last_block}), array(row))) AS i"
        )
        columns_sql = f"explode(if(column = {pivot}, sequence({_RHS_TILE_COLUMN}, {last_block}), array(column))) AS j"
        replicated = tiles.where(f"row != {pivot} OR column != {pivot}").union(inverse)
        replicated = replicated.selectExpr("*", rows_sql).selectExpr("*", columns_sql)
        return replicated.groupBy("i", "j").applyInPandas(update_tile, _TILE_SCHEMA)


def grounded_inverse(weights: np.ndarray, external_weights: np.ndarray) -> np.ndarray:
    """Invert the Laplacian of nodes with internal `weights` and `external_weights` to other nodes.

    Every pivot is a sum of weights (Grassmann, Taksar and Heyman 1985). With no subtraction, an
    edge backed by one row keeps its precision next to edges backed by billions, and the last node
    of a component with no external weight has a pivot of exactly 0. Its row and column stay 0.
    """
    if len(external_weights) == 1:
        return np.array([[1 / external_weights[0] if external_weights[0] else 0.0]])
    half = len(external_weights) // 2
    cross_weights = weights[:half, half:]
    leading_inverse = grounded_inverse(
        weights[:half, :half], external_weights[:half] + cross_weights.sum(axis=1)
    )
    multipliers = leading_inverse @ cross_weights
    schur_weights = weights[half:, half:] + cross_weights.T @ multipliers
    schur_inverse = grounded_inverse(
        schur_weights, external_weights[half:] + external_weights[:half] @ multipliers
    )
    off_diagonal = multipliers @ schur_inverse
    return np.block(
        [
            [leading_inverse + off_diagonal @ multipliers.T, off_diagonal],
            [off_diagonal.T, schur_inverse],
        ]
    )


def _serialise_tile(position: tuple, tile: pd.DataFrame) -> pd.DataFrame:
    """Serialise a tile to a single row. Tiles are indexed by node; missing nodes count as zero."""
    row, column = position
    nodes = tile.index.intersection(tile.columns) if row == column else []
    payload = {
        "tile": pickle.dumps(tile),
        "row_sums": pickle.dumps(tile.sum(axis=1)),
        "rank": np.count_nonzero(_entries(tile, nodes, nodes)),
    }
    return pd.DataFrame([{"row": row, "column": column, **payload}])


def _deserialise_tiles(serialised: pd.DataFrame) -> dict[tuple, pd.DataFrame]:
    empty_index = pd.Index([], np.int64)
    tiles = zip(
        zip(serialised["row"], serialised["column"]),
        map(pickle.loads, serialised["tile"]),
    )
    return defaultdict(
        lambda: pd.DataFrame(index=empty_index, columns=empty_index, dtype=float), tiles
    )


def _entries(tile: pd.DataFrame, rows: pd.Series, columns: pd.Series) -> np.ndarray:
    return tile.to_numpy(float)[
        tile.index.get_indexer(rows), tile.columns.get_indexer(columns)
    ]
