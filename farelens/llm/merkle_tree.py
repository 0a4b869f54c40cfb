"""Build a Merkle tree over grouped leaves and compute proofs by pointer jumping (Wyllie 1979).

A `node` is identified by its `level` and the position of its first leaf. Each node points to an
`ancestor` and stores the proof `segment` up to that ancestor: for each level, the sibling digests
`before` and `after` it. Digests are stored as binary and hex-encoded before hashing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct
from pyspark.sql.types import StructType

from farelens.llm.frames import materialise
from farelens.operators.group_tasks import apply_whole, to_nullable_arrow_schema
from farelens.operators.ordering import number_rows
from farelens.workspace import IntermediateFolders, measure

# Levels that merge the group subroots are numbered from here, above any level within a group.
_SUBROOT_MERGE_LEVEL = 64
# Once each ancestor covers this many nodes, there are few enough to consider a broadcast join.
_ANCESTOR_SAMPLING_INTERVAL = 64

_NODE_TYPE = "STRUCT<level: INT, first: BIGINT>"
_PROOF_SEGMENT_TYPE = "ARRAY<STRUCT<before: BINARY, after: BINARY>>"
_HASHED_NODE_SCHEMA = (
    f"node {_NODE_TYPE}, ancestor {_NODE_TYPE}, before BINARY, after BINARY,"
    " digest BINARY, place BIGINT, width BIGINT"
)


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: `arity` children per parent, and `subtree_levels` levels hashed per task.

    `subtree_levels` only controls how the work is split and does not affect the result.
    """

    arity: int = 3
    subtree_levels: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.subtree_levels < 1:
            raise ValueError(f"not a usable tree: {self}")

    def height(self, num_leaves: int) -> int:
        """Return the leaf-to-root distance in a tree with `num_leaves` leaves."""
        return next(
            depth
            for depth in range(_SUBROOT_MERGE_LEVEL)
            if self.arity**depth >= num_leaves
        )


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree's `root` digest, the `subroot` of each `tree`, and child-to-parent `pointers`."""

    root: bytes | None
    subroots: DataFrame
    pointers: DataFrame
    height: int
    shape: TreeShape

    @classmethod
    def over(
        cls, leaves: DataFrame, num_groups: int, max_group_size: int, shape: TreeShape
    ) -> MerkleTree:
        """Build the tree by hashing each group into a subroot, then the subroots into the root.

        Each leaf has a `digest` and a global `position`. Its group consists of the `width` leaves
        starting at position `tree`.
        """
        node_expr = "(0 AS level, position AS first) AS node"
        place_expr = "position - tree AS place"
        nodes = leaves.selectExpr("tree", node_expr, "digest", place_expr, "width")
        lower_height = shape.height(max_group_size)
        upper_height = shape.height(num_groups)
        subroots, lower_edges = _build_tree_levels(nodes, 0, lower_height, shape)
        ranked = number_rows(
            subroots.select("tree", "node", "digest"), "tree", index="place"
        )
        upper_leaves = ranked.withColumns(
            {"tree": lit(0), "width": lit(num_groups).cast("long")}
        )
        root_df, upper_edges = _build_tree_levels(
            upper_leaves, _SUBROOT_MERGE_LEVEL, upper_height, shape
        )

        # The root points to itself so that a jump can safely overshoot it.
        self_loop = root_df.selectExpr(
            "node",
            "node AS ancestor",
            f"cast(array() AS {_PROOF_SEGMENT_TYPE}) AS segment",
        )
        segment_col = array(struct("before", "after"))
        edge_dfs = [
            df.select("node", "ancestor", segment_col)
            for df in lower_edges + upper_edges
        ]
        root_row = root_df.select("digest").first()
        pointers = reduce(DataFrame.union, edge_dfs, self_loop)
        subroots = subroots.selectExpr("tree", "digest AS subroot")
        return cls(
            root_row and root_row.digest,
            subroots,
            pointers,
            lower_height + upper_height,
            shape,
        )

    def proofs(self) -> DataFrame:
        """Return each leaf's `position` and its full proof `segment` up to the root.

        Each self-join doubles the distance the pointers span, so the number of joins is
        logarithmic in the height. Nodes that are no longer reachable from a leaf are dropped.
        Longer jumps map more nodes to each ancestor but involve fewer distinct ancestors, so
        the joins with skewed keys are also the ones with a side small enough to broadcast.
        """
        spark = self.pointers.sparkSession
        pointers = self.pointers
        distance = 1
        previous_folders = IntermediateFolders(spark)
        while distance < self.height:
            if distance > 1:
                with IntermediateFolders(spark).collecting() as current_folders:
                    pointers = materialise(pointers)
                previous_folders.release()
                previous_folders = current_folders
            next_hops = pointers.where("node.level > 0").toDF(
                "ancestor", "further", "rest"
            )
            may_broadcast = self.shape.arity**distance >= _ANCESTOR_SAMPLING_INTERVAL
            next_hops = (
                measure(next_hops).for_join()
                if may_broadcast
                else next_hops.hint("merge")
            )
            distance *= 2
            is_reachable = (
                f"node.level % {distance} = 0 OR node.level >= {_SUBROOT_MERGE_LEVEL}"
            )
            joined = pointers.where(is_reachable).join(next_hops, "ancestor", "left")
            pointers = joined.selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "coalesce(concat(segment, rest), segment) AS segment",
            )
        return pointers.where("node.level = 0").selectExpr(
            "node.first AS position", "segment"
        )


def _build_tree_levels(
    nodes: DataFrame, base_level: int, height: int, shape: TreeShape
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the root of each `tree`, and DataFrames of the other nodes' parents and siblings.

    `place` is a node's index among the `width` nodes that its tree has at `base_level`.
    """
    columns = ["tree", "node", "digest", "place", "width"]
    edge_dfs = []
    schema = StructType.fromDDL(_HASHED_NODE_SCHEMA)
    arrow_schema = to_nullable_arrow_schema(schema)
    for level in range(base_level, base_level + height, shape.subtree_levels):

        def hash_subtree(table: pa.Table, level: int = level) -> pa.Table:
            return pa.Table.from_pylist(
                _hash_subtree(table.sort_by("place"), level, shape), arrow_schema
            )

        subtree_id = expr(f"place DIV {shape.arity**shape.subtree_levels}")
        pending = nodes.where("width > 1").withColumn("subtree", subtree_id)
        hashed = materialise(
            apply_whole(pending, ["tree", "subtree"], hash_subtree, schema)
        )
        edge_dfs.append(hashed.where("ancestor IS NOT NULL"))
        subtree_roots = hashed.where("digest IS NOT NULL").select(columns)
        nodes = nodes.where("width = 1").select(columns).union(subtree_roots)
    return materialise(nodes), edge_dfs


def _hash_subtree(table: pa.Table, base_level: int, shape: TreeShape) -> list[dict]:
    """Return a row per node with its parent and siblings, then a final row for the subtree root."""
    nodes, digests = table["node"].to_pylist(), table["digest"].to_pylist()
    place = table["place"][0].as_py()
    width = table["width"][0].as_py()
    arity = shape.arity
    edges = []
    for level in range(
        base_level + 1, base_level + 1 + min(shape.subtree_levels, shape.height(width))
    ):
        sibling_groups = [
            digests[start : start + arity] for start in range(0, len(digests), arity)
        ]
        parents = [
            {"level": level, "first": child["first"]} for child in nodes[::arity]
        ]
        for index, node in enumerate(nodes):
            parent_idx, child_idx = divmod(index, arity)
            before = b"".join(sibling_groups[parent_idx][:child_idx])
            after = b"".join(sibling_groups[parent_idx][child_idx + 1 :])
            edges.append(
                {
                    "node": node,
                    "ancestor": parents[parent_idx],
                    "before": before,
                    "after": after,
                }
            )
        nodes, digests = parents, [
            sha256(b"".join(group).hex().encode()).digest() for group in sibling_groups
        ]
        place, width = place // arity, -(-width // arity)
    return [
        *edges,
        {"node": nodes[0], "digest": digests[0], "place": place, "width": width},
    ]
