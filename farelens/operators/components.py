"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from farelens.workspace import stage

# Once at most this many edges remain, the rest of the graph is solved in a single task.
FINISH_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `left` and `right` columns with a representative `component` node.

    Each iteration merges every node into the lowest-hash node of its neighbourhood. This shrinks
    the graph by a constant factor regardless of topology, so even a long chain converges quickly.
    High-degree nodes need only partial aggregations and joins that Spark can split.
    """
    mappings = []
    while True:
        mapping = stage(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = stage(_contract_edges(edges, mapping))
        edge_count = edges.count()
        if edge_count <= FINISH_LINKS:
            break
    if edge_count:
        mappings.append(
            stage(
                edges.coalesce(1).mapInArrow(
                    _compute_local_components, "node BIGINT, component BIGINT"
                )
            )
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(_relabel_nodes(mapping, "component", components))
    return components


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into union-find `labels`, which map each index to its component's smallest."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    left_is_min = xxhash64("left", lit(seed)) < xxhash64("right", lit(seed))
    endpoints_df = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_is_min, col("left")).otherwise(col("right")).alias("winner"),
    )
    min_hash_node = min_by("winner", xxhash64("winner", lit(seed)))
    return endpoints_df.groupBy("node").agg(min_hash_node.alias("component"))


def _contract_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges, "left", merged), "right", merged
    ).where("left != right")
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return relabelled_df.select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        components.select("node", "component").toDF(column, "new"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("new", column)).select(*df.columns)


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes, node_indices = np.unique(
        [edges["left"], edges["right"]], return_inverse=True
    )
    labels = merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[labels]})
