"""Sums of outer products over high-cardinality groups, such as clusters or absorbed units."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.batches import iter_sorted_groups

# Maps a table of complete groups and each group's start offset to an array.
GroupFunction = Callable[[pa.Table, np.ndarray], np.ndarray]


def sum_over_groups(
    df: DataFrame, group_col: str, summand_fn: GroupFunction, size: int
) -> tuple[np.ndarray, int]:
    """Sum the `size` values returned by `summand_fn` over all groups, and count the groups.

    Args:
        df: One pre-aggregated row per group and cell, partitioned by `group_col`. Regardless of
            its original size, a group has at most as many rows as the design has cells.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 1)
        for table, offsets in iter_sorted_groups(batches, [group_col]):
            sums += np.append(summand_fn(table, offsets), len(offsets))
        positions = np.flatnonzero(sums)
        yield pa.record_batch({"position": positions, "value": sums[positions]})

    partial_sums_df = df.sortWithinPartitions(group_col).mapInArrow(
        sum_partition, "position LONG, value DOUBLE"
    )
    totals = (
        partial_sums_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros(size + 1)
    sums[totals["position"].to_numpy()] = totals["value"].to_numpy()
    return sums[:-1], int(sums[-1])


def sum_group_products(
    df: DataFrame, group_col: str, vector_fn: GroupFunction, width: int
) -> tuple[np.ndarray, int]:
    """Sum the outer products v v' of the length-`width` group vectors, and count the groups."""

    def sum_outer_products(table: pa.Table, offsets: np.ndarray) -> np.ndarray:
        vectors = vector_fn(table, offsets)
        return vectors.T @ vectors

    sums, n_groups = sum_over_groups(df, group_col, sum_outer_products, width * width)
    return sums.reshape(width, width), n_groups


def expand_by_basis(
    basis: np.ndarray, cell_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Multiply each row of `values` by the basis matrix of its cell."""
    return sum(
        values[:, [slot]] * basis[cell_ids, slot] for slot in range(values.shape[1])
    )
