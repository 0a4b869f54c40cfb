"""A skew-aware inner join that salts each hot key across multiple tasks.

The row pairs of a hot key are partitioned into a grid. Each left row is assigned to one grid row
and replicated to all of its cells, and each right row likewise to one grid column, so every pair
is joined exactly once (Okcan and Riedewald 2011). All other keys use a single cell and are not
replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelens.names import quote_all
from farelens.operators.cardinality import key_counts
from farelens.operators.columns import rename_columns
from farelens.operators.keys import join_on_keys, salt_sql, get_shuffle_partitions
from farelens.workspace import CheckpointedTable, measure

# Output row count above which a join key is hot; also the target output size of a grid cell.
HOT_KEY_ROWS = 100_000


def find_hot_keys(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]
) -> CheckpointedTable:
    """Return each hot key with its salt bucket count per side, chosen to minimise replication."""
    max_cells = 4 * get_shuffle_partitions(left)
    return measure(
        key_counts(left, right, left_on, right_on)
        .withColumn("_pairs", expr("greatest(_left, 1D) * greatest(_right, 1D)"))
        .where(f"_pairs > {HOT_KEY_ROWS}")
        .withColumn(
            "_cells", expr(f"least(ceil(_pairs / {HOT_KEY_ROWS}), {max_cells})")
        )
        .withColumn(
            "_balanced", expr("ceil(sqrt(_cells * (_left + 1D) / (_right + 1D)))")
        )
        .withColumn("_left_parts", expr("least(_balanced, _cells)"))
        .withColumn("_right_parts", expr("ceil(_cells / _left_parts)"))
        .select(*quote_all(left_on), "_left_parts", "_right_parts")
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    hot_keys: CheckpointedTable,
    match_nulls: bool,
) -> DataFrame:
    """Inner join two DataFrames with disjoint column names, salting keys from `find_hot_keys`."""
    join_keys = [
        *(f"_on{index}" for index in range(len(left_on))),
        "_left_part",
        "_right_part",
    ]

    def salt_and_replicate(
        df: DataFrame, keys: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        grid_sizes_df = rename_columns(hot_keys.for_join(), dict(zip(left_on, keys)))
        salt = salt_sql(df, parts=f"coalesce({side}_parts, 1)")
        # Wrapping the key in a struct makes the equality null-safe.
        key_template = "named_struct('key', {})" if match_nulls else "{}"
        replicated_df = join_on_keys(df, grid_sizes_df, keys, "left").selectExpr(
            *quote_all(df.columns),
            *(
                f"{key_template.format(key)} AS {name}"
                for key, name in zip(quote_all(keys), join_keys)
            ),
            f"{salt} AS {side}_part",
            f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )
        # Set the partition count explicitly, or AQE would coalesce the cells based on input size.
        return replicated_df.repartition(get_shuffle_partitions(df), *join_keys)

    salted_left = salt_and_replicate(left, left_on, side="_left", other_side="_right")
    salted_right = salt_and_replicate(
        right, right_on, side="_right", other_side="_left"
    )
    return salted_left.join(salted_right, join_keys).drop(*join_keys)
