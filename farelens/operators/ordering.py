"""Distributed sorting and row numbering that avoid sorting a table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from farelens.functions.lists import array_literal_sql
from farelens.names import Names, as_list, quote, quote_all
from farelens.operators.keys import join_on_keys
from farelens.operators.missing import nan_to_null
from farelens.workspace import measure, stage


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Missing values sort last in either direction."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        """Return the Spark sort expression for this key."""
        sort_fn = desc_nulls_last if self.descending else asc_nulls_last
        return sort_fn(quote(self.name))


# One or more sort keys. A plain column name sorts in ascending order.
Order = str | SortKey | Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Return a descending sort key for the column."""
    return SortKey(name, descending=True)


def prepare_order(df: DataFrame, order_by: Order) -> tuple[DataFrame, list[Column]]:
    """Replace NaN with null in the sort keys and return the DataFrame and sort expressions."""
    keys = _as_sort_keys(order_by)
    return nan_to_null(df, [key.name for key in keys]), [key.column() for key in keys]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort the DataFrame globally."""
    df, order = prepare_order(df, order_by)
    return df.orderBy(*order)


def range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the DataFrame into roughly equal partitions and sort within each.

    The input partition ID breaks ties, so even a heavily skewed sort key is spread across tasks.
    """
    df, order = prepare_order(df, order_by)
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def head(
    df: DataFrame, order_by: Order, n: int = 5, *, place: str | None = None
) -> DataFrame:
    """Return the first `n` rows, optionally with a 1-based row number in the `place` column.

    Each task keeps only its local top `n` rows, which avoids a global sort.
    """
    df, order = prepare_order(df, order_by)
    top_df = df.orderBy(*order).limit(n)
    if place is None:
        return top_df
    sorted_df = top_df.coalesce(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(place, (monotonically_increasing_id() + 1).cast("int"))


def number_rows(
    df: DataFrame,
    order_by: Order,
    *,
    by: Names = (),
    index: str = "row_index",
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based row index, either globally or within each group.

    `size` names an optional column for the group's row count. Missing keys form their own group.
    Rows that tie on every sort key get consecutive indices in nondeterministic order.

    A window function would sort each group in a single task. Instead, the data is range-partitioned
    and sorted, and a row's global position is its index within its partition plus the row count of
    all preceding partitions. Subtracting the group's first position gives the index in the group.
    """
    keys = as_list(by)
    indexed, n_rows = _with_positions(
        range_partition_and_sort(df, [*keys, *_as_sort_keys(order_by)])
    )
    if keys:
        group_stats = indexed.groupBy(quote_all(keys)).agg(
            F.min("_position").alias("_start"), count("*").alias("_size")
        )
        indexed = join_on_keys(indexed, measure(group_stats).for_join(), keys)
    else:
        indexed = indexed.selectExpr("*", "0L AS _start", f"{n_rows}L AS _size")
    new_columns = [expr("_position - _start").alias(index)]
    if size is not None:
        new_columns.append(col("_size").alias(size))
    return indexed.select(*quote_all(df.columns), *new_columns)


def _with_positions(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a global `_position` column and return the DataFrame with its row count."""
    # Range boundaries are sampled, so stage the data to count and number the same partitions.
    id_columns = {
        "_range": spark_partition_id(),
        "_sequence": monotonically_increasing_id(),
    }
    staged = stage(sorted_df.withColumns(id_columns))
    # Safe to collect: one row per partition, regardless of data size.
    counts = sorted(
        staged.groupBy("_range").agg(F.min("_sequence"), count("*")).collect()
    )
    offsets, n_rows = {}, 0
    for partition_id, first_sequence, partition_size in counts:
        offsets[partition_id] = n_rows - first_sequence
        n_rows += partition_size
    partition_ids = range(max(offsets, default=0) + 1)
    offsets_sql = array_literal_sql(
        (offsets.get(pid, 0) for pid in partition_ids), "BIGINT"
    )
    return (
        staged.withColumn("_position", expr(f"_sequence + get({offsets_sql}, _range)")),
        n_rows,
    )


def _as_sort_keys(order_by: Order) -> list[SortKey]:
    keys = [order_by] if isinstance(order_by, (str, SortKey)) else order_by
    if not keys:
        raise ValueError("rows have no order of their own: give at least one sort key")
    return [SortKey(key) if isinstance(key, str) else key for key in keys]
