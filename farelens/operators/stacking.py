"""Row-wise unions and column-wise concatenation of DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelens.operators.ordering import Order, number_rows
from farelens.workspace import run_concurrently


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Like `union_tables`, but prepend a `label` column with each row's source table name."""
    return union_tables(
        [df.select(lit(name).alias(label), "*") for name, df in tables.items()]
    )


def concat_by_position(
    tables: Sequence[tuple[DataFrame, Order]], index: str = "row_index"
) -> DataFrame:
    """Join tables by row position, each in its own sort order, padding shorter ones with null."""
    names = [name for table, _ in tables for name in table.columns]
    if len({index, *names}) <= len(names):
        raise ValueError("tables placed side by side need distinct column names")
    jobs = {
        str(position): partial(number_rows, table, order_by, index=index)
        for position, (table, order_by) in enumerate(tables)
    }
    indexed_dfs = run_concurrently(tables[0][0].sparkSession, jobs).values()
    return reduce(lambda left, right: left.join(right, index, "outer"), indexed_dfs)
