"""Running a Python function on the groups of a partition, many groups to an Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.names import quote_all
from farelens.operators.batches import iter_sorted_groups

# From the rows of a group to any number of result rows.
GroupFunction = Callable[[pa.Table], pa.Table]


def apply_whole(
    df: DataFrame, keys: Sequence[str], function: GroupFunction, schema: StructType
) -> DataFrame:
    """The keys beside each row that `function` gives for the other columns of a whole group.

    `applyInPandas` would send each group to Python on its own.
    """
    keys, result_schema = list(keys), to_nullable_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in iter_sorted_groups(batches, keys):
            results = list(map(function, split_table(table.drop_columns(keys), starts)))
            owners = table.select(keys).take(np.repeat(starts, list(map(len, results))))
            columns = owners.columns + concat_results(results, result_schema).columns
            yield from pa.table(columns, names=keys + result_schema.names).to_batches()

    together = df.repartition(*quote_all(keys)).sortWithinPartitions(quote_all(keys))
    return together.mapInArrow(run, schema_with_keys(df, keys, schema))


def split_table(table: pa.Table, starts: np.ndarray) -> list[pa.Table]:
    """The table cut before each of the `starts`."""
    return [
        table.slice(*span) for span in zip(starts, np.diff(starts, append=len(table)))
    ]


def concat_results(results: Sequence[pa.Table], schema: pa.Schema) -> pa.Table:
    """What a function returned for several groups, as one table with the promised columns."""
    if not results:
        return schema.empty_table()
    together = pa.concat_tables(results, promote_options="permissive")
    return together.select(schema.names).combine_chunks().cast(schema)


def to_nullable_arrow_schema(schema: StructType) -> pa.Schema:
    """The Arrow form of a schema, with null allowed everywhere."""
    return to_arrow_schema(schema.toNullable())


def schema_with_keys(
    df: DataFrame, keys: Sequence[str], schema: StructType
) -> StructType:
    """The key columns of the table, followed by those of `schema`."""
    return StructType([*(df.schema[key] for key in keys), *schema]).toNullable()
