"""Apply user-defined functions to rows and groups."""

from __future__ import annotations

import functools
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pandas_udf
from pyspark.sql.types import StructType

from farelens.names import Names, as_column, as_list, quote_all
from farelens.operators.batches import iter_sorted_groups
from farelens.operators.group_tasks import (
    GroupFunction,
    apply_whole,
    to_nullable_arrow_schema,
    split_table,
    concat_results,
    schema_with_keys,
)
from farelens.operators.keys import (
    filter_groupable_rows,
    join_on_keys,
    salt_sql,
    get_shuffle_partitions,
)
from farelens.operators.missing import drop_missing, nan_to_null
from farelens.operators.stretches import SequentialFunction, apply_in_stretches
from farelens.workspace import measure, stage

# Default target chunk size, in rows, for functions that support partial aggregation.
CHUNK_ROWS = 50_000


def apply_to_rows(
    df: DataFrame, function: Callable[..., Column], inputs: Names, output: str
) -> DataFrame:
    """Add the `output` column by applying `function` to the `inputs` columns, with NaN as null.

    A function built from Column expressions runs in the JVM. Wrap a function that needs the actual
    values in `vectorised`.
    """
    input_names = as_list(inputs)
    result_df = nan_to_null(df, input_names).withColumn(
        output, function(*map(as_column, input_names))
    )
    return nan_to_null(result_df, output)


def vectorised(
    function: Callable[..., pd.Series], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of pandas Series as a pandas UDF with the given Spark return type."""

    def series_udf(*columns: pd.Series) -> pd.Series:
        return function(*columns)

    return pandas_udf(series_udf, return_type)


def from_pandas_function(
    function: Callable[[pd.DataFrame], pd.DataFrame],
) -> GroupFunction:
    """Wrap a function of pandas DataFrames as a group function.

    Columns are Arrow-backed, so 64-bit IDs keep their precision in columns with nulls. Expect about
    a millisecond per group, ten times the cost of a function that works on Arrow tables directly.
    """

    def arrow_wrapper(group: pa.Table) -> pa.Table:
        result = function(group.to_pandas(types_mapper=pd.ArrowDtype))
        return pa.Table.from_pandas(result, preserve_index=False)

    return arrow_wrapper


@dataclass(frozen=True)
class DecomposableFunction:
    """A group function whose input can be partially reduced in independent chunks.

    Attributes:
        shrink: Reduces any chunk of a group to fewer rows with the same schema, without changing
            the result of `function` on the whole group. For example, top-5 is its own `shrink`.
        piece_rows: Row count above which a group is split across tasks. Does not affect results.
        columns: If set, the only columns the two functions read. The rest are pruned from the scan.
    """

    function: GroupFunction
    shrink: GroupFunction
    piece_rows: int = CHUNK_ROWS
    columns: Sequence[str] | None = None

    def __call__(self, group: pa.Table) -> pa.Table:
        return self.function(group)


def compose_group_function(
    function: GroupFunction, postprocess: GroupFunction
) -> GroupFunction:
    """Chain `postprocess` after `function`. The result is decomposable if `function` is."""
    if isinstance(function, DecomposableFunction):
        return replace(
            function, function=compose_group_function(function.function, postprocess)
        )
    return lambda group: postprocess(function(group))


def apply_to_groups(
    df: DataFrame,
    by: Names,
    function: GroupFunction,
    schema: str,
    *,
    keep_missing_keys: bool = False,
    whole_rows: bool = False,
) -> DataFrame:
    """Apply `function` to each group and return its output rows with the group keys.

    `schema` describes the columns that `function` returns. A plain function receives each group in
    full, so the largest group must fit in one task: select only the columns it needs. A
    `DecomposableFunction` or `SequentialFunction` has no such limit, as large groups are split
    across tasks. The input is scanned at most twice.

    Args:
        whole_rows: Also pass the key columns to the function. Keys it returns are not duplicated.
    """
    keys = as_list(by)
    output_schema = StructType.fromDDL(schema)
    input_df = nan_to_null(filter_groupable_rows(df, keys, keep_missing_keys))
    apply = (
        apply_in_stretches if isinstance(function, SequentialFunction) else apply_whole
    )
    if isinstance(function, DecomposableFunction):
        unused_columns = set(input_df.columns).difference(
            keys, function.columns or input_df.columns
        )
        input_df = input_df.drop(*unused_columns)
        apply = _apply_in_chunks
    if not whole_rows:
        return apply(input_df, keys, function, output_schema)

    key_aliases = {f"_group{index}": key for index, key in enumerate(keys)}
    input_df = input_df.withColumns(
        {alias: as_column(key) for alias, key in key_aliases.items()}
    )
    omitted_keys = [
        col(alias).alias(key)
        for alias, key in key_aliases.items()
        if key not in output_schema.names
    ]
    return apply(input_df, list(key_aliases), function, output_schema).select(
        *omitted_keys, *quote_all(output_schema.names)
    )


@dataclass(frozen=True)
class MergeableReducer:
    """A statistic computed by merging partial aggregates, so it scales to groups of any size.

    Attributes:
        partial: Aggregates a chunk of a group's values into a small intermediate state.
        merge: Combines two intermediate states into one.
        finish: Computes the result from the merged state of the whole group.
        piece_rows: Row count above which a group is split across tasks.
    """

    partial: Callable[[pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float]
    piece_rows: int = CHUNK_ROWS

    def reduce(self, df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
        """Return the keys and `_result` for each group with a non-missing value in `column`."""
        partial = self.partial
        merge = self.merge
        finish = self.finish

        def compute_state(rows: pa.Table) -> Any:
            """Merge rows, each holding a raw value or an earlier chunk's state, into one state."""
            states = [
                pickle.loads(state) for state in rows["_state"].drop_null().to_pylist()
            ]
            values = rows["_value"].drop_null().to_numpy()
            if len(values):
                states.append(partial(pd.Series(values)))
            return functools.reduce(merge, states)

        def reduce_chunk(rows: pa.Table) -> pa.Table:
            state = cloudpickle.dumps(compute_state(rows))
            return pa.table({"_value": [None], "_state": [state]}, schema=rows.schema)

        values_df = _select_non_missing_values(df, keys, column).withColumn(
            "_state", lit(None).cast("binary")
        )
        group_function = _as_group_function(lambda group: finish(compute_state(group)))
        return _reduce_groups(
            values_df,
            keys,
            DecomposableFunction(group_function, reduce_chunk, self.piece_rows),
        )


@dataclass(frozen=True)
class WholeGroupReducer:
    """A statistic computed by an arbitrary function of all of a group's values, as floats.

    It cannot be split across tasks, so the largest group's values must fit in one task. If they
    might not, express the statistic as a `MergeableReducer` or a `PositionalReducer`.
    """

    function: Callable[[pd.Series], float]

    def reduce(self, df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
        """Return the keys and `_result` for each group with a non-missing value in `column`."""
        function = self.function
        group_function = _as_group_function(
            lambda group: function(pd.Series(group["_value"].to_numpy()))
        )
        return _reduce_groups(
            _select_non_missing_values(df, keys, column), keys, group_function
        )


def _select_non_missing_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    value = as_column(column).cast("double").alias("_value")
    return drop_missing(df, column).select(*quote_all(keys), value)


def _as_group_function(reducer: Callable[[pa.Table], float]) -> GroupFunction:
    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"_result": pa.array([reducer(group)], pa.float64(), from_pandas=True)}
        )

    return reduce_group


def _reduce_groups(
    rows: DataFrame, keys: Sequence[str], group_function: GroupFunction
) -> DataFrame:
    return apply_to_groups(
        rows, keys, group_function, "_result DOUBLE", keep_missing_keys=True
    )


def _apply_in_chunks(
    rows: DataFrame, keys: list[str], function: DecomposableFunction, schema: StructType
) -> DataFrame:
    """Apply a decomposable function, salting large groups into chunks.

    A key-only scan finds the large groups. A second scan partially reduces those and computes the
    final result for the rest.
    """
    chunk_rows = function.piece_rows
    group_sizes_df = rows.groupBy(quote_all(keys)).agg(count("*").alias("_rows"))
    large_groups = measure(
        group_sizes_df.where(col("_rows") > chunk_rows), total=F.sum("_rows")
    )
    if not large_groups.rows:
        return apply_whole(rows, keys, function, schema)

    salt = expr(salt_sql(rows, parts=f"ceil(_rows / {chunk_rows})"))
    salted_df = join_on_keys(rows, large_groups.for_join(), keys, "left").withColumn(
        "_piece", salt
    )
    results_df = stage(
        _apply_or_partially_reduce(salted_df.drop("_rows"), keys, function, schema)
    )
    final_df, partial_df = (
        results_df.where(f"{column} IS NOT NULL").select(
            *quote_all(keys), f"{column}.*"
        )
        for column in ("_finished", "_shrunk")
    )
    should_recurse = (
        chunk_rows < partial_df.count() <= large_groups.metrics["total"] / 2
    )
    finalise = _apply_in_chunks if should_recurse else apply_whole
    return final_df.union(finalise(partial_df, keys, function, schema))


def _apply_or_partially_reduce(
    salted_df: DataFrame,
    keys: list[str],
    function: DecomposableFunction,
    schema: StructType,
) -> DataFrame:
    """Return the keys with `_finished` rows for unsplit groups and `_shrunk` rows for chunks."""
    salted_keys = [*keys, "_piece"]
    output_schema = (
        StructType()
        .add("_finished", schema)
        .add("_shrunk", salted_df.drop(*salted_keys).schema)
    )
    fields = to_nullable_arrow_schema(output_schema)
    functions = (function.function, function.shrink)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, starts in iter_sorted_groups(
            batches, salted_keys, function.piece_rows
        ):
            groups = split_table(table.drop_columns(salted_keys), starts)
            is_chunk = table["_piece"].is_valid().to_numpy()[starts]
            for field, group_function, mask in zip(
                fields, functions, (~is_chunk, is_chunk)
            ):
                results = list(map(group_function, itertools.compress(groups, mask)))
                if combined := concat_results(results, pa.schema(field.type)):
                    key_indices = np.repeat(starts[mask], list(map(len, results)))
                    columns = {key: table[key].take(key_indices) for key in keys}
                    columns |= {
                        other.name: pa.nulls(len(combined), other.type)
                        for other in fields
                    }
                    yield from pa.table(
                        columns | {field.name: combined.to_struct_array()}
                    ).to_batches()

    # Set the partition count explicitly, or AQE would coalesce chunks that compress well.
    partitioned_df = salted_df.repartition(
        get_shuffle_partitions(salted_df), *quote_all(salted_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(quote_all(salted_keys))
    return sorted_df.mapInArrow(
        process_partition, schema_with_keys(salted_df, keys, output_schema)
    )
