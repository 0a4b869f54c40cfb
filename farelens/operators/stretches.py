"""Apply order-dependent group functions in chunks, for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from farelens.names import quote_all
from farelens.operators.batches import iter_sorted_groups
from farelens.operators.group_tasks import (
    GroupFunction,
    apply_whole,
    to_nullable_arrow_schema,
    split_table,
    concat_results,
    schema_with_keys,
)
from farelens.operators.ordering import SortKey, range_partition_and_sort
from farelens.workspace import measure, stage

# Added to each result row: its chunk ID, its 1-based position in the chunk, and the number of
# result rows in the chunk.
_CHUNK_METADATA_COLUMNS = ["_stretch", "_place", "_count"]


@dataclass(frozen=True)
class SequentialFunction:
    """A group function whose results for consecutive chunks of a group can be merged.

    This suits sessionization and run or interval detection, where only the result rows on either
    side of a chunk boundary can be wrong. A group of any size can then be distributed across
    tasks, and only the first and last result row of each chunk are shuffled to a single task.

    Attributes:
        order_by: The sort order of the input and output rows of `function`.
        seam: Merges results at a chunk boundary. Takes a two-row table with the last result of one
            chunk and the first of the next, and returns the one or more rows that `function`
            would have produced in their place.
        numbered: A result column with a 1-based row number per group, continued across chunks.
        piece_rows: The row count above which a group is split. Does not affect the results.
    """

    function: GroupFunction
    order_by: Sequence[str | SortKey]
    seam: GroupFunction
    numbered: str | None = None
    piece_rows: int = 250_000

    def __call__(self, group: pa.Table) -> pa.Table:
        return self.function(group)


def apply_in_stretches(
    df: DataFrame, keys: Sequence[str], function: SequentialFunction, schema: StructType
) -> DataFrame:
    """Apply a `SequentialFunction` to each group in chunks, with the same result as `apply_whole`.

    Scans the input twice: once to choose the partition boundaries, and once to sort.
    """
    chunk_results = stage(_apply_per_chunk(df, list(keys), function, schema))
    unsplit_df = chunk_results.where("_stretch IS NULL")
    split_df = chunk_results.where("_stretch IS NOT NULL")
    boundary_df = split_df.where("_place IN (1, _count)")
    interior_df = split_df.where("_place NOT IN (1, _count)")

    merge_fn = function.seam
    result_schema = to_nullable_arrow_schema(schema)
    merged_schema = StructType([*schema]).add("_number", "long").add("_stretch", "long")
    merged_df = apply_whole(
        boundary_df,
        keys,
        lambda rows: _merge_chunk_boundaries(rows, merge_fn, result_schema),
        merged_schema,
    )
    if function.numbered is not None:
        materialized = measure(merged_df)
        number_type = schema[function.numbered].dataType
        chunk_offsets = materialized.for_join("_stretch IS NOT NULL").select(
            "_stretch", "_number"
        )
        row_number = expr("_number + _place - 1").cast(number_type)
        interior_df = interior_df.join(chunk_offsets, "_stretch").withColumn(
            function.numbered, row_number
        )
        merged_df = materialized.table.withColumn(
            function.numbered, col("_number").cast(number_type)
        )
    columns = quote_all([*keys, *schema.names])
    return (
        unsplit_df.select(columns)
        .union(interior_df.select(columns))
        .union(merged_df.select(columns))
    )


def _apply_per_chunk(
    df: DataFrame, keys: list[str], function: SequentialFunction, schema: StructType
) -> DataFrame:
    """Apply `function` to each chunk and append `_CHUNK_METADATA_COLUMNS` to the results.

    `_stretch` is null for groups that are known to be complete.
    """
    result_schema = to_nullable_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_starts in iter_sorted_groups(
            batches, keys, function.piece_rows
        ):
            results = list(
                map(
                    function,
                    split_table(table.drop_columns([*keys, "_position"]), group_starts),
                )
            )
            counts = np.array(list(map(len, results)))
            source_indices = np.repeat(group_starts, counts)
            is_complete_group = (source_indices > 0) & (
                source_indices < group_starts[-1]
            )
            columns = [
                *table.select(keys).take(source_indices).columns,
                *concat_results(results, result_schema).columns,
                pa.array(
                    table["_position"].to_numpy()[source_indices],
                    mask=is_complete_group,
                ),
                np.arange(1, len(source_indices) + 1)
                - np.repeat(np.cumsum(counts) - counts, counts),
                np.repeat(counts, counts),
            ]
            yield from pa.table(
                columns, names=keys + result_schema.names + _CHUNK_METADATA_COLUMNS
            ).to_batches()

    output_schema = schema_with_keys(df, keys, schema)
    for column_name in _CHUNK_METADATA_COLUMNS:
        output_schema.add(column_name, "long")
    sorted_df = range_partition_and_sort(df, [*keys, *function.order_by])
    return sorted_df.withColumn("_position", monotonically_increasing_id()).mapInArrow(
        process_partition, output_schema
    )


def _merge_chunk_boundaries(
    boundaries: pa.Table, merge_fn: GroupFunction, schema: pa.Schema
) -> pa.Table:
    """Merge a group's chunk boundary rows and add their row number in the group as `_number`.

    The row immediately before a chunk's interior rows carries that chunk's ID in `_stretch`.
    """
    boundaries = boundaries.sort_by(
        [("_stretch", "ascending"), ("_place", "ascending")]
    )
    input_rows = split_table(
        boundaries.select(schema.names), np.arange(len(boundaries))
    )
    rows = []
    row_numbers = {}
    chunk_ids = {}
    interior_count = 0
    for row, metadata in zip(
        input_rows, boundaries.select(_CHUNK_METADATA_COLUMNS).to_pylist()
    ):
        if metadata["_place"] > 1:
            chunk_ids[len(rows)] = metadata["_stretch"]
            interior_count += metadata["_count"] - 2
        elif rows:
            row = concat_results(
                [merge_fn(pa.concat_tables([rows.pop(), row]))], schema
            )
        for output_row in split_table(row, np.arange(len(row))):
            rows.append(output_row)
            row_numbers[len(rows)] = len(rows) + interior_count
    numbered = concat_results(rows, schema).append_column(
        "_number", pa.array(list(row_numbers.values()))
    )
    return numbered.append_column(
        "_stretch", pa.array(map(chunk_ids.get, row_numbers), pa.int64())
    )
