"""DataFrame helpers shared by the operators: document keys, materialisation and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from farelens.llm.arrays import batch_by_weight
from farelens.names import ColumnOrName, as_column
from farelens.session import session_settings
from farelens.workspace import IntermediateFolders, stage

# Tasks process rows in slices of about this many bytes of text, which bounds memory use and keeps
# their arrays in the CPU cache. A text above this size gets its own slice.
SLICE_BYTES = 2**19

KEY_TYPE = "STRUCT<doc_id: BIGINT, hash: BIGINT>"

SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def document_key() -> Column:
    """Return the document key: a struct that sorts by id and matches in joins even with a null id.

    Its type exactly matches that of a stored key, so a join to one can reuse a shuffle by key.
    """
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of each row."""
    return docs.select(document_key().alias("key"), col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def materialise(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in the shared folder and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP):
        return stage(df)


def materialise_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build`, then delete the intermediate tables it staged."""
    with IntermediateFolders(spark).collecting() as intermediates:
        df = build()
    materialised_df = materialise(df)
    intermediates.release()
    return materialised_df


def text_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield size-bounded slices of each batch with their texts, treating null as empty text."""
    for batch in batches:
        texts = batch[column].fill_null("")
        for start, stop in batch_by_weight(
            pc.binary_length(texts).to_numpy(), slice_bytes
        ):
            yield batch[start:stop], texts[start:stop].to_pylist()


def make_text_udf(
    function: Callable[[list[str]], pa.Array | np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF on a text column."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = text_slices(
            [pa.record_batch({"text": texts})], slice_bytes=slice_bytes
        )
        return pa.concat_arrays(
            [pa.array(function(slice_texts)) for _, slice_texts in slices]
        )

    return lambda column: text_udf(as_column(column).cast("string"))
