"""Schemas and readers for the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.filesystem import join_path, get_size_bytes

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label BIGINT",
}

# Repartitioning is only worth the shuffle cost for tables up to this size.
_REPARTITION_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (a single file or a directory of part files) with its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(_table_path(data_dir, name))
        .select(*schema.names)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if small with fewer files than cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    is_small = get_size_bytes(spark, _table_path(data_dir, name)) <= _REPARTITION_BYTES
    return df.repartition(parallelism) if is_small else df


def _table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")
