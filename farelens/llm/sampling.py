"""Size-limited, deterministic samples of full texts for model training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, xxhash64

from farelens.llm.frames import materialise
from farelens.names import as_column
from farelens.sources.results import create_dataframe_from_dicts
from farelens.workspace import run_concurrently


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size, in bytes, of a sample."""

    rows: int
    text_bytes: int


def sample_texts(df: DataFrame, column: str, limit: SampleLimit) -> DataFrame:
    """Sample distinct values of a text column, returning `hash` and `text`.

    Texts are selected in hash order as long as they fit within `limit`, so the sample is
    independent of partitioning and ids, and duplicates count once.
    """
    sizes = df.select(*_hash_and_size(column))
    return _fetch_texts(
        df,
        column,
        [{"hash": key} for key in _select_sample_hashes(sizes, limit)],
        "hash BIGINT",
    )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label: str, limit: SampleLimit
) -> DataFrame:
    """Draw a stratified sample, returning `hash`, `label`, `weight` and `text`.

    Each class is sampled as in `sample_texts`. The limit applies per class, so a minority class is
    still represented. `weight` is the number of labelled documents that the row represents. Labels
    other than 0 and 1 are ignored.
    """
    valid_labels = labels.select("doc_id", as_column(label).alias("label")).where(
        "label IN (0, 1)"
    )
    sizes = docs.select("doc_id", *_hash_and_size("text")).distinct()
    sizes = materialise(sizes.join(valid_labels.distinct(), "doc_id").drop("doc_id"))
    results = run_concurrently(
        docs.sparkSession,
        {
            "totals": lambda: dict(sizes.groupBy("label").count().collect()),
            "0": lambda: _select_sample_hashes(sizes.where("label = 0"), limit),
            "1": lambda: _select_sample_hashes(sizes.where("label = 1"), limit),
        },
    )
    sample_rows = [
        {
            "hash": key,
            "label": value,
            "weight": results["totals"][value] / len(results[str(value)]),
        }
        for value in (0, 1)
        for key in results[str(value)]
    ]
    return _fetch_texts(
        docs, "text", sample_rows, "hash BIGINT, label INT, weight DOUBLE"
    )


def _text(column: str) -> Column:
    return coalesce(as_column(column), lit(""))


def _hash_and_size(column: str) -> list[Column]:
    return [
        xxhash64(_text(column)).alias("hash"),
        octet_length(_text(column)).alias("size"),
    ]


def _select_sample_hashes(sizes: DataFrame, limit: SampleLimit) -> list[int]:
    hashes, remaining_bytes = [], limit.text_bytes
    for key, size in (
        sizes.select("hash", "size").distinct().orderBy("hash").take(limit.rows)
    ):
        if size <= remaining_bytes:
            hashes.append(key)
            remaining_bytes -= size
    return hashes


def _fetch_texts(
    df: DataFrame, column: str, sample_rows: list[dict], schema: str
) -> DataFrame:
    sample_df = create_dataframe_from_dicts(df.sparkSession, sample_rows, schema)
    texts = df.select(
        xxhash64(_text(column)).alias("hash"), _text(column).alias("text")
    )
    return broadcast(sample_df).join(texts, "hash").distinct()
