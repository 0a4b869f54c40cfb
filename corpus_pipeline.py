"""Turn raw documents into packed training sequences: `python corpus_pipeline.py <tables> <output>`.

Each stage takes the session, the output of the previous stage, and the input tables directory.
All but the last return the `documents` schema. Every stage ignores extra columns, processes texts
without truncation, treats null text as empty, passes other nulls through, and returns an empty
result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from farelens.filesystem import join_path
from farelens.llm.decontamination import drop_contaminated
from farelens.llm.line_dedup import dedup_lines
from farelens.llm.quality import score_quality
from farelens.llm.queries import pack_for_training, quality_model
from farelens.llm.simhash import drop_near_duplicates
from farelens.llm.tables import read_repartitioned, read_table
from farelens.session import build_session
from farelens.workspace import create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Identical texts are kept or dropped together, and a score of exactly 0.5 passes. If there are
    no labels, all documents are kept.
    """
    model = quality_model(read_table(spark, sf_dir, "documents"), sf_dir)
    return (
        score_quality(docs.select(*COLUMNS), model)
        .where("predicted = 1")
        .select(*COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, and drop documents that become blank as a result.

    Each line is kept in the document with the smallest id. Documents that were already blank are
    kept, and duplicate rows are not removed.
    """
    is_modified = col("lines_removed") > 0
    deduped_df = dedup_lines(docs.select(*COLUMNS)).where(
        ~is_modified | col("text").rlike(r"(?U)\S")
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 2).

    Duplicate rows are reduced to one, and all documents without words form a single cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles.

    Items shorter than five words must match in full. Identical texts are kept or dropped together,
    and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its token ids.

    An empty text yields only the separator token, and duplicate rows are each packed.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed segments.

    Each stage's output is written as Parquet to `<output_dir>/<stage>`, which must not exist yet,
    and read back for the next stage. `output_dir` defaults to a scratch folder in shared storage.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = join_path(output_dir, name)
        stage_df.write.parquet(stage_dir)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("farelens corpus"), options.tables, options.output).drop(
        "ids"
    ).show()
