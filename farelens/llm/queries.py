"""Queries that run the operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from farelens.llm.decontamination import flag_contamination
from farelens.llm.fingerprints import compare_versions
from farelens.llm.hard_negatives import mine_hard_negatives
from farelens.llm.html_extraction import extract_main_text, fit_block_labeller
from farelens.llm.line_dedup import dedup_lines
from farelens.llm.manifest import build_manifest, proof_digest, verify_documents
from farelens.llm.packing import pack_documents
from farelens.llm.quality import QualityModel, fit_quality, score_quality
from farelens.llm.quality_rules import apply_quality_rules
from farelens.llm.simhash import near_duplicate_groups
from farelens.llm.tables import read_repartitioned, read_table
from farelens.llm.tokenizing import load_encoder
from farelens.llm.toxicity import fit_toxicity, score_toxicity
from farelens.llm.url_filter import Rule, classify_urls

TRAINING_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its matching rule if any, and whether it is allowed."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.drop("url", "html")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    labeller = fit_block_labeller(read_table(spark, data_dir, "pages"))
    return extract_main_text(
        read_repartitioned(spark, data_dir, "pages"), labeller
    ).drop("html")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    model = quality_model(read_table(spark, data_dir, "documents"), data_dir)
    scored = score_quality(read_repartitioned(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on `docs` using the labels in `data_dir`, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.where(~_is_quality_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    is_holdout = _assign_fold(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~is_holdout)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    scored = score_toxicity(read_repartitioned(spark, data_dir, "documents"), model)
    clause_count = size("clauses").alias("n_clauses")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted", clause_count
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one word edit of an earlier line."""
    return dedup_lines(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(read_repartitioned(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items and list the matching items."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return pack_for_training(
        read_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` with the training vocabulary and add `ids_crc32` after `length`."""
    pieces = pack_documents(docs, load_encoder(TRAINING_VOCABULARY, tokenizer_dir))
    span_cols = ["doc_id", "start", "length"]
    return pieces.select(
        *span_cols, crc32("ids").alias("ids_crc32"), *pieces.drop(*span_cols).columns
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts with its rule filter results."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(read_repartitioned(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def version_similarity(docs: DataFrame) -> DataFrame:
    """Compare the fingerprint of each `text` with those of its `edited` and `next` texts."""
    return compare_versions(docs, ["edited", "next"]).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Use every 50th id as an anchor and mine five positives, each with three hard negatives."""
    return mine_hard_negatives(embeddings, col("vec_id") % 50 == 0)


def verify_corpus_copy(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return the manifest of `docs` with proof digests and whether each row is intact in `copy_df`."""
    verified = verify_documents(build_manifest(docs), copy_df)
    with_digests = verified.withColumn("proof", proof_digest("proof"))
    return with_digests.withColumnRenamed("proof", "proof_sha256")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1
