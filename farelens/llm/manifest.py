"""Merkle manifest of a corpus: a root hash over all rows and an inclusion proof for each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from farelens.llm.frames import materialise, materialise_with_cleanup
from farelens.llm.merkle_tree import MerkleTree, TreeShape
from farelens.names import ColumnOrName, as_column
from farelens.operators.keys import join_on_keys
from farelens.operators.ordering import number_rows
from farelens.workspace import measure

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<UTF-8 byte count>:<value>`, or `-` if null."""
    values = [as_column(field).cast("string") for field in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return one row per document with `doc_id`, `leaf`, its source's `subroot`, `root` and `proof`.

    Within each `source`, leaves are sorted by id. Until one node remains, each group of consecutive
    nodes, including a trailing group of one, is replaced by the hash of its concatenated hex
    digests. The subroots, sorted bytewise by source, are combined into the root in the same way. A
    proof lists the siblings `before` and `after` each node on the path from the leaf to the root.

    Texts are scanned once, in full, and never shuffled; a large source is spread across tasks. Null
    sources sort first and null ids last. Ties on id are broken by leaf digest, and each duplicate
    row gets its own leaf. Null and empty fields hash differently. For a single-row table the leaf
    is the root. Empty input returns no rows, and other columns are ignored.
    """
    sort_keys = ["has_source", "source", "doc_id", "leaf"]
    source = col("source").cast("string")
    hashed_df = docs.select(
        source.isNotNull(), source, "doc_id", leaf_digest(fields)
    ).toDF(*sort_keys)
    numbered_df = number_rows(materialise(hashed_df), sort_keys, index="position")
    source_aggs = F.min("position").alias("tree"), count("*").alias("width")
    source_stats = measure(
        numbered_df.groupBy("source").agg(*source_aggs), largest=F.max("width")
    )
    leaves_df = join_on_keys(numbered_df, source_stats.for_join(), ["source"])
    leaves_df = leaves_df.withColumn("digest", unhex("leaf"))
    tree = MerkleTree.over(
        leaves_df, source_stats.rows, source_stats.metrics["largest"] or 0, shape
    )

    def step_to_hex(step: Column) -> Column:
        return struct(
            *(_to_hex(step[side]).alias(side) for side in ("before", "after"))
        )

    with_subroots_df = leaves_df.join(measure(tree.subroots).for_join(), "tree")
    return with_subroots_df.join(tree.proofs().hint("merge"), "position").select(
        "doc_id",
        "leaf",
        _to_hex(col("subroot")).alias("subroot"),
        lit(tree.root and tree.root.hex()).cast("string").alias("root"),
        transform("segment", step_to_hex).alias("proof"),
    )


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Returns null if the leaf is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return aggregate(as_column(proof), as_column(leaf), hash_parent)


def proof_digest(proof: ColumnOrName) -> Column:
    """Return the SHA-256 of a proof's siblings, concatenated level by level from left to right."""
    siblings = transform(
        as_column(proof), lambda step: concat(step["before"], step["after"])
    )
    return sha2(array_join(siblings, ""), 256)


def verify_documents(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify `docs` against a manifest, returning the manifest with `folded_root` and `verified`.

    `folded_root` is the root recomputed from the manifest's proof and the row in `docs` with that
    id, and `verified` is whether it equals `root`. If the id is missing from `docs`, they are null
    and false. When several rows share an id (including null), an unchanged row is preferred, then
    the smallest leaf digest. Rows not in the manifest are not reported; use `diff_manifest` to
    find those.
    """

    def find_changed_leaves() -> DataFrame:
        actual_df = materialise(
            docs.select("doc_id", leaf_digest(fields).alias("leaf"))
        )
        unmatched_df = manifest.select("doc_id", "leaf").join(
            actual_df.hint("merge"), "leaf", "left_anti"
        )
        min_leaf_df = (
            actual_df.groupBy("doc_id")
            .agg(F.min("leaf").alias("offered"))
            .hint("merge")
        )
        changed_df = join_on_keys(
            unmatched_df.distinct(), min_leaf_df, ["doc_id"], "left"
        )
        return changed_df.select("leaf", struct("offered").alias("_change"))

    changes_df = materialise_with_cleanup(docs.sparkSession, find_changed_leaves)
    actual_leaf = when(isnull("_change"), col("leaf")).otherwise(col("_change.offered"))
    result_df = manifest.join(changes_df.hint("merge"), "leaf", "left")
    result_df = result_df.withColumn(
        "folded_root", compute_root_from_proof(actual_leaf, "proof")
    )
    manifest_cols = map(as_column, manifest.drop("folded_root", "verified").columns)
    return result_df.select(
        *manifest_cols, "folded_root", expr("folded_root <=> root AS verified")
    )


def diff_manifest(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each `doc_id` where `docs` differs from the manifest, or no rows for an exact match.

    An inclusion proof shows that a row belongs to the corpus, but cannot detect inserted rows or a
    wrong number of duplicates. For each id, `missing` counts manifest rows absent from `docs` and
    `unlisted` counts extra rows in `docs`. `change` is `removed`, `added`, or `altered` if both
    counts are non-zero.

    Texts are scanned once, in full, and only digests are shuffled, after partial aggregation. Null
    is treated as a regular id. Either input may be empty, and other columns are ignored.
    """
    expected_df = manifest.select(
        "doc_id", unhex("leaf").alias("leaf"), lit(-1).alias("surplus")
    )
    actual_df = docs.select("doc_id", unhex(leaf_digest(fields)), lit(1))
    net_counts_df = (
        expected_df.union(actual_df)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
    )
    count_exprs = (
        "sum(greatest(-surplus, 0)) AS missing",
        "sum(greatest(surplus, 0)) AS unlisted",
    )
    diff_df = (
        net_counts_df.where("surplus != 0")
        .groupBy("doc_id")
        .agg(*map(expr, count_exprs))
    )
    change_expr = "if(missing = 0, 'added', if(unlisted = 0, 'removed', 'altered'))"
    return diff_df.selectExpr(
        "doc_id", f"{change_expr} AS change", "missing", "unlisted"
    )


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))
