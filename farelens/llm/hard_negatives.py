"""Hard negative mining of (anchor, positive, negative) triples for contrastive training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from farelens.llm.anchor_tree import AnchorTree, ScoreWindow
from farelens.llm.frames import materialise
from farelens.operators.keys import join_on_keys
from farelens.workspace import CheckpointedTable, measure

_MAX_SCORE = 2**63 - 1
_HIT_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and block sizes for hard negative mining.

    Each component x is quantised to floor(`scale` * x), so scores are exact integers. Each anchor
    is paired with the top `positives` rows that share its label. Each pair then gets the top
    `negatives` rows with a different label that score from `lowest_percent` to `highest_percent`
    of the positive's score. The upper bound excludes rows that are probably mislabelled positives.

    A task compares about `block_anchors` anchors with candidates totalling about `block_components`
    vector components. These two settings do not affect the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    block_anchors: int = 2048
    block_components: int = 2**20

    def __post_init__(self) -> None:
        block_sizes = self.block_anchors, self.block_components
        min_value = min(self.scale, self.positives, self.negatives, *block_sizes)
        if min_value < 1 or not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError(f"not a usable way of mining: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from a table of `vec_id`, `embedding` and `label`.

    The output columns are `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`,
    `positive_score` and `negative_score`. A score is the inner product with the anchor. Rows are
    ranked by descending score, with ties broken by the smaller id. The search is exact: every
    anchor block is compared with every candidate block, and `AnchorTree` prunes only what its
    bounds rule out. Vectors are never collected or broadcast, and there is no limit on the number
    of rows per label or of duplicates.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest label and vector. Shorter vectors are zero-padded,
    and scores that overflow 64 bits never match. A positive with a negative score has an empty
    score window. Empty input gives an empty result, and other columns are ignored.
    """
    vectors = materialise(_prepare_embeddings(embeddings, is_anchor, config.scale))
    anchors = vectors.where("is_anchor").drop("is_anchor")

    unbounded_fields = f"0L AS positive_id, 0L AS positive_score, {-_MAX_SCORE}L AS low"
    unbounded_windows = expr(f"array(({unbounded_fields}, {_MAX_SCORE}L AS high))")
    queries = anchors.withColumn("windows", unbounded_windows)
    positives = _search(queries, vectors, ["label"], "vec_id", config.positives, config)

    score_window = struct(
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        (-_percent_of_score(-config.lowest_percent)).alias("low"),
        _percent_of_score(config.highest_percent).alias("high"),
    )
    anchor_windows = materialise(
        positives.groupBy("anchor_id").agg(collect_list(score_window).alias("windows"))
    )
    queries = anchors.join(anchor_windows.toDF("vec_id", "windows"), "vec_id")
    negatives = _search(queries, vectors, [], "label", config.negatives, config)
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per `vec_id`, with its `label`, quantised `vector` and `is_anchor`."""
    # Spark's floor returns a 64-bit integer, so skip it from 2^53 up, where doubles are integral.
    scaled_sql = f"transform(embedding, x -> {scale}D * double(x))"
    vector_sql = f"transform({scaled_sql}, x -> if(abs(x) < {2**53}D, double(floor(x)), x)) AS vector"
    row = struct(
        "label", expr(vector_sql), coalesce(is_anchor, lit(False)).alias("is_anchor")
    )
    finite_df = embeddings.where("forall(embedding, x -> abs(x) < double('inf'))")
    valid_df = finite_df.dropna(subset=["vec_id", "label"])
    keyed_df = valid_df.select(col("vec_id").cast("long"), row.alias("row"))
    return (
        keyed_df.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _percent_of_score(percent: int) -> Column:
    """Return `percent` percent of `score`, rounded down. Exact for any 64-bit score."""
    return expr(f"score DIV 100 * {percent} + floor(score % 100 * {percent} / 100)")


def _search(
    anchors: DataFrame,
    vectors: DataFrame,
    join_keys: list[str],
    exclude_col: str,
    k: int,
    config: MiningConfig,
) -> DataFrame:
    """Return the top `k` candidates in each anchor's `windows`, as `_HIT_COLUMNS` plus `rank`.

    A candidate must match the anchor on `join_keys` and differ from it on `exclude_col`.
    """
    grid = _plan_tile_grid(vectors, join_keys, config)
    tile_keys = [*join_keys, "row", "column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_grid = join_on_keys(
            df, grid.for_join() if join_keys else grid.table, join_keys
        )
        block_id = pmod(xxhash64("vec_id"), col(f"{hash_axis}s")).alias(hash_axis)
        replica_id = expr(
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}"
        )
        return with_grid.select(*df.columns, block_id, replica_id)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, exclude_col, k)

    tiled_df = assign_tiles(anchors, "row", "column").unionByName(
        assign_tiles(vectors.drop("is_anchor"), "column", "row"),
        allowMissingColumns=True,
    )
    # Tiles are far more expensive than their size suggests, so Spark must not coalesce partitions.
    num_partitions = max(
        int(grid.metrics["work"] or 0),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = tiled_df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    hits = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} BIGINT" for name in _HIT_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "vec_id"
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _plan_tile_grid(
    vectors: DataFrame, join_keys: list[str], config: MiningConfig
) -> CheckpointedTable:
    """Count anchor blocks (`rows`) and candidate blocks (`columns`) for each group with anchors."""
    block_counts = vectors.groupBy(join_keys).agg(
        (count_if("is_anchor") / config.block_anchors).alias("anchors"),
        (F.sum(size("vector") + 4) / config.block_components).alias("candidates"),
    )
    shape = {"rows": ceil("anchors"), "columns": ceil("candidates")}
    grid = block_counts.where("anchors > 0").withColumns(shape)
    return measure(grid, work=expr("sum(rows * candidates)"))


def _search_tile(tile: pa.Table, exclude_col: str, k: int) -> pa.Table:
    """Match a tile's anchors (rows with `windows`) to its other rows, returning `_HIT_COLUMNS`."""
    tile, hits = tile.sort_by("vec_id"), []
    is_anchor = tile["windows"].is_valid().to_numpy()
    ids = tile["vec_id"].to_numpy()
    if window_specs := tile["windows"].drop_null().to_pylist():
        vectors = _pad_vectors(tile["vector"])
        candidate_ids = ids[~is_anchor]
        group_ids = (
            tile[exclude_col].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        windows = [
            [ScoreWindow(spec["low"], spec["high"], k) for spec in specs]
            for specs in window_specs
        ]
        AnchorTree(vectors[is_anchor]).search(
            vectors[~is_anchor], windows, group_ids[is_anchor], group_ids[~is_anchor]
        )
        hits = [
            (
                anchor_id,
                spec["positive_id"],
                spec["positive_score"],
                candidate_ids[row],
                score,
            )
            for anchor_id, specs, anchor_windows in zip(
                ids[is_anchor], window_specs, windows
            )
            for spec, window in zip(specs, anchor_windows)
            for score, row in window.best
        ]
    return pa.table(
        list(np.array(hits, dtype=np.int64).reshape(-1, len(_HIT_COLUMNS)).T),
        names=_HIT_COLUMNS,
    )


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
