"""Partition rows by group once, so that later passes do not need to shuffle them again."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from farelens.inference.moments import sum_aggregates
from farelens.workspace import CheckpointedTable, stage

# Approximate maximum rows per partition, and the minimum rows that justify using another core.
PART_ROWS, _FEWEST_ROWS = 2**20, 2**15


@dataclass(frozen=True)
class GroupPartitions:
    """A layout of `count` partitions for a table with one row per `_group` and `_level`.

    Attributes:
        wide: The skewed `_group` keys with more rows than fit in one partition, if any. These are
            salted across all partitions, and there are fewer of them than partitions. Every other
            group stays within a single partition.
    """

    count: int
    wide: DataFrame | None

    @classmethod
    def holding(
        cls, spark: SparkSession, n_rows: int, skewed_groups: DataFrame | None = None
    ) -> GroupPartitions:
        """Create a layout with enough partitions for `n_rows` rows."""
        parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _FEWEST_ROWS)
        return cls(max(parallelism, n_rows // PART_ROWS + 1), skewed_groups)

    @classmethod
    def of_groups(cls, groups: CheckpointedTable, key: str) -> GroupPartitions:
        """Create a layout from the `_pairs` count of each `key`.

        `groups` must have the metrics `pairs` and `widest`, the sum and maximum of those counts.
        """
        skewed_groups = None
        if (groups.metrics["widest"] or 0) > PART_ROWS:
            skewed_groups = groups.table.where(f"_pairs > {PART_ROWS}").select(
                col(key).alias("_group")
            )
        return cls.holding(
            groups.table.sparkSession, groups.metrics["pairs"] or 0, skewed_groups
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row a partition ID in `_part` and repartition by it."""
        partition_hash = xxhash64("_group")
        if self.wide is not None:
            df = df.join(
                broadcast(self.wide.withColumn("_wide", lit(True))), "_group", "left"
            )
            partition_hash = xxhash64("_group", when(col("_wide"), col("_level")))
        return self.send(
            df.withColumn("_part", pmod(partition_hash, lit(self.count)).cast("int"))
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition by `_part`. Co-partitioned tables join on it without another shuffle."""
        return df.repartitionById(self.count, "_part")

    def with_sums(
        self, partitioned_df: DataFrame, exprs: Mapping[str, str]
    ) -> DataFrame:
        """Add a column for each SQL expression, holding its sum over the row's group."""
        window = "OVER (PARTITION BY _part, _group)"
        summed = partitioned_df.selectExpr(
            "*", *(f"sum({exprs[name]}) {window} AS {name}" for name in exprs)
        )
        if self.wide is None:
            return summed
        # Stage the totals so that their size is known. A checkpoint would inherit a join's size
        # estimate, which is squared at every step until computing it stalls the query planner.
        skewed_totals = (
            partitioned_df.where("_wide")
            .groupBy("_group")
            .agg(struct(*sum_aggregates(exprs)).alias("_whole"))
        )
        joined = summed.join(broadcast(stage(skewed_totals)), "_group", "left")
        totals = {name: coalesce(f"_whole.{name}", name) for name in exprs}
        return joined.withColumns(totals).drop("_whole")
