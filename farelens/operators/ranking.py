"""Ranking, top-N selection and deduplication within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, row_number, when

from farelens.names import Names, as_column, as_list, quote, quote_all
from farelens.operators.keys import filter_groupable_rows, join_on_keys
from farelens.operators.missing import drop_missing, nan_to_null
from farelens.operators.ordering import (
    Order,
    SortKey,
    descending,
    number_rows,
    prepare_order,
)
from farelens.workspace import measure


def top_n_per_group(
    df: DataFrame,
    by: Names,
    order_by: Order,
    n: int,
    *,
    place: str = "place",
    keep_missing_keys: bool = False,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the `place` column.

    Up to the window group limit threshold, Spark limits each group to `n` rows per task before the
    shuffle, so skewed groups add no cost. Larger `n` falls back to range-partitioned numbering.
    """
    keys = as_list(by)
    rows = filter_groupable_rows(df, keys, keep_missing_keys)
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows, order = prepare_order(rows, order_by)
        window = Window.partitionBy(quote_all(keys)).orderBy(*order)
        return rows.withColumn(place, row_number().over(window)).where(
            as_column(place) <= n
        )
    top_df = number_rows(rows, order_by, by=keys, index=place).where(
        as_column(place) < n
    )
    return top_df.withColumn(place, (as_column(place) + 1).cast("int"))


def first_per_key(df: DataFrame, by: Names, order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Missing keys count as one key."""
    deduplicated = top_n_per_group(
        df, by, order_by, 1, place="_place", keep_missing_keys=True
    )
    return deduplicated.drop("_place")


def most_frequent(
    df: DataFrame, by: Names, column: str, count: str = "count"
) -> DataFrame:
    """Return each group's mode of `column` and its count, breaking ties by the smallest value."""
    keys = [*as_list(by), column]
    counts = (
        drop_missing(df, keys).groupBy(quote_all(keys)).agg(F.count("*").alias(count))
    )
    return first_per_key(counts, by, [descending(count), column])


def dense_rank(
    df: DataFrame,
    by: Names,
    column: str,
    *,
    largest_first: bool = True,
    rank: str = "rank",
) -> DataFrame:
    """Add a 1-based dense rank within each group: ties share a rank and there are no gaps.

    Rows with a missing key or value are kept with a null rank. Only distinct values are sorted.
    """
    keys = as_list(by)
    order = SortKey(column, descending=largest_first)
    numbered = number_rows(
        _distinct_values(df, keys, column), order, by=keys, index=rank
    )
    ranks = measure(numbered.withColumn(rank, as_column(rank) + 1))
    return join_on_keys(
        nan_to_null(df, column), ranks.for_join(), [*keys, column], "left"
    )


def top_n_with_ties(
    df: DataFrame, by: Names, column: str, n: int, *, rank: str = "rank"
) -> DataFrame:
    """Return all rows with one of their group's `n` largest distinct values, with a dense rank.

    Distinct values are ranked and joined back to the rows, so this scales to any number of ties.
    """
    keys = as_list(by)
    values = _distinct_values(df, keys, column)
    top_values = measure(
        top_n_per_group(values, keys, descending(column), n, place=rank)
    )
    return join_on_keys(df, top_values.for_join(), [*keys, column])


def entity_percentile(
    df: DataFrame, entity: str, group: str, value: str, arrival: str, decimals: int = 9
) -> DataFrame:
    """Compute the percentile rank of each entity's mean `value` within its first group.

    An entity's first group is that of its row with the smallest `arrival`, and means use only that
    group's rows. All entities seen in the group are ordered by mean, then by entity; `percentile`
    is the 1-based position divided by `n_peers`. Means are compared to `decimals` places so that
    floating-point summation order cannot break ties. Results are null if the first group is missing.
    """
    means = (
        nan_to_null(drop_missing(df, entity), [group, value])
        .groupBy(quote(group), quote(entity))
        .agg(avg(quote(value)).alias("mean"), F.min(quote(arrival)).alias("_arrival"))
        .withColumn("_level", F.round("mean", decimals))
    )
    ranked = number_rows(
        means, ["_level", entity], by=group, index="_below", size="n_peers"
    )
    has_group = as_column(group).isNotNull()
    return first_per_key(ranked, entity, ["_arrival", group]).select(
        quote(entity),
        quote(group),
        when(has_group, col("mean")).alias("mean"),
        when(has_group, col("n_peers")).alias("n_peers"),
        when(has_group, expr("(_below + 1) / n_peers")).alias("percentile"),
    )


def _distinct_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        drop_missing(df, [*keys, column]).select(quote_all([*keys, column])).distinct()
    )
