"""Grouping, join and salting helpers shared by the grouped operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from farelens.names import quote, quote_all
from farelens.operators.columns import rename_columns
from farelens.operators.missing import drop_missing, nan_to_null


def filter_groupable_rows(
    df: DataFrame, keys: Sequence[str], keep_missing_keys: bool
) -> DataFrame:
    """Drop rows with missing keys or, if `keep_missing_keys` is set, normalize NaN keys to null."""
    return nan_to_null(df, keys) if keep_missing_keys else drop_missing(df, keys)


def join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `other` to `df` using null-safe equality, retaining the key columns of `df`.

    If `keys` is empty, `other` must be a single-row global aggregate and is added to every row
    through a scalar subquery.
    """
    if not keys:
        subquery = other.select(struct("*")).scalar()
        return df.withColumn("_other", subquery).select(
            *quote_all(df.columns), "_other.*"
        )
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(rename_columns(other, aliases), expr(condition), how).drop(
        *aliases.values()
    )


def salt_sql(df: DataFrame, parts: str) -> str:
    """Build a SQL expression that assigns each row a salt in the range [0, `parts`).

    The salt is a hash of the row's values and input partition ID. This spreads duplicate rows too
    and, unlike a random salt, is deterministic across task retries.
    """
    hashable_columns = quote_all(
        name for name, dtype in df.dtypes if "map<" not in dtype
    )
    return (
        f"pmod(xxhash64({', '.join(hashable_columns)}, spark_partition_id()), {parts})"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
