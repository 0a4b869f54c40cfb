"""Equi-joins with suffixes for overlapping columns, cardinality validation and skew handling.

A side is broadcast only if it is small enough. Otherwise both sides are shuffled, and adaptive
query execution (AQE) splits skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from farelens.names import Names, as_list, quote, quote_all, require_columns
from farelens.operators.cardinality import check_cardinality
from farelens.operators.columns import rename_columns
from farelens.operators.hot_keys import find_hot_keys, grid_join
from farelens.operators.missing import nan_to_null
from farelens.workspace import measure

JOIN_KINDS = ("inner", "left", "right", "outer")


@dataclass(frozen=True)
class _JoinKeys:
    """Join keys for two DataFrames with disjoint column names."""

    left: Sequence[str]
    right: Sequence[str]
    match_nulls: bool

    def condition(self) -> Column:
        operator = "<=>" if self.match_nulls else "="
        key_pairs = zip(quote_all(self.left), quote_all(self.right))
        return expr(
            " AND ".join(f"{left} {operator} {right}" for left, right in key_pairs)
        )


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    how: str = "inner",
    *,
    right_on: Names | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    validate: str | None = None,
    match_nulls: bool = True,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, returning the left columns followed by the right columns.

    Args:
        on: Join keys. A key with the same name on both sides appears once in the output.
        how: Join type: inner, left, right or outer.
        right_on: Right-side join keys, if named differently. Both sets of keys are retained.
        suffixes: Left and right suffixes for the remaining overlapping column names.
        validate: Cardinality to validate before joining, such as many_to_one.
        match_nulls: Whether null or NaN keys match each other (null-safe equality).
        split_hot_keys: Count key frequencies first and spread each hot key across tasks. Use this
            where Spark's own skew handling cannot help: many-to-many joins in which small inputs
            produce a large output, or skew on the null-supplying side of an outer join.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"how must be one of {JOIN_KINDS}, not {how!r}")
    left_keys, right_keys = _resolve_join_keys(left, right, on, right_on)
    if validate is not None:
        check_cardinality(left, right, left_keys, right_keys, validate)

    shared_keys = [
        key for key, right_key in zip(left_keys, right_keys) if key == right_key
    ]
    overlap = [
        name
        for name in left.columns
        if name in right.columns and name not in shared_keys
    ]
    left_renames = {name: name + suffixes[0] for name in overlap}
    aliases = {key: f"_twin{index}" for index, key in enumerate(shared_keys)}
    right_renames = {name: name + suffixes[1] for name in overlap} | aliases
    left = rename_columns(nan_to_null(left, left_keys), left_renames)
    right = rename_columns(nan_to_null(right, right_keys), right_renames)
    if len({*left.columns, *right.columns}) < len(left.columns) + len(right.columns):
        raise ValueError(
            f"the suffixes {suffixes} do not make all column names distinct"
        )

    keys = _JoinKeys(
        [left_renames.get(key, key) for key in left_keys],
        [right_renames.get(key, key) for key in right_keys],
        match_nulls,
    )
    if split_hot_keys:
        joined = _skew_join(left, right, keys, how)
    else:
        joined = left.join(right, keys.condition(), how)
    if how in ("right", "outer"):
        joined = joined.withColumns(
            {k: coalesce(quote(k), alias) for k, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    *,
    right_on: Names | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return the left rows with a matching key in `right`, without adding or removing duplicates."""
    return _filter_by_keys(left, right, on, right_on, match_nulls, "left_semi")


def anti_join(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    *,
    right_on: Names | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Return the left rows with no matching key in `right`."""
    return _filter_by_keys(left, right, on, right_on, match_nulls, "left_anti")


def _resolve_join_keys(
    left: DataFrame, right: DataFrame, on: Names, right_on: Names | None
) -> tuple[list[str], list[str]]:
    left_keys = as_list(on)
    right_keys = as_list(on if right_on is None else right_on)
    if not left_keys or len(left_keys) != len(right_keys):
        raise ValueError("a join needs one or more keys, equally many on both sides")
    require_columns(left, left_keys)
    require_columns(right, right_keys)
    return left_keys, right_keys


def _filter_by_keys(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    right_on: Names | None,
    match_nulls: bool,
    how: str,
) -> DataFrame:
    left_keys, right_keys = _resolve_join_keys(left, right, on, right_on)
    keys = _JoinKeys(
        left_keys, [f"_key{index}" for index in range(len(right_keys))], match_nulls
    )
    # Deduplicate first so each task shuffles a key only once, however many rows have it.
    keys_df = (
        nan_to_null(right.select(quote_all(right_keys))).toDF(*keys.right).distinct()
    )
    return nan_to_null(left, left_keys).join(
        measure(keys_df).for_join(), keys.condition(), how
    )


def _skew_join(
    left: DataFrame, right: DataFrame, keys: _JoinKeys, how: str
) -> DataFrame:
    hot_keys = find_hot_keys(left, right, keys.left, keys.right)
    if not hot_keys.rows:
        return left.join(right, keys.condition(), how)

    joined = grid_join(left, right, keys.left, keys.right, hot_keys, keys.match_nulls)
    # Add unmatched rows separately: an outer grid join would emit them once per replica.
    if how in ("left", "outer"):
        unmatched = anti_join(
            left, right, keys.left, right_on=keys.right, match_nulls=keys.match_nulls
        )
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    if how in ("right", "outer"):
        unmatched = anti_join(
            right, left, keys.right, right_on=keys.left, match_nulls=keys.match_nulls
        )
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined
