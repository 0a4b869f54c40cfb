"""Join cardinality checks based on key counts, without running the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from farelens.names import Names, as_list, quote, quote_all
from farelens.operators.missing import nan_to_null

# Maps each mode to (left keys must be unique, right keys must be unique).
CARDINALITY_MODES = {
    "one_to_one": (True, True),
    "one_to_many": (True, False),
    "many_to_one": (False, True),
    "many_to_many": (False, False),
}


class CardinalityError(ValueError):
    """Raised when a join side that must have unique keys contains duplicates."""


def check_cardinality(
    left: DataFrame, right: DataFrame, left_on: Names, right_on: Names, mode: str
) -> None:
    """Raise if a "one" side of `mode` has duplicate join keys. A "many" side is not scanned."""
    if mode not in CARDINALITY_MODES:
        raise ValueError(
            f"the mode must be one of {', '.join(CARDINALITY_MODES)}, not {mode!r}"
        )
    sides = [("left", left, as_list(left_on)), ("right", right, as_list(right_on))]
    for (side, df, keys), must_be_unique in zip(sides, CARDINALITY_MODES[mode]):
        if must_be_unique:
            counts_df = (
                nan_to_null(df, keys)
                .groupBy(quote_all(keys))
                .agg(expr("count(1) AS _n"))
            )
            duplicate_key = counts_df.where("_n > 1").drop("_n").first()
            if duplicate_key is not None:
                raise CardinalityError(
                    f"the join is not {mode}: the {side} table repeats {duplicate_key.asDict()}"
                )


def key_counts(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]
) -> DataFrame:
    """Count each side's rows per join key as `_left` and `_right`, using the left key names."""
    aliased_keys = [
        f"{quote(right_key)} AS {quote(left_key)}"
        for right_key, left_key in zip(right_on, left_on)
    ]
    tagged_df = left.selectExpr(*quote_all(left_on), "true AS _is_left").unionByName(
        right.selectExpr(*aliased_keys, "false AS _is_left")
    )
    return (
        nan_to_null(tagged_df)
        .groupBy(quote_all(left_on))
        .agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
    )


def cardinality_report(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Report, per mode, whether it passes, duplicate key counts and the inner join's row count.

    Missing keys are treated as a single key value.
    """
    keys = as_list(on)
    stats_df = key_counts(left, right, keys, keys).selectExpr(
        "count_if(_left > 1) AS left_repeated_keys",
        "count_if(_right > 1) AS right_repeated_keys",
        "coalesce(sum(_left * _right), 0) AS inner_rows",
    )
    left_unique = col("left_repeated_keys") == 0
    right_unique = col("right_repeated_keys") == 0
    mode_checks = [
        struct(
            lit(mode).alias("mode"),
            (
                (left_unique | (not left_is_one)) & (right_unique | (not right_is_one))
            ).alias("passes"),
        )
        for mode, (left_is_one, right_is_one) in CARDINALITY_MODES.items()
    ]
    report_df = stats_df.select("*", inline(array(*mode_checks)))
    return report_df.select("mode", *stats_df.columns, "passes")
