"""Quantiles and other order statistics for arbitrarily large groups.

Spark's `percentile` holds all of a group's distinct values in one task, and `percentile_approx`
merges every task's sketch in one task. This module uses histogram-based selection instead: a
histogram locates the value range containing each target rank, and only those ranges are refined.
Only bin counts are shuffled, never a group's rows, and each group is aggregated across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    get,
    lit,
    posexplode,
    when,
)

from farelens.names import Names, as_column, as_list, quote_all
from farelens.operators.keys import join_on_keys
from farelens.operators.missing import drop_missing
from farelens.workspace import measure

# Number of bins per factor of e in the initial histogram, and per range in each refinement pass.
BINS = 4096


@dataclass(frozen=True)
class PositionalReducer:
    """A statistic computed from the values at a few positions in the sorted group.

    Attributes:
        positions: Maps the value count to the required 0-based positions.
        combine: Computes the result from the values at those positions and the value count.
    """

    positions: Callable[[Column], Sequence[Column]]
    combine: Callable[[Sequence[Column], Column], Column]


def quantile(q: float) -> PositionalReducer:
    """Return a reducer for the exact quantile, linearly interpolated at position `q * (n - 1)`."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")

    def get_positions(n: Column) -> list[Column]:
        position = (n - 1) * float(q)
        return [floor(position), ceil(position)]

    def interpolate(values: Sequence[Column], n: Column) -> Column:
        lower, upper = values
        fraction = ((n - 1) * float(q)) % 1
        return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)

    return PositionalReducer(get_positions, interpolate)


def reduce_by_position(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducers: Mapping[str, PositionalReducer],
) -> DataFrame:
    """Apply each reducer to `column`, returning one row per group with a non-missing value."""
    n = col("_n")
    ranks: list[Column] = []
    results = []
    for name, reducer in reducers.items():
        first_slot = len(ranks)
        ranks.extend(reducer.positions(n))
        slot_columns = [col(f"_at{slot}") for slot in range(first_slot, len(ranks))]
        results.append(reducer.combine(slot_columns, n).alias(name))

    agg_exprs = [
        f"max(if(_slot = {slot}, _low, NULL)) AS _at{slot}"
        for slot in range(len(ranks))
    ]
    return (
        _select_order_statistics(df, keys, column, ranks)
        .groupBy(*quote_all(keys), "_n")
        .agg(*map(expr, agg_exprs))
        .select(*quote_all(keys), *results)
    )


def approximate_percentiles(
    df: DataFrame,
    by: Names,
    column: str,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact count `n` and an `estimate` per group and `percent`, usually in one pass.

    The estimate is a value from the group, at most `rank_error * n` ranks from the true percentile.
    This bound is deterministic, not probabilistic: any bin too large to satisfy it is refined.
    """
    keys = as_list(by)
    ranks = [
        expr(f"greatest(ceil(_n * {percent} / 100) - 1, 0)") for percent in percents
    ]
    ranges = _select_order_statistics(
        drop_missing(df, keys), keys, column, ranks, rank_error
    )
    percent = get(lit(list(percents)), "_slot").alias("percent")
    return ranges.select(
        *quote_all(keys), percent, expr("_n AS n"), expr("_low AS estimate")
    )


def _select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: Sequence[Column],
    tolerance: float = 0,
) -> DataFrame:
    """Refine one value range per group and target rank (`_slot`) until `_low` is the result.

    A range holds `_rows` values from `_low` to `_high`. The target is the value at `_rank`, within
    `tolerance` times the group size. Each refinement pass narrows the range by a factor of `BINS`,
    so a double needs at most five. Discrete data, such as currency amounts, usually converges in
    the first pass.
    """
    values = drop_missing(df, column).select(
        *quote_all(keys), as_column(column).cast("double").alias("_value")
    )
    histogram = _histogram(values, keys, _initial_bin_sql("_value"))
    counted = histogram.withColumn(
        "_n", F.sum("_rows").over(Window.partitionBy(quote_all(keys)))
    )
    bins = counted.select("*", posexplode(array(*ranks)).alias("_slot", "_rank"))
    ranges = _find_bins_containing_rank(bins, keys, tolerance)
    while True:
        measured = measure(ranges, fullest=expr("max(if(_low < _high, _rows, 0))"))
        if not measured.metrics["fullest"]:
            return measured.table
        pending = measured.for_join(where="_low < _high")
        refined = _find_bins_containing_rank(
            _split_spans(values, keys, pending), keys, tolerance
        )
        ranges = measured.table.where("_low = _high").unionByName(refined)
        if measured.metrics["fullest"] <= BINS:
            return ranges


def _initial_bin_sql(value: str) -> str:
    """Build a SQL expression for log-scale bins, which need no prior statistics on the data."""
    # Adding 746 makes the logarithm of every double positive, so the two signs never share a bin.
    return f"coalesce(signum({value}) * rint((ln(abs({value})) + 746) * {BINS}), 0D)"


def _split_spans(
    values: DataFrame, keys: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Split each range into `BINS` equal-width bins, or by value if it has at most `BINS` rows."""
    values_in_range = join_on_keys(
        values.withColumn("_bin", expr(_initial_bin_sql("_value"))),
        ranges.withColumn("_bin", expr(_initial_bin_sql("_low"))),
        [*keys, "_bin"],
    ).where("_value BETWEEN _low AND _high")
    bin_sql = (
        f"if(_rows <= {BINS}, _value, rint((_value - _low) / (_high - _low) * {BINS}))"
    )
    return _histogram(values_in_range, [*keys, "_n", "_slot", "_rank"], bin_sql)


def _histogram(values: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    """Compute each bin's count, min, max and the group's row count in lower bins (`_before`)."""
    bins = values.groupBy(*quote_all(keys), expr(f"{bin_sql} AS _part")).agg(
        expr("count(1) AS _rows"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    window = Window.partitionBy(quote_all(keys)).orderBy("_low")
    return bins.withColumn("_before", F.sum("_rows").over(window) - col("_rows"))


def _find_bins_containing_rank(
    bins: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the bins that contain their target `_rank`, as value ranges.

    A range collapses to its minimum or maximum if that value is within the rank tolerance.
    """
    low_in_tolerance = f"_rank - _before <= {tolerance}D * _n"
    high_in_tolerance = f"_before + _rows - 1 - _rank <= {tolerance}D * _n"
    return bins.where("_before <= _rank AND _rank < _before + _rows").selectExpr(
        *quote_all(keys),
        "_n",
        "_slot",
        "_rank - _before AS _rank",
        "_rows",
        f"if({high_in_tolerance} AND NOT {low_in_tolerance}, _high, _low) AS _low",
        f"if({low_in_tolerance}, _low, _high) AS _high",
    )
