"""Time series resampling by calendar period, with gap filling."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    xxhash64,
)

from farelens.functions.dates import calendar_date, month_end, week_end
from farelens.names import ColumnOrName, Names, as_list, quote, quote_all
from farelens.operators.aggregate import Aggregate, summarise
from farelens.operators.keys import get_shuffle_partitions
from farelens.operators.missing import drop_missing
from farelens.workspace import measure


@dataclass(frozen=True)
class Frequency:
    """A resampling frequency.

    Attributes:
        label: Maps a timestamp to the date that labels its period.
        step: SQL interval between consecutive labels.
    """

    label: Callable[[ColumnOrName], Column]
    step: str


DAILY = Frequency(calendar_date, "INTERVAL 1 DAY")
WEEKLY = Frequency(week_end, "INTERVAL 7 DAYS")
MONTH_END = Frequency(month_end, "INTERVAL 1 MONTH")

_ZERO_WHEN_EMPTY = ("size", "count", "sum")


def resample(
    df: DataFrame,
    time_column: str,
    frequency: Frequency,
    /,
    *,
    by: Names = (),
    label: str = "period",
    **aggregates: Aggregate,
) -> DataFrame:
    """Aggregate to one row per period from the first to the last observed, globally or per group.

    Aggregates are specified as in `summarise`. For empty periods, size, count and sum are 0 and
    all other aggregates are null. Rows with a missing timestamp are dropped.
    """
    keys = as_list(by)
    labeled = drop_missing(df, time_column).withColumn(
        "_period", frequency.label(time_column)
    )
    aggregated = summarise(labeled, [*keys, "_period"], **aggregates)

    # Each array has one element per period, so its size is bounded by date range, not data volume.
    entry = struct("_period", struct(*quote_all(aggregates)).alias("_figures"))
    series = aggregated.groupBy(quote_all(keys)).agg(
        collect_list(entry).alias("_filled")
    )
    gaps = transform(
        array_except(
            _generate_period_labels(col("_filled._period"), frequency),
            "_filled._period",
        ),
        lambda period: struct(period.alias("_period"), lit(None).alias("_figures")),
    )
    gap_filled = series.select(*quote_all(keys), inline(concat("_filled", gaps)))
    agg_columns = [
        _fill_empty_aggregate(name, aggregate) for name, aggregate in aggregates.items()
    ]
    return gap_filled.select(
        *quote_all(keys), col("_period").alias(label), *agg_columns
    )


def balance_panel(
    df: DataFrame, unit: Names, period: str, frequency: Frequency
) -> DataFrame:
    """Build a balanced panel with a row for every unit and period in the overall date range.

    `df` must have at most one row per unit and `period`, and `period` must hold labels of the given
    frequency. Added rows are null in all other columns. Rows missing a unit or period are dropped.
    """
    keys = as_list(unit)
    day = unix_date(quote(period))
    measured = measure(
        drop_missing(df, [*keys, period]), first=F.min(day), last=F.max(day)
    )
    if not measured.rows:
        return measured.table
    bounds = array(
        *(date_from_unix_date(lit(day)) for day in measured.metrics.values())
    )
    units_df = measured.table.select(quote_all(keys)).distinct()
    # Repartition explicitly: the data is small before the explode, so Spark would use one task.
    units_df = units_df.repartition(
        get_shuffle_partitions(df), xxhash64(*quote_all(keys))
    )
    date_spine = units_df.withColumn(
        period, explode(_generate_period_labels(bounds, frequency))
    )
    return date_spine.join(measured.for_join(), [*keys, period], "left").select(
        quote_all(df.columns)
    )


def _generate_period_labels(dates: Column, frequency: Frequency) -> Column:
    # Monthly steps from February 28 fall short of later month ends, so relabel each step.
    steps = sequence(array_min(dates), array_max(dates), expr(frequency.step))
    return transform(steps, frequency.label)


def _fill_empty_aggregate(name: str, aggregate: Aggregate) -> Column:
    value = col(f"_figures.{quote(name)}")
    if isinstance(aggregate, tuple) and aggregate[1] in _ZERO_WHEN_EMPTY:
        value = coalesce(value, lit(0))
    return value.alias(name)
