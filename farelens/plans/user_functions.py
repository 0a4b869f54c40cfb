"""Queries that apply a user-defined function, each with a default that serves as an example."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from farelens.functions.numeric import finite, safe_divide
from farelens.operators.aggregate import Statistic, summarise
from farelens.operators.custom import (
    DecomposableFunction,
    GroupFunction,
    MergeableReducer,
    apply_to_groups,
    apply_to_rows,
    compose_group_function,
)
from farelens.operators.missing import non_finite_to_null
from farelens.operators.quantiles import quantile
from farelens.operators.stretches import SequentialFunction
from farelens.sources.tables import SCHEMAS, read_table

NINETIETH_PERCENTILE = quantile(0.9)

GEOMETRIC_MEAN = MergeableReducer(
    partial=lambda values: np.array([np.log(values.to_numpy()).sum(), len(values)]),
    merge=np.add,
    finish=lambda log_sum_and_count: math.exp(
        log_sum_and_count[0] / log_sum_and_count[1]
    ),
)


def miles_per_hour(miles: Column, minutes: Column) -> Column:
    """Return the trip speed in mph, or null if the duration is zero."""
    return safe_divide(miles, minutes / 60)


def _get_top_five_fares(rides: pa.Table) -> pa.Table:
    """Return the top five rides by descending fare, excluding null fares."""
    indices = pc.sort_indices(
        rides, [("fare_usd", "descending"), ("ride_id", "ascending")]
    )
    return rides.take(indices[: min(5, rides.num_rows - rides["fare_usd"].null_count)])


# The global top five is a subset of the union of each partition's top five.
top_five_fares = DecomposableFunction(
    _get_top_five_fares, shrink=_get_top_five_fares, columns=["ride_id", "fare_usd"]
)

STAY_SCHEMA = (
    f"{SCHEMAS['rides']}, stay BIGINT, n_rides BIGINT, last_pickup_at TIMESTAMP_NTZ"
)
_RIDE_ORDER_COLUMNS = ["pickup_at", "ride_id"]


def _sessionize_city_stays(rides: pa.Table) -> pa.Table:
    """Return the first ride of each same-city run, with the run's number, size and last pickup."""
    sorted_idx = pc.sort_indices(
        rides, [(name, "ascending") for name in _RIDE_ORDER_COLUMNS]
    )
    has_time_idx = sorted_idx[: len(rides) - rides["pickup_at"].null_count]
    cities = rides["city"].take(has_time_idx)
    valid_idx = has_time_idx.to_numpy()[cities.is_valid().to_numpy()]
    cities = cities.drop_null().to_numpy()
    starts = np.flatnonzero(cities != np.append(None, cities)[:-1])
    sizes = np.diff(starts, append=len(valid_idx))
    last_pickups = rides["pickup_at"].take(valid_idx[starts + sizes - 1])
    columns = [
        *rides.take(valid_idx[starts]).columns,
        np.arange(len(starts)) + 1,
        sizes,
        last_pickups,
    ]
    return pa.table(
        columns, names=[*rides.column_names, "stay", "n_rides", "last_pickup_at"]
    )


def _merge_adjacent_stays(pair: pa.Table) -> pa.Table:
    """Merge two consecutive stays if they are in the same city; otherwise return both."""
    if pair["city"][0] != pair["city"][1]:
        return pair
    merged = {
        "n_rides": [pc.sum(pair["n_rides"])],
        "last_pickup_at": pair["last_pickup_at"][1:],
    }
    return pa.table(dict(zip(pair.column_names, pair[:1].columns)) | merged)


city_stays = SequentialFunction(
    _sessionize_city_stays,
    _RIDE_ORDER_COLUMNS,
    seam=_merge_adjacent_stays,
    numbered="stay",
)


def compute_ride_speeds(
    spark: SparkSession,
    data_dir: str,
    speed: Callable[[Column, Column], Column] = miles_per_hour,
) -> DataFrame:
    """Return each ride with `mph`, computed by applying `speed` to its distance and duration."""
    rides = read_table(spark, data_dir, "rides").select(
        "ride_id", "distance_mi", "duration_min"
    )
    return apply_to_rows(rides, speed, ["distance_mi", "duration_min"], "mph")


def aggregate_driver_fares(
    spark: SparkSession, data_dir: str, reducer: Statistic = NINETIETH_PERCENTILE
) -> DataFrame:
    """Return each driver's ride count, mean fare and `reducer` applied to their finite fares."""
    return summarise(
        non_finite_to_null(read_table(spark, data_dir, "rides")),
        "driver_id",
        n_rides=count("*"),
        avg_fare=avg("fare_usd"),
        p90_fare=("fare_usd", reducer),
    )


def driver_typical_fare(
    spark: SparkSession, data_dir: str, reducer: Statistic = GEOMETRIC_MEAN
) -> DataFrame:
    """Count each driver's paid rides and aggregate the fares with a mergeable Python `reducer`."""
    paid_rides = read_table(spark, data_dir, "rides").where(finite("fare_usd") > 0)
    return summarise(
        paid_rides, "driver_id", n_fares=count("*"), typical_fare=("fare_usd", reducer)
    )


def rider_custom_group_rows(
    spark: SparkSession, data_dir: str, choose: GroupFunction = top_five_fares
) -> DataFrame:
    """Apply `choose` to each rider's full rows and return the selected rides, numbered from 1.

    A plain function receives all of a rider's rides at once. A `DecomposableFunction`, such as the
    default, allows a skewed group to be split across tasks.
    """

    def add_row_number(selected: pa.Table) -> pa.Table:
        return selected.append_column(
            "place", pa.array(np.arange(1, selected.num_rows + 1))
        )

    rides = read_table(spark, data_dir, "rides")
    schema = "place INT, ride_id BIGINT, fare_usd DOUBLE"
    return apply_to_groups(
        rides,
        "rider_id",
        compose_group_function(choose, add_row_number),
        schema,
        whole_rows=True,
    )


def rider_city_stays(
    spark: SparkSession,
    data_dir: str,
    function: GroupFunction = city_stays,
    output_schema: str = STAY_SCHEMA,
) -> DataFrame:
    """Apply `function` to each rider's full rows; by default, sessionize them into city stays.

    The result has the columns in `output_schema`. A stay is a run of consecutive rides in one
    city, ordered by pickup time and then ride ID, regardless of the time between rides. Rides with
    a null city or pickup time are skipped. Each stay is returned as its first ride, with its
    1-based stay number, `n_rides` and `last_pickup_at`. The default is a `SequentialFunction`, so
    a skewed group can be split across tasks.
    """
    rides = read_table(spark, data_dir, "rides")
    return apply_to_groups(rides, "rider_id", function, output_schema, whole_rows=True)
