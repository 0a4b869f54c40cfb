"""Tests for user-defined row functions, reducers and group functions."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.operators.aggregate import summarise
from farelens.operators.custom import (
    CHUNK_ROWS,
    DecomposableFunction,
    MergeableReducer,
    apply_to_groups,
    apply_to_rows,
    from_pandas_function,
    vectorised,
)
from farelens.operators.stretches import SequentialFunction
from farelens.plans import equivalent_sql
from farelens.plans.features import ride_filter_segments
from farelens.plans.user_functions import (
    city_stays,
    aggregate_driver_fares,
    miles_per_hour,
    compute_ride_speeds,
    rider_city_stays,
    rider_custom_group_rows,
)
from farelens.session import session_settings
from tests.support.awkward import TABLE_COLUMNS, HUGE_IDS, write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows


def test_row_functions_support_column_expressions_and_pandas_series(table):
    trips = table(
        [(5.0, 15.0), (10.0, 20.0), (math.nan, 1.0)], "miles DOUBLE, minutes DOUBLE"
    )
    expected = [(5.0, 15.0, 20.0), (10.0, 20.0, 30.0), (None, 1.0, None)]
    vectorised_speed = vectorised(lambda miles, minutes: miles / minutes * 60, "double")
    for speed_fn in (miles_per_hour, vectorised_speed):
        assert_same_rows(
            apply_to_rows(trips, speed_fn, ["miles", "minutes"], "mph"), expected
        )


def test_plain_function_aggregates_entire_groups(table):
    rows = [("a", x) for x in (1.0, 2.0, 4.0, 8.0, math.nan)] + [
        ("b", None),
        (None, 3.0),
    ]
    df = table(rows, "g STRING, x DOUBLE")
    aggregations = {
        "n": ("x", "size"),
        "p90": ("x", lambda values: values.quantile(0.9)),
    }
    assert_same_rows(
        summarise(df, "g", **aggregations), [("a", 5, 6.8), ("b", 1, None)]
    )
    with_null_keys = summarise(df, "g", keep_missing_keys=True, **aggregations)
    assert_same_rows(with_null_keys, [("a", 5, 6.8), ("b", 1, None), (None, 1, 3.0)])


def test_groups_are_not_split_at_arrow_batch_boundaries(spark):
    df = spark.range(500).selectExpr("least(id % 11, 6) AS g", "id % 2 AS h", "id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sizes = apply_to_groups(
            df, ["g", "h"], lambda rows: pa.table({"n": [len(rows)]}), "n LONG"
        )
        assert_same_rows(sizes, df.groupBy("g", "h").count())


def test_pandas_group_function_preserves_large_id_precision(table):
    rows = [
        ("a", HUGE_IDS[0], 9.0),
        ("a", None, 5.0),
        ("a", 1, 1.0),
        ("b", 2, None),
        (None, 3, 1.0),
    ]
    top_two = from_pandas_function(
        lambda group: group.dropna(subset="x").nlargest(2, "x")
    )
    result = apply_to_groups(
        table(rows, "g STRING, id LONG, x DOUBLE"), "g", top_two, "id LONG"
    )
    assert_same_rows(result, [("a", HUGE_IDS[0]), ("a", None)])


def test_plain_functions_receive_entire_group_with_millions_of_rows(spark, tmp_path):
    n = 5_200_000
    ones = np.ones(n, dtype=np.int64)
    ids = np.arange(n)
    rides = {"ride_id": ids, "rider_id": ones, "driver_id": ones, "fare_usd": ids / 1}
    pq.write_table(pa.table(rides), tmp_path / "rides.parquet")

    fare_stats = aggregate_driver_fares(
        spark, str(tmp_path), reducer=lambda x: x.quantile(0.25)
    )
    assert_same_rows(fare_stats, [(1, n, (n - 1) / 2, (n - 1) / 4)])
    middle_ride = rider_custom_group_rows(
        spark,
        str(tmp_path),
        choose=lambda group: group.filter(pc.field("ride_id") == len(group) // 2),
    )
    assert_same_rows(middle_ride, [(1, 1, n // 2, n / 2)])


@pytest.mark.parametrize("piece_rows", [50, 700, 10_000])
def test_result_is_independent_of_chunk_size(spark, piece_rows):
    df = spark.range(3000).selectExpr(
        "if(id < 2990, 0, id % 2 + 1) AS g", "least(id, 2000) AS x"
    )

    def get_top_two(rows: pa.Table) -> pa.Table:
        return rows.sort_by([("x", "descending")])[:2]

    def get_top_two_if_within_limit(rows: pa.Table) -> pa.Table:
        return get_top_two(rows) if len(rows) <= piece_rows else rows[:0]

    group_fn = DecomposableFunction(
        get_top_two_if_within_limit, get_top_two, piece_rows
    )
    result = apply_to_groups(df, "g", group_fn, "x LONG")
    assert_same_rows(result, [(g, 2000) for g in (0, 0, 1, 1, 2, 2)])


def test_queries_apply_custom_function_or_predicate(spark, tmp_path):
    trip = {"distance_mi": 6.0, "duration_min": 30.0, "fare_usd": 8.0}
    data_dir = write_tables(tmp_path, rides=[{"ride_id": 1, **trip}])
    pace_df = compute_ride_speeds(
        spark, data_dir, speed=lambda miles, minutes: minutes / miles
    )
    assert (compute_ride_speeds(spark, data_dir).first().mph, pace_df.first().mph) == (
        12,
        5,
    )
    predicate = "segment = 'short_expensive'"
    assert ride_filter_segments(spark, data_dir).where(predicate).isEmpty()
    assert (
        ride_filter_segments(spark, data_dir, short_expensive="fare_usd > 7")
        .where(predicate)
        .first()
    )


def test_mergeable_reducer_processes_large_groups_in_chunks(spark):
    n = 3 * CHUNK_ROWS
    df = spark.range(n + 4).selectExpr(f"id < {n} AS large", "id")

    def make_reducer(index: int) -> MergeableReducer:
        return MergeableReducer(
            partial=lambda values: (values.sum(), len(values)),
            merge=lambda left, right: (left[0] + right[0], max(left[1], right[1])),
            finish=lambda state: state[index],
        )

    result = summarise(
        df,
        "large",
        total=("id", make_reducer(0)),
        largest_piece=("id", make_reducer(1)),
    )
    small, large = result.orderBy("large").collect()
    assert (small.total, large.total) == (4 * n + 6, n * (n - 1) / 2)
    assert small.largest_piece == 4 and large.largest_piece < 1.1 * CHUNK_ROWS


def test_group_function_can_select_rides_by_any_column(spark, datasets):
    expected_columns = list(TABLE_COLUMNS["rides"])

    def get_latest_two(rides: pa.Table) -> pa.Table:
        assert rides.column_names == expected_columns
        return rides.sort_by([("pickup_at", "descending"), ("ride_id", "ascending")])[
            :2
        ]

    sql = """
        SELECT rider_id,
            row_number() OVER (PARTITION BY rider_id ORDER BY pickup_at DESC, ride_id) AS place,
            ride_id, if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
        FROM rides WHERE rider_id IS NOT NULL QUALIFY place <= 2"""
    data_dir = datasets["awkward"]
    for group_fn in (
        get_latest_two,
        DecomposableFunction(get_latest_two, get_latest_two, piece_rows=5),
    ):
        assert_matches_sql(
            rider_custom_group_rows(spark, data_dir, group_fn), sql, data_dir
        )


@pytest.mark.parametrize("kind", ["decomposable", "sequential"])
def test_large_group_takes_two_scans_and_is_never_fully_materialized(spark, kind):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def sum_rows(rows: pa.Table) -> pa.Table:
        assert len(rows) < 25_000
        return pa.table({"x": [pc.sum(rows["x"])]})

    df = spark.range(90_000).selectExpr("if(id % 3 = 0, id % 100, -1) AS g", "id AS x")
    group_fn = DecomposableFunction(sum_rows, sum_rows, piece_rows=1000)
    if kind == "sequential":
        group_fn = SequentialFunction(sum_rows, ["x"], seam=sum_rows, piece_rows=1000)
    totals = apply_to_groups(
        df.mapInArrow(count_rows, df.schema), "g", group_fn, "x LONG"
    )
    assert_same_rows(totals, df.groupBy("g").agg(F.sum("x")))
    assert rows_read.value == 2 * 90_000


@pytest.mark.parametrize("batch_rows", [1, 3, 11])
def test_city_stays_are_independent_of_chunk_boundaries(
    spark, datasets, many_tasks, batch_rows
):
    data_dir = datasets["awkward"]
    chunked_fn = replace(city_stays, piece_rows=batch_rows - 1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        stays = rider_city_stays(spark, data_dir, chunked_fn)
    assert_matches_sql(stays, equivalent_sql()["rider_city_stays"], data_dir)


def test_plain_group_function_defines_its_own_output_columns(spark, datasets):
    data_dir = datasets["awkward"]
    stays = rider_city_stays(spark, data_dir, city_stays.function)
    assert_matches_sql(stays, equivalent_sql()["rider_city_stays"], data_dir)
    distinct_cities = from_pandas_function(
        lambda rides: rides[["city"]].drop_duplicates()
    )
    sql = "SELECT DISTINCT rider_id, city FROM rides WHERE rider_id IS NOT NULL"
    assert_matches_sql(
        rider_city_stays(spark, data_dir, distinct_cities, "city STRING"), sql, data_dir
    )
