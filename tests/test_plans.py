"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, spark_partition_id

from farelens import workspace
from farelens.catalog import TABLE_JOBS
from farelens.operators.aggregate import attach_group_stats
from farelens.operators.joins import merge
from farelens.plans import equivalent_sql
from farelens.session import session_settings

PYTHON_UDF_QUERIES = {"driver_typical_fare", "rider_custom_group_rows"}


@pytest.fixture
def plan_of(spark, datasets, capsys):
    def explain(query: str | DataFrame) -> str:
        df = (
            TABLE_JOBS[query](spark, datasets["small"])
            if isinstance(query, str)
            else query
        )
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", sorted(equivalent_sql()))
def test_queries_avoid_cross_joins_and_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert ("MapInArrow" in plan) == (name in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        ("recent_top_cities", "GreaterThanOrEqual(pickup_at", ["city", "pickup_at"]),
        ("weekday_morning_mean", "IsNotNull(city)", ["city", "pickup_at", "fare_usd"]),
        ("top_driver_per_rider", "IsNotNull(rider_id)", ["rider_id", "driver_id"]),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    (scan,) = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan_of(name)
    )
    assert pushed in scan[0]
    assert re.findall(r"(\w+):", scan[1]) == columns


@pytest.mark.parametrize("name", ["top_rates_per_city", "first_ride_per_driver"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_of(name)
    )


def test_small_group_stats_are_broadcast_joined_without_shuffle(plan_of):
    plan = plan_of("fare_vs_city_mean")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_depends_on_byte_size_not_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1000)
    wide_table = workspace.measure(
        spark.range(3).withColumn("text", expr("repeat('x', 600)"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(
            spark.range(9).join(wide_table.for_join(), "id")
        )
        assert "Broadcast" in plan_of(
            spark.range(9).join(wide_table.for_join(where="id = 1"), "id")
        )


def test_shuffle_joins_allow_aqe_to_split_skewed_partitions(spark, many_tasks):
    facts = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS k", "id"
    )
    lookup = spark.range(5000).selectExpr("id AS k", "id * 2 AS twice")
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, low_skew_thresholds):
        with_means = attach_group_stats(facts, "k", mean=avg("id"))
        for joined in (merge(facts, lookup, "k", "left"), with_means):
            partition_ids = (
                joined.withColumn("task", spark_partition_id()).toPandas().task
            )
            assert partition_ids.value_counts(normalize=True).max() < 0.2
