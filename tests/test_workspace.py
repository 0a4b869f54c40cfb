"""Tests for where intermediate results are stored and that they survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from farelens.workspace import (
    cached,
    measure,
    run_concurrently,
    get_shared_folder,
    stage,
    transient,
)
from tests.support.compare import assert_same_rows, to_tuples


@pytest.mark.parametrize(
    "keep", [stage, lambda df: measure(df).table], ids=["stage", "measure"]
)
def test_materialized_table_is_not_recomputed_after_executor_loss(spark, keep):
    random_uuid = expr("reflect('java.util.UUID', 'randomUUID')")
    materialized_df = keep(
        spark.range(50).withColumn("token", random_uuid).repartition(4)
    )
    rows_before = to_tuples(materialized_df)

    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(materialized_df.select("*"), rows_before)


def test_staged_files_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in stage(spark.range(3)).inputFiles())


def test_transient_removes_only_intermediates_created_in_its_scope(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    outer_df = stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with transient(spark):
        results = run_concurrently(
            spark, {"a": lambda: stage(outer_df), "b": lambda: measure(outer_df)}
        )
        assert len(set(shared_dir.iterdir()) - paths_before) == len(results)
    assert set(shared_dir.iterdir()) <= paths_before and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_folder_is_read_from_session_config(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_error(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        run_concurrently(spark, {"fine": df.count, "broken": lambda: 1 / 0})
    assert not df.storageLevel.useMemory
