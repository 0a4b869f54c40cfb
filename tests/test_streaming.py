"""Compare streaming and batch results across restarts, replayed batches and interrupted writes."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from farelens.session import session_settings
from farelens.streaming import jobs
from farelens.streaming.keyed_table import KeyedTable
from farelens.streaming.runner import TriggerConfig
from farelens.workspace import get_shared_folder
from tests.support import dense
from tests.support.compare import assert_same_rows
from tests.support.dense import Ols, complete, design
from tests.support.exports import (
    DIRTY_FILES,
    compute_expected_daily_counts,
    write_files,
)


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Return a function that runs a job, deletes its last commit, and restarts it with new files."""

    def run(job, write_initial_files, write_late_files):
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        input_dir.mkdir()
        write_initial_files(input_dir)
        job(
            spark, str(input_dir), str(output_dir), TriggerConfig(files_per_batch=1)
        ).finish()
        (commits_dir,) = output_dir.glob("_progress/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        assert last_batch_id > 0
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)
        existing_paths = set(input_dir.rglob("*"))
        write_late_files(input_dir)
        # Simulate a backfill, where copied files retain their old modification times.
        for path in set(input_dir.rglob("*")) - existing_paths:
            os.utime(path, (1e9, 1e9))
        job(spark, str(input_dir), str(output_dir)).finish()
        return job(spark, str(input_dir), str(output_dir)).finish()

    return run


@pytest.fixture
def deliveries(datasets):
    """Return a function that splits a table and returns writers for its initial and late files.

    The cities that sort first arrive in the late file.
    """

    def split_table(name: str):
        arrow_table = pq.read_table(f"{datasets['awkward']}/{name}.parquet")
        is_late = np.isin(arrow_table["city"].to_numpy(), ["", "Brell Harbor"])
        part_ids = np.where(is_late, 2, np.arange(len(arrow_table)) % 3)

        def write_parts(input_dir: Path, parts: list[int]) -> None:
            for part_id in parts:
                pq.write_table(
                    arrow_table.filter(part_ids == part_id),
                    input_dir / f"{part_id}.parquet",
                )

        return partial(write_parts, parts=[0, 1]), partial(write_parts, parts=[2])

    return split_table


def test_daily_counts_match_batch_result(run_with_a_crash):
    early_files = {
        path: lines for path, lines in DIRTY_FILES.items() if path.startswith("drop_1")
    }
    late_files = {
        path: lines for path, lines in DIRTY_FILES.items() if path not in early_files
    }
    counts_df = run_with_a_crash(
        jobs.watch_daily_counts,
        partial(write_files, files=early_files),
        partial(write_files, files=late_files),
    )
    assert_same_rows(counts_df, compute_expected_daily_counts(DIRTY_FILES))


def test_hourly_revenue_deduplicates_redelivered_rides(
    run_with_a_crash, deliveries, datasets
):
    rides = dense.load(datasets["awkward"], "rides").drop_duplicates("ride_id")
    hourly_fares = rides.groupby(["city", rides.pickup_at.dt.floor("h")]).fare_usd
    revenue_df = run_with_a_crash(jobs.watch_hourly_revenue, *deliveries("rides"))
    assert_same_rows(revenue_df, hourly_fares.agg(["size", "sum"]).reset_index())


def test_enrichment_appends_each_row_exactly_once(
    run_with_a_crash, deliveries, datasets
):
    load = partial(dense.load, datasets["awkward"])
    expected = (
        load("rides")
        .merge(load("drivers"), "left", "driver_id", suffixes=("_ride", "_driver"))
        .merge(load("neighborhoods"), "left", "neighborhood_id")
        .assign(
            fare_per_mile=lambda rides: rides.fare_usd
            / rides.distance_mi.replace(0, np.nan)
        )
    )
    job = partial(jobs.watch_ride_enrichment, tables_dir=datasets["awkward"])
    enriched_df = run_with_a_crash(job, *deliveries("rides"))
    assert_same_rows(enriched_df, expected[enriched_df.columns])


def test_experiment_monitor_matches_batch_estimate(
    run_with_a_crash, deliveries, datasets
):
    users = complete(
        dense.load(datasets["awkward"], "ab_test").query("treatment in (0, 1)"),
        "spend_usd",
    )
    fit = Ols(design(users, ["treatment"]), users.spend_usd)
    spend_by_arm = users.groupby("treatment").spend_usd
    effect = fit.table(fit.robust()).loc[
        "treatment", ["coef", "se", "ci_low", "ci_high"]
    ]
    result_df = run_with_a_crash(jobs.watch_experiment, *deliveries("ab_test"))
    assert_same_rows(result_df, [(*spend_by_arm.size(), *spend_by_arm.mean(), *effect)])


def test_fare_model_handles_late_arriving_baseline_city(
    run_with_a_crash, deliveries, datasets
):
    predictors = ["distance_mi", "duration_min"]
    rides = complete(
        dense.load(datasets["awkward"], "rides"), "city", "fare_usd", *predictors
    )
    expected = Ols(design(rides, predictors, "city"), rides.fare_usd).table()
    model_df = run_with_a_crash(jobs.watch_fare_model, *deliveries("rides"))
    assert_same_rows(model_df, expected[model_df.columns])


def test_polling_stream_updates_output_as_files_arrive(spark, deliveries, tmp_path):
    original_conf = dict(spark.conf.getAll)
    (tmp_path / "inbox").mkdir()
    trigger = TriggerConfig(poll_every="100 milliseconds")
    job = jobs.watch_experiment(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), trigger
    )
    assert dict(spark.conf.getAll) == original_conf
    treated_counts = []
    try:
        for write_parts in deliveries("ab_test"):
            write_parts(tmp_path)
            for file in tmp_path.glob("*.parquet"):
                file.rename(tmp_path / "inbox" / file.name)
            job.query.processAllAvailable()
            treated_counts.append(job.read().first().n_treated)
    finally:
        job.query.stop()
    assert 0 < treated_counts[0] < treated_counts[1]


def test_keyed_table_handles_replays_compaction_and_interrupted_write(
    spark, table, tmp_path
):
    schema = "key STRING, n BIGINT"
    counts = KeyedTable(str(tmp_path), schema, ["key"], compact_every=2)
    assert counts.read(spark).isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        counts.add(table([(None, 1), (f"new {batch_id}", 10)], schema), batch_id)
    (tmp_path / "batch-00000004" / "changes" / "_SUCCESS").unlink()
    (tmp_path / "batch-00000004" / "full" / "_SUCCESS").unlink()

    current_df = counts.read(spark)
    assert_same_rows(
        current_df, [(None, 4), *((f"new {batch_id}", 10) for batch_id in range(4))]
    )
    scanned_dirs = {Path(file).parts[-3] for file in current_df.inputFiles()}
    assert scanned_dirs == {"batch-00000002", "batch-00000003"}


def test_keyed_table_works_with_success_markers_disabled(spark, tmp_path):
    ids = KeyedTable(str(tmp_path), "id BIGINT")
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        ids.replace(spark.range(3), batch_id=0)
    assert ids.read(spark).count() == 3


def test_keyed_table_expires_only_directories_it_wrote(spark, tmp_path):
    def write_batches(batch_ids: range) -> KeyedTable:
        counts = KeyedTable(
            str(tmp_path), "id BIGINT, n BIGINT", ["id"], compact_every=2
        )
        for batch_id in batch_ids:
            counts.add(spark.range(0, 1, 1, 1).selectExpr("id", "1L AS n"), batch_id)
        return counts

    write_batches(range(1))
    assert_same_rows(write_batches(range(9)).read(spark), [(0, 9)])
    assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
        7,
        8,
    ]


def test_storage_stays_bounded_over_forty_batches(spark, tmp_path):
    files = {
        f"drop_{index}/Town.csv": ["pickup_at", "2025-01-01"] for index in range(40)
    }
    input_dir = write_files(tmp_path / "inbox", files)
    output_dir = tmp_path / "output"
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    counts_df = jobs.watch_daily_counts(
        spark, input_dir, str(output_dir), TriggerConfig(files_per_batch=1)
    ).finish()
    assert counts_df.first().n_rides == 40
    assert set(shared_dir.iterdir()) <= paths_before
    assert len(list(output_dir.glob("daily_counts/batch-*"))) == 24
