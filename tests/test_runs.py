"""End-to-end tests for the batch pipelines and the CLI."""

import pytest

from farelens import cli
from farelens.operators.cardinality import CardinalityError
from farelens.plans import equivalent_sql, experiment, fare_models, outcome_models, runs
from farelens.sources.csv_files import write_csv
from farelens.sources.tables import read_table
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.exports import (
    DIRTY_FILES,
    compute_expected_daily_counts,
    write_files,
)


@pytest.fixture(scope="module")
def csv_tables(spark, datasets, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for name in ("rides", "drivers", "riders", "ab_test", "city_panel"):
        write_csv(
            read_table(spark, datasets["small"], name), str(csv_dir / f"{name}.csv")
        )
    return str(csv_dir)


@pytest.fixture(scope="module")
def blanks_as_null(spark, datasets, tmp_path_factory):
    """Write the tables with empty strings replaced by null, since CSV cannot distinguish them."""
    tables = {
        name: read_table(spark, datasets["small"], name)
        for name in ("rides", "drivers", "riders")
    }
    cleaned = {
        name: df.replace("", None).toArrow().to_pylist() for name, df in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("blanks"), **cleaned)


@pytest.mark.parametrize("run", [runs.ride_report_run, runs.ride_join_run])
def test_rerun_from_csv_writes_same_results(
    spark, datasets, csv_tables, blanks_as_null, tmp_path, run
):
    first_run_rows = to_tuples(run(spark, datasets["small"], str(tmp_path)))
    output_dirs = sorted(tmp_path.iterdir())
    # Simulate an interrupted write.
    (output_dirs[0] / "_SUCCESS").unlink()
    (output_dirs[0] / "_temporary").mkdir()

    rerun_df = run(spark, csv_tables, str(tmp_path))
    assert_same_rows(rerun_df, first_run_rows)
    row_counts = dict(to_tuples(rerun_df.select("name", "n_rows")))
    assert len(output_dirs) == 6
    for table_dir in output_dirs:
        result_df = spark.read.parquet(str(table_dir))
        assert result_df.count() == row_counts[table_dir.name]
        assert_matches_sql(result_df, equivalent_sql()[table_dir.name], blanks_as_null)


def test_join_run_writes_nothing_on_duplicate_driver_id(spark, tmp_path):
    input_dir = write_tables(tmp_path, drivers=[{"driver_id": 1}, {"driver_id": 1}])
    with pytest.raises(CardinalityError, match="not many_to_one"):
        runs.ride_join_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_inference_run_matches_individual_queries(
    spark, datasets, csv_tables, tmp_path
):
    summary_df = runs.run_inference(spark, csv_tables, str(tmp_path))
    outputs = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in tmp_path.iterdir()
    }
    queries = {
        "fare_model": fare_models.fare_model_hc3,
        "long_trip_logit": outcome_models.long_trip_logit,
        "policy_effect": experiment.diff_in_diff,
    }
    for name, query in queries.items():
        estimates_df = outputs[name].drop("dropped_terms")
        assert_same_rows(
            estimates_df, query(spark, datasets["small"]).select(estimates_df.columns)
        )
    common_columns = ["ate", "ate_city", "se_city", "se_reduction"]
    report_df = experiment.ab_report(spark, datasets["small"])
    assert_same_rows(
        outputs["experiment_effects"].select(common_columns),
        report_df.select(common_columns),
    )

    fare = outputs["fare_model"].where("term = 'distance_mi'").first()
    logit = outputs["long_trip_logit"].where("term = 'duration_min'").first()
    effects = outputs["experiment_effects"].first()
    policy = outputs["policy_effect"].first()
    assert 0 < effects.welch_p < 1 and policy.dropped_terms == "treated, post"
    expected = [
        ("fare_model", fare.coef, fare.n),
        ("ab_effect", effects.ate, effects.n_control + effects.n_treated),
        ("ab_adjusted", effects.ate_city, effects.n_city),
        ("long_trip_logit", logit.coef, logit.n),
        ("diff_in_diff", policy.coef, policy.n),
    ]
    assert_same_rows(summary_df, expected)


def test_cli_writes_and_prints_query_result(spark, datasets, tmp_path, capsys):
    cli.main(["peak_share", datasets["small"], str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "peak_share"))
    assert_matches_sql(result_df, equivalent_sql()["peak_share"], datasets["small"])
    assert "Brell Harbor" in capsys.readouterr().out


def test_cli_runs_file_and_streaming_jobs(spark, tmp_path, capsys):
    input_dir = write_files(tmp_path / "in", DIRTY_FILES)
    output_dir = tmp_path / "out"
    cli.main(["export_daily_counts", input_dir, str(output_dir / "batch")])
    result_df = spark.read.parquet(str(output_dir / "batch" / "daily_counts"))
    assert_same_rows(result_df, compute_expected_daily_counts(DIRTY_FILES))
    batch_stdout = capsys.readouterr().out
    cli.main(
        [
            "watch_daily_counts",
            input_dir,
            str(output_dir / "stream"),
            "--files-per-batch",
            "3",
        ]
    )
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        batch_stdout.splitlines()
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["no_such_job", "in"], "unknown job"),
        (["watch_experiment", "in"], "needs an output folder"),
        (["watch_ride_enrichment", "in", "out"], "needs --tables"),
    ],
)
def test_cli_reports_usage_errors(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err
