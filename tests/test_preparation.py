"""Tests for cleaning pipeline and city panel outputs that the SQL comparisons do not cover."""

import math
import re
import shutil
from collections import Counter
from datetime import date

import pytest

from farelens.operators.missing import nan_to_null
from farelens.operators.resample import MONTH_END, balance_panel
from farelens.operators.screening import validate_rows
from farelens.plans.preparation import (
    FOREIGN_KEY_TABLES,
    REQUIRED_COLUMNS,
    city_day_panel,
    ride_cleaning_run,
)
from farelens.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_tuples


def test_cleaning_run_preserves_all_rows_and_reconciles_counts(
    spark, datasets, tmp_path
):
    input_dir = datasets["awkward"]
    output_dir = tmp_path / "out"
    results = to_tuples(ride_cleaning_run(spark, input_dir, str(output_dir)))
    outputs = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in output_dir.iterdir()
    }
    rides_df = read_table(spark, input_dir, "rides")
    clean_df = outputs["clean_rides"]
    assert clean_df.dtypes == rides_df.dtypes
    assert_same_rows(
        clean_df.union(outputs["quarantine"].drop("status", "faults")),
        nan_to_null(rides_df),
    )

    status_counts = Counter(status for _, status, _ in results)
    assert len(status_counts) == 3
    assert_same_rows(outputs["status_counts"], status_counts.items())
    failed_columns = [names for _, status, names in results if status == "rejected"]
    failure_counts = Counter(name for names in failed_columns for name in names)
    expected = [
        (name, failure_counts[name])
        for name in [*REQUIRED_COLUMNS, *FOREIGN_KEY_TABLES]
    ]
    assert_same_rows(outputs["fault_counts"], expected)

    rerun_dir = shutil.copytree(
        input_dir, tmp_path / "in", ignore=shutil.ignore_patterns("rides.parquet")
    )
    shutil.copytree(output_dir / "clean_rides", rerun_dir / "rides.parquet")
    valid_rows = [row for row in results if row[1] == "kept"]
    assert_same_rows(ride_cleaning_run(spark, str(rerun_dir)), valid_rows)


@pytest.mark.parametrize("job", [ride_cleaning_run, city_day_panel])
def test_rerun_after_interrupted_write_is_idempotent(spark, datasets, tmp_path, job):
    first_run_rows = to_tuples(job(spark, datasets["small"], str(tmp_path)))
    for table_dir in tmp_path.iterdir():
        # Simulate an interrupted write.
        (table_dir / "_SUCCESS").unlink()
        (table_dir / "_temporary").mkdir()
    assert_same_rows(job(spark, datasets["small"], str(tmp_path)), first_run_rows)


def test_duplicates_of_one_row_are_spread_across_partitions(spark):
    df = spark.range(200_003).selectExpr("if(id < 3, id, -1) AS id")
    duplicates = (
        validate_rows(df)
        .quarantine()
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(duplicates) == 199_999 and set(
        zip(duplicates.id, duplicates.status)
    ) == {(-1, "copy")}
    assert duplicates.task.value_counts().max() < 100_000


def test_column_can_be_both_required_and_foreign_key(table):
    df = table([(1.0,), (2.0,), (math.inf,), (math.nan,), (None,)], "`a.b` DOUBLE")
    lookup_df = table([(1.0,), (1.0,), (math.inf,), (None,)], "`a.b` DOUBLE")
    validation = validate_rows(df, "a.b", {"a.b": lookup_df})
    assert_same_rows(validation.kept(), [(1.0,)])
    assert_same_rows(
        validation.status_counts(), [("kept", 1), ("rejected", 3), ("copy", 1)]
    )
    with pytest.raises(ValueError, match="rename the column status"):
        validate_rows(df.toDF("Status"))


def test_balanced_panel_spans_periods_of_all_units(table):
    month_ends = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
    rows = [
        (1, "a", month_ends[0]),
        (2, "b", month_ends[2]),
        (3, None, month_ends[1]),
        (4, "c", None),
    ]
    panel = balance_panel(
        table(rows, "n INT, unit STRING, month DATE"), "unit", "month", MONTH_END
    )
    observed = {(unit, month): n for n, unit, month in rows}
    assert_same_rows(
        panel,
        [(observed.get((u, month)), u, month) for u in "ab" for month in month_ends],
    )


def test_panel_deduplication_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic logs for a single city and day, with every row duplicated.
    ids_df = spark.range(4000).selectExpr("id DIV 2 AS id")
    timestamp_expr = "TIMESTAMP_NTZ '2025-03-01 08:00:00'"
    city_expr = "'a' AS city"
    ride_id_exprs = [
        "id AS ride_id",
        "nullif(id % 8, 0) AS driver_id",
        "id % 500 AS rider_id",
    ]
    exprs_by_table = {
        "rides": [*ride_id_exprs, "2D AS fare_usd", f"{timestamp_expr} AS pickup_at"],
        "ride_requests": [
            "id AS request_id",
            "int(id % 4) AS accepted",
            f"{timestamp_expr} AS requested_at",
        ],
    }
    for name, exprs in exprs_by_table.items():
        ids_df.selectExpr(city_expr, *exprs).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    plans = []

    def balance_panel_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return balance_panel(df, *args)

    monkeypatch.setattr("farelens.plans.preparation.balance_panel", balance_panel_spy)
    monkeypatch.setattr("farelens.plans.preparation._ROWS_PER_TASK", 100, raising=False)
    panel = city_day_panel(spark, str(tmp_path))
    assert_same_rows(
        panel, [("a", date(2025, 3, 1), 2000, 7, 500, 4000.0, 2.0, 2000, 1000, 0.5)]
    )
    assert set(re.findall(r"hashpartitioning\(.*_id#.*, (\d+)\), [A-Z]", plans[0])) == {
        "41"
    }
