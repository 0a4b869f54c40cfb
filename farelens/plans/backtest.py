"""Backtest the fare model on rides after its training period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, sqrt

from farelens.functions.dates import in_time_range
from farelens.inference.level_ols import fit_level_ols
from farelens.inference.stored import model_table, predict_stored
from farelens.inference.terms import Model
from farelens.operators.aggregate import summarise
from farelens.operators.missing import complete_cases
from farelens.plans.fare_models import CITY
from farelens.sources.results import write_tables
from farelens.sources.tables import ensure_parquet_tables, read_table
from farelens.workspace import create_scratch_folder

FIRST_TEST_DAY = "2025-12-02"

# City comes first so that a numeric feature collinear with it is the term that gets dropped.
BACKTEST_MODEL = Model("fare_usd", [CITY, "distance_mi", "duration_min"])


def fare_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: str = FIRST_TEST_DAY,
) -> DataFrame:
    """Train on rides before `first_test_day`, score the rest, and return `accuracy` per city.

    The fitted model is written to `model`, and the test set is scored from that table alone.
    Actual fares, predictions and 95% prediction intervals are written to `predictions`. `coverage`
    is the fraction of fares within their interval. Cities with no training data get no predictions.
    """
    output_path = output_dir or create_scratch_folder(spark, "backtest")

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_tables(spark, output_path, {name: df})[name]

    input_columns = ["city", "pickup_at", "fare_usd", "distance_mi", "duration_min"]
    rides = read_table(spark, ensure_parquet_tables(spark, data_dir, "rides"), "rides")
    rides = complete_cases(rides.select("ride_id", *input_columns), input_columns)
    in_test_period = in_time_range("pickup_at", first_test_day)
    fit = fit_level_ols(rides.where(~in_test_period), BACKTEST_MODEL)
    model = write_output("model", model_table(spark, fit))

    predictions = predict_stored(
        model, BACKTEST_MODEL, rides.where(in_test_period)
    ).selectExpr(
        *rides.columns,
        "mean AS prediction",
        "obs_ci_lower AS low",
        "obs_ci_upper AS high",
    )
    error = col("fare_usd") - col("prediction")
    accuracy = summarise(
        write_output("predictions", predictions),
        "city",
        n_test=count("*"),
        bias=avg(error),
        mae=avg(F.abs(error)),
        rmse=sqrt(avg(error * error)),
        coverage=avg(expr("int(fare_usd BETWEEN low AND high)")),
    )
    with_train_counts = accuracy.join(model.select("city", "n"), "city", "left")
    n_train = coalesce("n", lit(0)).alias("n_train")
    return write_output(
        "accuracy", with_train_counts.select("city", n_train, *accuracy.columns[1:])
    )
