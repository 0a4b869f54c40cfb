"""Scorecard for the dispatch experiment, with metrics computed from users' rides."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline

from farelens.functions.numeric import finite
from farelens.inference.experiments import compare_clustered_arms, filter_valid_arms
from farelens.operators.aggregate import summarise, total
from farelens.sources.results import create_dataframe_from_dicts, write_tables
from farelens.sources.tables import read_table
from farelens.workspace import cached

# Metric name -> (display label, per-user total expression, per-user observation count expression).
METRICS = {
    "rides_per_user": ("rides per user", "rides", "1"),
    "spend_per_user": ("dollars spent per user", "spend", "1"),
    "fare_per_ride": ("the mean fare in dollars", "spend", "fares"),
    "five_star_share": ("the share of five-star rides", "five_stars", "rides"),
}

_SCORECARD_SCHEMA = (
    "metric STRING, n_users BIGINT, n_control BIGINT, n_treated BIGINT, mean_control DOUBLE,"
    " mean_treated DOUBLE, effect DOUBLE, se DOUBLE, ci_low DOUBLE, ci_high DOUBLE, p DOUBLE"
)
_EMPTY_METRIC_RESULT = {"n_users": 0, "n_control": 0, "n_treated": 0, "effect": None}


def build_ab_ride_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the `scorecard` of treatment effects on rides, spend, fares and ratings.

    Randomisation was by user rather than by ride, so standard errors are clustered by user. Input
    rows are deduplicated, and p-values are not corrected for multiple testing across the four
    metrics. Also writes a `findings` table with a text summary of each effect.
    """
    metric_structs = [
        expr(
            f"struct('{metric}' AS metric, double({value}) AS total, bigint({count}) AS count)"
        )
        for metric, (_, value, count) in METRICS.items()
    ]
    with cached(_aggregate_user_totals(spark, data_dir)) as users:
        metrics_df = users.select("treatment", inline(array(*metric_structs)))
        effects = compare_clustered_arms(
            metrics_df, "total", "count", "treatment", by="metric"
        )
        effects = effects.withColumnRenamed("n_clusters", "n_users")
        results = {row.metric: row.asDict() for row in effects.collect()}
    rows = [
        results.get(metric, {"metric": metric, **_EMPTY_METRIC_RESULT})
        for metric in METRICS
    ]
    findings = [
        {"metric": row["metric"], "finding": _format_effect_summary(row)}
        for row in rows
    ]
    tables = {
        "scorecard": create_dataframe_from_dicts(spark, rows, _SCORECARD_SCHEMA),
        "findings": create_dataframe_from_dicts(spark, findings),
    }
    return write_tables(spark, output_dir, tables)["scorecard"]


def _aggregate_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's arm and totals over deduplicated rides, with 0 for users without rides."""
    users = filter_valid_arms(read_table(spark, data_dir, "ab_test"), "treatment")
    users = users.selectExpr("user_id AS rider_id", "treatment").dropDuplicates(
        ["rider_id"]
    )
    rides = read_table(spark, data_dir, "rides").select(
        "ride_id", "rider_id", "rider_rating", finite("fare_usd").alias("fare")
    )
    totals = summarise(
        rides.distinct(),
        "rider_id",
        rides=F.count("*"),
        fares=F.count("fare"),
        spend=total("fare"),
        five_stars=count_if(col("rider_rating") == 5),
    )
    return users.join(totals, "rider_id", "left").drop("rider_id").fillna(0)


def _format_effect_summary(row: Mapping[str, Any]) -> str:
    label = METRICS[row["metric"]][0]
    if row["effect"] is None:
        return f"The effect on {label} cannot be estimated, because an arm has no observation."
    summary = f"Treatment changed {label} by {row['effect']:+.3f}"
    if row["se"] is None:
        return f"{summary}, from too few users to give an interval."
    return f"{summary} (95% confidence interval {row['ci_low']:+.3f} to {row['ci_high']:+.3f})."
