"""End-to-end batch jobs that each run a set of queries and write every result as a table.

Writes overwrite existing tables, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelens.functions.numeric import finite_literal
from farelens.inference.experiments import regression_effect, welch_test
from farelens.inference.level_ols import fit_level_ols
from farelens.operators.profile import row_counts
from farelens.operators.stacking import union_with_label
from farelens.plans import demand, enrichment, rankings
from farelens.plans.experiment import (
    standard_error_reduction,
    fit_policy_model,
    policy_effect,
)
from farelens.plans.fare_models import FARE_MODEL, ROBUST_COLUMNS
from farelens.plans.outcome_models import fit_long_trip_model, odds_ratio_table
from farelens.plans.reporting import select_coefficients
from farelens.sources.results import create_dataframe_from_dicts, write_tables
from farelens.sources.tables import ensure_parquet_tables, read_table
from farelens.workspace import run_concurrently

RIDE_TABLES = ("rides", "drivers", "riders")

Query = Callable[[SparkSession, str], DataFrame]
# The full result table, and a mapping from name to (key estimate, number of rows used).
AnalysisResult = tuple[DataFrame, dict[str, tuple[float, int]]]


def ride_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write six demand and pricing reports; return the row count of each input and output."""
    queries = [
        demand.weekday_morning_mean,
        rankings.top_rates_per_city,
        demand.peak_share,
        demand.recent_top_cities,
        demand.hourly_matrix,
        demand.weekday_summary,
    ]
    data_dir = ensure_parquet_tables(spark, data_dir, *RIDE_TABLES)
    inputs = {name: read_table(spark, data_dir, name) for name in RIDE_TABLES}
    outputs = _write_query_results(spark, data_dir, output_dir, queries)
    counts = union_with_label(
        {"input": row_counts(inputs), "output": row_counts(outputs)}, "role"
    )
    return counts.select("name", "role", "n_rows")


def ride_join_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched rides and per-group results; return the row count of each table.

    Fails before writing anything if the join from rides to drivers is not many-to-one.
    """
    queries = [
        enrichment.rides_with_drivers,
        rankings.top_driver_per_rider,
        enrichment.fare_vs_city_mean,
        enrichment.drivers_without_rides,
        rankings.top_fares_per_driver,
        enrichment.rides_star_join,
    ]
    data_dir = ensure_parquet_tables(spark, data_dir, *RIDE_TABLES)
    return row_counts(_write_query_results(spark, data_dir, output_dir, queries))


def run_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fare, experiment, long-trip and policy analyses and write their results.

    Returns each analysis's key estimate (null unless unique and finite) and its sample size.
    """
    analyses = {
        "fare_model": _fare_analysis,
        "experiment_effects": _experiment_analysis,
        "long_trip_logit": _long_trip_analysis,
        "policy_effect": _policy_analysis,
    }
    data_dir = ensure_parquet_tables(spark, data_dir, "rides", "ab_test", "city_panel")
    results = run_concurrently(
        spark, {name: partial(run, spark, data_dir) for name, run in analyses.items()}
    )
    write_tables(
        spark, output_dir, {name: table for name, (table, _) in results.items()}
    )
    rows = [
        {"analysis": name, "estimate": estimate, "n": n}
        for _, key_estimates in results.values()
        for name, (estimate, n) in key_estimates.items()
    ]
    return create_dataframe_from_dicts(
        spark, rows, "analysis STRING, estimate DOUBLE, n BIGINT"
    )


def _write_query_results(
    spark: SparkSession, data_dir: str, output_dir: str | None, queries: Sequence[Query]
) -> dict[str, DataFrame]:
    """Build all queries first so their validations run, then write each under its function name."""
    results = run_concurrently(
        spark, {q.__name__: partial(q, spark, data_dir) for q in queries}
    )
    return write_tables(spark, output_dir, results)


def _fare_analysis(spark: SparkSession, data_dir: str) -> AnalysisResult:
    fit = fit_level_ols(read_table(spark, data_dir, "rides"), FARE_MODEL, robust="HC3")
    table = select_coefficients(
        fit.terms(), ROBUST_COLUMNS, r_squared=fit.r_squared, n=fit.n
    )
    return table, {"fare_model": (fit.predictor.slope("distance_mi"), fit.n)}


def _experiment_analysis(spark: SparkSession, data_dir: str) -> AnalysisResult:
    users = read_table(spark, data_dir, "ab_test")
    unadjusted, n_unadjusted = regression_effect(users, "spend_usd", "treatment")
    adjusted, n_adjusted = regression_effect(
        users, "spend_usd", "treatment", strata="city"
    )
    table = welch_test(users, "spend_usd", "treatment").withColumns(
        {
            "ate_city": finite_literal(adjusted.coef),
            "se_city": finite_literal(adjusted.se),
            "n_city": lit(n_adjusted).cast("bigint"),
            "se_reduction": finite_literal(
                standard_error_reduction(unadjusted, adjusted)
            ),
        }
    )
    return table, {
        "ab_effect": (unadjusted.coef, n_unadjusted),
        "ab_adjusted": (adjusted.coef, n_adjusted),
    }


def _long_trip_analysis(spark: SparkSession, data_dir: str) -> AnalysisResult:
    fit = fit_long_trip_model(read_table(spark, data_dir, "rides"))
    slope = fit.predictor.slope("duration_min") if fit.finite_maximum else math.nan
    return odds_ratio_table(fit), {"long_trip_logit": (slope, fit.n)}


def _policy_analysis(spark: SparkSession, data_dir: str) -> AnalysisResult:
    fit = fit_policy_model(read_table(spark, data_dir, "city_panel"))
    effect = policy_effect(fit)
    table = create_dataframe_from_dicts(
        spark, [effect | {"dropped_terms": ", ".join(fit.clustered.dropped)}]
    )
    return table, {"diff_in_diff": (effect["coef"], fit.n)}
