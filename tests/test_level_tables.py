"""Test models that keep factor-level effects in Spark against dense, dummy-encoded fits."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from farelens.catalog import TABLE_JOBS
from farelens.inference.families import POISSON, PROBIT
from farelens.inference.glm import ConvergenceWarning
from farelens.inference.level_glm import fit_level_glm
from farelens.inference.level_lines import contrast_lines
from farelens.inference.level_ols import fit_level_ols
from farelens.inference.scoring import predict_glm
from farelens.inference.stored import model_table, predict_stored
from farelens.inference.terms import Factor, Model, crossed
from farelens.session import session_settings
from tests.support import dense
from tests.support.compare import assert_same_rows
from tests.support.dense import Ols, design, one_hot_encode

G = Factor("g")
COEFFICIENT_COLUMNS = ["term", "coef", "se", "p", "ci_low", "ci_high"]


@pytest.fixture
def frame() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), 300
    g = rng.choice(list("abcdeé"), n)
    x = rng.normal(3, 2, n)
    z = rng.uniform(0, 1, n)
    y = 0.5 * x - z + (g == "c") + rng.normal(0, 1 + z)
    return pd.DataFrame(
        {"g": g, "x": x, "z": z, "y": y, "cluster": rng.integers(0, 40, n)}
    )


def assert_same_coefficients(terms_df, expected: pd.DataFrame) -> None:
    assert_same_rows(
        terms_df.select(COEFFICIENT_COLUMNS),
        expected[COEFFICIENT_COLUMNS],
        ordered=True,
        tolerance=1e-7,
    )


def compute_wald_statistic(fit: Ols, covariance: np.ndarray) -> float:
    return (
        fit.coef[1:] @ np.linalg.solve(covariance[1:, 1:], fit.coef[1:]) / (fit.k - 1)
    )


def test_drops_last_dummies_collinear_with_level_covariates(spark, frame):
    frame = frame.assign(
        fixed=2.5, port=frame.g.isin(["b", "d"]) * 1.0, size=frame.g.map(ord)
    )
    frame["mixed"] = frame.x - frame["size"]
    numeric_cols = ["x", "fixed", "port", "size", "mixed"]
    expected = Ols(design(frame, numeric_cols, "g"), frame.y)
    fit = fit_level_ols(
        spark.createDataFrame(frame), Model("y", [*numeric_cols, G]), robust="HC3"
    )
    assert fit.predictor.dropped == ["fixed", "mixed", "g=d", "g=é"]
    assert_same_coefficients(fit.terms(), expected.table(expected.robust()))
    assert fit.r_squared == pytest.approx(expected.r_squared)
    assert fit.f_stat == pytest.approx(
        compute_wald_statistic(expected, expected.robust())
    )
    assert math.isnan(fit.predictor.slope("port"))


def test_joint_f_test_handles_one_singleton_level_but_not_two(spark, frame):
    frame.loc[0, "g"] = "alone"
    expected = Ols(design(frame, ["x"], "g"), frame.y)
    fit = fit_level_ols(
        spark.createDataFrame(frame), Model("y", ["x", G]), robust="HC3"
    )
    assert fit.f_stat == pytest.approx(
        compute_wald_statistic(expected, expected.robust()), rel=1e-8
    )
    frame.loc[1, "g"] = "also alone"
    fit = fit_level_ols(
        spark.createDataFrame(frame), Model("y", ["x", G]), robust="HC3"
    )
    assert math.isnan(fit.f_stat)


def test_non_nested_clusters_and_stored_predictions_match_dense_fit(
    spark, frame, table, many_tasks
):
    design_matrix = pd.concat(
        [design(frame, []), one_hot_encode(frame.g, "c"), frame[["x", "z"]]], axis=1
    )
    expected = Ols(design_matrix, frame.y)
    model = Model("y", [Factor("g", "c"), "x", "size", "z"])
    covariance = expected.clustered(frame.cluster)
    df = spark.createDataFrame(frame.assign(size=frame.g.map(ord)))
    fit = fit_level_ols(df, model, cluster="cluster")
    assert_same_coefficients(fit.terms(), expected.table(covariance))

    predictions_df = predict_stored(model_table(spark, fit), model, df).select(
        "mean", "mean_se"
    )
    standard_errors = np.sqrt((expected.x @ covariance * expected.x).sum(axis=1))
    assert_same_rows(predictions_df, zip(expected.x @ expected.coef, standard_errors))


def test_factor_only_model_with_numeric_levels(spark, frame):
    frame["g"] = frame.cluster % 12
    expected = Ols(design(frame, [], "g"), frame.y)
    fit = fit_level_ols(spark.createDataFrame(frame), Model("y", [G]))
    assert_same_coefficients(fit.terms(), expected.table())
    assert fit.f_stat == pytest.approx(
        compute_wald_statistic(expected, expected.classical())
    )


def test_perfect_fit_has_zero_standard_errors_and_null_p_values(table):
    df = table(
        [(g, x, 2.0 * x + g) for g in range(2) for x in range(3)],
        "g INT, x INT, y DOUBLE",
    )
    fit = fit_level_ols(df, Model("y", ["x", G]), robust="HC3")
    expected = [
        ("Intercept", 0.0, 0.0, None),
        ("x", 2.0, 0.0, None),
        ("g=1", 1.0, 0.0, None),
    ]
    assert_same_rows(fit.terms().select(COEFFICIENT_COLUMNS[:4]), expected)
    assert fit.r_squared == 1 and math.isnan(fit.f_stat)


@pytest.mark.parametrize("without_slope", ["c", "aé", "abcdeé"])
def test_contrast_lines_handles_regressor_constant_within_levels(
    spark, frame, without_slope
):
    frame.loc[frame.g.isin(list(without_slope)), "x"] = frame.g.map(ord) % 9
    interactions = one_hot_encode(frame.g).mul(frame.x, axis=0).add_prefix("x:")
    expected = Ols(
        pd.concat([design(frame, ["x"], "g"), interactions], axis=1), frame.y
    )
    terms_df, n = contrast_lines(spark.createDataFrame(frame), "y", "x", G)
    assert n == len(frame)
    assert_same_coefficients(terms_df, expected.table())


@pytest.mark.parametrize("kind, family", [("probit", PROBIT), ("poisson", POISSON)])
def test_overshooting_newton_steps_are_damped(spark, frame, kind, family):
    # The rare level's large counts make the first Newton step overshoot its MLE by a wide margin.
    frame.loc[:3, "g"] = "rare"
    frame.loc[:3, "y"] = [0, 3, 0, 3]
    counts = frame.y.abs().round() + 5000 * (frame.g == "rare")
    frame["y"] = counts if kind == "poisson" else (frame.y > 1) * 1.0
    expected, _ = dense.glm(design(frame, ["x", "z"], "g"), frame.y, kind)
    fit = fit_level_glm(spark.createDataFrame(frame), Model("y", ["x", "z", G]), family)
    assert fit.converged
    assert_same_coefficients(fit.terms(), expected)


def test_perfectly_separated_level_warns_but_is_still_scored(spark, frame):
    frame["y"] = ((frame.y > 1) | (frame.g == "b")) * 1.0
    df = spark.createDataFrame(frame.assign(size=frame.g.map(ord)))
    with pytest.warns(ConvergenceWarning, match="no finite maximum"):
        fit = fit_level_glm(df, Model("y", ["x", "size", G]))
    terms_pdf = fit.terms().toPandas().set_index("term")
    assert list(terms_pdf.index) == [
        "Intercept",
        "x",
        "size",
        *(f"g={level}" for level in "bcdeé"),
    ]
    assert terms_pdf.loc["g=é"].isna().all()
    predicted_rates = predict_glm(fit, df).groupBy("g").avg("mean")
    assert_same_rows(predicted_rates, frame.groupby("g").y.mean().items())


def test_rejects_invalid_outcome_for_family(spark, frame):
    with pytest.raises(ValueError, match="needs y >= 0"):
        fit_level_glm(spark.createDataFrame(frame), Model("y", ["x", G]), POISSON)


@pytest.mark.parametrize(
    "terms", [["x"], ["x", G, "z"], [G, Factor("z")], crossed("x", G), []]
)
def test_rejects_unsupported_designs(table, terms):
    with pytest.raises(ValueError, match="one factor"):
        fit_level_ols(table([], "g INT, x INT, y INT, z INT"), Model("y", terms))


def test_skewed_level_is_split_across_partitions(spark, many_tasks):
    columns = (
        "string(if(id % 3 = 0, 7, id % 5000)) AS g",
        "sin(id) AS x",
        "cos(id) AS y",
    )
    df = spark.range(0, 60_000, 1, 12).selectExpr(*columns)
    model = Model("y", ["x", G])
    predictor = fit_level_ols(df, model).predictor
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        scored_df = predictor.evaluate(model.complete_rows(df))
        grouped_by_level = scored_df.withColumn("task", spark_partition_id()).groupBy(
            "_key"
        )
        aggregated_df = grouped_by_level.agg(
            *predictor.carried(), F.sum("_fit"), collect_set("task").alias("tasks")
        )
        assert len(aggregated_df.toPandas().set_index("_key").tasks["7"]) > 2


@pytest.mark.filterwarnings("ignore:only .* clusters")
@pytest.mark.parametrize(
    "query",
    [
        "fare_model_hc3",
        "fare_ols_interaction",
        "fare_model_backtest",
        "acceptance_logit_clustered",
    ],
)
def test_actions_collect_at_most_one_row_to_driver(spark, datasets, monkeypatch, query):
    dataframe_cls = type(spark.range(0))
    row_counts = []

    def record_row_count(action):
        def wrapper(df):
            row_counts.append(len(result := action(df)))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls, name, record_row_count(getattr(dataframe_cls, name))
        )
    assert TABLE_JOBS[query](spark, datasets["awkward"]).count() > 1
    assert max(row_counts, default=0) <= 1
