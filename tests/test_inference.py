"""Estimators on hand-made designs: redundant terms, offsets, tiny groups and separation."""

import math
import re
from dataclasses import astuple
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from farelens import workspace
from farelens.inference import distributions
from farelens.inference.absorb import ConvergenceError
from farelens.inference.coefficients import FewClustersWarning
from farelens.inference.crossed import fit_crossed
from farelens.inference.diagnostics import residual_diagnostics
from farelens.inference.effects import AbsorbedFit
from farelens.inference.experiments import (
    POLICY_EFFECT,
    compare_arms,
    difference_in_differences,
    regression_effect,
    welch_test,
)
from farelens.inference.families import (
    LOG_GAMMA,
    LOGIT,
    POISSON,
    PROBIT,
    Gamma,
    Gaussian,
)
from farelens.inference.glm import ConvergenceWarning, fit_glm
from farelens.inference.linear import fit_ols, fit_ols_models
from farelens.inference.scoring import predict, predict_glm, residuals
from farelens.inference.stored import model_table, predict_stored
from farelens.inference.terms import Factor, Model, crossed, interaction
from farelens.inference.two_way import fit_two_way
from farelens.inference.within import fit_within
from farelens.session import session_settings
from tests.support import dense
from tests.support.compare import assert_same_rows
from tests.support.dense import Ols, design

pytestmark = pytest.mark.filterwarnings("ignore:only .* clusters")

G, H = Factor("g"), Factor("h")


@pytest.fixture
def frame() -> pd.DataFrame:
    rng = np.random.default_rng(11)
    n = 400
    columns = {
        "x": rng.normal(5, 2, n),
        "w": rng.normal(0, 1, n),
        "g": rng.choice(["a", "b", "c"], n),
        "h": rng.choice([2, 10], n),
        "unit": rng.integers(0, 35, n),
    }
    pdf = pd.DataFrame(columns)
    return pdf.assign(y=2 * pdf.x - pdf.w + pdf.unit / 10 + rng.normal(0, 1, n) * pdf.x)


def assert_matches_dense_fit(
    coefficients, fit: Ols, covariance: np.ndarray, terms=None
) -> None:
    expected = fit.table(covariance).loc[terms or fit.terms, ["term", "coef", "se"]]
    actual = [
        astuple(e)[:3]
        for e in coefficients.estimates()
        if terms is None or e.term in terms
    ]
    assert_same_rows(actual, expected, ordered=True, tolerance=1e-8)


def test_tail_probabilities_match_published_tables():
    critical_values = {
        1: 12.7062047362,
        2: 4.30265272975,
        10: 2.22813885199,
        120: 1.97993040508,
    }
    for degrees, value in (critical_values | {math.inf: dense.Z_95}).items():
        assert distributions.critical_value(0.95, degrees) == pytest.approx(
            value, rel=1e-10
        )
    assert distributions.f_upper_tail(3.32583453041, 5, 10) == pytest.approx(
        0.05, rel=1e-9
    )
    assert distributions.f_upper_tail(30, 2, 4e6) == pytest.approx(
        (1 + 30 / 2e6) ** -2e6, rel=1e-8
    )
    assert distributions.f_upper_tail(1, 3000, 3000) == pytest.approx(0.5, rel=1e-10)


@pytest.mark.parametrize("degrees", [1, 3.7, 50, 2500, 300_000])
def test_student_t_p_value_matches_integrated_density(degrees):
    for t in (0, 1e-4, 0.5, 1.7, 1.8, 4, 9):
        expected = dense.student_p(t, degrees)
        assert distributions.two_sided_p(-t, degrees) == pytest.approx(
            expected, abs=5e-10
        )


@pytest.mark.parametrize("degrees", [1e8, 1e9, 1e12])
def test_tail_probabilities_are_accurate_for_large_degrees_of_freedom(degrees):
    for t in (0.5, 1.7, 2, 5):
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        excess_over_normal = distributions.two_sided_p(t, degrees) - math.erfc(
            t / math.sqrt(2)
        )
        assert excess_over_normal == pytest.approx(
            density * (t**3 + t) / 2 / degrees, rel=0.02, abs=0
        )
    for f in (0.3, 3, 30):
        expected = math.exp(-degrees / 2 * math.log1p(2 * f / degrees))
        assert distributions.f_upper_tail(f, 2, degrees) == pytest.approx(
            expected, rel=1e-13, abs=0
        )


@pytest.mark.parametrize(
    "model, names",
    [
        (Model("y", [G, H], intercept=False), ["g=a", "g=b", "g=c", "h=10"]),
        (Model("y", [interaction("x", G)]), ["Intercept", "x:g=a", "x:g=b", "x:g=c"]),
        (
            Model("y", crossed(G, H)),
            ["Intercept", "g=b", "g=c", "h=10", "g=b:h=10", "g=c:h=10"],
        ),
        (Model("y", crossed("x", "w")).without("w"), ["Intercept", "x", "x:w"]),
        (Model("y", []), ["Intercept"]),
    ],
)
def test_term_encoding_is_full_rank(spark, frame, model, names):
    def build_column(component: str) -> pd.Series:
        name, _, level = component.partition("=")
        return (
            frame[name].astype(str) == level
            if level
            else frame.assign(Intercept=1)[name]
        )

    expected = Ols(
        pd.DataFrame({n: math.prod(map(build_column, n.split(":"))) for n in names}),
        frame.y,
    )
    fit = fit_ols(spark.createDataFrame(frame), model, robust="HC3")
    assert fit.coefficients.names == names
    assert_matches_dense_fit(fit.coefficients, expected, expected.robust())


@pytest.mark.parametrize("kind, power", [("HC0", 0), ("HC2", 1), ("HC3", 2)])
def test_collinear_terms_are_dropped_in_order_and_singletons_add_no_variance(
    spark, frame, kind, power
):
    frame.loc[:1, "g"] = ["lone", "single"]
    frame = frame.assign(fixed=1.1, mix=0.3 * frame.x - frame.w + 7, zero=0.0)
    numeric_cols = ["x", "fixed", "w", "mix", "zero"]
    fit = fit_ols(
        spark.createDataFrame(frame), Model("y", [*numeric_cols, G]), robust=kind
    )
    expected = Ols(design(frame, numeric_cols, "g"), frame.y)
    assert fit.coefficients.dropped == ["fixed", "mix", "zero"]
    assert_matches_dense_fit(fit.coefficients, expected, expected.robust(power))
    assert math.isnan(fit.coefficients.estimate("x").coef)
    assert fit.coefficients.estimate("g=b").coef == pytest.approx(expected.coef[3])
    assert math.isnan(fit.f_stat)


@pytest.mark.parametrize(
    "options", [{"robust": "HC3"}, {"cluster": "unit", "joint_test": True}]
)
def test_joint_f_test_handles_one_singleton_level(spark, frame, options):
    frame.loc[0, "g"] = "lone"
    expected = Ols(design(frame, ["x"], "g"), frame.y)
    covariance = (
        expected.robust() if "robust" in options else expected.clustered(frame.unit)
    )
    wald = expected.coef[1:] @ np.linalg.solve(covariance[1:, 1:], expected.coef[1:])
    fit = fit_ols(spark.createDataFrame(frame), Model("y", ["x", G]), **options)
    assert fit.f_stat == pytest.approx(wald / (expected.k - 1), rel=1e-8)


def test_large_regressor_offset_changes_only_the_intercept(spark, frame):
    frame["x"] = np.round(frame.x * 64) / 64
    shifted_df = spark.createDataFrame(frame.assign(x=frame.x + 1e8))
    expected = Ols(design(frame, ["x", "w"], "g"), frame.y)
    fit = fit_ols(shifted_df, Model("y", ["x", "w", G]), robust="HC3")
    assert_matches_dense_fit(fit.coefficients, expected, expected.robust(), ["x", "w"])


def test_clustered_standard_errors_with_factors(spark, frame, many_tasks):
    fit = fit_ols(spark.createDataFrame(frame), Model("y", ["x", G, H]), cluster="unit")
    expected = Ols(design(frame, ["x"], "g", "h"), frame.y)
    assert fit.n_clusters == 35
    assert_matches_dense_fit(fit.coefficients, expected, expected.clustered(frame.unit))


def test_clustered_inference_supports_student_t(spark, frame):
    fit = fit_ols(
        spark.createDataFrame(frame), Model("y", ["w"]), cluster="unit", use_t=True
    )
    slope = fit.coefficients.table(spark).where("term = 'w'").first()
    assert slope.ci_high - slope.coef == pytest.approx(
        dense.t_critical_value_95(34) * slope.se
    )
    assert slope.p == pytest.approx(dense.student_p(slope.statistic, 34))


def test_models_sharing_a_scan_filter_rows_and_compute_columns_independently(
    spark, frame
):
    frame.loc[:49, "w"] = np.nan
    models = {
        "square": Model("y", ["z"], computed={"z": col("x") * col("x")}),
        "product": Model("y", ["z", G], computed={"z": col("x") * col("w")}),
    }
    fits = fit_ols_models(spark.createDataFrame(frame), models)
    assert [fit.n_dropped for fit in fits.values()] == [0, 50]
    square_pdf, product_pdf = frame.eval("z = x * x"), frame.eval("z = x * w").dropna()
    for name, pdf, factors in [
        ("square", square_pdf, []),
        ("product", product_pdf, ["g"]),
    ]:
        expected = Ols(design(pdf, ["z"], *factors), pdf.y)
        assert_matches_dense_fit(
            fits[name].coefficients, expected, expected.classical()
        )


def test_factors_support_date_timestamp_and_float_levels(spark, frame):
    df = spark.createDataFrame(frame)
    expected = Ols(design(frame, ["x"], "h"), frame.y)
    for level_expr in [
        "date_add(DATE '2025-01-01', int(h))",
        "timestamp_seconds(h)",
        "h / 3",
    ]:
        model = Model("y", ["x", Factor("level")], computed={"level": expr(level_expr)})
        fit = fit_ols(df, model, robust="HC3")
        assert_matches_dense_fit(fit.coefficients, expected, expected.robust(), ["x"])


def test_perfect_and_saturated_fits(spark, frame):
    linear_df = spark.createDataFrame(frame.assign(y=0.1 + frame.x / 3))
    perfect_fit = fit_ols(linear_df, Model("y", ["x"]), robust="HC3")
    assert_same_rows(
        residual_diagnostics(perfect_fit, linear_df, "w"), [(400, *[None] * 5)]
    )
    slope = perfect_fit.coefficients.estimate("x")
    assert (slope.coef, slope.se, perfect_fit.r_squared) == (pytest.approx(1 / 3), 0, 1)
    assert math.isnan(slope.p)
    saturated_fit = fit_ols(spark.createDataFrame(frame.head(2)), Model("y", ["x"]))
    assert math.isnan(saturated_fit.coefficients.estimate("x").se)
    constant_outcome_fit = fit_ols(
        spark.createDataFrame(frame.assign(y=0.1)), Model("y", ["x", G])
    )
    assert math.isnan(constant_outcome_fit.r_squared)


def test_predict_scores_unseen_combinations_but_not_non_estimable_rows(
    spark, frame, table
):
    train_pdf = frame.query("not (g == 'c' and h == 10)").assign(fixed=1.5)
    fit = fit_ols(spark.createDataFrame(train_pdf), Model("y", ["x", "fixed", G, H]))
    coef = Ols(design(train_pdf, ["x"], "g", "h"), train_pdf.y).coef
    new_rows = [
        (2.0, 1.5, "c", 10),
        (2.0, 9.0, "c", 10),
        (2.0, 1.5, "z", 10),
        (math.inf, 1.5, "z", 10),
    ]
    scored_df = predict(fit, table(new_rows, "x DOUBLE, fixed DOUBLE, g STRING, h INT"))
    expected = [
        ("ok", coef @ [1, 2, 0, 1, 1]),
        ("ok", None),
        ("unseen_level", None),
        ("incomplete", None),
    ]
    assert_same_rows(scored_df.select("status", "mean"), expected)


@pytest.mark.parametrize("terms", [["x"], ["x", G, H]])
def test_stored_model_predictions_match_original_fit(
    spark, frame, table, tmp_path, terms
):
    fit = fit_ols(spark.createDataFrame(frame), Model("y", terms), robust="HC3")
    model_table(spark, fit).write.parquet(str(tmp_path / "model"))
    rows = [
        (2.0, "c", 10),
        (9.0, "a", 2),
        (2.0, "z", 10),
        (None, "a", 2),
        (1.0, None, 2),
    ]
    new_df = table(rows, "x DOUBLE, g STRING, h BIGINT")
    model_df = spark.read.parquet(str(tmp_path / "model"))
    assert_same_rows(predict_stored(model_df, fit.model, new_df), predict(fit, new_df))


def test_within_rank_accounts_for_disconnected_components(spark, frame, many_tasks):
    frame.loc[frame.unit < 5, "g"] = "island"
    frame["trait"] = frame.unit * 0.1
    fit = fit_within(
        spark.createDataFrame(frame), Model("y", ["x", "trait", G, H]), "unit"
    )
    expected = Ols(design(frame, ["x"], "unit", "g", "h"), frame.y)
    assert (fit.rank, fit.dropped) == (expected.k, ["trait", "g=island"])
    assert_matches_dense_fit(
        fit.classical, expected, expected.classical(), ["x", "h=10"]
    )
    assert_matches_dense_fit(
        fit.clustered, expected, expected.clustered(frame.unit), ["x", "h=10"]
    )


@pytest.mark.parametrize("robust", [None, "HC3"])
def test_absorbed_fixed_effects_match_dummy_encoding(
    spark, frame, table, many_tasks, robust
):
    frame.loc[0, "unit"], frame.loc[1, "y"] = 99, np.nan
    df = spark.createDataFrame(frame.assign(fixed=1.5))
    model = Model("y", ["x", "fixed", G])
    dummy_fit = fit_ols(df, model.adding(Factor("unit")), robust=robust)
    absorbed_fit = AbsorbedFit(df, model, "unit")

    def get_estimates(coefficients):
        return [astuple(coefficients.estimate(term)) for term in ("x", "fixed", "g=c")]

    absorbed_coefficients = (
        absorbed_fit.robust(robust) if robust else absorbed_fit.coefficients
    )
    assert_same_rows(
        get_estimates(absorbed_coefficients), get_estimates(dummy_fit.coefficients)
    )
    assert_same_rows(residuals(absorbed_fit, df), residuals(dummy_fit, df))
    if robust is None:
        rows = [(2.0, 1.5, "b", unit) for unit in (3, 99, 500, None)]
        rows += [(2.0, 9.0, "b", 3), (2.0, 1.5, "z", 3), (None, 1.5, "a", 3)]
        new_df = table(rows, "x DOUBLE, fixed DOUBLE, g STRING, unit BIGINT")
        assert_same_rows(predict(absorbed_fit, new_df), predict(dummy_fit, new_df))


def test_regression_effect_supports_high_cardinality_strata(spark):
    pairs_df = spark.range(12_000).selectExpr(
        "id DIV 2 AS pair", "id % 2 AS arm", "id + sin(id) AS y"
    )
    effect, n = regression_effect(pairs_df, "y", "arm", strata="pair")
    pair_diffs = 1 + np.diff(np.sin(np.arange(12_000)))[::2]
    leverage = 1 / 2 + 1 / n
    se = (
        math.sqrt(np.sum((pair_diffs - pair_diffs.mean()) ** 2) / 2)
        / (1 - leverage)
        / len(pair_diffs)
    )
    assert (n, effect.coef, effect.se) == pytest.approx(
        (12_000, pair_diffs.mean(), se), rel=1e-9
    )


@pytest.fixture
def chain(frame) -> pd.DataFrame:
    """Return a panel with two disconnected components in which only adjacent units share a period."""
    unit = frame.unit % 8
    return frame.assign(unit=unit, period=unit + (frame.h == 10) + 5 * (unit >= 4))


def test_two_way_handles_disconnected_components(spark, chain):
    expected = Ols(design(chain, ["x", "w"], "unit", "period"), chain.y)
    chain["y"] += 1e5 * (chain.unit == 2) - 1e4 * (chain.period == 3)
    chain["both"] = chain.unit * 0.7 + chain.period**2 * 0.1
    fit = fit_two_way(
        spark.createDataFrame(chain), Model("y", ["x", "both", "w"]), "unit", "period"
    )
    assert fit.clustered.dropped == ["both"]
    covariance = expected.clustered(chain.unit, scaled=False)
    assert_matches_dense_fit(fit.uncorrected, expected, covariance, ["x", "w"])


@pytest.mark.parametrize("direct_levels", [200, 0], ids=["direct", "iterated"])
def test_crossed_effects_match_dummy_encoding_with_both_solvers(
    spark, chain, monkeypatch, direct_levels
):
    monkeypatch.setattr("farelens.inference.crossed.DIRECT_LEVELS", direct_levels)
    columns = [pd.get_dummies(chain.unit), chain.x, dense.one_hot_encode(chain.period)]
    expected = Ols(pd.concat(columns, axis=1), chain.y)
    df = spark.createDataFrame(chain.eval("trend = period / 3"))
    model = Model("y", ["trend", "x"])
    fit = fit_crossed(df, model, "unit", "period", with_effects=True)
    assert (fit.n_levels, fit.rank, fit.classical.dropped) == (
        10,
        expected.k,
        ["trend"],
    )
    assert_matches_dense_fit(fit.classical, expected, expected.classical(), ["x"])
    assert_matches_dense_fit(
        fit.clustered, expected, expected.clustered(chain.unit), ["x"]
    )
    expected_effects = zip(range(8), chain.groupby("unit").size(), expected.coef)
    assert_same_rows(fit.unit_effects, expected_effects, tolerance=1e-7)


def test_two_way_uses_skew_join_and_cleans_up_temp_files(
    spark, many_tasks, monkeypatch
):
    plans = []

    def measure_and_record(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return workspace.measure(df)

    monkeypatch.setattr("farelens.inference.two_way.measure", measure_and_record)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    unit_expr = "if(id % 3 = 0, 0, pmod(hash(id), 300)) AS unit"
    df = spark.range(30_000).selectExpr(
        unit_expr, "id DIV 3 AS t", "sin(id) AS x", "id AS y"
    )
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    with session_settings(spark, skew_join_conf):
        fit_two_way(df, Model("y", ["x"]), "unit", "t", tolerance=0.01)
    assert "skew=true) [_level" in plans[0]
    assert set(shared_dir.iterdir()) <= paths_before


def test_two_way_iterations_do_not_compound_plan_size_estimates(
    spark, chain, many_tasks, monkeypatch
):
    digit_counts = []

    def measure_and_record(df, **metrics):
        digit_counts.append(
            len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        )
        return workspace.measure(df, **metrics)

    monkeypatch.setattr("farelens.inference.absorb.measure", measure_and_record)
    fit_two_way(spark.createDataFrame(chain), Model("y", ["x"]), "unit", "period")
    assert max(digit_counts) < 10 * len(digit_counts)


def test_two_way_iterations_do_not_shuffle_input_rows_when_broadcast_is_disabled(
    spark, many_tasks, monkeypatch, capsys
):
    def measure_and_explain(df, **metrics):
        if "energy0" in metrics:
            df.explain("formatted")
        return workspace.measure(df, **metrics)

    monkeypatch.setattr("farelens.inference.absorb.measure", measure_and_explain)
    unit_expr = "pmod(hash(id), 300) AS unit"
    df = spark.range(100_000).selectExpr(
        unit_expr, "id DIV 5 AS t", "sin(id) AS x", "cos(id) AS y"
    )
    fit_two_way(df, Model("y", ["x"]), "unit", "t", tolerance=0.01)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "_group_n#" in columns
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**25, -1], ids=["broadcast", "routed"])
def test_two_way_handles_period_larger_than_a_partition(
    spark, frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("farelens.workspace.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("farelens.inference.parts.PART_ROWS", 4)
    unit = frame.unit % 6
    panel = frame.assign(
        unit=unit, period=(frame.index % 7 > 0) * (1 + unit + (frame.h == 10))
    )
    expected = Ols(design(panel, ["x"], "unit", "period"), panel.y)
    fit = fit_two_way(spark.createDataFrame(panel), Model("y", ["x"]), "unit", "period")
    covariance = expected.clustered(panel.unit, scaled=False)
    assert_matches_dense_fit(fit.uncorrected, expected, covariance, ["x"])


def test_two_way_raises_when_not_converged_within_max_steps(spark, chain):
    with pytest.raises(ConvergenceError, match="within 1 steps"):
        fit_two_way(
            spark.createDataFrame(chain),
            Model("y", ["x"]),
            "unit",
            "period",
            max_steps=1,
        )


def test_two_way_drops_regressor_when_all_periods_are_singletons(spark, frame):
    fit = fit_two_way(
        spark.createDataFrame(frame.reset_index()), Model("y", ["x"]), "unit", "index"
    )
    assert (fit.n, fit.n_periods, fit.clustered.dropped) == (400, 400, ["x"])


def test_difference_in_differences_recovers_known_effect_and_warns_on_few_clusters(
    spark,
):
    panel = spark.range(240).selectExpr(
        "id % 2 AS city", "id DIV 20 + 1 AS month", "id % 2 AS treated"
    )
    panel = panel.withColumn(
        "y", expr("20 + 2 * treated + month / 7 + 5 * treated * int(month >= 7)")
    )
    with pytest.warns(FewClustersWarning, match="only 2 clusters"):
        fit = difference_in_differences(panel, "y", "city", "month", "treated", 7)
    assert fit.clustered.estimate(POLICY_EFFECT).coef == pytest.approx(5)
    assert (fit.rank, fit.clustered.dropped) == (14, ["treated", "post"])
    all_treated_fit = difference_in_differences(
        panel.withColumn("treated", lit(1)), "y", "city", "month", "treated", 7
    )
    assert math.isnan(all_treated_fit.clustered.estimate(POLICY_EFFECT).coef)


def test_zero_variance_singleton_and_missing_arms(table):
    constant_rows = [("flat", arm, 0.1 + arm) for arm in (0, 1) for _ in range(30)]
    singleton_rows = [
        ("lone", 0, 1.0),
        ("lone", 1, 2.0),
        ("lone", 1, 4.0),
        ("one arm", 1, 2.0),
    ]
    df = table(constant_rows + singleton_rows, "g STRING, arm INT, y DOUBLE")
    results_df = welch_test(df, "y", "arm", by="g")
    expected = [
        ("flat", 1.0, 0.0, 0.0, None, None),
        ("lone", 2.0, math.sqrt(3), None, None, None),
        ("one arm", None, None, None, None, None),
    ]
    assert_same_rows(
        results_df.select("g", "ate", "se_classical", "se_hc3", "p", "welch_p"),
        expected,
    )
    effect, n = regression_effect(df.where("g = 'lone'"), "y", "arm")
    assert (effect.coef, effect.se, n) == (
        pytest.approx(2),
        pytest.approx(math.sqrt(2)),
        3,
    )


def test_swapping_arms_negates_the_effect(spark, frame):
    df = spark.createDataFrame(frame).selectExpr(
        "y", "int(h = 2) AS arm", "int(h != 2) AS swapped"
    )
    original, swapped = (
        compare_arms(df, "y", arm).first() for arm in ("arm", "swapped")
    )
    assert (original.ate, original.welch_t, original.p) == pytest.approx(
        (-swapped.ate, -swapped.welch_t, swapped.p)
    )


def test_effect_is_nan_when_treatment_is_collinear_with_controls(spark, frame):
    df = spark.createDataFrame(frame).withColumn("arm", expr("int(g = 'b')"))
    assert math.isnan(regression_effect(df, "y", "arm", [G])[0].coef)


@pytest.mark.parametrize(
    "family, outcome",
    [
        (LOGIT, "x > 5"),
        (LOGIT, "w > 0 AND g != 'a'"),
        (PROBIT, "w > 0 OR g = 'c'"),
        (POISSON, "false"),
    ],
)
def test_glm_warns_on_separation(spark, frame, family, outcome):
    df = (
        spark.createDataFrame(frame)
        .coalesce(1)
        .withColumn("y", expr(f"int({outcome})"))
    )
    with pytest.warns(ConvergenceWarning, match="no finite maximum"):
        fit = fit_glm(df, Model("y", ["x", G]), family)
    assert not fit.converged
    assert predict_glm(fit, df).where("mean BETWEEN 0 AND 1").count() == len(frame)


def test_glm_converges_with_minimal_class_overlap(spark, frame):
    frame = frame.sort_values("x", ignore_index=True).assign(y=np.arange(400) >= 200)
    frame.loc[[198, 201], "y"] = [True, False]
    fit = fit_glm(spark.createDataFrame(frame).coalesce(1), Model("y", ["x"]))
    residuals_df = predict_glm(fit, spark.createDataFrame(frame)).selectExpr(
        "int(y) - mean AS miss", "x"
    )
    assert fit.converged
    assert_same_rows(
        residuals_df.selectExpr("sum(miss)", "sum(miss * x)"), [(0, 0)], tolerance=1e-6
    )


@pytest.mark.parametrize("family", [LOGIT, PROBIT, POISSON])
def test_small_level_with_rare_outcome_is_not_flagged_as_separation(spark, family):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id < 2 AS g", "int(id % 2000 = 0) AS y"
    )
    fit = fit_glm(df, Model("y", [G]), family)
    assert fit.converged
    predicted_rates = predict_glm(fit, df).select("g", "mean").distinct()
    assert_same_rows(predicted_rates, [(True, 0.5), (False, 9 / 19_998)])


def test_glm_warns_when_collinear_term_makes_mle_non_unique(spark, frame):
    df = spark.createDataFrame(frame.assign(y=frame.w > 0, fixed=2.0))
    with pytest.warns(ConvergenceWarning, match="redundant terms"):
        fit = fit_glm(df, Model("y", ["x", "fixed"]))
    assert fit.finite_maximum and not fit.converged
    assert [estimate.term for estimate in fit.estimates()] == [
        "Intercept",
        "x",
        "fixed",
    ]


@pytest.mark.parametrize(
    "family, mean_of, slope_of",
    [
        (LOG_GAMMA, np.exp, lambda mean: mean),
        (Gamma("inverse"), np.reciprocal, lambda mean: -(mean**2)),
        (Gamma("identity"), np.positive, np.ones_like),
        (Gaussian("log"), np.exp, lambda mean: mean),
        (Gaussian("identity"), np.positive, np.ones_like),
    ],
)
def test_dispersion_families_satisfy_score_equations(
    spark, frame, family, mean_of, slope_of
):
    frame["y"] = np.random.default_rng(5).gamma(
        8, np.exp(frame.x / 10 + (frame.g == "b") / 4)
    )
    fit = fit_glm(
        spark.createDataFrame(frame).coalesce(1), Model("y", ["x", G]), family
    )
    x = design(frame, ["x"], "g").to_numpy()
    mean = mean_of(x @ fit.coefficients.values)
    variance = mean**family.variance_power
    dmu_deta = slope_of(mean)
    residual = frame.y.values - mean
    dispersion = np.sum(residual**2 / variance) / (len(x) - 4)
    covariance = dispersion * np.linalg.inv((x.T * dmu_deta**2 / variance) @ x)
    assert fit.converged and fit.dispersion == pytest.approx(dispersion)
    next_step = covariance @ x.T @ (residual * dmu_deta / variance) / dispersion
    assert next_step / np.sqrt(np.diag(covariance)) == pytest.approx(0, abs=1e-7)
    assert fit.coefficients.variances == pytest.approx(np.diag(covariance))


def test_glm_rejects_invalid_outcome_and_non_logit_odds_ratios(spark, frame):
    df = spark.createDataFrame(frame)
    with pytest.raises(ValueError, match="Logit model needs h"):
        fit_glm(df, Model("h", ["x"]))
    probit_fit = fit_glm(df, Model("up", ["x"], computed={"up": col("w") > 0}), PROBIT)
    with pytest.raises(ValueError, match="only the coefficients of a logit"):
        probit_fit.odds_ratios()
