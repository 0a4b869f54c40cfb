"""Test model queries against dense reference estimators on sample and edge-case data."""

import math

import numpy as np
import pandas as pd
import pytest

from farelens.catalog import TABLE_JOBS
from farelens.inference.families import Gaussian
from farelens.plans import (
    backtest,
    demand,
    disparity,
    equivalent_sql,
    experiment,
    fare_models,
    outcome_models,
    scorecard,
)
from tests.support import dense
from tests.support.awkward import write_tables
from tests.support.compare import (
    assert_declared_types,
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
)
from tests.support.dense import Ols, complete, design, one_hot_encode

pytestmark = pytest.mark.filterwarnings("ignore:only .* clusters")

TRIP_FEATURES = ["distance_mi", "duration_min", "surge_mult"]
QUERIES_REQUIRING_BASELINE = ["fare_ols_baseline_hc2", "policy_event_study"]


@pytest.fixture(params=["small", "awkward"])
def folder(request, datasets):
    if request.param == "awkward":
        request.getfixturevalue("many_tasks")
    return datasets[request.param]


@pytest.fixture(params=["medium", "awkward"])
def unseparated(request, datasets):
    """Return a dataset large enough for every city to have both outcomes (no separation)."""
    return datasets[request.param]


@pytest.fixture
def rides(folder):
    return dense.load(folder, "rides")


def assert_matches_expected(
    actual, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    assert_same_rows(actual, expected[actual.columns], tolerance=tolerance)


def city_rate_design(used: pd.DataFrame) -> pd.DataFrame:
    interactions = (
        one_hot_encode(used.city)
        .mul(used.distance_mi, axis=0)
        .add_prefix("distance_mi:")
    )
    return pd.concat([design(used, ["distance_mi"], "city"), interactions], axis=1)


def test_robust_fare_model(spark, folder, rides):
    used = complete(rides, "city", "fare_usd", *TRIP_FEATURES[:2])
    fit = Ols(design(used, TRIP_FEATURES[:2], "city"), used.fare_usd)
    covariance = fit.robust()
    wald = (
        fit.coef[1:] @ np.linalg.solve(covariance[1:, 1:], fit.coef[1:]) / (fit.k - 1)
    )
    expected = fit.table(covariance).assign(r_squared=fit.r_squared, wald_f=wald)
    assert_matches_expected(fare_models.fare_model_hc3(spark, folder), expected)


def test_classical_ols_coefficients(spark, folder, rides):
    used = complete(rides, "fare_usd", *TRIP_FEATURES)
    expected = Ols(design(used, TRIP_FEATURES), used.fare_usd).table()
    assert_matches_expected(fare_models.fare_ols_classical(spark, folder), expected)


def test_ols_with_explicit_baseline_city(spark, folder, rides):
    used = complete(rides, "city", "fare_usd", "distance_mi")
    columns = pd.concat(
        [design(used, ["distance_mi"]), one_hot_encode(used.city, "Caldrith")], axis=1
    )
    fit = Ols(columns, used.fare_usd)
    assert_matches_expected(
        fare_models.fare_ols_baseline_hc2(spark, folder), fit.table(fit.robust(power=1))
    )
    with pytest.raises(ValueError, match="baseline city 'Nowhere'"):
        fare_models.fare_ols_baseline_hc2(spark, folder, baseline="Nowhere")


def test_ols_with_interaction(spark, folder, rides):
    used = complete(rides, "city", "fare_usd", "distance_mi")
    expected = Ols(city_rate_design(used), used.fare_usd).table()
    assert_matches_expected(fare_models.fare_ols_interaction(spark, folder), expected)


def test_ols_without_intercept(spark, folder, rides):
    used = complete(rides, "fare_usd", *TRIP_FEATURES)
    miles = used.distance_mi
    columns = used[TRIP_FEATURES[:2]].assign(
        distance_sq=miles**2, distance_surge=miles * used.surge_mult
    )
    fit = Ols(columns, used.fare_usd)
    uncentered_r2 = 1 - (fit.residuals @ fit.residuals) / (fit.y @ fit.y)
    assert_matches_expected(
        fare_models.fare_ols_no_constant(spark, folder),
        fit.table().assign(r_squared=uncentered_r2),
    )


def test_clustered_standard_errors(spark, folder, rides):
    used = complete(rides, "driver_id", "fare_usd", *TRIP_FEATURES)
    fit = Ols(design(used, TRIP_FEATURES), used.fare_usd)
    expected = fit.table(fit.clustered(used.driver_id)).assign(
        n_clusters=used.driver_id.nunique()
    )
    assert_matches_expected(fare_models.fare_ols_clustered(spark, folder), expected)


def test_absorbed_effects_match_dummy_regression(spark, folder, rides):
    used = complete(rides, "driver_id", "city", "fare_usd", "distance_mi")
    fit = Ols(design(used, ["distance_mi"], "driver_id", "city"), used.fare_usd)
    std_errors = [
        math.sqrt(cov[1, 1]) for cov in (fit.classical(), fit.clustered(used.driver_id))
    ]
    counts = (fit.n, used.driver_id.nunique(), used.city.nunique(), fit.k)
    assert_same_rows(
        fare_models.fare_fixed_effects(spark, folder),
        [(fit.coef[1], *std_errors, *counts)],
    )


def test_two_way_hc3_matches_dummy_regression(spark, folder, rides):
    used = complete(rides, "driver_id", "city", "fare_usd", "distance_mi")
    fit = Ols(design(used, ["distance_mi"], "driver_id", "city"), used.fare_usd)
    n_leverage_one = int(((fit.x * fit.projector.T).sum(axis=1) > 1 - 1e-9).sum())
    expected = fit.table(fit.robust()).assign(
        n_leverage_one=n_leverage_one, design_rank=fit.k
    )
    assert_matches_expected(
        fare_models.fare_two_way_hc3(spark, folder), expected.loc[["distance_mi"]]
    )


def test_driver_effects_match_dummy_coefficients(spark, folder, rides):
    used = complete(rides, "driver_id", "city", "fare_usd", "distance_mi")
    ride_counts = used.groupby("driver_id").size()
    columns = [
        pd.get_dummies(used.driver_id),
        used.distance_mi,
        one_hot_encode(used.city),
    ]
    effects = Ols(pd.concat(columns, axis=1), used.fare_usd).coef[: len(ride_counts)]
    expected = zip(ride_counts.index, ride_counts, effects)
    assert_same_rows(fare_models.driver_fare_effects(spark, folder), expected)


def test_surge_premium_with_clusters_across_drivers(spark, folder, rides):
    def build_expected(*cluster_by: str) -> pd.DataFrame:
        used = complete(rides, "driver_id", "fare_usd", *TRIP_FEATURES, *cluster_by)
        fit = Ols(design(used, TRIP_FEATURES, "driver_id"), used.fare_usd)
        return pd.concat(
            fit.table(fit.clustered(used[name]))
            .loc[TRIP_FEATURES]
            .assign(cluster_by=name, n_clusters=used[name].nunique(), design_rank=fit.k)
            for name in cluster_by
        )

    assert_matches_expected(
        fare_models.surge_premium_within_driver(spark, folder),
        build_expected("city", "rider_id"),
    )
    by_neighborhood = fare_models.surge_premium_within_driver(
        spark, folder, cluster_by=["neighborhood_id"]
    )
    assert_matches_expected(by_neighborhood, build_expected("neighborhood_id"))


def test_two_way_panel_matches_dummy_regression(spark, folder, rides):
    used = complete(rides, "driver_id", "pickup_at", "fare_usd", "distance_mi")
    columns = pd.concat(
        [used[["fare_usd", "distance_mi"]], one_hot_encode(used.driver_id)], axis=1
    )
    demeaned = columns - columns.groupby(used.pickup_at).transform("mean")
    fit = Ols(demeaned.drop(columns="fare_usd"), demeaned.fare_usd)
    unscaled_se = math.sqrt(fit.clustered(used.driver_id, scaled=False)[0, 0])
    n = fit.n
    n_units = used.driver_id.nunique()
    n_periods = used.pickup_at.nunique()
    correction = math.sqrt(n_units / (n_units - 1) * (n - 1) / (n - n_periods - 1))
    expected = [
        (fit.coef[0], unscaled_se, unscaled_se * correction, n, n_units, n_periods)
    ]
    assert_same_rows(fare_models.fare_panel_two_way(spark, folder), expected)


def test_fit_statistics_for_multiple_models(spark, folder, rides):
    designs = {
        "simple": (["distance_mi"], lambda used: design(used, ["distance_mi"])),
        "multiple": (TRIP_FEATURES, lambda used: design(used, TRIP_FEATURES)),
        "city": (
            ["distance_mi", "city"],
            lambda used: design(used, ["distance_mi"], "city"),
        ),
        "interaction": (["distance_mi", "city"], city_rate_design),
    }
    expected = []
    for name, (required_cols, build_design) in designs.items():
        used = complete(rides, "fare_usd", *required_cols)
        fit = Ols(build_design(used), used.fare_usd)
        n, k, r2 = fit.n, fit.k, fit.r_squared
        adjusted_r2 = 1 - (1 - r2) * (n - 1) / (n - k)
        f_stat = r2 / (1 - r2) * (n - k) / (k - 1)
        expected.append((name, n, len(rides) - n, k, r2, adjusted_r2, f_stat, 0.0))
    assert_same_rows(fare_models.fare_fit_stats(spark, folder), expected)


def test_residual_diagnostics(spark, folder, rides):
    used = complete(rides, "fare_usd", *TRIP_FEATURES).sort_values("ride_id")
    residuals = Ols(design(used, TRIP_FEATURES), used.fare_usd).residuals
    skew, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    jarque_bera = len(residuals) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    durbin_watson = np.sum(np.diff(residuals) ** 2) / np.sum(residuals**2)
    expected = [
        (
            len(residuals),
            durbin_watson,
            skew,
            kurtosis,
            jarque_bera,
            math.exp(-jarque_bera / 2),
        )
    ]
    assert_same_rows(fare_models.fare_residual_diagnostics(spark, folder), expected)


def test_prediction_intervals(spark, folder, rides):
    used = complete(rides, "fare_usd", "distance_mi")
    fit = Ols(design(used, ["distance_mi"]), used.fare_usd)
    t_crit = dense.t_critical_value_95(fit.n - 2)
    expected = []
    for miles in (3, 5, 10):
        row = np.array([1, miles])
        mean = row @ fit.coef
        variance = row @ fit.classical() @ row
        ci_margin = t_crit * math.sqrt(variance)
        pi_margin = t_crit * math.sqrt(variance + fit.variance)
        bounds = (
            mean - ci_margin,
            mean + ci_margin,
            mean - pi_margin,
            mean + pi_margin,
        )
        expected.append((miles, *fit.coef, mean, math.sqrt(variance), *bounds))
    assert_same_rows(fare_models.fare_predict_intervals(spark, folder), expected)


def build_scoring_inputs(
    requests: pd.DataFrame, train: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each request's status and design matrix row. The row is NaN unless status is "ok"."""
    incomplete = requests.city.isna() | ~np.isfinite(requests.distance_mi)
    unseen = ~requests.city.isin(train.city)
    status = np.select([incomplete, unseen], ["incomplete", "unseen_city"], "ok")
    city_dummies = [requests.city == city for city in sorted(set(train.city))[1:]]
    rows = np.column_stack(
        [np.ones(len(requests)), requests.distance_mi, *city_dummies]
    )
    return status, np.where((status == "ok")[:, None], rows, np.nan)


def test_fare_quotes(spark, folder, rides):
    used = complete(rides, "city", "fare_usd", "distance_mi")
    fit = Ols(design(used, ["distance_mi"], "city"), used.fare_usd)
    requests = dense.load(folder, "ride_requests")
    status, rows = build_scoring_inputs(requests, used)
    quote = rows @ fit.coef
    variance = (rows @ fit.classical() * rows).sum(axis=1)
    margin = dense.t_critical_value_95(fit.n - fit.k) * np.sqrt(variance + fit.variance)
    expected = requests.assign(status=status, quote=quote, quote_se=np.sqrt(variance))
    expected = expected.assign(quote_low=quote - margin, quote_high=quote + margin)
    assert set(status) == {"ok", "incomplete", "unseen_city"}
    assert_matches_expected(fare_models.request_fare_quotes(spark, folder), expected)


def test_backtest_from_saved_model(spark, folder, rides, tmp_path):
    used = complete(rides, "city", "pickup_at", "fare_usd", *TRIP_FEATURES[:2])
    train = used[used.pickup_at < "2025-12-02"]
    test = used[used.pickup_at >= "2025-12-02"]
    fit = Ols(design(train, TRIP_FEATURES[:2], "city"), train.fare_usd)
    city_dummies = [test.city == city for city in sorted(set(train.city))[1:]]
    seen_mask = np.where(test.city.isin(train.city), 1, np.nan)
    rows = np.column_stack([seen_mask, test[TRIP_FEATURES[:2]], *city_dummies])
    variance = (rows @ fit.classical() * rows).sum(axis=1) + fit.variance
    error = test.fare_usd - rows @ fit.coef
    covered = seen_mask * (
        error.abs() <= dense.t_critical_value_95(fit.n - fit.k) * np.sqrt(variance)
    )
    metrics = {"bias": error, "mae": error.abs(), "rmse": error**2, "coverage": covered}
    expected = pd.DataFrame(metrics).groupby(test.city).mean().eval("rmse = sqrt(rmse)")
    expected["n_train"] = train.city.value_counts().reindex(
        expected.index, fill_value=0
    )
    expected["n_test"] = test.city.value_counts()

    assert_matches_expected(
        backtest.fare_model_backtest(spark, folder, str(tmp_path)),
        expected.reset_index(),
    )
    assert set(pd.read_parquet(tmp_path / "model").city) == set(train.city)
    predictions = pd.read_parquet(tmp_path / "predictions")[["ride_id", "prediction"]]
    assert_same_rows(predictions, zip(test.ride_id, rows @ fit.coef))


def test_residuals_and_quotes_with_thousands_of_cities(spark, tmp_path):
    def make_trip(index: int) -> dict:
        miles = 5 + math.sin(index)
        minutes = 15 + math.cos(index**2)
        measures = {
            "distance_mi": miles,
            "duration_min": minutes,
            "fare_usd": miles + index % 7,
        }
        return {
            "ride_id": index,
            "request_id": index,
            "city": f"Town {index // 3}",
            **measures,
        }

    requests = [make_trip(0), make_trip(20_000)]
    folder = write_tables(
        tmp_path, rides=map(make_trip, range(12_000)), ride_requests=requests
    )
    sql = equivalent_sql()["fare_residuals"]
    assert_matches_sql(fare_models.fare_residuals(spark, folder), sql, folder)
    quotes = fare_models.request_fare_quotes(spark, folder)
    bounds_check = quotes.selectExpr(
        "status", "quote_low < quote AND quote < quote_high"
    )
    assert_same_rows(bounds_check, [("ok", True), ("unseen_city", None)])


def test_long_trip_logit(spark, folder, rides):
    used = complete(rides, "city", *TRIP_FEATURES[1:])
    expected, _ = dense.glm(
        design(used, TRIP_FEATURES[1:], "city"), used.distance_mi > 5, "logit"
    )
    assert_matches_expected(outcome_models.long_trip_logit(spark, folder), expected)


def load_decided_requests(folder: str, *required_cols: str) -> pd.DataFrame:
    return complete(
        dense.load(folder, "ride_requests").query("accepted in (0, 1)"), *required_cols
    )


def test_probit(spark, folder):
    used = load_decided_requests(folder, "distance_mi")
    table, mean = dense.glm(design(used, ["distance_mi"]), used.accepted, "probit")
    log_likelihood = np.log(np.where(used.accepted == 1, mean, 1 - mean)).sum()
    assert_matches_expected(
        outcome_models.acceptance_probit(spark, folder),
        table.assign(log_likelihood=log_likelihood),
    )


def test_binomial_deviance(spark, folder):
    used = load_decided_requests(folder, "distance_mi")
    table, mean = dense.glm(design(used, ["distance_mi"]), used.accepted, "logit")
    likelihoods = [
        np.where(used.accepted == 1, m, 1 - m) for m in (mean, used.accepted.mean())
    ]
    deviance, null_deviance = -2 * np.log(likelihoods).sum(axis=1)
    pearson = ((used.accepted - mean) ** 2 / (mean * (1 - mean))).sum()
    expected = table.assign(
        deviance=deviance, null_deviance=null_deviance, pearson_chi2=pearson
    )
    assert_matches_expected(outcome_models.acceptance_glm(spark, folder), expected)


def test_acceptance_scores(spark, unseparated, tmp_path):
    used = load_decided_requests(unseparated, "distance_mi", "city")
    table, _ = dense.glm(design(used, ["distance_mi"], "city"), used.accepted, "logit")
    requests = dense.load(unseparated, "ride_requests")
    status, rows = build_scoring_inputs(requests, used)
    expected = requests.assign(
        status=status, probability=1 / (1 + np.exp(-rows @ table.coef))
    )
    assert_matches_expected(
        outcome_models.acceptance_scores(spark, unseparated, str(tmp_path)), expected
    )
    assert_matches_expected(
        spark.read.parquet(str(tmp_path / "acceptance_coefficients")), table
    )


def test_logit_with_robust_and_clustered_errors(spark, unseparated):
    used = load_decided_requests(unseparated, "distance_mi", "city", "driver_id")
    columns = design(used, ["distance_mi"], "city")
    table, mean = dense.glm(columns, used.accepted, "logit")
    sandwich_args = (table, columns, used.accepted - mean, mean * (1 - mean))
    expected = dense.with_sandwich_errors(*sandwich_args, used.driver_id).eval(
        "se_cluster = se"
    )
    expected["se_robust"] = dense.with_sandwich_errors(*sandwich_args).se
    expected["n_clusters"] = used.driver_id.nunique()
    assert_matches_expected(
        outcome_models.acceptance_logit_clustered(spark, unseparated), expected
    )


def test_fare_gamma_glm(spark, folder, rides):
    used = complete(rides, "city", "fare_usd", "distance_mi", "surge_mult")
    used = used.query("fare_usd > 0 and distance_mi > 0").eval(
        "log_distance = log(distance_mi)"
    )
    columns = design(used, ["log_distance", "surge_mult"], "city")
    fit = Ols(columns, np.log(used.fare_usd))
    for _ in range(500):
        ratio = used.fare_usd.to_numpy() / np.exp(fit.x @ fit.coef)
        fit.coef += fit.projector @ (ratio - 1) / 4
    dispersion = np.sum((ratio - 1) ** 2) / (fit.n - fit.k)
    expected = fit.table(dispersion * fit.projector @ fit.projector.T).assign(
        dispersion=dispersion,
        deviance=2 * np.sum(ratio - 1 - np.log(ratio)),
        converged=True,
    )
    assert_matches_expected(outcome_models.fare_gamma_glm(spark, folder), expected)
    linear = outcome_models.fare_gamma_glm(spark, folder, family=Gaussian("identity"))
    assert_matches_expected(
        linear.select("term", "coef", "se"), Ols(columns, used.fare_usd).table()
    )


def with_signup_years(people: pd.DataFrame) -> pd.DataFrame:
    valid = complete(people, "signup_date", "city")
    return valid.assign(years_since_2022=[day.year - 2022 for day in valid.signup_date])


def test_minority_logit(spark, unseparated):
    used = with_signup_years(
        dense.load(unseparated, "riders").query("is_minority in (0, 1)")
    )
    expected, _ = dense.glm(
        design(used, ["years_since_2022"], "city"), used.is_minority, "logit"
    )
    assert_matches_expected(
        outcome_models.rider_minority_logit(spark, unseparated), expected
    )


def test_driver_activity_poisson(spark, unseparated):
    used = with_signup_years(dense.load(unseparated, "drivers"))
    ride_counts = dense.load(unseparated, "rides").driver_id.value_counts()
    y = used.driver_id.map(ride_counts).fillna(0)
    columns = design(used, ["years_since_2022"], "city")
    table, mean = dense.glm(columns, y, "poisson")
    table = dense.with_sandwich_errors(table, columns, y - mean, mean)
    deviance = 2 * (y * np.log(np.maximum(y, 1) / mean) - y + mean).sum()
    expected = table.assign(
        deviance=deviance, pearson_chi2=((y - mean) ** 2 / mean).sum()
    )
    assert_matches_expected(
        outcome_models.driver_activity_poisson(spark, unseparated), expected
    )


def load_experiment_users(folder: str, *required_cols: str) -> pd.DataFrame:
    return complete(
        dense.load(folder, "ab_test").query("treatment in (0, 1)"),
        "spend_usd",
        *required_cols,
    )


def test_welch_test_matches_regression(spark, folder):
    used = load_experiment_users(folder)
    fit = Ols(design(used, ["treatment"]), used.spend_usd)
    robust = fit.table(fit.robust()).loc["treatment"]
    arms = used.groupby("treatment").spend_usd
    n = arms.size()
    var_of_mean = arms.var() / arms.size()
    dof = var_of_mean.sum() ** 2 / (var_of_mean**2 / (n - 1)).sum()
    classical_se, welch_se = (
        math.sqrt(cov[1, 1]) for cov in (fit.classical(), fit.robust(power=1))
    )
    t = robust.coef / welch_se
    effect = (
        robust.coef,
        classical_se,
        robust.se,
        robust.ci_low,
        robust.ci_high,
        robust.p,
    )
    expected = [(*n, *effect, welch_se, t, dof, float(dense.student_p(t, dof)))]
    assert_same_rows(experiment.ab_effect_welch(spark, folder), expected)


def test_treatment_effect_by_city(spark, folder):
    expected = []
    for city, users in load_experiment_users(folder, "city").groupby("city"):
        control, treated = (users.spend_usd[users.treatment == arm] for arm in (0, 1))
        ate = treated.mean() - control.mean()
        se = math.sqrt(
            sum(arm.var() / max(len(arm) - 1, 1) for arm in (control, treated))
        )
        bounds = (ate - dense.Z_95 * se, ate + dense.Z_95 * se)
        p = math.erfc(abs(ate / se) / math.sqrt(2))
        expected.append((city, len(control), len(treated), ate, se, *bounds, p))
    assert_same_rows(experiment.ab_effect_by_city(spark, folder), expected)


def test_experiment_report(spark, folder, tmp_path):
    users = load_experiment_users(folder)
    users_with_city = load_experiment_users(folder, "city")
    fits = [
        Ols(design(users, ["treatment"]), users.spend_usd),
        Ols(design(users_with_city, ["treatment"], "city"), users_with_city.spend_usd),
    ]
    unadjusted, adjusted = (fit.table(fit.robust()).loc["treatment"] for fit in fits)
    arms = users.groupby("treatment").spend_usd
    effects = (
        *unadjusted[["coef", "se", "ci_low", "ci_high"]],
        adjusted.coef,
        adjusted.se,
    )
    expected = [
        (
            *arms.size(),
            *arms.mean(),
            *arms.std(),
            *effects,
            1 - adjusted.se / unadjusted.se,
        )
    ]

    report = experiment.ab_report(spark, folder, str(tmp_path))
    assert_same_rows(report.drop("summary"), expected)
    summary = report.first().summary
    assert all(
        f"{value:.2f}" in summary
        for value in (unadjusted.coef, unadjusted.ci_low, unadjusted.ci_high)
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        "report",
        "input_profile",
        "input_summary",
        "spend_box_stats",
    }


def test_ride_scorecard_matches_clustered_regressions(spark, folder, rides, tmp_path):
    users = (
        dense.load(folder, "ab_test")
        .query("treatment in (0, 1)")
        .drop_duplicates("user_id")
    )
    user_rides = users.merge(
        rides.drop_duplicates("ride_id"), left_on="user_id", right_on="rider_id"
    )
    paid_rides = complete(user_rides, "fare_usd")
    observations = {
        "rides_per_user": users.assign(
            y=users.user_id.map(user_rides.user_id.value_counts())
        ),
        "spend_per_user": users.assign(
            y=users.user_id.map(paid_rides.groupby("user_id").fare_usd.sum())
        ),
        "fare_per_ride": paid_rides.assign(y=paid_rides.fare_usd),
        "five_star_share": user_rides.assign(y=user_rides.rider_rating == 5),
    }
    expected = []
    for metric, rows in observations.items():
        y = rows.y.astype(float).fillna(0)
        fit = Ols(design(rows, ["treatment"]), y)
        arms = y.groupby(rows.treatment)
        effect = fit.table(fit.clustered(rows.user_id)).loc["treatment"]
        stats = effect[["coef", "se", "ci_low", "ci_high", "p"]]
        expected.append(
            (metric, rows.user_id.nunique(), *arms.size(), *arms.mean(), *stats)
        )
    assert_same_rows(
        scorecard.build_ab_ride_scorecard(spark, folder, str(tmp_path)), expected
    )
    findings = pd.read_parquet(tmp_path / "findings").set_index("metric").finding
    assert all(
        f"{row[i]:+.3f}" in findings[row[0]] for row in expected for i in (6, 8, 9)
    )


def test_difference_in_differences(spark, folder, caplog):
    used = complete(
        dense.load(folder, "city_panel"), "city", "month", "treated", "outcome"
    )
    post = (used.month >= 7).astype(float)
    indicators = {"treated": used.treated, "post": post, "did": used.treated * post}
    fit = Ols(design(used, [], "city", "month").assign(**indicators), used.outcome)
    expected = fit.table(fit.clustered(used.city)).loc[["did"]]
    with caplog.at_level("WARNING", "farelens"):
        actual = experiment.diff_in_diff(spark, folder)
    assert_matches_expected(
        actual, expected.assign(n_clusters=used.city.nunique(), design_rank=fit.k)
    )
    assert "redundant: treated, post" in caplog.text


def test_event_study(spark, datasets):
    panel = dense.load(datasets["small"], "city_panel")
    used = complete(panel, "city", "month", "treated", "outcome").astype({"month": int})
    interactions = (
        one_hot_encode(used.month, 6).mul(used.treated, axis=0).add_prefix("treated:")
    )
    fit = Ols(
        pd.concat([design(used, [], "city", "month"), interactions], axis=1),
        used.outcome,
    )
    expected = fit.table(fit.clustered(used.city)).loc[list(interactions)]
    assert_matches_expected(
        experiment.policy_event_study(spark, datasets["small"]), expected
    )


def get_rides_with_fare_per_mile(
    folder: str, rides: pd.DataFrame, *required_cols: str
) -> pd.DataFrame:
    joined = rides.merge(dense.load(folder, "neighborhoods"), on="neighborhood_id")
    used = complete(joined, "fare_usd", "distance_mi", "pct_minority", *required_cols)
    return used.query("distance_mi != 0").eval("rate = fare_usd / distance_mi")


def test_disparity_gap(spark, folder, rides):
    used = get_rides_with_fare_per_mile(folder, rides).eval(
        "high = pct_minority >= 0.5"
    )
    fit = Ols(design(used, ["high", "distance_mi"]), used.rate)
    expected = fit.table(fit.robust()).loc[["high"]].rename(columns={"coef": "gap"})
    assert_matches_expected(
        disparity.disparity_binary(spark, folder),
        expected.assign(n_high=used.high.sum()),
    )


def test_disparity_audit(spark, folder, rides, tmp_path):
    used = get_rides_with_fare_per_mile(folder, rides, "duration_min", "pickup_at")
    used = used.assign(hour=used.pickup_at.dt.hour)
    fit = Ols(design(used, ["pct_minority", *TRIP_FEATURES[:2]], "hour"), used.rate)
    expected = fit.table(fit.robust())
    expected.loc["pct_minority", "effect_10pp"] = fit.coef[1] / 10
    assert_matches_expected(
        disparity.disparity_audit(spark, folder, str(tmp_path)), expected
    )
    finding = spark.read.parquet(str(tmp_path / "finding")).first().finding
    assert f"{fit.coef[1] / 10:+.3f}" in finding and "association" in finding
    assert spark.read.parquet(str(tmp_path / "rate_summary")).count() == 2

    clustered = fit.table(fit.clustered(used.neighborhood_id)).loc[["pct_minority"]]
    clustered["n_clusters"] = used.neighborhood_id.nunique()
    assert_matches_expected(disparity.disparity_clustered(spark, folder), clustered)


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, datasets, dataset):
    rides = dense.load(datasets[dataset], "rides").replace(np.inf, np.nan)
    rides["fare_per_mile"] = rides.fare_usd / rides.distance_mi
    melted = complete(
        rides.melt("city", ["fare_usd", "distance_mi", "fare_per_mile"]), "value"
    )
    groups = {
        key: np.sort(group.value) for key, group in melted.groupby(["city", "variable"])
    }
    estimates = to_tuples(demand.approx_city_quantiles(spark, datasets[dataset]))
    assert len(estimates) == 4 * len(groups)
    for city, measure, percentile, n, estimate in estimates:
        ranks = np.flatnonzero(groups[city, measure] == estimate) + 1
        assert n == len(groups[city, measure])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


@pytest.mark.filterwarnings("ignore::farelens.inference.glm.ConvergenceWarning")
@pytest.mark.parametrize(
    "name", sorted(set(TABLE_JOBS) - {*equivalent_sql(), *QUERIES_REQUIRING_BASELINE})
)
def test_empty_tables_produce_no_estimates(spark, datasets, name):
    result = TABLE_JOBS[name](spark, datasets["empty"])
    assert_declared_types(result, name)
    for row in to_tuples(result):
        assert not any(isinstance(value, float) or value is True for value in row)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_BASELINE)
def test_empty_tables_raise_missing_baseline_error(spark, datasets, name):
    with pytest.raises(ValueError, match="no usable row has the baseline"):
        TABLE_JOBS[name](spark, datasets["empty"])
