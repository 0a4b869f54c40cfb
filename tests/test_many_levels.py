"""Test model queries with thousands of cities against per-city reference estimates."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from farelens.catalog import TABLE_JOBS
from farelens.inference.linear import fit_ols
from farelens.inference.scoring import predict
from farelens.inference.terms import Factor, Model
from farelens.plans import fare_models, outcome_models
from farelens.streaming import jobs
from tests.support.compare import assert_same_rows
from tests.support.dense import Ols


def make_synthetic_rides(cities: int, per_city: int) -> pd.DataFrame:
    """Generate synthetic rides where each driver works in exactly one pair of cities."""
    rng = np.random.default_rng(1)
    n = cities * per_city
    city, index_in_city = np.divmod(np.arange(n), per_city)
    miles = rng.uniform(1, 5, n) + 4 * (index_in_city % 2)
    columns = {
        "city": [f"Town {number:05d}" for number in city],
        "driver_id": city // 2 * 2 + index_in_city % 2,
        "distance_mi": miles,
        "duration_min": miles + rng.normal(0, 9, n),
        "surge_mult": rng.uniform(1, 2, n),
        "fare_usd": city % 7 + 2 * miles + rng.normal(0, 1, n),
    }
    return pd.DataFrame(columns)


def demean_by_group(rides: pd.DataFrame, *keys: str) -> pd.DataFrame:
    """Subtract group means for each key in turn. One pass is exact for a balanced design."""
    demeaned = rides[["fare_usd", "distance_mi", "duration_min"]]
    for key in keys:
        demeaned = demeaned - demeaned.groupby(rides[key]).transform("mean")
    return demeaned


@pytest.fixture(scope="module")
def rides() -> pd.DataFrame:
    return make_synthetic_rides(cities=5000, per_city=6)


@pytest.fixture(scope="module")
def folder(rides, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("cities")
    rides.to_parquet(path / "rides.parquet")
    return str(path)


def test_hc3_and_streaming_fare_models_match_reference(spark, folder, rides, tmp_path):
    demeaned = demean_by_group(rides, "city")
    features = ["distance_mi", "duration_min"]
    fit = Ols(demeaned[features], demeaned.fare_usd)
    leverage = 1 / 6 + (fit.x * fit.projector.T).sum(axis=1)
    se = np.sqrt(fit.projector**2 @ (fit.residuals / (1 - leverage)) ** 2)
    terms = fare_models.fare_model_hc3(spark, folder).toPandas().set_index("term")
    assert_same_rows(terms.loc[features, ["coef", "se"]], zip(fit.coef, se))
    effects = (
        (rides.fare_usd - rides[features] @ fit.coef)
        .groupby(rides.city)
        .mean()
        .to_numpy()
    )
    assert terms.coef[3:].to_numpy() == pytest.approx(effects[1:] - effects[0])
    assert terms.wald_f.iloc[0] > 1

    streamed = jobs.watch_fare_model(spark, folder, str(tmp_path)).finish()
    assert_same_rows(streamed.select("term", "coef"), terms.coef.items())


def test_interaction_model_matches_per_city_slopes(spark, folder, rides):
    demeaned = demean_by_group(rides, "city")
    sums = demeaned.mul(demeaned.distance_mi, axis=0).groupby(rides.city).sum()
    slopes = (sums.fare_usd / sums.distance_mi).to_numpy()
    coef = fare_models.fare_ols_interaction(spark, folder).toPandas().coef.to_numpy()
    assert coef[1] + np.append(0, coef[-4999:]) == pytest.approx(slopes)


def test_other_models_with_city_terms_estimate_all_cities(spark, tmp_path, rides):
    alternating = (rides.index // 2 % 2).astype("int32")
    people = rides.assign(
        rider_id=rides.index,
        is_minority=alternating,
        accepted=alternating,
        signup_date=[date(2022 + index % 3, 1, 1) for index in rides.index],
    )
    for name in ("riders", "ride_requests"):
        people.to_parquet(tmp_path / f"{name}.parquet")
    for name in ("rides", "drivers"):
        people.assign(driver_id=rides.index).to_parquet(tmp_path / f"{name}.parquet")

    baseline = fare_models.fare_ols_baseline_hc2(
        spark, str(tmp_path), baseline="Town 00007"
    )
    assert baseline.where("se > 0").count() == 5001
    for query in (
        "acceptance_logit_clustered",
        "rider_minority_logit",
        "driver_activity_poisson",
    ):
        assert (
            TABLE_JOBS[query](spark, str(tmp_path)).where("converged").count() == 5001
        )
    scores = outcome_models.acceptance_scores(spark, str(tmp_path))
    assert scores.selectExpr("sum(probability)").first()[0] == pytest.approx(
        len(rides) / 2
    )


def test_logit_satisfies_score_equations_for_every_city(spark, folder, rides):
    terms = outcome_models.long_trip_logit(spark, folder).toPandas()
    coef = terms.coef.to_numpy()
    features = rides[["duration_min", "surge_mult"]]
    log_odds = coef[0] + features @ coef[1:3] + np.repeat(np.append(0, coef[3:]), 6)
    residuals = (rides.distance_mi > 5) - 1 / (1 + np.exp(-log_odds))
    assert terms.converged.all() and (terms.se > 0).all()
    assert (
        np.abs([*residuals.groupby(rides.city).sum(), *(residuals @ features)]).max()
        < 1e-6
    )


def test_fit_statistics_and_fixed_effects_with_60k_cities(spark, tmp_path):
    rides = make_synthetic_rides(cities=60_000, per_city=4)
    rides.to_parquet(tmp_path / "rides.parquet")

    demeaned = demean_by_group(rides, "city")
    city_fit = Ols(demeaned[["distance_mi"]], demeaned.fare_usd)
    r_squared = 1 - city_fit.residuals.var() / rides.fare_usd.var(ddof=0)
    models = (
        fare_models.fare_fit_stats(spark, str(tmp_path)).toPandas().set_index("model")
    )
    assert models.design_rank.tolist() == [2, 4, 60_001, 120_000]
    assert models.r_squared["city"] == pytest.approx(r_squared, rel=1e-9)

    demeaned = demean_by_group(rides, "city", "driver_id")
    fit = Ols(demeaned[["distance_mi"]], demeaned.fare_usd)
    rank = 60_000 + 60_000 - 30_000 + 1
    variances = np.ravel([fit.classical(), fit.clustered(rides.driver_id)])
    std_errors = np.sqrt(variances * (fit.n - 1) / (fit.n - rank))
    expected = [(fit.coef[0], *std_errors, fit.n, 60_000, 60_000, rank)]
    assert_same_rows(fare_models.fare_fixed_effects(spark, str(tmp_path)), expected)


def test_robust_errors_and_scores_with_60k_cities(spark, tmp_path):
    rides = make_synthetic_rides(cities=60_000, per_city=4)
    rides.to_parquet(tmp_path / "rides.parquet")
    demeaned = demean_by_group(rides, "city")
    features = ["distance_mi", "duration_min"]
    fit = Ols(demeaned[features], demeaned.fare_usd)
    leverage = 1 / 4 + (fit.x * fit.projector.T).sum(axis=1)
    se = np.sqrt(fit.projector**2 @ (fit.residuals / (1 - leverage)) ** 2)
    terms = (
        fare_models.fare_model_hc3(spark, str(tmp_path)).toPandas().set_index("term")
    )
    assert len(terms) == 60_002 and (terms.se > 0).all()
    assert_same_rows(terms.loc[features, ["coef", "se"]], zip(fit.coef, se))

    # Every city has both outcomes, with acceptance rates between 25% and 75%.
    city, index_in_city = np.divmod(rides.index, 4)
    accepted = ((index_in_city + city // 3) % 4 <= city % 3).astype("int32")
    requests = rides.assign(request_id=rides.index, accepted=accepted)
    requests.to_parquet(tmp_path / "ride_requests.parquet")
    scores = outcome_models.acceptance_scores(spark, str(tmp_path)).toPandas()
    residuals = requests.accepted - scores.set_index("request_id").probability
    assert (
        np.abs([*residuals.groupby(city).sum(), residuals @ rides.distance_mi]).max()
        < 1e-6
    )


def test_plan_size_does_not_grow_with_factor_cardinality(spark):
    def get_plan_size(n_levels: int) -> int:
        df = spark.range(3 * n_levels).selectExpr(
            "id DIV 3 AS g", "sin(id) AS x", "cos(id) AS y"
        )
        scored = predict(fit_ols(df, Model("y", ["x", Factor("g")])), df)
        plan = scored._jdf.queryExecution().optimizedPlan().toString()
        assert "LocalRelation" not in plan
        return len(plan)

    assert get_plan_size(30_000) < 1.1 * get_plan_size(300)


@pytest.mark.parametrize("query", ["fare_model_hc3", "acceptance_logit_clustered"])
def test_weights_too_large_to_broadcast_give_same_fit(
    spark, datasets, request, monkeypatch, query
):
    inline_result = TABLE_JOBS[query](spark, datasets["awkward"])
    monkeypatch.setattr("farelens.inference.rowwise.INLINE_CELLS", 0)
    request.getfixturevalue("many_tasks")
    assert_same_rows(TABLE_JOBS[query](spark, datasets["awkward"]), inline_result)
