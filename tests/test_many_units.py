"""Test shuffle size and edge-case precision of fits with high-cardinality fixed effects."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from farelens.inference.effects import AbsorbedFit
from farelens.plans.fare_models import TRIP_MODEL, surge_premium_within_driver
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows
from tests.support.dense import Ols, complete, design, load
from tests.support.work import counted_work

pytestmark = pytest.mark.filterwarnings("ignore:only .* clusters")

RIDE_EDGE_CASES = {
    "ordinary": lambda r: r,
    "repeated": lambda r: pd.concat([r, r.head(200)]),
    "missing values": lambda r: r.mask(np.random.default_rng(2).random(r.shape) < 0.05),
    "hot driver": lambda r: r.assign(driver_id=r.driver_id.where(r.ride_id % 5 > 0, 1)),
    "shifted driver": lambda r: r.assign(
        fare_usd=r.fare_usd + 1e7 * (r.driver_id == 1)
    ),
    "large offset": lambda r: r.assign(distance_mi=r.distance_mi + 1e6),
    "no surge": lambda r: r.assign(surge_mult=0.0),
    "surge set by driver": lambda r: r.assign(surge_mult=1 + r.driver_id / 70),
    "redundant duration": lambda r: r.assign(
        duration_min=3 * r.distance_mi + r.driver_id
    ),
    "perfect fit": lambda r: r.assign(fare_usd=2 * r.distance_mi + r.driver_id),
    "single rides": lambda r: r.assign(driver_id=r.ride_id),
    "empty": lambda r: r.head(0),
}


def make_random_rides(n: int, drivers: int) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    miles = rng.uniform(1, 9, n).round(2)
    surge = rng.choice([1.0, 1.3, 2.0], n)
    columns = {
        "ride_id": np.arange(n),
        "driver_id": rng.integers(0, drivers, n),
        "rider_id": rng.integers(0, 50, n),
        "city": rng.choice(["a", "b", "c", "d"], n),
        "distance_mi": miles,
        "duration_min": (3 * miles + rng.normal(0, 2, n)).round(1),
        "surge_mult": surge,
        "fare_usd": (2 + miles * surge + rng.normal(0, 1, n)).round(2),
    }
    return pd.DataFrame(columns).convert_dtypes()


def write_rides(folder, rides: pd.DataFrame) -> str:
    return write_tables(folder, rides=rides.to_dict("records"))


@pytest.mark.parametrize("kind", RIDE_EDGE_CASES)
def test_many_units_option_gives_same_fit(spark, tmp_path, kind):
    folder = write_rides(
        tmp_path, RIDE_EDGE_CASES[kind](make_random_rides(600, drivers=60))
    )
    rides = spark.read.parquet(f"{folder}/rides.parquet")
    expected, actual = (
        AbsorbedFit(rides, TRIP_MODEL, "driver_id", many_units=m) for m in (False, True)
    )

    def get_estimates(fit: AbsorbedFit) -> list[tuple]:
        tables = [fit.coefficients, fit.clustered("rider_id")[0]]
        return [astuple(estimate) for table in tables for estimate in table.estimates()]

    assert (actual.n, actual.rank) == (expected.n, expected.rank)
    assert_same_rows(
        get_estimates(actual), get_estimates(expected), ordered=True, tolerance=1e-11
    )
    assert_same_rows(actual.effects(), expected.effects(), tolerance=1e-11)


def test_surge_premium_shuffles_only_per_driver_aggregates(spark, tmp_path):
    folder = write_rides(tmp_path, make_random_rides(20_000, drivers=2000))
    with counted_work(spark) as metrics:
        surge_premium_within_driver(spark, folder)
    assert 0 < metrics["bytes_shuffled"] < 80 * 2000


def test_driver_means_join_limits_shuffle_bytes_per_ride(spark, tmp_path, many_tasks):
    folder = write_rides(tmp_path, make_random_rides(20_000, drivers=60))
    with counted_work(spark) as metrics:
        surge_premium_within_driver(spark, folder, cluster_by=["city"])
    assert 0 < metrics["bytes_shuffled"] < 32 * 20_000


@pytest.mark.parametrize("kind", ["missing values", "repeated", "hot driver"])
def test_null_cluster_keys_form_one_separate_cluster(spark, tmp_path, many_tasks, kind):
    rides = RIDE_EDGE_CASES[kind](make_random_rides(600, drivers=60))
    folder = write_rides(
        tmp_path, rides.assign(rider_id=rides.rider_id.replace(7, pd.NA))
    )
    rides_df = spark.read.parquet(f"{folder}/rides.parquet")
    fit = AbsorbedFit(rides_df, TRIP_MODEL, "driver_id", many_units=True)
    coefficients, n_clusters = fit.clustered("rider_id")

    used = complete(load(folder, "rides"), "driver_id", "fare_usd", *TRIP_MODEL.terms)
    ref_fit = Ols(design(used, TRIP_MODEL.terms, "driver_id"), used.fare_usd)
    expected = ref_fit.table(ref_fit.clustered(used.rider_id.fillna(-1))).loc[
        TRIP_MODEL.terms
    ]
    assert n_clusters == used.rider_id.nunique() + 1
    actual = [astuple(estimate)[:3] for estimate in coefficients.estimates()]
    assert_same_rows(actual, expected[["term", "coef", "se"]])
