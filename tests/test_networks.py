"""Test two-way fixed effects on difficult unit-level graph topologies, using synthetic data."""

import logging

import numpy as np
import pandas as pd
import pytest

from farelens.inference.crossed import fit_crossed
from farelens.inference.leverage import fit_crossed_robust
from farelens.inference.terms import Model
from farelens.inference.tiles import grounded_inverse
from farelens.plans import fare_models
from tests.support.compare import assert_same_rows
from tests.support.dense import Z_95, Ols, design, one_hot_encode, normal_p_value


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    """Build a graph: a dense core with a hub and chain, a ring, a ladder, a star, a singleton."""
    rng = np.random.default_rng(5)
    core = [
        (unit, level)
        for unit in range(14)
        for level in rng.choice(12, 5, replace=False)
    ]
    hub = [(14, level) for level in range(12) for _ in range(9)]
    chain = [(20 + i, 11 + i + step) for i in range(25) for step in (0, 1)]
    ring = [(50 + i, 50 + (i + step) % 20) for i in range(20) for step in (0, 1)]
    ladder = [(80 + i, 80 + i // 2 + step) for i in range(20) for step in (0, 1)]
    star = [(110 + i, 110) for i in range(6)]
    edges = np.array(core + hub + chain + ring + ladder + star)
    edges = np.vstack(
        [edges.repeat(rng.integers(1, 4, len(edges)), axis=0), [(200, 200)]]
    )
    pdf = pd.DataFrame(edges, columns=["unit", "level"])
    x, w, noise = rng.normal(size=(3, len(pdf)))
    y = 2 * x - w + np.sin(pdf.unit) + pdf.level / 9 + noise * (1 + x**2)
    return pdf.assign(x=x + pdf.level / 50, w=w, y=y, both=pdf.unit / 7 + pdf.level**2)


@pytest.mark.parametrize("tile_nodes, most_arms", [(1024, 16), (12, 3), (50, 0)])
def test_robust_errors_are_independent_of_node_elimination(
    spark, panel, monkeypatch, tile_nodes, most_arms
):
    monkeypatch.setattr("farelens.inference.tiles.TILE_NODES", tile_nodes)
    monkeypatch.setattr(
        "farelens.inference.leverage._most_arms", lambda nodes: most_arms
    )
    expected = Ols(design(panel, ["x", "w"], "unit", "level"), panel.y)
    shifted = panel.assign(
        y=panel.y + 1e5 * (panel.unit == 3) - 1e4 * (panel.level == 55)
    )
    model = Model("y", ["x", "both", "w"])
    fit = fit_crossed_robust(spark.createDataFrame(shifted), model, "unit", "level")

    n_leverage_one = ((expected.x * expected.projector.T).sum(axis=1) > 1 - 1e-9).sum()
    assert (fit.n, fit.n_leverage_one, fit.rank) == (
        len(panel),
        n_leverage_one,
        expected.k,
    ) and n_leverage_one > 10
    assert fit.coefficients.dropped == ["both"]
    actual = [(est.term, est.coef, est.se) for est in fit.coefficients.estimates()]
    table = expected.table(expected.robust())
    assert_same_rows(
        actual, table.loc[["x", "w"], ["term", "coef", "se"]], tolerance=1e-8
    )


@pytest.mark.parametrize(
    "direct_blocks", [4, 0], ids=["inverted core", "iterated core"]
)
def test_stalled_fit_matches_dummy_regression(
    spark, panel, monkeypatch, caplog, direct_blocks
):
    monkeypatch.setattr("farelens.inference.crossed.DIRECT_LEVELS", 0)
    monkeypatch.setattr("farelens.inference.tiles.TILE_NODES", 30)
    monkeypatch.setattr("farelens.inference.absorb._DIRECT_BLOCKS", direct_blocks)
    columns = [pd.get_dummies(panel.unit), panel.x, one_hot_encode(panel.level)]
    expected = Ols(pd.concat(columns, axis=1), panel.y)
    with caplog.at_level(logging.INFO, "farelens"):
        df = spark.createDataFrame(panel)
        fit = fit_crossed(
            df, Model("y", ["both", "x"]), "unit", "level", with_effects=True
        )
    assert "eliminated" in caplog.text

    assert (fit.rank, fit.clustered.dropped) == (expected.k, ["both"])
    slope = fit.clustered.estimate("x")
    table = expected.table(expected.clustered(panel.unit))
    assert_same_rows(
        [(slope.coef, slope.se)], table.loc[["x"], ["coef", "se"]], tolerance=1e-8
    )
    sizes = panel.groupby("unit").size()
    assert_same_rows(
        fit.unit_effects, zip(sizes.index, sizes, expected.coef), tolerance=1e-7
    )


def test_fixed_effects_on_chain_of_5k_cities(spark, tmp_path):
    """One driver links each pair of adjacent cities, so the effects fit every driver-city mean."""
    rng, n_cities = np.random.default_rng(2), 5000
    sizes = rng.integers(1, 4, 2 * (n_cities - 1))
    pair_id = np.arange(len(sizes)).repeat(sizes)
    rides = pd.DataFrame(
        {"driver_id": pair_id // 2, "city": [f"Town {(p + 1) // 2}" for p in pair_id]}
    )
    rides["distance_mi"] = rng.uniform(1, 9, len(pair_id)) + pair_id % 2
    rides["fare_usd"] = (
        2 * rides.distance_mi + pair_id % 11 + rng.normal(size=len(pair_id))
    )
    rides.to_parquet(tmp_path / "rides.parquet")

    x, y = (
        v - v.groupby(pair_id).transform("mean")
        for v in (rides.distance_mi, rides.fare_usd)
    )
    slope = x @ y / (x @ x)
    n = len(pair_id)
    rank = len(sizes) + 1
    n_drivers = n_cities - 1
    residuals = y - slope * x
    classical_se = np.sqrt(residuals @ residuals / (n - rank) / (x @ x))
    correction = n_drivers / (n_drivers - 1) * (n - 1) / (n - rank)
    clustered_se = np.sqrt(
        correction * ((x * residuals).groupby(rides.driver_id).sum() ** 2).sum()
    ) / (x @ x)
    expected = [(slope, classical_se, clustered_se, n, n_drivers, n_cities, rank)]
    assert_same_rows(fare_models.fare_fixed_effects(spark, str(tmp_path)), expected)

    one_minus_leverage = (1 - 1 / sizes[pair_id] - x**2 / (x @ x))[sizes[pair_id] > 1]
    se = np.sqrt(((x * residuals / one_minus_leverage) ** 2).sum()) / (x @ x)
    interval = (slope - Z_95 * se, slope + Z_95 * se)
    p = float(normal_p_value(slope / se))
    expected = [(slope, se, *interval, p, n, int((sizes == 1).sum()), rank)]
    assert_same_rows(fare_models.fare_two_way_hc3(spark, str(tmp_path)), expected)


def test_regressor_collinear_with_fixed_effects_has_null_estimate(
    spark, panel, tmp_path
):
    rides = panel.assign(
        driver_id=panel.unit, city=panel.level.astype(str), fare_usd=panel.y
    )
    rides.assign(distance_mi=panel.both).to_parquet(tmp_path / "rides.parquet")
    effects_fit = Ols(design(panel, [], "unit", "level"), panel.y)
    n_leverage_one = int(
        ((effects_fit.x * effects_fit.projector.T).sum(axis=1) > 1 - 1e-9).sum()
    )
    expected = [(*[None] * 5, len(panel), n_leverage_one, effects_fit.k)]
    assert_same_rows(fare_models.fare_two_way_hc3(spark, str(tmp_path)), expected)


def test_bridge_edge_leverage_is_accurate_with_extreme_weight_ratio():
    weights = np.zeros((6, 6))
    weights[:3, :3] = weights[3:, 3:] = 1e12 / 3
    weights[2, 3] = weights[3, 2] = 1
    inverse = grounded_inverse(weights, np.zeros(6))
    assert inverse[2, 2] + inverse[3, 3] - 2 * inverse[2, 3] == pytest.approx(
        1, abs=1e-13
    )
    assert np.count_nonzero(np.diag(inverse)) == 5
