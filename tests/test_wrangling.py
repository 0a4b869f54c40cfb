"""Compare column, filter, aggregate and reshape operators with pandas, including nulls and ties."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor

from farelens.operators import columns, quantiles
from farelens.operators.aggregate import (
    attach_group_stats,
    box_stats,
    summarise,
    value_counts,
)
from farelens.operators.filters import filter_rows
from farelens.operators.profile import column_profile, describe
from farelens.operators.quantiles import PositionalReducer, quantile
from farelens.operators.resample import DAILY, MONTH_END, WEEKLY, resample
from farelens.operators.reshape import crosstab, pivot_longer, pivot_wider
from farelens.operators.stacking import concat_by_position, union_tables
from farelens.session import session_settings
from tests.support.awkward import EDGE_CASE_TIMESTAMPS
from tests.support.compare import assert_same_rows, to_tuples

# Covers a null key, null and NaN values, an all-missing group, a single-row group,
# and a column name containing a dot.
ROWS = [
    (1, "a", 1.0),
    (2, "a", 2.0),
    (3, "a", math.nan),
    (4, "a", 4.0),
    (5, "a", 8.0),
    (6, "none", None),
    (7, "none", math.nan),
    (8, "one", -3.0),
    (9, None, 5.0),
    (9, None, 5.0),
]
INPUT_PDF = pd.DataFrame(ROWS, columns=["id", "g", "x.y"])
STATISTICS = ["size", "count", "sum", "mean", "var", "std", "min", "max", "median"]


@pytest.fixture
def df(table):
    return table(ROWS, "id BIGINT, g STRING, `x.y` DOUBLE")


def test_column_operators_by_name_pattern_and_position(df):
    assert columns.select_columns(df, ["x.y", "id"]).columns == ["x.y", "id"]
    assert columns.select_columns(df, "x.y", like="d", positions=slice(1)).columns == [
        "id",
        "x.y",
    ]
    assert columns.drop_columns(df, "x.y").columns == ["id", "g"]
    assert columns.rename_columns(df, {"id": "g", "g": "id"}).columns == [
        "g",
        "id",
        "x.y",
    ]
    assert columns.prefix_columns(df, "p_").columns == ["p_id", "p_g", "p_x.y"]


@pytest.mark.parametrize(
    "operator", [columns.select_columns, columns.drop_columns, columns.rename_columns]
)
def test_unknown_column_raises(df, operator):
    with pytest.raises(KeyError, match="no such column: typo"):
        operator(df, {"typo": "other"})


def test_derived_columns_can_reference_earlier_columns(df):
    derived_df = columns.derive_columns(
        df, two=2, twice=col("`x.y`") * col("two"), next=lambda t: t.twice + 1
    )
    expected = INPUT_PDF.assign(
        two=2, twice=INPUT_PDF["x.y"] * 2, next=INPUT_PDF["x.y"] * 2 + 1
    )
    assert_same_rows(derived_df, expected)


def test_comparison_predicates_exclude_nan(df):
    assert to_tuples(filter_rows(df, "`x.y` > 4.5 AND g = 'a'", columns="id")) == [(5,)]
    updated_df = columns.update_where(df, "`x.y` > 4.5", g="high", id=col("id") * 10)
    assert_same_rows(updated_df.where("g = 'high'").select("id"), [(50,), (90,), (90,)])


@pytest.mark.parametrize("keep", [False, True])
def test_grouped_aggregations_match_pandas(df, many_tasks, keep):
    aggs = {name: ("x.y", name) for name in STATISTICS}
    actual = summarise(
        df, "g", keep_missing_keys=keep, **aggs, p90=("x.y", quantile(0.9))
    )
    groups = INPUT_PDF.groupby("g", dropna=not keep)
    assert_same_rows(
        actual, groups.agg(**aggs, p90=("x.y", lambda x: x.quantile(0.9))).reset_index()
    )


def test_global_aggregations_match_pandas(df):
    aggs = {name: ("x.y", name) for name in STATISTICS}
    assert_same_rows(summarise(df, **aggs), [tuple(INPUT_PDF["x.y"].agg(STATISTICS))])
    assert to_tuples(summarise(df.limit(0), **aggs)) == [(0, 0, 0.0, *[None] * 6)]


def test_unknown_statistic_raises(df):
    with pytest.raises(ValueError, match="unknown statistic 'mode'"):
        summarise(df, "g", typical=("x.y", "mode"))


@pytest.mark.parametrize("bins", [4, quantiles.BINS])
def test_quantiles_are_exact_for_extreme_distributions(
    table, many_tasks, monkeypatch, bins
):
    monkeypatch.setattr(quantiles, "BINS", bins)
    rng = random.Random(3)
    groups = {
        "crowded": [1e12 + rng.random() for _ in range(5000)],
        "tied": [rng.choice([0.0, -0.0, 7.5]) for _ in range(500)],
        "both signs": [
            rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(501)
        ],
        "one ulp apart": [1 + rng.randrange(9) * 2.0**-52 for _ in range(300)],
    }
    df = table(
        [(g, x) for g, values in groups.items() for x in values], "g STRING, x DOUBLE"
    )
    probabilities = [0, 0.1, 0.5, 0.77, 1]
    lower_quantile_aggs = {
        f"q{index}": (
            "x",
            PositionalReducer(lambda n, q=q: [floor((n - 1) * q)], lambda v, n: v[0]),
        )
        for index, q in enumerate(probabilities)
    }
    expected = [
        (g, *np.quantile(values, probabilities, method="lower"))
        for g, values in groups.items()
    ]
    assert_same_rows(summarise(df, "g", **lower_quantile_aggs), expected, tolerance=0)


def test_approximate_percentiles_refine_oversized_bins(spark):
    clustered_df = spark.range(20_000).selectExpr("0 AS g", "1e9 + id / 1024 AS x")
    estimates_df = quantiles.approximate_percentiles(
        clustered_df, "g", "x", [0, 25, 90, 100]
    )
    for _, percentile, n, estimate in to_tuples(estimates_df):
        rank = (estimate - 1e9) * 1024 + 1
        assert n == 20_000 and rank.is_integer() and abs(rank - 200 * percentile) <= 21


def test_quantiles_include_infinite_values(table):
    df = table([(x,) for x in (-math.inf, 1.0, 3.0, math.inf)], "x DOUBLE")
    aggs = {
        "low": ("x", quantile(0)),
        "middle": ("x", "median"),
        "high": ("x", quantile(0.9)),
    }
    assert to_tuples(summarise(df, **aggs)) == [(-math.inf, 2.0, math.inf)]


def test_attach_group_stats_matches_pandas_transform(df, many_tasks):
    grouped = INPUT_PDF.groupby("g")["x.y"]
    expected = INPUT_PDF.assign(
        mean=grouped.transform("mean"), total=grouped.transform("sum")
    )
    assert_same_rows(
        attach_group_stats(df, "g", mean=("x.y", "mean"), total=("x.y", "sum")),
        expected,
    )
    global_mean_df = attach_group_stats(df, [], mean=("x.y", "mean"))
    assert_same_rows(global_mean_df, INPUT_PDF.assign(mean=INPUT_PDF["x.y"].mean()))


def test_value_counts_are_sorted_by_descending_frequency(df):
    assert to_tuples(value_counts(df, "g")) == [("a", 5), ("none", 2), ("one", 1)]
    assert_same_rows(value_counts(df), INPUT_PDF.value_counts().reset_index())


def test_box_plot_whiskers_include_fence_values_and_clamp_to_quartiles(table):
    groups = {"on the fence": [1, 2, 3, 4, 7], "far out": [1, 1, 1, 100]}
    df = table(
        [(g, x) for g, values in groups.items() for x in values], "g STRING, x INT"
    )
    expected = [
        ("on the fence", 5, 2, 3, 4, 1, 7, 0),
        ("far out", 4, 1, 1, 25.75, 1, 25.75, 1),
    ]
    assert_same_rows(box_stats(df, "g", "x"), expected)
    assert_same_rows(box_stats(df.where("g = 'far out'"), [], "x"), [expected[1][1:]])


def test_describe_and_column_profile(df):
    expected = INPUT_PDF.describe().T.reset_index()
    assert_same_rows(describe(df).drop("total"), expected)
    assert to_tuples(column_profile(df)) == [
        ("id", 0, "integer", 10, 3, 0),
        ("g", 1, "string", 10, 3, 2),
        ("x.y", 2, "float", 10, 3, 3),
    ]


def test_pivot_and_unpivot_round_trip(table):
    rows = [("a", "St. X", 1), ("a", "Y", 2), ("b", "Y", 3)]
    wide_df = pivot_wider(
        table(rows, "g STRING, place STRING, n INT"), "g", "place", "n"
    )
    assert wide_df.columns == ["g", "St. X", "Y"]
    assert_same_rows(wide_df, [("a", 1, 2), ("b", None, 3)])
    assert_same_rows(pivot_longer(wide_df, "g"), [*rows, ("b", "St. X", None)])


@pytest.mark.parametrize("kind", ["INT", "STRING"])
def test_pivot_rejects_duplicate_keys(table, kind):
    df = table([("a", 1, None), ("a", 1, None)], f"g STRING, hour INT, n {kind}")
    with pytest.raises(PySparkException, match="several rows"):
        pivot_wider(df, "g", "hour", "n", levels=[1]).collect()


def test_pivot_rejects_too_many_distinct_values(spark, df):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        with pytest.raises(ValueError, match="too many to become columns"):
            pivot_wider(df, "g", "id", "x.y")


def test_crosstab_zero_fills_counts_and_leaves_other_aggregates_null(table):
    rows = [("a", 1, 2.0), ("a", 1, 4.0), ("a", 2, None), ("b", 2, 5.0)]
    rows += [(None, 3, 1.0), ("c", None, 1.0)]
    crosstab_df = crosstab(
        table(rows, "g STRING, k INT, x DOUBLE"), "g", "k", mean=("x", "mean")
    )
    assert crosstab_df.columns == ["g", "n_1", "n_2", "mean_1", "mean_2"]
    assert_same_rows(crosstab_df, [("a", 2, 1, 3.0, None), ("b", 0, 1, None, 5.0)])


@pytest.mark.parametrize(
    "frequency, rule", [(DAILY, "D"), (WEEKLY, "W"), (MONTH_END, "ME")]
)
def test_resample_matches_pandas(table, frequency, rule):
    rows = [
        ("a", timestamp, float(index))
        for index, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    rows += [
        ("b", datetime(2025, 1, 31), math.nan),
        ("b", datetime(2025, 4, 30), 1.0),
        ("b", None, 2.0),
    ]
    aggs = {name: ("x", name) for name in ("sum", "count", "mean", "median")}
    actual = resample(
        table(rows, "g STRING, t TIMESTAMP_NTZ, x DOUBLE"),
        "t",
        frequency,
        by="g",
        **aggs,
    )
    indexed_pdf = (
        pd.DataFrame(rows, columns=["g", "t", "x"]).dropna(subset="t").set_index("t")
    )
    expected = indexed_pdf.groupby("g").x.resample(rule).agg(list(aggs)).reset_index()
    assert_same_rows(actual, expected.assign(t=expected.t.dt.date))


def test_union_by_name_and_concat_by_position(table, many_tasks):
    left_df = table([(3, "c"), (1, "a"), (1, "a")], "id INT, label STRING")
    right_df = table([(0.5, 7)], "x DOUBLE, id INT")
    expected = [(3, "c", None), (1, "a", None), (1, "a", None), (7, None, 0.5)]
    assert_same_rows(union_tables([left_df, right_df]), expected)
    aligned_df = concat_by_position([(left_df, "id"), (right_df.select("x"), "x")])
    assert_same_rows(
        aligned_df, [(0, 1, "a", 0.5), (1, 1, "a", None), (2, 3, "c", None)]
    )
    with pytest.raises(ValueError, match="distinct column names"):
        concat_by_position([(left_df, "id"), (right_df, "id")])
