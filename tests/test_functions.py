"""Test column functions against the Python semantics they reproduce."""

import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from farelens.functions import conditions, dates, lists, mappings, normal, numeric, text
from tests.support.awkward import EDGE_CASE_TIMESTAMPS
from tests.support.compare import assert_same_rows, to_tuples


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates column expressions over input values in column `x`."""

    def run(values, data_type, *columns):
        aliased = [column.alias(f"c{index}") for index, column in enumerate(columns)]
        return to_tuples(
            table([(value,) for value in values], f"x {data_type}").select(aliased)
        )

    return run


def test_null_conditions_are_treated_as_false(evaluate):
    x = col("x")
    actual = evaluate(
        [1, 5, None],
        "INT",
        conditions.negate(x > 2),
        conditions.not_in("x", [5]),
        conditions.indicator("x > 2"),
        conditions.if_else(x > 2, "high", "low"),
        conditions.first_match([(x < 9, "first"), (x < 2, "second")], default="none"),
    )
    assert actual == [
        (True, True, 0, "low", "first"),
        (False, False, 1, "high", "first"),
        (True, True, 0, "low", "none"),
    ]


@pytest.mark.parametrize("decimals", [-1, 0, 2])
def test_rounding_matches_numpy(evaluate, decimals):
    values = [0.125, 1.015, 0.545, -0.125, 2.5, 3.5, 25.0, 35.0, 1e20]
    actual = evaluate(values, "DOUBLE", numeric.round_half_even("x", decimals))
    assert actual == [(value,) for value in np.round(values, decimals)]


def test_undefined_arithmetic_returns_null(evaluate):
    columns = [
        numeric.safe_divide(lit(1), "x"),
        numeric.finite("x"),
        numeric.clip_lower("x", 0.3),
    ]
    assert evaluate([0.0, 4.0, math.inf, None], "DOUBLE", *columns) == [
        (None, 0.0, 0.3),
        (0.25, 4.0, 4.0),
        (0.0, None, math.inf),
        (None, None, None),
    ]


def test_floor_mod_and_exact_square_match_python(evaluate):
    values = [-7, -6, 0, 7, 3_037_000_499, 3_037_000_500]
    columns = [
        *(numeric.floor_mod("x", divisor) for divisor in (3, -3, 0)),
        numeric.exact_square("x"),
    ]
    expected = [(x % 3, x % -3, None, x * x if x * x < 2**63 else None) for x in values]
    assert evaluate(values, "BIGINT", *columns) == expected


def test_date_functions_ignore_session_time_zone(evaluate):
    date_functions = [
        dates.day_name,
        dates.timestamp_text,
        dates.hour_start,
        dates.week_end,
        dates.month_end,
    ]
    expected = [
        (
            ts.strftime("%A"),
            ts.strftime("%Y-%m-%d %H:%M:%S"),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() + timedelta(6 - ts.weekday()),
            date(ts.year + ts.month // 12, ts.month % 12 + 1, 1) - timedelta(1),
        )
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert (
        evaluate(
            EDGE_CASE_TIMESTAMPS,
            "TIMESTAMP_NTZ",
            *(func("x") for func in date_functions),
        )
        == expected
    )


def test_time_range_is_half_open(evaluate):
    timestamps = [
        datetime(2025, 11, 30, 23, 59),
        datetime(2025, 12, 1),
        datetime(2025, 12, 8),
        None,
    ]
    in_range = evaluate(
        timestamps,
        "TIMESTAMP_NTZ",
        dates.in_time_range("x", "2025-12-01", "2025-12-08"),
    )
    assert in_range == [(False,), (True,), (False,), (False,)]


def test_number_formatting_matches_python(evaluate):
    values = [0.0, 0.25, 0.625, 0.75, 1370.25, 1234567.0]
    columns = [text.format_thousands("x"), text.fixed("x", 1), text.percent("x")]
    assert evaluate(values, "DOUBLE", *columns) == [
        (f"{x:,.0f}", f"{x:.1f}", f"{x:.1%}") for x in values
    ]


def test_slice_list_matches_python_slicing(evaluate):
    values = [[], [1], [1, None], [1, 2, 3, 4, 5]]
    bounds = list(itertools.product([None, -9, -2, 0, 1, 3, 9], repeat=2))
    actual = evaluate(
        [*values, None],
        "ARRAY<INT>",
        *(lists.slice_list("x", *pair) for pair in bounds),
    )
    assert actual[:-1] == [
        tuple(x[start:stop] for start, stop in bounds) for x in values
    ]
    assert set(actual[-1]) == {None}


def test_list_and_set_helpers(evaluate):
    columns = [
        lists.get_item("x", 0),
        lists.get_item("x", -1),
        lists.comprehension("x", lambda v: v * 10, lambda v: v > 1),
        lists.list_mean("x"),
        lists.set_add("x", 2),
        lists.contains("x", 2),
    ]
    assert evaluate([[3, None, 1, 3, 5], [], None], "ARRAY<INT>", *columns) == [
        (3, 5, [30, 30, 50], 3.0, [1, 2, 3, 5], False),
        (None, None, [], None, [2], False),
        (None,) * 6,
    ]


def test_integer_range_is_half_open_and_never_descending(evaluate):
    actual = evaluate([4, 1, -2, None], "INT", lists.integer_range(1, col("x")))
    assert actual == [([1, 2, 3],), ([],), ([],), (None,)]


def test_map_functions_match_python_dicts(evaluate):
    entries = [("a", 1), ("b", 1), ("a", None), ("c", 2), (None, 3)]
    values = [
        list(pairs)
        for size in range(5)
        for pairs in itertools.product(entries, repeat=size)
    ]
    map_col = mappings.build_map(col("x.k"), col("x.v"))
    columns = [
        map_col,
        mappings.invert_map(map_col),
        mappings.lookup(map_col, "a", default=0),
    ]
    expected = []
    for pairs in values:
        mapping = {k: v for k, v in pairs if k is not None}
        inverted = {v: k for k, v in mapping.items() if v is not None}
        expected.append(
            (list(mapping.items()), list(inverted.items()), mapping.get("a", 0))
        )
    assert evaluate(values, "ARRAY<STRUCT<k: STRING, v: INT>>", *columns) == expected


def test_normal_tail_probabilities_preserve_relative_precision(evaluate):
    z_scores = np.linspace(-37, 37, 1481).tolist()
    actual = np.array(
        evaluate(z_scores, "DOUBLE", normal.cdf("x"), normal.two_sided_p("x"))
    )
    expected = [
        (math.erfc(-z / math.sqrt(2)) / 2, math.erfc(abs(z) / math.sqrt(2)))
        for z in z_scores
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)
    edge_case_results = evaluate([None, math.inf, -math.inf], "DOUBLE", normal.cdf("x"))
    assert_same_rows(edge_case_results, [(None,), (1.0,), (0.0,)], ordered=True)
