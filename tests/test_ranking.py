"""Compare sorting, row numbering and ranking with pandas, using groups that span many partitions."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from farelens.operators.ordering import (
    descending,
    head,
    number_rows,
    sort_rows,
    range_partition_and_sort,
)
from farelens.operators.ranking import (
    dense_rank,
    first_per_key,
    top_n_per_group,
    top_n_with_ties,
)
from farelens.session import session_settings
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

_rng = random.Random(5)
_GROUPS = ["hot", "hot", "a", "b", None]
_VALUES = [*map(float, range(9)), None, math.nan]
# Skew the data: a third of all rows are duplicates of one row.
ROWS = [(index, _rng.choice(_GROUPS), _rng.choice(_VALUES)) for index in range(400)]
ROWS += [(400, "hot", 4.0)] * 200
_rng.shuffle(ROWS)

INPUT_PDF = pd.DataFrame(ROWS, columns=["id", "g", "x"])
SORT_ORDER = [descending("x"), "id"]
SORTED_PDF = INPUT_PDF.sort_values(["x", "id"], ascending=[False, True])


@pytest.fixture
def df(table):
    return table(ROWS, "id INT, g STRING, x DOUBLE")


def test_missing_values_sort_last(df):
    assert_same_rows(sort_rows(df, SORT_ORDER), SORTED_PDF, ordered=True)
    assert_same_rows(
        head(df, SORT_ORDER, 3, place="place"),
        SORTED_PDF.head(3).assign(place=[1, 2, 3]),
    )


def test_rows_are_numbered_without_gaps(df):
    assert_same_rows(
        number_rows(df, SORT_ORDER), SORTED_PDF.assign(row_index=range(len(ROWS)))
    )


def test_numbering_restarts_in_each_group(df):
    groups = SORTED_PDF.groupby("g", dropna=False).id
    expected = SORTED_PDF.assign(
        row_index=groups.cumcount(), size=groups.transform("size")
    )
    assert_same_rows(number_rows(df, SORT_ORDER, by="g", size="size"), expected)


def test_duplicate_rows_are_spread_across_partitions(df):
    sorted_df = range_partition_and_sort(df.repartition(8), SORT_ORDER).withColumn(
        "task", spark_partition_id()
    )
    assert sorted_df.toPandas().task.value_counts(normalize=True).max() < 0.25


def test_sort_order_is_required(df):
    with pytest.raises(ValueError, match="no order of their own"):
        head(df, [])


@pytest.mark.parametrize("group_limit", ["1000", "2"])
def test_top_n_per_group_below_and_above_window_group_limit(spark, df, group_limit):
    top_rows = SORTED_PDF.groupby("g").head(3)
    expected = top_rows.assign(place=top_rows.groupby("g").cumcount() + 1)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        assert_same_rows(top_n_per_group(df, "g", SORT_ORDER, 3), expected)


def test_first_per_key_keeps_one_row_for_null_key(df):
    assert_same_rows(
        first_per_key(df, "g", SORT_ORDER), SORTED_PDF.drop_duplicates("g")
    )


def test_dense_rank_keeps_all_ties(df):
    ranked = INPUT_PDF.assign(
        rank=INPUT_PDF.groupby("g").x.rank("dense", ascending=False)
    )
    assert_same_rows(dense_rank(df, "g", "x"), ranked)
    assert_same_rows(top_n_with_ties(df, "g", "x", 5), ranked[ranked["rank"] <= 5])
