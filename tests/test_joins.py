"""Test joins against pandas with null, duplicate, unmatched and hot keys on both sides."""

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from farelens.operators import hot_keys
from farelens.operators.cardinality import CardinalityError, cardinality_report
from farelens.operators.joins import JOIN_KINDS, anti_join, merge, semi_join
from farelens.session import session_settings
from tests.support.compare import assert_same_rows

LEFT_JOIN_KEYS = (
    ["hot"] * 40 + ["left hot"] * 30 + ["a", "a", "b", "only left", None, None]
)
RIGHT_JOIN_KEYS = (
    ["hot"] * 25 + ["right hot"] * 30 + ["left hot", "a", "b", "b", "only right", None]
)
LEFT_PDF = pd.DataFrame(
    {"k": LEFT_JOIN_KEYS, "label": [f"l{i}" for i in range(len(LEFT_JOIN_KEYS))]}
)
RIGHT_PDF = pd.DataFrame(
    {"k": RIGHT_JOIN_KEYS, "label": [f"r{i}" for i in range(len(RIGHT_JOIN_KEYS))]}
)


@pytest.fixture
def left(table):
    return table(LEFT_PDF.itertuples(index=False), "k STRING, label STRING")


@pytest.fixture
def right(table):
    return table(RIGHT_PDF.itertuples(index=False), "k STRING, label STRING")


@pytest.fixture
def low_hot_key_limit(monkeypatch, many_tasks):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 1)


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("how", JOIN_KINDS)
def test_merge_matches_pandas(left, right, low_hot_key_limit, how, split):
    merged_df = merge(left, right, "k", how, split_hot_keys=split)
    expected = LEFT_PDF.merge(RIGHT_PDF, how, "k")
    assert merged_df.columns == list(expected)
    assert_same_rows(merged_df, expected)


@pytest.mark.parametrize("split", [False, True])
def test_null_keys_do_not_match_when_match_nulls_is_false(
    left, right, low_hot_key_limit, split
):
    merged_df = merge(
        left, right, "k", "outer", match_nulls=False, split_hot_keys=split
    )
    expected = [(None, "l74", None), (None, "l75", None), (None, None, "r60")]
    assert_same_rows(merged_df.where("k IS NULL"), expected)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_key_is_split_across_partitions_even_for_small_inputs(
    spark, left, right, monkeypatch, match_nulls, broadcast_limit
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 1)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        merged_df = merge(
            left, right, "k", match_nulls=match_nulls, split_hot_keys=True
        )
        merged_pdf = merged_df.withColumn("task", spark_partition_id()).toPandas()
    partition_fractions = merged_pdf.query("k == 'hot'").task.value_counts(
        normalize=True
    )
    assert partition_fractions.max() < 0.35


def test_merge_keeps_both_join_keys_when_names_differ(left, right):
    merged_df = merge(
        left,
        right.toDF("id", "label"),
        "k",
        "outer",
        right_on="id",
        suffixes=("", "_r"),
    )
    renamed_pdf = RIGHT_PDF.rename(columns={"k": "id"})
    expected = LEFT_PDF.merge(
        renamed_pdf, "outer", left_on="k", right_on="id", suffixes=("", "_r")
    )
    assert merged_df.columns == list(expected)
    assert_same_rows(merged_df, expected)


def test_self_join_matches_pandas(left):
    assert_same_rows(merge(left, left, "k"), LEFT_PDF.merge(LEFT_PDF, on="k"))


def test_semi_and_anti_join_match_pandas_isin(left, right):
    is_matched = LEFT_PDF.k.isin(RIGHT_PDF.k)
    assert_same_rows(semi_join(left, right, "k"), LEFT_PDF[is_matched])
    assert_same_rows(anti_join(left, right, "k"), LEFT_PDF[~is_matched])
    assert_same_rows(
        anti_join(left, right, "k", match_nulls=False),
        LEFT_PDF[~is_matched | LEFT_PDF.k.isna()],
    )


def test_cardinality_validation_reports_side_with_duplicate_keys(left, right):
    deduplicated_df = right.dropDuplicates(["k"])
    assert merge(
        left, deduplicated_df, "k", "left", validate="many_to_one"
    ).count() == len(LEFT_PDF)
    merge(left, right, "k", validate="many_to_many")
    with pytest.raises(CardinalityError, match="the right table repeats"):
        merge(left, right, "k", validate="many_to_one")
    with pytest.raises(CardinalityError, match="the left table repeats"):
        merge(left.where("k IS NULL"), deduplicated_df, "k", validate="one_to_one")


def test_cardinality_report_predicts_join_row_count(left, right):
    report_df = cardinality_report(left, right, "k").where("passes")
    assert_same_rows(
        report_df,
        [("many_to_many", 4, 3, len(LEFT_PDF.merge(RIGHT_PDF, on="k")), True)],
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({"on": []}, "one or more keys"),
        ({"on": "k", "how": "cross"}, "how must be one of"),
        ({"on": "k", "validate": "1:1"}, "mode must be one of"),
        ({"on": "k", "suffixes": ("", "")}, "names distinct"),
    ],
)
def test_merge_rejects_invalid_arguments(left, right, arguments, message):
    with pytest.raises(ValueError, match=message):
        merge(left, right, **arguments)
