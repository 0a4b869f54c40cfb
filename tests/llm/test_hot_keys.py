"""Test that joins on a heavily skewed line or fingerprint key are split across multiple tasks."""

import pytest

from farelens.llm import frames
from farelens.llm.line_dedup import EditThreshold, dedup_lines
from farelens.llm.simhash import near_duplicate_groups
from farelens.session import session_settings
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator

LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def staged_plans(spark, many_tasks, monkeypatch):
    plans, original_stage = [], frames.stage

    def record_and_stage(df):
        if "Join" in df._jdf.queryExecution().analyzed().toString():
            plans.append(get_executed_plan(df.select("*")))
        return original_stage(df)

    monkeypatch.setattr(frames, "stage", record_and_stage)
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield plans


@pytest.fixture
def docs(spark):
    text_expr = (
        "if(id % 2 = 0, 'the very same words', concat('text number ', id)) AS text"
    )
    return spark.range(0, 12_000, 1, 8).selectExpr("id AS doc_id", text_expr)


def test_hot_line_uses_skew_join(docs, staged_plans):
    assert dedup_lines(docs, EditThreshold(edits=0)).where("text = ''").count() == 5999
    assert any("skew=true) [digest" in plan for plan in staged_plans)


def test_hot_fingerprint_uses_skew_join(table, docs, staged_plans):
    # Without any near-duplicate edges, Spark would optimize away the join on fingerprints.
    passage = TextGenerator(1).line(3000)
    near_duplicates_df = table(
        [(-index, f"{passage} {index}") for index in range(1, 9)], DOCS_SCHEMA
    )
    groups_df = near_duplicate_groups(docs.union(near_duplicates_df))
    assert groups_df.where("component_id = 0").count() == 6000
    assert any("skew=true) [fingerprint" in plan for plan in staged_plans)
    assert "skew=true) [component" in get_executed_plan(groups_df)
