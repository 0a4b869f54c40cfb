"""End-to-end pipeline tests on the sample corpus, edge-case rows and empty tables."""

from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from farelens.llm.tables import SCHEMAS
from tests.llm.corpus import make_edge_case_rows
from tests.llm.test_decontamination import compute_expected_leaks
from tests.llm.test_simhash import find_pairs_within_distance, compute_reference_simhash
from tests.support import dense


@pytest.fixture
def empty_tables(table, tmp_path) -> str:
    for name, schema in SCHEMAS.items():
        table([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, datasets, encoder, tmp_path):
    input_dir = datasets["medium"]
    packed_segments = corpus_pipeline.run(spark, input_dir, str(tmp_path)).toPandas()
    raw_docs = dense.load(input_dir, "documents")
    stage_outputs = [
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for before, after in pairwise([raw_docs, *stage_outputs]):
        assert after.dtypes.equals(raw_docs.dtypes) and set(after.doc_id) <= set(
            before.doc_id
        )
        assert (after.n_chars == after.text.str.len()).all() and len(after) > 0.8 * len(
            before
        )
    quality_filtered, line_deduped, near_deduped, decontaminated = stage_outputs

    labels = dense.load(input_dir, "labels")
    retention_by_quality = (
        labels.doc_id.isin(quality_filtered.doc_id).groupby(labels.quality).mean()
    )
    assert retention_by_quality[0] < 0.1 and retention_by_quality[1] > 0.97
    line_counts = Counter(
        line.strip() for text in line_deduped.text for line in text.split("\n")
    )
    assert max(line_counts.values()) == 1 and len(line_deduped) < len(quality_filtered)
    assert not find_pairs_within_distance(
        [compute_reference_simhash(text) for text in near_deduped.text], 2
    )
    items = dense.load(input_dir, "benchmark").itertuples(index=False)
    contaminated_ids = {
        doc_id
        for doc_id, *_ in compute_expected_leaks(
            zip(near_deduped.doc_id, near_deduped.text), items
        )
    }
    assert (
        contaminated_ids
        and set(near_deduped.doc_id) - set(decontaminated.doc_id) == contaminated_ids
    )
    tokens_per_doc = packed_segments.groupby("doc_id").length.sum()
    assert tokens_per_doc.to_dict() == dict(
        zip(decontaminated.doc_id, encoder.count(list(decontaminated.text)) + 1)
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, empty_tables):
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs_df = odd_docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
    )
    for _, stage in corpus_pipeline.STAGES:
        conflicting_df = docs_df.withColumns(
            {name: lit("mine") for name in ("score", "key", "ids")}
        )
        docs_df = spark.createDataFrame(
            stage(spark, conflicting_df, empty_tables).toArrow()
        )
    first_segment_counts = Counter(
        row.doc_id for row in docs_df.where("start = 0").collect()
    )
    assert first_segment_counts == Counter(
        make_edge_case_rows()[index][0] for index in (0, 3, 4, 5, 7, 9, 10, 11)
    )


def test_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()
