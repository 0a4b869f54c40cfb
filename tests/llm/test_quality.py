"""Tests for the compression-based quality classifier, evaluated on held-out labels."""

import math
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr

from farelens.llm.calibration import Calibration
from farelens.llm.quality import fit_quality, score_quality
from farelens.llm.queries import quality_scores
from farelens.llm.tables import read_table
from tests.llm.corpus import DOCS_SCHEMA, TextGenerator
from tests.support import dense
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def corrupt_text(text: str) -> str:
    """Corrupt the text to produce a synthetic low-quality example."""
    return text.upper().replace(" ", "!!! $$ ")


@pytest.fixture(scope="module")
def model(table):
    text_gen = TextGenerator(1)
    rows = [
        (i, text_gen.text(8) if i % 3 else corrupt_text(text_gen.text(8)))
        for i in range(120)
    ]
    return fit_quality(
        table(rows, DOCS_SCHEMA),
        table([(i, int(i % 3 > 0)) for i in range(120)], LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_without_label_leakage(spark, datasets, tmp_path):
    data_dir = datasets["medium"]
    scores = quality_scores(spark, data_dir).toPandas()
    holdout = scores[scores.held_out].merge(dense.load(data_dir, "labels"))
    assert len(scores) == len(dense.load(data_dir, "documents"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.03

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, data_dir, "documents").drop("lang", "source")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)


def test_score_uses_full_text_and_is_insensitive_to_length(model):
    text_gen = TextGenerator(1)
    short_text = text_gen.text(5)
    long_text = text_gen.text(3000)
    short_score, long_score, corrupt_tail_score = model(
        [short_text, long_text, text_gen.text(50) + corrupt_text(long_text)]
    )
    assert min(short_score, long_score) > 0.8 and corrupt_tail_score < 0.2


def test_short_texts_are_rejected_only_when_corrupted(model):
    text_gen = TextGenerator(1)
    assert model(["", "Yes.", *text_gen.words(50)]).min() > 0.5
    assert model([corrupt_text(text_gen.text(2)) for _ in range(20)]).max() < 0.5


def test_scores_edge_case_rows(odd_docs, no_docs, model):
    scored_df = score_quality(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.toPandas()
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    prior_score = model.calibration(model.normalisation.usual)
    assert set(rows.score[rows.text.fillna("") == ""]) == {prior_score}
    assert (rows.groupby("text").score.nunique() == 1).all()
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "marks, expected",
    [([], 0.5), ([(4, 1), (4, 1), (6, 1), (7, None), (None, 0)], 0.75)],
)
def test_falls_back_to_class_prior_when_a_class_is_missing(
    table, odd_docs, marks, expected
):
    assert fit_quality(odd_docs, table(marks, LABELS_SCHEMA))(
        ["", "some text"]
    ) == pytest.approx(expected)


def test_fits_on_minimal_training_set(table):
    docs_df = table(enumerate([None, "a", "b", "c", "d", "e"]), DOCS_SCHEMA)
    model = fit_quality(docs_df, table([(i, i % 2) for i in range(6)], LABELS_SCHEMA))
    assert 0 < model(["a"])[0] < 1


def test_scores_match_direct_compression_with_both_dictionaries(table, model):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        num_chunks = math.ceil(len(data) / 1024)
        offsets = [
            len(data) * index // max(num_chunks, 1) for index in range(num_chunks + 1)
        ]
        compress = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress
        return sum(len(compress(data[start:stop])) for start, stop in pairwise(offsets))

    def compute_reference_score(text: str) -> float:
        data = text.encode()
        prior = model.normalisation
        calibration = model.calibration
        bytes_saved = (
            compressed_size(data, model.bad)
            - compressed_size(data, model.good)
            + prior.usual * prior.prior_bytes
        )
        raw_score = bytes_saved / (len(data) + prior.prior_bytes)
        return 1 / (
            1 + math.exp(-calibration.intercept - calibration.slope * raw_score)
        )

    text_gen = TextGenerator(1)
    texts = [
        text_gen.text(index % 23) + corrupt_text(text_gen.text(index % 7))
        for index in range(60)
    ]
    expected = [
        (index, compute_reference_score(text)) for index, text in enumerate(texts)
    ]
    assert len({round(value, 2) for _, value in expected}) > 10
    scored_df = score_quality(table(enumerate(texts), DOCS_SCHEMA), model)
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


def test_calibration_matches_grid_search_optimum():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=200)
    weights = rng.uniform(1, 3, 200)
    labels = (raw_scores + rng.logistic(size=200) / 2 > 0.3).astype(int)
    num_positive = labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (200 - num_positive + 2)
    )
    param_grid = np.mgrid[-2:0:0.02, 1:3:0.02].reshape(2, -1).T
    probs = 1 / (1 + np.exp(-param_grid[:, :1] - param_grid[:, 1:] * raw_scores))
    log_likelihoods = (
        targets * np.log(probs) + (1 - targets) * np.log(1 - probs)
    ) @ weights
    fitted = Calibration.fit(raw_scores, labels, weights)
    assert [fitted.intercept, fitted.slope] == pytest.approx(
        param_grid[log_likelihoods.argmax()], abs=0.02
    )
