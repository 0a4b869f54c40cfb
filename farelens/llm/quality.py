"""Classify text quality by comparing compressed sizes under good and bad text dictionaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelens.llm.calibration import Calibration
from farelens.llm.frames import make_text_udf
from farelens.llm.sampling import SampleLimit, sample_labelled
from farelens.workspace import share, transient

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=4_000, text_bytes=12 * 2**20)

# Texts are compressed in chunks of at most this size. In longer inputs, back-references to the
# text itself outweigh the dictionary, which would make the score depend on length.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# One of this many folds is held out from dictionary training and used for calibration.
_CALIBRATION_FOLDS = 3
# Candidate prior strengths for `LengthNormalisation`, selected during fitting.
_PRIOR_BYTES = (16, 64, 256)


@dataclass(frozen=True)
class LengthNormalisation:
    """Savings per byte, smoothed towards the mean rate `usual` with a prior of `prior_bytes`.

    Very short texts compress to the same size under any dictionary, or differ only by noise.
    Smoothing gives them a near-average score, so they are not rejected for lack of evidence.
    """

    usual: float = 0.0
    prior_bytes: int = 1

    def __call__(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (savings + self.usual * self.prior_bytes) / (sizes + self.prior_bytes)


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for good and bad text, with a calibration of the size difference."""

    good: bytes
    bad: bytes
    calibration: Calibration
    normalisation: LengthNormalisation = LengthNormalisation()

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is good."""
        return self.calibration(
            self.normalisation(*compute_compression_savings(texts, self.good, self.bad))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Fit a quality model on the documents that `labels` marks as good (1) or bad (0).

    Each class is sampled up to `sample_limit`. Two thirds of the sample train the dictionaries; the
    rest selects the normalisation and calibrates the score to the true class proportions. If either
    class has fewer than three distinct texts, the model falls back to a constant score: the smoothed
    fraction of good labels, or 0.5 if there are no labels.
    """
    with transient(docs.sparkSession):
        sample = (
            sample_labelled(docs, labels, label_col, sample_limit)
            .toArrow()
            .sort_by("hash")
            .to_pandas()
        )
    is_holdout = (
        sample.groupby("label").cumcount() % _CALIBRATION_FOLDS
        == _CALIBRATION_FOLDS - 1
    )
    train = sample[~is_holdout]
    holdout = sample[is_holdout]
    if holdout.label.nunique() < 2:
        bad, good = (sample.weight[sample.label == label].sum() + 1 for label in (0, 1))
        return QualityModel(b"", b"", Calibration(float(np.log(good / bad)), 0.0))
    bad, good = (
        _train_dictionary(train.text[train.label == label], dictionary_bytes)
        for label in (0, 1)
    )
    savings, sizes = compute_compression_savings(holdout.text, good, bad)
    return QualityModel(
        good,
        bad,
        *_calibrate(savings, sizes, holdout.label.values, holdout.weight.values),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and the `predicted` label.

    `predicted` is 1 when `score >= threshold`. Null or empty text scores like an average labelled
    text. The score depends only on the text, so duplicates get the same score and no shuffle is
    needed. Empty input yields an empty result, and existing columns with these names are replaced.
    """
    shared_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(lambda texts: shared_model.value(texts), "DOUBLE")
    scored = docs.withColumn("score", score_udf("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def compute_compression_savings(
    texts: Sequence[str], good_dict: bytes, bad_dict: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bytes saved by `good_dict` relative to `bad_dict`, and its raw size."""
    compress_good = _make_compressor(good_dict).compress
    compress_bad = _make_compressor(bad_dict).compress
    savings, sizes = np.zeros((2, len(texts)))
    for index, chunks in enumerate(map(_pieces, texts)):
        savings[index] = sum(
            len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
        )
        sizes[index] = sum(map(len, chunks))
    return savings, sizes


def _calibrate(
    savings: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[Calibration, LengthNormalisation]:
    mean_rate = float(np.average(savings / np.maximum(sizes, 1), weights=weights))
    losses = {}
    for normalisation in (
        LengthNormalisation(mean_rate, prior_bytes) for prior_bytes in _PRIOR_BYTES
    ):
        raw_scores = normalisation(savings, sizes)
        calibration = Calibration.fit(raw_scores, labels, weights)
        losses[calibration, normalisation] = calibration.loss(
            raw_scores, labels, weights
        )
    return min(losses, key=losses.get)


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    num_chunks = -(-len(data) // _CHUNK_BYTES)
    return [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[str], max_bytes: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            max_bytes, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to a raw-content dictionary.
        return b"".join(chunks)[-max_bytes:]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
