"""Toxicity scoring based on clauses matched by a weighted pattern grammar."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    pmod,
    size,
    when,
)

from farelens.llm.abuse_grammar import (
    STEM_LENGTHS,
    STEM_MARK,
    AbuseGrammar,
    candidate_terms,
)
from farelens.llm.calibration import Calibration
from farelens.llm.frames import materialise, make_text_udf
from farelens.llm.hashing import tokenise_words
from farelens.llm.sampling import SampleLimit, sample_labelled
from farelens.workspace import run_concurrently, share, stage, transient

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=32 * 2**20)

# A candidate insult must reach both thresholds: its frequency in toxic text relative to clean text,
# and the log-likelihood ratio against the null hypothesis of equal frequency.
_MIN_RATE_RATIO = 15.0
_MIN_EVIDENCE = 8.0
# A candidate is accepted if it, or one of its stems, is credited with this many toxic documents.
_MIN_CREDIT = 0.3
# A stem is a term only if it prefixes this many distinct words that each occur mostly in toxic text.
_MIN_STEM_FORMS = 3
# A word form absent from clean text inherits its stem's weight, unless it is in this many toxic texts.
_MIN_TEXTS_FOR_FORM_WEIGHT = 5
_CALIBRATION_FOLDS = 4

_CLAUSE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()}
)
_SCORED_SCHEMA = (
    "score DOUBLE, clauses ARRAY<STRUCT<start: BIGINT, end: BIGINT, weight: DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and a calibration of the raw score, `log(1 + total weight of distinct clauses)`.

    The default needs no training: one plain insult scores about 0.5, and no match about 0.02.
    """

    grammar: AbuseGrammar = field(default_factory=AbuseGrammar)
    calibration: Calibration = Calibration(-4.0, 6.0)

    def __call__(self, texts: Sequence[str]) -> pa.Array:
        """Return the `score` and matched `clauses` for each text."""
        clauses = [list(self.grammar.clauses(text)) for text in texts]
        scores = self.calibration(
            np.array(list(map(_log_total_weight, texts, clauses)))
        )
        columns = [pa.array(scores), pa.array(clauses, pa.list_(_CLAUSE_TYPE))]
        return pa.StructArray.from_arrays(columns, ["score", "clauses"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Extend the lexicon with all insults learned from a labelled sample, and calibrate the score.

    An insult is either a word or a stem shared by several words; a stem also matches unseen forms.
    The `sample` limit applies per class. Calibration uses a 25% holdout set, scored with a lexicon
    learned from the rest of the sample. If the holdout set is missing a class or has no matches,
    the default calibration is used.
    """
    distinct_words = make_text_udf(
        lambda texts: pa.array(
            [sorted(set(tokenise_words(t))) for t in texts], pa.list_(pa.string())
        ),
        "ARRAY<STRING>",
    )
    with transient(docs.sparkSession):
        rows = sample_labelled(docs, labels, label, sample)
        return _fit(materialise(rows.withColumn("words", distinct_words("text"))))


def _fit(rows: DataFrame) -> ToxicityModel:
    is_holdout = pmod("hash", lit(_CALIBRATION_FOLDS)) == 0
    lexicons = run_concurrently(
        rows.sparkSession,
        {
            "trial": partial(_learn_toxic_terms, rows.where(~is_holdout)),
            "final": partial(_learn_toxic_terms, rows),
        },
    )
    train_grammar = AbuseGrammar(lexicons["trial"])
    final_grammar = AbuseGrammar(lexicons["final"])

    raw_score_udf = make_text_udf(
        lambda texts: np.array(
            [_log_total_weight(text, train_grammar.clauses(text)) for text in texts]
        ),
        "DOUBLE",
    )
    holdout = rows.where(is_holdout).select(
        raw_score_udf("text").alias("raw"), "label", "weight"
    )
    holdout = holdout.toArrow().sort_by([("raw", "ascending"), ("label", "ascending")])
    raw_scores, labels, weights = (column.to_numpy() for column in holdout.columns)
    if len(set(labels)) < 2 or not raw_scores.any():
        return ToxicityModel(final_grammar)
    return ToxicityModel(final_grammar, Calibration.fit(raw_scores, labels, weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`) and the matched `clauses`.

    Each clause has `start` and `end` offsets in code points, and a `weight`. Texts are never
    truncated. Null or empty text has no clauses and scores the same as clean text. The score
    depends only on the text, so duplicate rows get the same result and no shuffle is needed. Empty
    input gives empty output, and existing columns with the same names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    result = make_text_udf(lambda texts: broadcast_model.value(texts), _SCORED_SCHEMA)(
        "text"
    )
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {"score": result["score"], "predicted": predicted, "clauses": result["clauses"]}
    )


def _log_total_weight(text: str, clauses: Iterable[tuple[int, int, float]]) -> float:
    distinct_clauses = {
        (text[start:end].strip(), weight) for start, end, weight in clauses
    }
    return math.log1p(math.fsum(weight for _, weight in distinct_clauses))


def _learn_toxic_terms(rows: DataFrame) -> dict[str, float]:
    """Learn terms that indicate toxic documents, weighted by how rarely they occur in clean ones."""
    word_totals = dict(rows.groupBy("label").agg(F.sum(size("words"))).collect())
    if not (word_totals.get(0) and word_totals.get(1)):
        return {}
    base_rate = word_totals[1] / (word_totals[0] + word_totals[1])
    counts = stage(_term_counts(rows))

    toxic, clean = col("toxic"), col("clean")
    total = toxic + clean
    log_likelihood_ratio = toxic * log(toxic / total / base_rate) + when(
        clean > 0, clean * log(clean / total / (1 - base_rate))
    ).otherwise(0.0)
    rate_ratio = toxic / base_rate / ((clean + 0.5) / (1 - base_rate))
    significant = counts.where(
        (rate_ratio >= _MIN_RATE_RATIO) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    candidates = dict(significant.select("term", "weight").collect())
    if not candidates:
        return {}

    prefixes = sorted({term[: STEM_LENGTHS[0]] for term in candidates})
    prefix_matches = F.filter(
        "words", lambda word: word.substr(1, STEM_LENGTHS[0]).isin(prefixes)
    )
    doc_terms = [
        sorted(
            {
                term
                for word in words
                for term in candidate_terms(word)
                if term in candidates
            }
        )
        for words in rows.where("label = 1")
        .select(prefix_matches)
        .toArrow()
        .column(0)
        .to_pylist()
    ]
    credit = _allocate_term_credit(sorted(doc_terms))
    accepted = {
        term: weight
        for term, weight in candidates.items()
        if credit[term] >= _MIN_CREDIT
    }
    return accepted | _learn_form_weights(counts, accepted)


def _learn_form_weights(counts: DataFrame, terms: Iterable[str]) -> dict[str, float]:
    """Learn separate weights for stems' word forms with enough data, since some may be benign."""
    stems = [term.removesuffix(STEM_MARK) for term in terms if term.endswith(STEM_MARK)]
    if not stems:
        return {}
    term = col("term")
    total = col("toxic") + col("clean")
    forms = counts.where(
        term.rlike(f"^(?:{'|'.join(stems)})") & ~term.endswith(STEM_MARK)
    )
    eligible_forms = forms.where(
        (col("clean") > 0) | (total >= _MIN_TEXTS_FOR_FORM_WEIGHT)
    )
    return dict(eligible_forms.select(term, "weight").collect())


def _term_counts(rows: DataFrame) -> DataFrame:
    """Count each `term` among the words of `toxic` and `clean` texts, and compute its `weight`.

    A stem is the fallback for words too rare for their own entry, so its weight counts each word
    form once.
    """
    word, label = col("word"), col("label")
    words = rows.select("label", explode("words").alias("word")).groupBy("word")
    words = words.agg(F.sum(label).alias("toxic"), F.sum(1 - label).alias("clean"))
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit(STEM_MARK)))
        for length in STEM_LENGTHS
    ]
    terms = words.withColumn("term", explode(array(word, *stems))).where(
        "term IS NOT NULL"
    )
    totals = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    toxic_forms = count_if(col("toxic") > col("clean")).alias("toxic_forms")
    counts = terms.groupBy("term").agg(*totals, count("*").alias("forms"), toxic_forms)
    is_stem = col("term").endswith(STEM_MARK)
    stem_weight = expr("toxic_forms / (forms + 2)")
    word_weight = expr("toxic / (toxic + clean + 2)")
    valid_terms = counts.where(~is_stem | (col("toxic_forms") >= _MIN_STEM_FORMS))
    return valid_terms.withColumn(
        "weight", when(is_stem, stem_weight).otherwise(word_weight)
    )


def _allocate_term_credit(doc_terms: Sequence[Sequence[str]]) -> Counter[str]:
    """Split one unit of credit per toxic document among its terms, in proportion to their credit.

    Terms that only co-occur with insults, such as those in a heavily duplicated document, end up
    with almost no credit.
    """
    credit = Counter({term: 1.0 for terms in doc_terms for term in terms})
    for _ in range(2):
        next_credit = Counter()
        for terms in doc_terms:
            total = sum(credit[term] for term in terms)
            next_credit.update({term: credit[term] / total for term in terms})
        credit = next_credit
    return credit
