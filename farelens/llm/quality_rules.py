"""Weakly supervised quality filtering that combines rule votes into a probability.

No single rule can reject a document. Vote weights are learned from the agreement between rules
across the whole corpus, without any labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, expr, when

from farelens.llm.frames import materialise
from farelens.llm.label_model import LabelModel, fit_label_model
from farelens.llm.text_signals import SIGNALS, text_signals
from farelens.sources.results import create_dataframe_from_dicts


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on `measure`, a SQL expression over the `SIGNALS` columns.

    It votes good inside the `usual` range and bad outside the `tolerable` range; both ranges are
    inclusive. It abstains in between, or when the measure is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the vote as a column: 1 for good, -1 for bad and 0 to abstain."""
        value = expr(self.measure)
        votes = when(value.between(*self.usual), 1).when(
            ~value.between(*self.tolerable), -1
        )
        return votes.otherwise(0).cast("tinyint")


# The `tolerable` ranges for word length, symbols and repeated lines follow Rae et al. (2021).
RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (4, 7), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.92, 1), (0.8, 1)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.25)),
    Rule("sentences", "try_divide(n_sentence_ends, n_words)", (0.03, 0.2), (0.01, 0.4)),
    Rule(
        "repeated_lines",
        "if(n_lines > 2, n_dup_lines / n_lines, NULL)",
        (0, 0.1),
        (0, 0.3),
    ),
    Rule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.4)
    ),
    Rule(
        "top_word",
        "if(n_words >= 20, n_top_word / n_words, NULL)",
        (0, 0.15),
        (0, 0.25),
    ),
    Rule(
        "variety",
        "if(n_words >= 20, log(n_words, n_distinct_words), NULL)",
        (0.85, 1),
        (0.7, 1),
    ),
)

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASELINE_FAILURE_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_STORED_RULES_SCHEMA = (
    "place INT, rule STRING, measure STRING, usual ARRAY<DOUBLE>, tolerable ARRAY<DOUBLE>,"
    " on_good DOUBLE, on_bad DOUBLE, good_share DOUBLE"
)


@dataclass(frozen=True)
class RuleFilter:
    """A set of `rules` and the label `model` that combines their votes."""

    rules: Sequence[Rule]
    model: LabelModel

    @classmethod
    def fit(cls, signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> RuleFilter:
        """Estimate the rule accuracies from all rows of a DataFrame produced by `with_signals`."""
        if not rules:
            raise ValueError("a filter needs at least one rule")
        votes = signals_df.select(_rule_votes(rules).alias("votes"))
        return cls(rules, fit_label_model(votes, len(rules)))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleFilter:
        """Load a filter serialised by `to_table`. Raises `ValueError` if the table is empty."""
        rows = sorted(rules_df.collect(), key=lambda row: row.place)
        if not rows:
            raise ValueError("a filter needs at least one rule")
        rules = [
            Rule(r.rule, r.measure, tuple(r.usual), tuple(r.tolerable)) for r in rows
        ]
        on_good, on_bad = np.array([(row.on_good, row.on_bad) for row in rows]).T
        return cls(rules, LabelModel(rows[0].good_share, on_good, on_bad))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted filter as one row per rule, to score later batches consistently.

        Refitting on each batch would make its scores depend on that batch's class balance.
        """
        accuracies = zip(self.model.on_good.tolist(), self.model.on_bad.tolist())
        rows = [
            {"place": index, "rule": rule.name, **asdict(rule)}
            | {
                "on_good": on_good,
                "on_bad": on_bad,
                "good_share": self.model.good_share,
            }
            for index, (rule, (on_good, on_bad)) in enumerate(
                zip(self.rules, accuracies)
            )
        ]
        return create_dataframe_from_dicts(spark, rows, _STORED_RULES_SCHEMA)

    def judge(self, signals_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the filter's result columns to a DataFrame produced by `with_signals`.

        `quality` is the posterior probability that the text is good, and `objections` lists the
        rules that voted against it. `kept` is true when `quality >= threshold` and `base_failed`
        is false.
        """
        quality = self.model.posterior(_rule_votes(self.rules))
        base_failed = expr(BASELINE_FAILURE_SQL)
        failed_rules = array(*(when(rule.vote() < 0, rule.name) for rule in self.rules))
        return signals_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (quality >= threshold),
                "quality": quality,
                "objections": array_compact(failed_rules),
            }
        )

    def report(self, signals_df: DataFrame) -> DataFrame:
        """Return each rule's coverage (the fraction of rows it votes on) and per-class accuracies."""
        coverages = signals_df.agg(
            *(avg(F.abs(rule.vote())) for rule in self.rules)
        ).first()
        rule_stats = zip(
            self.rules,
            coverages,
            self.model.on_good.tolist(),
            self.model.on_bad.tolist(),
        )
        rows = [
            {
                "rule": rule.name,
                "coverage": coverage,
                "on_good": on_good,
                "on_bad": on_bad,
            }
            for rule, coverage, on_good, on_bad in rule_stats
        ]
        schema = "rule STRING, coverage DOUBLE, on_good DOUBLE, on_bad DOUBLE"
        return create_dataframe_from_dicts(signals_df.sparkSession, rows, schema)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns computed from `text`, replacing any with the same names."""
    signals = text_signals("text")
    return docs.withColumns({name: signals[name] for name in SIGNALS})


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit a filter on all documents and return each row's `doc_id`, `SIGNALS` and filter results.

    Each text is read once, in full, and only the vote pattern counts are shuffled. Null or empty
    text has no words, so every rule abstains and the baseline check fails. Identical texts get
    identical results, duplicate rows each count towards the fit, and null ids pass through. Empty
    input yields an empty result, and other columns are ignored.
    """
    signals_df = materialise(with_signals(docs.select("doc_id", "text")).drop("text"))
    return RuleFilter.fit(signals_df, rules).judge(signals_df, threshold)


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote() for rule in rules))
