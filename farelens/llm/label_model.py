"""Estimate labelling rule accuracies from votes, without ground truth (Dawid and Skene 1979).

A vote is 1 for good, -1 for bad or 0 to abstain. Rules are conditionally independent given a row's
latent class, and each has a separate accuracy for good and bad rows. Abstentions are uninformative.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit, monotonically_increasing_id

from farelens.inference.group_products import sum_over_groups
from farelens.llm.calibration import logistic
from farelens.workspace import CheckpointedTable, can_broadcast, measure, transient

logger = logging.getLogger(__name__)

# Prior probabilities and their weight as a pseudo-count of rows. Each rule detects one kind of
# defect, so it is expected to pass many bad rows that have a different one.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_ROWS = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's accuracy on good and on bad rows."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def most_likely(cls, counts: np.ndarray) -> LabelModel:
        """M-step: estimate the model from the output of `expected_counts` and the prior."""
        priors = [
            [_PRIOR_ON_GOOD, 1 - _PRIOR_ON_GOOD],
            [1 - _PRIOR_ON_BAD, _PRIOR_ON_BAD],
        ]
        (num_good, num_bad), vote_counts = counts[:2], counts[2:].reshape(2, 2, -1)
        vote_counts = vote_counts + _PRIOR_ROWS * np.array(priors)[:, :, None]
        pass_rates = vote_counts[:, 0] / vote_counts.sum(axis=1)
        # Ignore, rather than invert, a rule that passes bad rows more often than good ones.
        pooled_rates = vote_counts[:, 0].sum(axis=0) / vote_counts.sum(axis=(0, 1))
        pass_rates = np.where(pass_rates[0] < pass_rates[1], pooled_rates, pass_rates)
        good_share = (num_good + _PRIOR_ROWS * _PRIOR_GOOD_SHARE) / (
            num_good + num_bad + _PRIOR_ROWS
        )
        return cls(float(good_share), pass_rates[0], 1 - pass_rates[1])

    def expected_counts(self, votes: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        """E-step: return expected row and vote counts per class, given vote pattern frequencies."""
        log_likelihood_ratio = self._weights()[
            np.arange(votes.shape[1]), votes + 1
        ].sum(axis=1)
        p_good = logistic(self._prior_odds() + log_likelihood_ratio)
        class_counts = np.array([p_good, 1 - p_good]) * row_counts
        return np.append(
            class_counts.sum(axis=1),
            class_counts @ np.hstack([votes == 1, votes == -1]),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self._prior_odds())
        for rule_index, weights in enumerate(self._weights().tolist()):
            log_odds += get(lit(weights), votes[rule_index] + 1)
        return 1 / (1 + exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> np.ndarray:
        """Return each rule's log-likelihood ratios (good vs. bad) for votes of -1, 0 and 1."""
        negative_lr = (1 - self.on_good) / self.on_bad
        positive_lr = self.on_good / (1 - self.on_bad)
        return np.log(
            np.column_stack([negative_lr, np.ones_like(negative_lr), positive_lr])
        )


def fit_label_model(df: DataFrame, num_rules: int, max_steps: int = 1000) -> LabelModel:
    """Fit the model by expectation-maximisation on `votes`, an array column with one vote per rule.

    The input is scanned once and aggregated to a count per vote pattern. A dozen rules produce few
    patterns regardless of table size, so these are collected to the driver. If they are too large
    to broadcast, they stay in Spark and each step takes one pass. Empty input returns the prior.
    """
    counts = np.zeros(2 + 4 * num_rules)
    with transient(df.sparkSession):
        e_step = _make_e_step(measure(df.groupBy("votes").count()), num_rules)
        for _ in range(max_steps):
            prev_counts, counts = counts, e_step(LabelModel.most_likely(counts))
            if np.abs(counts - prev_counts).max() <= _TOLERANCE * counts[:2].sum():
                break
        else:
            logger.warning(
                "the accuracies of the rules still moved after %d steps", max_steps
            )
    return LabelModel.most_likely(counts)


def _make_e_step(
    patterns: CheckpointedTable, num_rules: int
) -> Callable[[LabelModel], np.ndarray]:
    def to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        votes = pc.list_flatten(table["votes"]).to_numpy().reshape(-1, num_rules)
        order = np.lexsort(votes.T)
        return votes[order], table["count"].to_numpy()[order]

    if can_broadcast(patterns.size_bytes):
        collected = to_sorted_arrays(patterns.table.toArrow())
        return lambda model: model.expected_counts(*collected)

    indexed_df = patterns.table.withColumn("pattern", monotonically_increasing_id())

    def distributed_e_step(model: LabelModel) -> np.ndarray:
        def compute_batch_counts(
            table: pa.Table, group_starts: np.ndarray
        ) -> np.ndarray:
            return model.expected_counts(*to_sorted_arrays(table))

        return sum_over_groups(
            indexed_df, "pattern", compute_batch_counts, 2 + 4 * num_rules
        )[0]

    return distributed_e_step
