"""Estimate the accuracy of labelling rules from their agreement, without ground truth labels.

Uses the Dawid and Skene (1979) model. Each document is good or bad, and votes are conditionally
independent given that class. Each rule has separate accuracies on good and bad documents.
Abstentions contribute no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# The corpus is aggregated to one count per vote pattern, giving at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Priors, and their weight as an equivalent number of documents. A rule rarely rejects good text,
# but each detects only some kinds of bad text.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20

VotePatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(_log_odds(self.good_share))
        for rule_index, weights in enumerate(self._weights()):
            vote = votes[rule_index]
            weight = when(vote == GOOD, weights[GOOD]).when(vote == BAD, weights[BAD])
            log_odds += weight.otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def improved(self, pattern_counts: VotePatternCounts) -> LabelModel:
        """Return the updated model after one expectation-maximisation step."""
        weights = self._weights()
        good_counts = [dict.fromkeys(weight, 0.0) for weight in weights]
        bad_counts = [dict.fromkeys(weight, 0.0) for weight in weights]
        for votes, count in pattern_counts.items():
            evidence = sum(weight[vote] for weight, vote in zip(weights, votes))
            expected_good = count / (
                1 + math.exp(-_log_odds(self.good_share) - evidence)
            )
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += expected_good
                bad_counts[rule_index][vote] += count - expected_good
        return LabelModel(
            _smoothed_rate(
                sum(good_counts[0].values()),
                sum(bad_counts[0].values()),
                _PRIOR_GOOD_SHARE,
            ),
            tuple(
                _smoothed_rate(counts[GOOD], counts[BAD], _PRIOR_ON_GOOD)
                for counts in good_counts
            ),
            tuple(
                _smoothed_rate(counts[BAD], counts[GOOD], _PRIOR_ON_BAD)
                for counts in bad_counts
            ),
        )

    def distance(self, other: LabelModel) -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        params, other_params = (
            (model.good_share, *model.on_good, *model.on_bad) for model in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))

    def _weights(self) -> list[dict[int, float]]:
        """Return each vote's log-odds weight. Rules worse than chance are ignored, not inverted."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]


def fit(df: DataFrame, votes: Sequence[Column], tolerance: float = 1e-7) -> LabelModel:
    """Count the vote patterns in ``df`` and run expectation-maximisation until convergence."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules must vote")
    count_rows = df.groupBy(array(*votes).alias("votes")).count().collect()
    pattern_counts = {tuple(pattern): count for pattern, count in sorted(count_rows)}
    num_rules = len(votes)
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * num_rules, (_PRIOR_ON_BAD,) * num_rules
    )
    while True:
        prev_model = model
        model = model.improved(pattern_counts)
        if model.distance(prev_model) < tolerance:
            return model


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * _PRIOR_WEIGHT) / (hits + misses + _PRIOR_WEIGHT)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
