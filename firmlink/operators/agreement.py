"""Unsupervised estimation of match weights for record linkage comparison levels.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969), fitted by expectation
maximisation. Pairs with the same comparison levels are interchangeable, so Spark counts the
agreement patterns in one pass and the fit iterates over that small set of counts.

Candidate pairs are not a random sample: a pair that disagrees on one comparison was selected
because it agrees on another. An unconstrained fit would reward that disagreement, so weights are
constrained to be monotonic in level order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

# Pseudocount added to every level to keep the weights of unobserved levels finite.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class AgreementModel:
    """The ``prior`` log-odds of a match and the additive weight of each comparison level."""

    prior: float
    weights: dict[tuple[str, str], float]

    @classmethod
    def fit(
        cls, pairs: DataFrame, comparisons: Mapping[str, Sequence[str]]
    ) -> "AgreementModel":
        """Fit the model. ``comparisons`` lists each column's levels, strongest first. Nulls add no evidence."""
        patterns = sorted(pairs.groupBy(*comparisons).count().collect(), key=str)
        counts = np.array([pattern["count"] for pattern in patterns], float)
        terms = [
            (name, level) for name, levels in comparisons.items() for level in levels
        ]
        indicators = np.array(
            [[pattern[name] == level for pattern in patterns] for name, level in terms],
            float,
        )
        split_indices = np.cumsum([len(levels) for levels in comparisons.values()])[:-1]

        prior = 0.0
        weights = np.concatenate(
            [np.linspace(2, -2, len(levels)) for levels in comparisons.values()]
        )
        for _ in range(_MAX_ITERATIONS):
            matches = counts / (1 + np.exp(-prior - weights @ indicators))
            non_matches = counts - matches
            prior = np.log(
                (matches.sum() + _SMOOTHING) / (non_matches.sum() + _SMOOTHING)
            )
            level_counts = (
                indicators @ np.column_stack([matches, non_matches]) + _SMOOTHING
            )
            previous_weights = weights
            weights = np.concatenate(
                [
                    _compute_monotonic_weights(levels)
                    for levels in np.split(level_counts, split_indices)
                ]
            )
            if np.abs(weights - previous_weights).max() < _TOLERANCE:
                break
        return cls(float(prior), dict(zip(terms, weights.tolist())))

    def log_odds(self) -> Column:
        contributions = (
            when(col(name) == level, weight).otherwise(0.0)
            for (name, level), weight in self.weights.items()
        )
        return sum(contributions, lit(self.prior))


def _compute_monotonic_weights(level_counts: np.ndarray) -> np.ndarray:
    """Compute non-increasing level weights from match and non-match counts by pooling adjacent violators."""
    pools = []
    for matches, non_matches in level_counts / level_counts.sum(axis=0):
        pools.append(np.array([matches, non_matches, 1]))
        while (
            len(pools) > 1 and pools[-1][0] * pools[-2][1] > pools[-2][0] * pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    matches, non_matches, pool_sizes = np.transpose(pools)
    return np.repeat(np.log(matches / non_matches), pool_sizes.astype(int))
