"""Weak supervision: train a classifier on noisy labeler votes instead of true labels (Ratner et al., NeurIPS 2016).

Votes and features each take three values, so Spark aggregates any number of candidates into a bounded table of counts.
The label model and the classifier are both fitted on that table, and therefore on all candidates.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    exp,
    lit,
    transform,
    when,
    zeroifnull,
)

# Prior on labeler accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
# Cap accuracy because labelers are correlated, so agreement overstates the evidence. Assume none is worse than chance.
RELIABILITY_RANGE = (0.5, 0.98)
_L2_PENALTY = 0.01
_NUM_FEATURE_LEVELS = 3


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    reliability_range: tuple[float, float] = RELIABILITY_RANGE,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote row's positive-class probability by expectation-maximisation.

    Each accuracy has a beta prior truncated to `reliability_range`. Iterations never decrease the posterior and run
    until convergence. A candidate on which all labelers abstain is treated as negative.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        posterior = _sigmoid(votes @ np.log(reliability / (1 - reliability)))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *reliability_range
        )
        if np.allclose(updated, reliability, rtol=0, atol=1e-7):
            break
        reliability = updated
    return reliability, np.where(votes.any(axis=1), posterior, 0)


def _fit_logistic(x: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using damped Newton steps."""
    weights = np.zeros(x.shape[1])
    while True:
        predicted = _sigmoid(x @ weights)
        hessian = (
            x.T * (counts * predicted * (1 - predicted))
        ) @ x + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, x.T @ (counts * (targets - predicted)) - _L2_PENALTY * weights
        )
        max_margin_change = np.abs(x @ step).max()
        weights += step / max(1, max_margin_change)
        if max_margin_change < 1e-6:
            return weights


@dataclass(frozen=True)
class WeakSupervisionModel:
    """Labeler reliabilities and the classifier's vote and feature weights, keyed by candidate kind."""

    reliabilities: dict[str, list[float]]
    weights: dict[str, list[float]]

    def probability(self, kind: Column, votes: Column, features: Column) -> Column:
        """Return the predicted positive-class probability, or 0 for a kind not seen in training."""
        coefficients = lit(None).cast("array<double>")
        for name, weights in self.weights.items():
            coefficients = when(kind == name, lit(np.array(weights))).otherwise(
                coefficients
            )
        levels = concat(transform(votes, lambda vote: vote + 1), features)
        terms = transform(
            levels, lambda level, i: coefficients[i * _NUM_FEATURE_LEVELS + level]
        )
        return zeroifnull(
            1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))
        )


def train(
    candidates: DataFrame, reliability_range: tuple[float, float] = RELIABILITY_RANGE
) -> WeakSupervisionModel:
    """Train a model from the columns `kind`, `votes` (values -1 to 1) and `traits` (feature values 0 to 2).

    For each kind, at most 3 ** (number of votes + number of features) rows are collected to the driver.
    """
    model = WeakSupervisionModel({}, {})
    combination_counts = sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    )
    for kind, rows in groupby(combination_counts, key=lambda row: row.kind):
        _, votes, features, counts = map(np.array, zip(*rows))
        reliability, targets = estimate_reliabilities(votes, counts, reliability_range)
        one_hot = np.eye(_NUM_FEATURE_LEVELS)[np.hstack([votes + 1, features])].reshape(
            len(counts), -1
        )
        model.reliabilities[kind] = reliability.tolist()
        model.weights[kind] = _fit_logistic(one_hot, targets, counts).tolist()
    return model
