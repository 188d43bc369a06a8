"""Positive-unlabelled (PU) logistic regression, trained on the full dataset.

With class prior p, the risk on the unobserved negatives is the loss of labelling all examples negative, minus p times
the loss of labelling the known positives negative. This estimator is unbiased, but a model can drive it below zero,
so it is clipped at zero (Kiryo et al., NeurIPS 2017). Each training step is one pass over the examples in which each
task reduces its rows to a few small matrices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, lit

_RIDGE = 3e-4
_SAMPLING_NOISE_RIDGE = 30
_CONVERGENCE_TOLERANCE = 1e-5
_STEP_SIZES = np.array([1, 1 / 2, 1 / 4, 1 / 16, 1 / 64])
_SCORE_BINS = 1000


@dataclass(frozen=True)
class LinearModel:
    """A logistic model: the feature `weights` followed by the intercept, and the class `prior` used to fit them."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability, or null if the features are null."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights[:-1])),
            lit(self.weights[-1]),
        )
        return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class _Loss:
    """The mean logistic loss of labelling `count` examples negative at given weights, and their feature means."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray
    mean: np.ndarray
    count: float


@dataclass(frozen=True)
class _Risk:
    """A local approximation of the objective `smooth + max(0, clipped)` around given weights."""

    smooth: float
    smooth_gradient: np.ndarray
    clipped: float
    clipped_gradient: np.ndarray
    curvature: np.ndarray


type _Objective = Callable[[np.ndarray, _Loss, _Loss], _Risk]


def _loss_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margin = x @ weights
    loss = np.logaddexp(0, margin)
    probs = np.exp(margin - loss)
    return np.concatenate(
        [
            [loss.sum()],
            probs @ x,
            ((x.T * (probs * (1 - probs))) @ x).ravel(),
            x.sum(axis=0),
        ]
    )


def _partition_loss_sums(
    batches: Iterator[pa.RecordBatch], candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        features = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), candidates.shape[1] - 1)
        )
        x = np.column_stack([features, np.ones(len(batch))])
        positives = x[batch["positive"].to_numpy(zero_copy_only=False)]
        total += np.array(
            [
                [_loss_sums(positives, weights), _loss_sums(x, weights)]
                for weights in candidates
            ]
        )
    if np.ndim(total):
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _compute_losses(examples: DataFrame, candidates: np.ndarray) -> list[list[_Loss]]:
    """Aggregate per-partition sums into the losses on the positives and on all examples, for each weight vector."""
    partial_sums = examples.mapInArrow(
        partial(_partition_loss_sums, candidates=candidates), "cell long, value double"
    )
    _, totals = np.array(sorted(partial_sums.groupBy("cell").sum("value").collect())).T
    n_candidates, n_weights = candidates.shape

    def to_mean_loss(sums: np.ndarray) -> _Loss:
        value, gradient, hessian, mean = np.split(
            sums / sums[-1], [1, 1 + n_weights, -n_weights]
        )
        return _Loss(
            value[0], gradient, hessian.reshape(n_weights, n_weights), mean, sums[-1]
        )

    return [
        list(map(to_mean_loss, pair)) for pair in totals.reshape(n_candidates, 2, -1)
    ]


def _compute_risk(
    weights: np.ndarray,
    positives: _Loss,
    everything: _Loss,
    share: float,
    discount: float,
) -> _Risk:
    """Compute the PU risk. `share` weights the positives' positive-label loss; `discount` corrects the negative risk."""
    return _Risk(
        smooth=share * (positives.value - positives.mean @ weights),
        smooth_gradient=share * (positives.gradient - positives.mean),
        clipped=everything.value - discount * positives.value,
        clipped_gradient=everything.gradient - discount * positives.gradient,
        curvature=everything.curvature + (share - discount) * positives.curvature,
    )


def _newton_step(risk: _Risk, weights: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the step that minimises the local risk approximation, reducing the clipped term no further than zero."""
    inv_hessian = np.linalg.pinv(risk.curvature + np.diag(ridge), hermitian=True)
    smooth_step = -inv_hessian @ (risk.smooth_gradient + ridge * weights)
    clipped_step = -inv_hessian @ risk.clipped_gradient
    remaining = risk.clipped + risk.clipped_gradient @ smooth_step
    decrease = -risk.clipped_gradient @ clipped_step
    return smooth_step + np.clip(remaining / max(decrease, 1e-300), 0, 1) * clipped_step


def _ridge_penalties(positives: _Loss, everything: _Loss) -> np.ndarray:
    """Compute per-weight L2 penalties from the losses at zero, where the Hessian holds the features' second moments.

    A small set of known positives has the most sampling noise in features with high variance among positives. Those
    features are penalised more until the set is large enough, while features that vary only among negatives are not.
    """
    positive_var, overall_var = (
        4 * np.diag(loss.curvature) - loss.mean**2 for loss in (positives, everything)
    )
    return (
        _RIDGE * overall_var
        + _SAMPLING_NOISE_RIDGE / positives.count * positive_var
        + 1e-9
    )


def _minimise(examples: DataFrame, n_weights: int, objective: _Objective) -> np.ndarray:
    """Run damped Newton steps from zero. Each pass evaluates the loss and its derivatives at several step sizes.

    Iteration stops once the improvement is below the tolerance, which is guaranteed because the risk is non-negative.
    """
    weights = np.zeros(n_weights)
    positive_loss, overall_loss = _compute_losses(examples, weights[None])[0]
    ridge, risk = _ridge_penalties(positive_loss, overall_loss), objective(
        weights, positive_loss, overall_loss
    )

    def penalised_risk(weights: np.ndarray, risk: _Risk) -> float:
        return risk.smooth + max(0, risk.clipped) + ridge @ weights**2 / 2

    while True:
        candidates = weights + np.outer(_STEP_SIZES, _newton_step(risk, weights, ridge))
        trials = [
            (w, objective(w, *losses))
            for w, losses in zip(candidates, _compute_losses(examples, candidates))
        ]
        previous_risk = penalised_risk(weights, risk)
        weights, risk = min(
            [(weights, risk), *trials], key=lambda state: penalised_risk(*state)
        )
        if penalised_risk(weights, risk) > previous_risk - _CONVERGENCE_TOLERANCE:
            return weights


def estimate_prior(examples: DataFrame, dimensions: int) -> float:
    """Estimate the fraction of positive examples using best-bin estimation (Garg et al., NeurIPS 2021).

    A model trained to separate known positives from all examples ranks the negatives lowest. For a threshold above
    them, the prior is the fraction of all examples that reach it divided by the fraction of known positives that do.
    The threshold with the lowest upper confidence bound is used.
    """
    ranker = LinearModel(
        tuple(
            _minimise(
                examples, dimensions + 1, partial(_compute_risk, share=1, discount=0)
            ).tolist()
        ),
        0.5,
    )
    score_bin = floor(ranker.probability(col("features")) * _SCORE_BINS).alias("level")
    bins = sorted(
        examples.groupBy(score_bin).agg(count_if("positive"), F.count("*")).collect(),
        reverse=True,
    )
    tail_counts = np.cumsum(np.array(bins)[:, 1:], axis=0)
    error_margin = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    positive_fraction, overall_fraction = (
        tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
    ).T
    best_bin = np.argmin((overall_fraction + error_margin) / positive_fraction)
    return float(min(1, overall_fraction[best_bin] / positive_fraction[best_bin]))


def fit(
    examples: DataFrame, dimensions: int, prior: float | None = None
) -> LinearModel:
    """Fit a model on the columns `features` (an array of length `dimensions`) and `positive` (true for known positives).

    All rows form the unlabelled sample, and the known positives should be representative of all positives. The prior
    is estimated if not provided. With no known positives, the model predicts 0.5 for every example.
    """
    examples = examples.select("features", "positive")
    if examples.filter("positive").isEmpty():
        return LinearModel((0.0,) * (dimensions + 1), 0.5)
    prior = estimate_prior(examples, dimensions) if prior is None else prior
    weights = _minimise(
        examples, dimensions + 1, partial(_compute_risk, share=prior, discount=prior)
    )
    return LinearModel(tuple(weights.tolist()), prior)
