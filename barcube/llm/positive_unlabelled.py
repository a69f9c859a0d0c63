"""A logistic classifier trained on the full set of positive and unlabelled examples (PU learning).

Given the class prior p, the negative risk can be estimated without negative examples: it is the risk of
classifying the unlabelled examples as negative, minus p times the risk of classifying the positives as negative.
Overfitting drives this difference below zero, so it is clamped at zero. See Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

Every step is a Spark aggregation. Only sums about the size of the Hessian are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import summarize
from barcube.llm.arrays import sigmoid
from barcube.sources.scratch import materialize_with_metrics

_PRIOR_RANGE = (0.001, 0.999)
_SCORE_BINS = 2000
_MAX_PASSES = 100
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Classifier:
    weights: np.ndarray
    """The bias, followed by one weight per feature."""
    prior: float
    """The fraction of unlabelled examples that are positive."""

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.weights[0] + (features * self.weights[1:]).sum(axis=1))


@dataclass(frozen=True)
class _Moments:
    """The mean loss of classifying a set of examples as negative, its derivatives, and the feature means."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    mean: np.ndarray


def fit_classifier(
    examples: DataFrame, width: int, prior: float | None = None
) -> Classifier:
    """Fit a classifier by minimizing the non-negative risk.

    Each row of `examples` holds a `features` vector of length `width`, scaled to roughly unit range, and its
    `positives` and `unlabelled` counts. `prior` is estimated if not provided. If either set is empty, the classes
    can't be separated and everything is classified as positive. Raises RuntimeError if the fit doesn't converge.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the class prior must lie between 0 and 1")
    examples, metrics = materialize_with_metrics(
        examples, positives="sum(positives)", unlabelled="sum(unlabelled)"
    )
    if not metrics["positives"] or not metrics["unlabelled"]:
        return _constant_classifier(_PRIOR_RANGE[1], width)
    penalty = 1e-4 + 0.1 / metrics["positives"]
    prior = prior or _estimate_prior(examples, width, penalty)
    return Classifier(
        _minimize_risk(examples, _constant_classifier(prior, width), penalty), prior
    )


def _constant_classifier(prior: float, width: int) -> Classifier:
    return Classifier(np.append(math.log(prior / (1 - prior)), np.zeros(width)), prior)


def _estimate_prior(examples: DataFrame, width: int, penalty: float) -> float:
    """Estimate the prior by best-bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

    Examples are ranked by a linear discriminant between the two sets. Above a high enough score threshold all
    are positive, so the fraction of unlabelled examples above it is the prior times the fraction of positives.
    The threshold is chosen to minimize the upper confidence bound of this ratio.
    """
    positive, unlabelled = _compute_moments(examples, np.zeros(width + 1))
    second_moments = 4 * unlabelled.hessian + (10 * penalty) * np.diag(
        [0] + [1] * width
    )
    direction = np.linalg.solve(second_moments, positive.mean - unlabelled.mean)[1:]
    direction /= np.abs(direction).sum() or 1
    score_expr = " + ".join(
        f"features[{i}] * {weight:e}" for i, weight in enumerate(direction)
    )
    bins = summarize(
        examples,
        [f"floor(tanh({score_expr}) * {_SCORE_BINS // 2}) AS bin"],
        positives="sum(positives)",
        unlabelled="sum(unlabelled)",
    )
    tail_counts = np.array(sorted(bins.collect(), reverse=True))[:, 1:].cumsum(axis=0)
    positive_fraction, unlabelled_fraction = (tail_counts / tail_counts[-1])[
        tail_counts[:, 0] > 0
    ].T
    confidence_margin = 0.01 + np.sqrt(math.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((unlabelled_fraction + confidence_margin) / positive_fraction)
    return float(
        np.clip(
            unlabelled_fraction[best_bin] / positive_fraction[best_bin], *_PRIOR_RANGE
        )
    )


def _minimize_risk(
    examples: DataFrame, start: Classifier, penalty: float
) -> np.ndarray:
    """Minimize positive risk + max(0, negative risk) + L2 penalty using Newton's method.

    With the logistic loss, this is the maximum of two convex functions. Each step weights the negative
    risk by a Lagrange `multiplier` in [0, 1], chosen to keep that risk non-negative to first order.
    """
    prior, weights = start.prior, start.weights
    ridge = penalty * np.diag([1e-3] + [1] * (len(weights) - 1))
    best_risk = math.inf
    step = np.zeros(len(weights))
    multiplier = 1.0
    for _ in range(_MAX_PASSES):
        trial = weights + step
        positive, unlabelled = _compute_moments(examples, trial)
        negative_risk = unlabelled.loss - prior * positive.loss
        risk = (
            prior * (positive.loss - positive.mean @ trial)
            + max(0, negative_risk)
            + trial @ ridge @ trial / 2
        )
        if risk > best_risk + _TOLERANCE:
            step /= 2
            continue
        best_risk, weights = risk, trial

        gradient = prior * (positive.gradient - positive.mean) + ridge @ weights
        negative_gradient = unlabelled.gradient - prior * positive.gradient
        hessian = (
            (1 - multiplier) * prior * positive.hessian
            + multiplier * unlabelled.hessian
            + ridge
        )
        base_step, negative_risk_step = np.linalg.solve(
            hessian, -np.column_stack([gradient, negative_gradient])
        ).T
        max_decrease = max(-(negative_gradient @ negative_risk_step), 1e-300)
        multiplier = (
            min(max(negative_risk + negative_gradient @ base_step, 0), max_decrease)
            / max_decrease
        )
        step = base_step + multiplier * negative_risk_step
        if step @ hessian @ step < _TOLERANCE:
            return weights
    raise RuntimeError(
        f"the risk has not settled in {_MAX_PASSES} passes; are the features of about unit range?"
    )


def _compute_moments(examples: DataFrame, weights: np.ndarray) -> list[_Moments]:
    """Compute the moments of the positive and the unlabelled examples in a single pass."""
    size = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.ones((len(batch), size))
            features[:, 1:] = (
                batch["features"].flatten().to_numpy().reshape(len(batch), size - 1)
            )
            logits = features @ weights
            losses = np.logaddexp(0, logits)
            probs = sigmoid(logits)
            sums = []
            for counts in (
                batch["positives"].to_numpy(),
                batch["unlabelled"].to_numpy(),
            ):
                hessian = (features.T * (counts * probs * (1 - probs))) @ features
                sums += [
                    [counts @ losses],
                    (counts * probs) @ features,
                    hessian.ravel(),
                    counts @ features,
                ]
            values = np.concatenate(sums)
            yield pa.record_batch({"entry": np.arange(len(values)), "value": values})

    sums = summarize(
        examples.mapInArrow(compute_partial_sums, "entry long, value double"),
        ["entry"],
        value="sum(value)",
    )
    moments = []
    for values in np.array([value for _, value in sorted(sums.collect())]).reshape(
        2, -1
    ):
        loss, gradient, hessian, mean = np.split(
            values / values[-size], [1, 1 + size, len(values) - size]
        )
        moments.append(_Moments(loss[0], gradient, hessian.reshape(size, size), mean))
    return moments
