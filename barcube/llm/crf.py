"""A linear-chain conditional random field that tags each word as inside or outside a span.

The probability of tags y is proportional to exp(sum of e[t] * y[t] + coupling * y[t-1] * y[t]), where
e[t] sums the weights of word t's features. With two tags this covers every transition matrix, since
its other entries fold into the bias. See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barcube.llm.arrays import chain, mix64
from barcube.llm.optimize import minimize
from barcube.llm.text import Words

FEATURE_BITS = 20
_PREFIX_LENGTHS = range(3, 9)
_MAX_SCORE = 60
_CONVERGENCE_TOLERANCE = 1e-9
# A feature that never occurs inside a span needs at least this many occurrences to get a weight.
_MIN_OUTSIDE_COUNT = 5


@dataclass(frozen=True)
class Posterior:
    inside: np.ndarray
    """The marginal probability that each word is inside a span."""
    log_partition: float
    adjacent: float
    """The expected number of adjacent word pairs with both words inside a span."""


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, coupling: float
) -> Posterior:
    """Compute marginals for a batch of concatenated sequences. `has_prev` is false for the first word of each."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    transition = np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    has_next = np.roll(has_prev, -1)
    forward = odds * _messages(odds, has_prev, transition)
    backward = _messages(odds[::-1], has_next[::-1], transition)[::-1]
    marginal_odds = forward * backward
    current_odds = forward[:-1]
    next_odds = (odds * backward * has_prev)[1:]
    joint_odds = transition * current_odds * next_odds
    expected_pairs = (joint_odds / (1 + current_odds + next_odds + joint_odds)).sum()
    return Posterior(
        marginal_odds / (1 + marginal_odds), np.log1p(forward).sum(), expected_pairs
    )


def _messages(odds: np.ndarray, has_prev: np.ndarray, transition: float) -> np.ndarray:
    """Compute forward messages: the factor by which the earlier words in a sequence scale each word's odds.

    The recurrence is applied to all words at once, then reapplied wherever the predecessor's message changed.
    A word's influence decays geometrically, so this converges in a few iterations for any text length.
    """
    prev_odds = np.roll(odds, 1) * has_prev
    messages = (1 + transition * prev_odds) / (1 + prev_odds)
    has_next = np.roll(has_prev, -1)
    changed = np.flatnonzero(
        has_next
        & (np.abs(messages - 1) * odds * max(1, transition) > _CONVERGENCE_TOLERANCE)
    )
    while len(changed):
        prev_odds = odds[changed] * messages[changed]
        next_idx = changed + 1
        updated = (1 + transition * prev_odds) / (1 + prev_odds)
        changed = next_idx[
            has_next[next_idx]
            & (np.abs(updated - messages[next_idx]) > _CONVERGENCE_TOLERANCE * updated)
        ]
        messages[next_idx] = updated
    return messages


def spelling_features(words: Words, indices: np.ndarray) -> np.ndarray:
    """Hash the words at `indices` and their prefixes: one row per feature type, with 0 where a word is too short."""
    starts = words.starts[indices]
    lengths = words.lengths[indices]
    prefix_hashes = np.ones(len(indices), np.uint64)
    rows = [words.hashes[indices]]
    for length in range(1, _PREFIX_LENGTHS.stop):
        prefix_hashes = chain(
            prefix_hashes,
            words.characters.folded.take(starts + length - 1, mode="clip"),
        )
        if length in _PREFIX_LENGTHS:
            rows.append(mix64(prefix_hashes) * (lengths >= length))
    return np.stack(rows)


@dataclass(frozen=True)
class _Features:
    """Weight indices of the spelling features (per distinct word) and bigram features (per word occurrence)."""

    spelling: np.ndarray
    word_numbers: np.ndarray
    context: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _Features:
        distinct_idx, word_ids = words.vocabulary()
        feature_hashes = spelling_features(words, distinct_idx), words.pair_hashes()
        spelling, context = (
            (hashes >> 64 - FEATURE_BITS).view(np.int64) for hashes in feature_hashes
        )
        return cls(spelling, word_ids, context)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return (
            weights[self.spelling].sum(axis=0, dtype=float)[self.word_numbers]
            + weights[self.context]
        )

    def totals(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature, sum the per-word `values` over the words that have it."""
        word_sums = np.tile(np.bincount(self.word_numbers, values), len(self.spelling))
        return np.bincount(self.spelling.ravel(), word_sums, n_features) + np.bincount(
            self.context, values, n_features
        )


@dataclass(frozen=True)
class Tagger:
    weights: np.ndarray
    """Indexed by feature hash. Index 0 represents a missing feature."""
    bias: float
    coupling: float

    @classmethod
    def untrained(cls) -> Tagger:
        """Return a tagger that never predicts a span."""
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), -_MAX_SCORE, 0.0)

    def marginals(self, words: Words) -> np.ndarray:
        scores = _Features.of(words).scores(self.weights) + self.bias
        return forward_backward(scores, words.has_predecessor(), self.coupling).inside


def fit_tagger(
    words: Words, labels: np.ndarray, l2_penalty: float = 0.3, max_steps: int = 30
) -> Tagger:
    """Fit a tagger by maximizing the L2-regularized conditional likelihood of one boolean label per word."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    features, has_prev = _Features.of(words), words.has_predecessor()
    counts, inside_counts = (
        features.totals(values, len(weights))
        for values in (np.ones(len(words)), labels)
    )
    selected = np.flatnonzero((inside_counts > 0) | (counts >= _MIN_OUTSIDE_COUNT))
    selected = selected[selected > 0]
    index_map = np.full(len(weights), len(selected))
    index_map[selected] = np.arange(len(selected))
    features = _Features(
        index_map[features.spelling], features.word_numbers, index_map[features.context]
    )
    observed_pairs = np.count_nonzero(labels[:-1] & labels[1:] & has_prev[1:])

    # Diagonal preconditioning: scale down frequent features to even out the curvature.
    prior = (labels.sum() + 1) / (len(labels) + 2)
    curvature = [
        *(prior * counts[selected] + inside_counts[selected] / 10),
        labels.sum(),
        observed_pairs + labels.sum() * prior,
    ]
    scales = 1 / np.sqrt(l2_penalty + np.array(curvature) / 10)

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        bias, coupling = params[-2:]
        scores = features.scores(np.append(params[:-2], 0)) + bias
        posterior = forward_backward(scores, has_prev, coupling)
        residuals = posterior.inside - labels
        gradient = np.append(
            features.totals(residuals, len(selected) + 1)[:-1],
            [residuals.sum(), posterior.adjacent - observed_pairs],
        )
        params[-2] = 0
        loss = (
            posterior.log_partition
            - scores[labels].clip(max=_MAX_SCORE).sum()
            - coupling * observed_pairs
        )
        return (
            loss + l2_penalty * (params @ params) / 2,
            (gradient + l2_penalty * params) * scales,
        )

    initial_params = np.append(
        np.zeros(len(selected)), [np.log(prior / (1 - prior)), 0]
    )
    fitted_params = minimize(objective, initial_params / scales, max_steps) * scales
    weights[selected] = fitted_params[:-2]
    return Tagger(weights, float(fitted_params[-2]), float(fitted_params[-1]))
