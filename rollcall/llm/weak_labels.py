"""Weak supervision: train a PII span classifier from noisy votes, without manual labels.

Candidates with the same kind, votes and traits are interchangeable, so the label model and the
classifier are both fitted on counts per pattern. The number of patterns is bounded regardless of
corpus size.
"""

from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import sigmoid
from rollcall.llm.logistic import SparseRows, fit_logistic

# Priors: the accuracy of the regex, gazetteer and context labelers, the strength of that prior
# as a pseudo-count of votes, and the probability that a candidate is PII when all labelers abstain.
_PRIOR_ACCURACY = np.array([0.95, 0.8, 0.85])
_PRIOR_VOTES = 20
_NO_VOTE_PRIOR = 0.05

# Assume every labeler is clearly better than chance, which also prevents label switching.
_ACCURACY_BOUNDS = (0.7, 0.995)
_TOLERANCE = 1e-7
_L2_PENALTY = 0.02


class VotePatterns(NamedTuple):
    """The kind index, votes in {-1, 0, 1}, binary traits and frequency of each pattern."""

    kinds: np.ndarray
    votes: np.ndarray
    traits: np.ndarray
    counts: np.ndarray


def estimate_reliabilities(
    patterns: VotePatterns, num_kinds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy per kind and the probability that each pattern is PII.

    Uses expectation-maximisation (Dawid and Skene, 1979) with one accuracy per labeler and equal
    class priors. Only candidates with at least two votes contribute to the accuracy estimates.
    """
    has_vote = patterns.votes != 0
    weights = has_vote * (patterns.counts * (has_vote.sum(axis=1) > 1))[:, None]
    kind_one_hot = np.eye(num_kinds)[patterns.kinds].T
    accuracy = np.tile(_PRIOR_ACCURACY, (num_kinds, 1))
    while True:
        log_odds = np.log(accuracy / (1 - accuracy))[patterns.kinds] * patterns.votes
        p_pii = sigmoid(log_odds.sum(axis=1))
        p_correct = np.where(patterns.votes > 0, p_pii[:, None], 1 - p_pii[:, None])
        expected_correct = (
            kind_one_hot @ (weights * p_correct) + _PRIOR_VOTES * _PRIOR_ACCURACY
        )
        new_accuracy = np.clip(
            expected_correct / (kind_one_hot @ weights + _PRIOR_VOTES),
            *_ACCURACY_BOUNDS
        )
        if np.abs(new_accuracy - accuracy).max() < _TOLERANCE:
            return new_accuracy, np.where(has_vote.any(axis=1), p_pii, _NO_VOTE_PRIOR)
        accuracy = new_accuracy


def fit_span_classifier(
    patterns: VotePatterns, soft_labels: np.ndarray, num_kinds: int
) -> np.ndarray:
    """Fit per-kind logistic weights for the intercept, votes and traits to the soft labels.

    Each weight is the sum of a shared and a kind-specific component. Pattern counts use add-one
    smoothing, so the classifier also follows the soft labels for unseen vote combinations.
    """
    design_matrix = np.column_stack(
        [np.ones(len(soft_labels)), patterns.votes, patterns.traits]
    )
    num_features = design_matrix.shape[1]
    row, column = np.nonzero(design_matrix)
    kind_column = (patterns.kinds[row] + 1) * num_features + column
    features = SparseRows(
        np.tile(row, 2),
        np.append(column, kind_column),
        np.tile(design_matrix[row, column], 2),
    )
    num_weights = (num_kinds + 1) * num_features
    weights, intercept = fit_logistic(
        features, num_weights, soft_labels, patterns.counts + 1, _L2_PENALTY
    )
    shared_weights, *kind_weights = weights.reshape(-1, num_features)
    shared_weights[0] += intercept
    return shared_weights + np.array(kind_weights)
