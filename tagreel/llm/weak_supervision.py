"""Weak supervision from labeling function votes, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Spark counts the candidates for each combination of votes and features. These counts are sufficient statistics
of bounded size, so the label model and the classifier are fitted on all candidates regardless of dataset size.
"""

import numpy as np

# Prior reliability of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Probability that a candidate is positive when all labeling functions abstain.
NO_VOTE_PRIOR = 0.05
# Regularization strength, which keeps the classifier close to the label model where data is sparse.
L2_PENALTY = 2.0
TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeling function's votes using expectation-maximization.

    ``votes`` has one column per function, holding 1, -1 or 0 (abstain); ``counts`` is the candidate count per row.
    Rows with fewer than two votes are uninformative and are ignored. Estimates are floored at chance level (0.5).
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    delta = np.inf
    while delta > TOLERANCE:
        posterior = sigmoid(votes @ logit(reliabilities))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        updated = np.maximum(
            (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY)
            / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
        )
        reliabilities, delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, given its votes."""
    return np.where(
        votes.any(axis=1), sigmoid(votes @ logit(reliabilities)), NO_VOTE_PRIOR
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using damped Newton steps, regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + L2_PENALTY / 2 * ((weights - prior) ** 2).sum()
        )

    weights = prior
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + L2_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights) and np.abs(step).max() > TOLERANCE:
            step /= 2
        if np.abs(step).max() <= TOLERANCE:
            return weights
        weights = weights - step
