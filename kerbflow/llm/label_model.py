"""Estimation of labeler reliability from inter-labeler agreement, without ground truth.

Uses the Dawid and Skene (1979) model with one parameter per labeler: votes are conditionally independent given the
true class, and each labeler has its own probability of being correct when it does not abstain.
"""

import numpy as np

from kerbflow.llm.logistic import sigmoid

# Prior probability that a candidate is positive, before any votes.
BASE_RATE = 0.3
# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 200
# The lower bound rules out the label-flipped solution and lets an unopposed vote outweigh the base rate.
_RELIABILITY_RANGE = 0.75, 0.99


def log_odds(probability):
    """Return the logit of a probability or an array of probabilities."""
    return np.log(probability / (1 - probability))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of ``votes`` (1 positive, -1 negative, 0 abstain)."""
    return sigmoid(log_odds(BASE_RATE) + votes @ log_odds(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization, weighting the rows of ``votes`` by ``counts``."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(500):
        p_true = posterior(votes, reliabilities)[:, None]
        correct_votes = (
            counts @ (p_true * (votes > 0) + (1 - p_true) * (votes < 0))
            + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(correct_votes / total_votes, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities
