"""Estimate voter accuracies from their agreement alone (Dawid and Skene, 1979).

Each voter emits 1 (positive), -1 (negative) or 0 (abstain). Voters have individual accuracies and
are assumed conditionally independent given the true label. Only the frequency of each vote pattern
matters, so Spark aggregates the patterns over all rows, and the model is fitted on that table,
whose size is bounded by the number of possible patterns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pseudo-count given to the initial estimates, which stabilises the fit on small datasets.
_PRIOR_VOTES = 20

# Cap accuracy so that no single voter can override all the others.
_MAX_ACCURACY = 0.995

# A voter's accuracy on the positive and negative classes: (sensitivity, specificity).
Accuracy = tuple[float, float]


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of the positive class, and each voter's accuracy."""

    prior: float
    accuracies: Mapping[str, Accuracy]

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return each row's positive-class posterior. Votes must be ordered like ``accuracies``."""
        pos_weights, neg_weights = self._weights()
        return sigmoid(
            logit(self.prior) + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights
        )

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the positive-class posterior as a column expression."""
        log_odds = F.lit(float(logit(self.prior)))
        for name, pos_weight, neg_weight in zip(
            self.accuracies, *self._weights().tolist()
        ):
            log_odds += F.array(F.lit(neg_weight), F.lit(0.0), F.lit(pos_weight))[
                votes[name] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _weights(self) -> np.ndarray:
        """Return log-odds weights for positive and negative votes, zero if worse than chance."""
        tpr, tnr = np.array(list(self.accuracies.values())).T
        return np.log([tpr / (1 - tnr), (1 - tpr) / tnr]) * (tpr + tnr > 1)


def fit_label_model(
    votes: Sequence[Sequence[int]],
    counts: Sequence[int],
    initial: LabelModel,
    balanced: bool = False,
    tolerance: float = 1e-7,
    max_iterations: int = 5_000,
) -> LabelModel:
    """Fit by expectation-maximisation, starting from the ``initial`` model.

    ``counts`` is the frequency of each row of ``votes``. A voter that always abstains keeps its
    initial accuracy. A ``balanced`` fit holds the prior fixed and gives each voter one accuracy for
    both classes, which is required to estimate voters that only ever vote for one class.
    """
    votes = np.array(votes, np.int8).reshape(len(counts), len(initial.accuracies))
    # Rows with fewer than two votes carry no information about agreement.
    counts = np.array(counts, float) * (np.count_nonzero(votes, axis=1) > 1)
    initial_accuracies = np.array(list(initial.accuracies.values())).T
    model, fitted = initial, initial_accuracies
    for _ in range(max_iterations):
        positives = counts * model.probabilities(votes)
        correct = np.array(
            [positives @ (votes > 0), (counts - positives) @ (votes < 0)]
        )
        total = np.array([positives, counts - positives]) @ (votes != 0)
        prior = (positives.sum() + _PRIOR_VOTES * initial.prior) / (
            counts.sum() + _PRIOR_VOTES
        )
        if balanced:
            correct = correct.sum(axis=0)
            total = total.sum(axis=0)
            prior = initial.prior
        previous = fitted
        fitted = (
            (correct + _PRIOR_VOTES * initial_accuracies) / (total + _PRIOR_VOTES)
        ).clip(1 - _MAX_ACCURACY, _MAX_ACCURACY)
        model = LabelModel(
            float(prior), dict(zip(initial.accuracies, zip(*fitted.tolist())))
        )
        if np.abs(fitted - previous).max() < tolerance:
            break
    return model


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds."""
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2
