"""Estimate the accuracy of weak labelers from their agreement, without ground-truth labels."""

from dataclasses import dataclass

import numpy as np

from ebbtide.llm.ordinal import sigmoid

# The prior's weight is a fixed pseudo-count plus a fraction of the labeler's votes. It scales with
# the data because, at any corpus size, votes alone cannot distinguish a labeler that never overlaps
# with another from random guessing.
PRIOR_COUNT, PRIOR_SHARE = 20, 0.1


@dataclass(frozen=True)
class LabelModel:
    """A model of independent labelers, each with its own accuracy when it does not abstain.

    The class prior is fixed as uniform. If it were also estimated, a labeler that mostly votes
    alone and for one class would reinforce its own accuracy estimate.
    """

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes (-1, 0 or +1)."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    prior_accuracies: np.ndarray,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit labeler accuracies by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` holds the distinct vote patterns and ``counts`` their frequencies. Rows flagged in
    ``known_positive`` are fixed to the positive class. Accuracies are floored at chance (0.5).
    """
    n_votes = counts @ (votes != 0)
    prior_weight = PRIOR_COUNT + PRIOR_SHARE * n_votes
    model = LabelModel(prior_accuracies)
    for _ in range(max_iterations):
        n_positive = counts * np.where(known_positive, 1, model.posterior(votes))
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        accuracies = (n_correct + prior_weight * prior_accuracies) / (
            n_votes + prior_weight
        )
        previous = model
        model = LabelModel(np.maximum(accuracies, 0.5))
        if np.allclose(model.accuracies, previous.accuracies, rtol=0, atol=1e-9):
            break
    return model
