"""A generative label model for weak supervision with noisy voters (Ratner et al., 2016).

Given the latent label, each voter (labelling function) flags a text with its own probability, which
may also depend on one other voter. These dependencies form a forest of the strongest correlations
(Chow and Liu, 1968), so redundant voters are not double-counted. The rates and the forest are
estimated jointly by expectation maximisation, using only the text count for each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from starmart.llm.logistic import sigmoid

MAX_STEPS = 200
TOLERANCE = 1e-6
# Pseudocount added to each outcome to keep every rate away from 0 and 1.
SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``rates[label, voter, vote]`` is P(flag | label, parent's vote).

    An independent voter has parent -1, whose vote is always 0. ``precision`` and ``recall`` are
    per-voter estimates, and ``dependence`` is the conditional mutual information of each pair of
    voters given the label, in nats.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precision: np.ndarray
    recall: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
    ) -> "LabelModel":
        """Fit to ``unlabelled_counts`` and ``labelled_counts[label]`` for each row of ``votes``."""
        # Initialise so that each flag halves P(label = 0), then blend in the labelled counts.
        posterior = (labelled_counts[1] + 1 - 0.5 ** votes.sum(axis=1)) / (
            labelled_counts.sum(axis=0) + 1
        )
        for _ in range(MAX_STEPS):
            model = cls._estimate(
                votes,
                labelled_counts
                + unlabelled_counts * np.array([1 - posterior, posterior]),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(self.parents, votes)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _estimate(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run the M-step, given expected text counts ``counts[label]`` for each row of votes."""
        totals = counts.sum(axis=1) + 2 * SMOOTHING
        flag_counts = counts @ votes + SMOOTHING
        dependence = (
            sum(_mutual_information(votes, class_counts) for class_counts in counts)
            / totals.sum()
        )
        # An edge must justify its two extra parameters under the Bayesian information criterion.
        parents = _maximum_spanning_forest(
            dependence, np.log1p(totals.sum()) / totals.sum()
        )
        parent_masks = [_parent_votes(parents, votes) == vote for vote in (0, 1)]
        rates = [
            (counts @ (votes * mask) + SMOOTHING) / (counts @ mask + 2 * SMOOTHING)
            for mask in parent_masks
        ]
        precision_recall = (
            flag_counts[1] / flag_counts.sum(axis=0),
            flag_counts[1] / totals[1],
        )
        return cls(
            totals[1] / totals.sum(),
            parents,
            np.dstack(rates),
            *precision_recall,
            dependence
        )


def _parent_votes(parents: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _mutual_information(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the mutual information of every pair of voters, scaled by the number of texts."""
    indicators = (1.0 - votes, votes)
    joint = (
        np.array([[(a.T * counts) @ b for b in indicators] for a in indicators]) + 1e-12
    )
    expected = (
        joint.sum(0, keepdims=True) * joint.sum(1, keepdims=True) / joint.sum((0, 1))
    )
    return (joint * np.log(joint / expected)).sum((0, 1))


def _maximum_spanning_forest(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the edges above ``threshold``."""
    parents = np.full(len(weights), -1)
    best_weight = np.full(len(weights), threshold)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weight[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weight)
        parents[improved], best_weight[improved] = node, weights[node][improved]
    return parents
