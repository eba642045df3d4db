"""Generative label model that learns the accuracies and correlations of labeling functions (LFs).

Given a text's latent class, the votes form a dependency tree. The tree links the LFs with the
highest mutual information (Chow and Liu, 1968), so that near-duplicate LFs are not counted as
independent evidence. The tree and its conditional probability tables are fitted by expectation
maximization (EM) on the counts of distinct vote patterns. Ground-truth labels are optional.
"""

from dataclasses import dataclass

import numpy as np

from shelfloom.llm.toxicity.voters import CLEAN, TOXIC

N_VOTES = 3

_EM_ITERATIONS = 100
# No tree fits the votes exactly, so upweight labeled rows to keep unlabeled rows from dominating.
_LABELLED_WEIGHT = 10
# Vote pseudocounts (clean, abstain, toxic) for clean and toxic texts. Assumes LFs beat chance.
_VOTE_PRIORS = np.array([[0.9, 0.09, 0.01], [0.6, 0.1, 0.3]])
_CLASS_PRIORS = np.array([0.9, 0.1])


@dataclass(frozen=True)
class LabelModel:
    """Vote model with likelihoods ``tables[class, LF, parent vote, vote]``. A root is its own parent."""

    class_shares: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        min_correlation: float = 0.3,
    ) -> "LabelModel":
        """Fit on distinct rows of ``votes``, their ``counts`` and ``labels`` (NaN if unlabeled).

        LFs are linked only if their absolute within-class correlation reaches ``min_correlation``.
        """
        one_hot_votes = np.eye(N_VOTES)[votes]
        counts = counts * np.where(np.isnan(labels), 1, _LABELLED_WEIGHT)
        p_toxic = np.minimum((votes == TOXIC).sum(axis=1) / 2, 1)
        for _ in range(_EM_ITERATIONS):
            p_toxic = np.where(np.isnan(labels), p_toxic, labels)
            model = cls._maximize(
                one_hot_votes,
                np.stack([1 - p_toxic, p_toxic]) * counts,
                min_correlation,
            )
            p_toxic = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of ``votes``."""
        lf_indices = np.arange(len(self.parents))
        likelihoods = self.tables[:, lf_indices, votes[:, self.parents], votes]
        log_p_clean, log_p_toxic = (
            np.log(likelihoods).sum(axis=2) + np.log(self.class_shares)[:, None]
        )
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))

    @classmethod
    def _maximize(
        cls, one_hot_votes: np.ndarray, weights: np.ndarray, min_correlation: float
    ) -> "LabelModel":
        n_rows, n_lfs, _ = one_hot_votes.shape
        flat_votes = one_hot_votes.reshape(n_rows, n_lfs * N_VOTES)
        class_counts = weights.sum(axis=1)
        class_probs = (class_counts + _CLASS_PRIORS) / (class_counts.sum() + 1)
        marginals = (weights @ flat_votes).reshape(2, n_lfs, N_VOTES) + _VOTE_PRIORS[
            :, None
        ]
        marginals /= (class_counts + 1)[:, None, None]
        # Pairwise arrays are indexed by (class, LF i, LF j, vote i, vote j).
        marginal_product = np.einsum("yia,yjb->yijab", marginals, marginals)
        pair_counts = np.stack(
            [flat_votes.T @ (flat_votes * weight[:, None]) for weight in weights]
        )
        pair_counts = pair_counts.reshape(2, n_lfs, N_VOTES, n_lfs, N_VOTES).transpose(
            0, 1, 3, 2, 4
        )
        joint = (pair_counts + marginal_product) / (class_counts + 1)[
            :, None, None, None, None
        ]

        vote_values = np.arange(N_VOTES)
        covariance = np.einsum(
            "y,yijab,a,b->ij",
            class_probs,
            joint - marginal_product,
            vote_values,
            vote_values,
        )
        stddev = np.sqrt(np.abs(np.diag(covariance))) + 1e-12
        correlations = covariance / np.outer(stddev, stddev)
        mutual_info = np.einsum(
            "y,yijab->ij", class_probs, joint * np.log(joint / marginal_product)
        )
        parents = _maximum_spanning_forest(
            mutual_info * (np.abs(correlations) >= min_correlation)
        )

        lf_indices = np.arange(n_lfs)
        # Smooth each row with one pseudocount that assumes independence. Otherwise a tiny
        # fractional count could make the model treat agreement between LFs as correlated error.
        has_parent = (parents != lf_indices)[:, None, None]
        smoothed_counts = (
            pair_counts[:, parents, lf_indices] * has_parent + marginals[:, :, None]
        )
        p_correct = (
            class_probs[0] * marginals[0, :, CLEAN]
            + class_probs[1] * marginals[1, :, TOXIC]
        )
        p_incorrect = (
            class_probs[0] * marginals[0, :, TOXIC]
            + class_probs[1] * marginals[1, :, CLEAN]
        )
        tables = smoothed_counts / smoothed_counts.sum(axis=3, keepdims=True)
        return cls(
            class_probs,
            parents,
            tables,
            p_correct / (p_correct + p_incorrect),
            correlations,
        )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    unvisited = list(range(len(weights)))
    while unvisited:
        node = max(unvisited, key=best_weights.item)
        unvisited.remove(node)
        for neighbor in unvisited:
            if weights[node, neighbor] > best_weights[neighbor]:
                parents[neighbor], best_weights[neighbor] = (
                    node,
                    weights[node, neighbor],
                )
    return parents
