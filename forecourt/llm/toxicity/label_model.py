"""A generative label model, fitted to vote pattern counts by expectation maximisation.

Votes are conditioned on a latent class, clean or toxic. Labelling functions (LFs) that share terms
are correlated even within a class, so assuming independence would double-count their evidence. Each
LF therefore also depends on its parent in the tree that maximises mutual information given the
class (Chow and Liu, 1968).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# Weight, in texts, of the prior that smooths per-class vote rates towards the corpus-wide rates.
PRIOR_PSEUDOCOUNT = 1.0


def unpack_vote_bitmasks(bitmasks: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one column per labelling function."""
    return bitmasks[:, None] >> np.arange(num_lfs) & 1


def _mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    joint = pair_counts / pair_counts.sum(axis=(0, 3, 4), keepdims=True)
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    class_probs = joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint * class_probs / marginal_product)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. Root node 0 is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured generative model of labelling function votes.

    ``pairs[class, i, j, a, b]`` counts the texts of a class on which LF i votes a and LF j votes b.
    """

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote patterns weighted by ``counts``. Missing labels are NaN."""
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        marginals = (np.tensordot(counts, one_hot, 1) + 0.5) / (counts.sum() + 1)
        prior = PRIOR_PSEUDOCOUNT * np.einsum("ia,jb->ijab", marginals, marginals)
        is_unlabelled = np.isnan(labels)
        toxic_probs = np.where(is_unlabelled, 1 - 0.6 ** votes.sum(axis=1), labels)
        for _ in range(MAX_ITERATIONS):
            class_counts = np.stack([1 - toxic_probs, toxic_probs]) * counts
            pair_counts = prior + np.einsum(
                "cn,nia,njb->cijab", class_counts, one_hot, one_hot, optimize=True
            )
            model = cls(
                pair_counts, _maximum_spanning_tree(_mutual_information(pair_counts))
            )
            prev_probs = toxic_probs
            toxic_probs = np.where(is_unlabelled, model.posterior(votes), labels)
            if np.abs(toxic_probs - prev_probs).max(initial=0) < TOLERANCE:
                break
        return model

    def _singles(self) -> np.ndarray:
        return self.pairs[:, :, 0].sum(axis=3)

    def toxic_share(self) -> float:
        """Return the estimated fraction of texts that are toxic."""
        return float(self._singles()[1, 0].sum() / self._singles()[:, 0].sum())

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy on clean and on toxic texts."""
        rates = self._singles() / self._singles().sum(axis=2, keepdims=True)
        return np.column_stack([rates[0, :, 0], rates[1, :, 1]])

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of the labelling functions, conditioned on the class."""
        class_counts = self._singles()[:, 0].sum(axis=1)
        positives = self._singles()[:, :, 1]
        expected = (
            positives[:, :, None] * positives[:, None, :] / class_counts[:, None, None]
        )
        covariance = (self.pairs[..., 1, 1] - expected).sum(axis=0)
        np.fill_diagonal(
            covariance,
            (positives * (1 - positives / class_counts[:, None])).sum(axis=0),
        )
        stddev = np.sqrt(covariance.diagonal())
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        log_joint = np.log(self._singles()[:, 0, votes[:, 0]])
        for child, parent in enumerate(self.parents[1:], start=1):
            pair_counts = self.pairs[:, parent, child]
            conditional_probs = pair_counts / pair_counts.sum(axis=2, keepdims=True)
            log_joint += np.log(conditional_probs[:, votes[:, parent], votes[:, child]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))
