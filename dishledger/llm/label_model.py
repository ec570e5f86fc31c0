"""Generative label model that combines noisy labelling function votes into class probabilities.

Given the class, each labelling function (LF) fires at its own rate and may depend on one other LF.
The dependencies form the maximum mutual information spanning tree (Chow and Liu, 1968), so
correlated LFs aren't double-counted. The rates and the tree are fitted by expectation-maximisation
(EM) on the counts of distinct vote patterns, whose number doesn't grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weak priors, equivalent to a few documents: the rate at which an LF fires on negatives and on
# positives, and the pseudo-count of each class.
_PRIOR_VOTE_RATES = np.array([0.01, 0.3])
_PRIOR_CLASS_COUNTS = np.array([9.0, 1.0])
_MIN_CORRELATION = 0.25
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Fitted class proportions and class-conditional vote probabilities.

    ``single[c, i, a]`` is P(LF i votes a | class c), and ``joint[c, i, a, j, b]`` is
    P(LF i votes a, LF j votes b | class c).
    """

    class_shares: np.ndarray
    single: np.ndarray
    joint: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: P(positive class | LF fires)."""
        fire_probs = self.class_shares[:, None] * self.single[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, controlling for the class."""
        rates = self.single[:, :, 1]
        class_covariances = (
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.class_shares, class_covariances, axes=1)
        std_devs = np.sqrt(self.class_shares @ (rates * (1 - rates)))
        return covariance / np.outer(std_devs, std_devs)

    @property
    def correlated_pairs(self) -> list[tuple[int, int]]:
        """The dependency tree edges with a correlation of at least ``_MIN_CORRELATION``.

        Weaker edges would let the fit mistake real agreement for correlation in the negative class.
        """
        mutual_info = np.einsum(
            "c,ciajb->ij", self.class_shares, self.joint * self._log_lift
        )
        in_tree = np.arange(len(mutual_info)) == 0
        edges = []
        while not in_tree.all():
            cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
            edges.append(divmod(int(cut_weights.argmax()), len(in_tree)))
            in_tree[edges[-1][1]] = True
        correlations = self.correlations
        return [edge for edge in edges if correlations[edge] >= _MIN_CORRELATION]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of binary votes."""
        log_likelihood = np.log(self.single)[:, np.arange(votes.shape[1]), votes].sum(
            axis=2
        )
        log_joint = np.log(self.class_shares)[:, None] + log_likelihood
        log_lift = self._log_lift
        for i, j in self.correlated_pairs:
            log_joint += log_lift[:, i, votes[:, i], j, votes[:, j]]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def _log_lift(self) -> np.ndarray:
        return np.log(
            self.joint / np.einsum("cia,cjb->ciajb", self.single, self.single)
        )


def fit_label_model(
    votes: np.ndarray, documents: np.ndarray, known: np.ndarray, guess: np.ndarray
) -> LabelModel:
    """Fit the model by EM, where ``documents`` is the document count of each row of ``votes``.

    ``known`` is each row's class, or NaN if unlabelled; ``guess`` is the initial posterior for the
    unlabelled rows. To anchor the classes, labelled documents are upweighted so that their total
    weight is at least that of the unlabelled ones.
    """
    is_labelled = ~np.isnan(known)
    label_weight = max(
        documents[~is_labelled].sum() / max(documents[is_labelled].sum(), 1), 1
    )
    weights = documents * np.where(is_labelled, label_weight, 1)
    posterior = np.where(is_labelled, known, guess)
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(
            votes, weights * np.stack([1 - posterior, posterior])
        )
        posterior, previous = (
            np.where(is_labelled, known, model.posterior(votes)),
            posterior,
        )
        if np.allclose(posterior, previous, atol=1e-5):
            break
    return model


def _estimate_parameters(votes: np.ndarray, class_weights: np.ndarray) -> LabelModel:
    one_hot_votes = np.eye(2)[votes]
    priors = np.stack([1 - _PRIOR_VOTE_RATES, _PRIOR_VOTE_RATES], axis=1)
    totals = class_weights.sum(axis=1) + _PRIOR_CLASS_COUNTS
    marginal, joint = [], []
    for weights, prior, prior_count, total in zip(
        class_weights, priors, _PRIOR_CLASS_COUNTS, totals
    ):
        rows = np.concatenate([one_hot_votes, np.tile(prior, (1, votes.shape[1], 1))])
        weighted = rows * np.append(weights, prior_count)[:, None, None] / total
        marginal.append(weighted.sum(axis=0))
        joint.append(np.tensordot(weighted, rows, axes=(0, 0)))
    return LabelModel(totals / totals.sum(), np.stack(marginal), np.stack(joint))
