"""A generative model of noisy, correlated labeling functions (LFs), fitted to vote pattern counts.

Each vote depends on the latent class, and each LF may also depend on one parent LF. The dependency
structure is learned as the tree that maximizes conditional mutual information (Chow and Liu, 1968),
so that correlated LFs are not double-counted. The model is fitted by expectation maximization (EM).
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 50
# Pseudo-count that smooths a rate towards its prior when there are few observations.
_PRIOR_DOCUMENTS = 1.0
# Prior probability that an LF votes 1 on a clean and on a toxic document.
_PRIOR_RATES = np.array([[0.01], [0.3]])


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of labeling function votes.

    ``rates[y, lf]`` is the probability that an LF votes 1 in class y, which reflects its accuracy.
    ``given[y, v, lf]`` is that probability conditioned on the LF's entry in ``parents`` voting v.
    The first LF is the root of the tree and is its own parent.
    """

    prevalence: float
    rates: np.ndarray
    parents: np.ndarray
    given: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to patterns of 0/1 ``votes``, each seen ``counts`` times. Unknown ``labels`` are NaN.

        Labeled patterns anchor the classes, so their total weight is at least that of the unlabeled
        ones. Unlabeled patterns are initialized to class 1 if several LFs vote 1. Correlated LFs
        can make that a poor initialization, so several vote thresholds are tried and the model with
        the highest likelihood is returned.
        """
        is_labeled = ~np.isnan(labels)
        n_labeled = counts[is_labeled].sum()
        n_unlabeled = counts[~is_labeled].sum()
        unlabeled_weight = (
            min(n_labeled / n_unlabeled, 1) if n_labeled and n_unlabeled else 1
        )
        weights = counts * np.where(is_labeled, 1, unlabeled_weight)

        def run_em(p_toxic: np.ndarray) -> "LabelModel":
            for _ in range(_ITERATIONS):
                p_toxic = np.where(is_labeled, labels, p_toxic)
                model = cls._most_likely(
                    votes, np.stack([1 - p_toxic, p_toxic]) * weights
                )
                p_toxic = model.posterior(votes)
            return model

        def log_likelihood(model: "LabelModel") -> float:
            log_clean, log_toxic = model._log_joint(votes)
            log_labeled = np.where(labels == 1, log_toxic, log_clean)
            return weights @ np.where(
                is_labeled, log_labeled, np.logaddexp(log_clean, log_toxic)
            )

        return max(
            (run_em(votes.sum(axis=1) >= n) for n in (2, 3, 4)), key=log_likelihood
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        log_clean, log_toxic = self._log_joint(votes)
        return sigmoid(log_toxic - log_clean)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(len(self.parents))
        p_positive = self.given[:, votes[:, self.parents].astype(int), lf_indices]
        log_priors = np.log([[1 - self.prevalence], [self.prevalence]])
        return log_priors + np.log(np.where(votes, p_positive, 1 - p_positive)).sum(
            axis=2
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step, given the expected count ``weights[y, p]`` of pattern p in class y."""
        totals = weights.sum(axis=1)
        rates = _smoothed_rate(weights @ votes, totals[:, None], _PRIOR_RATES)
        one_hot = np.stack([1 - votes, votes])
        # joint[y, a, b, i, j]: weighted count of class y documents where LF i votes a and j votes b.
        joint = np.array(
            [[[(a.T * w) @ b for b in one_hot] for a in one_hot] for w in weights]
        )
        marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
            axis=1, keepdims=True
        )
        lift = (joint * totals.reshape(2, 1, 1, 1, 1) + 1e-12) / (
            marginal_product + 1e-12
        )
        parents = _maximum_spanning_tree((joint * np.log(lift)).sum(axis=(0, 1, 2)))
        parent_joint = joint[:, :, :, parents, np.arange(len(parents))]
        cond_rates = _smoothed_rate(
            parent_joint[:, :, 1], parent_joint.sum(axis=2), rates[:, None]
        )
        cond_rates[:, :, 0] = rates[:, :1]
        return cls(
            float(_smoothed_rate(totals[1], totals.sum(), 0.1)),
            rates,
            parents,
            cond_rates,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _smoothed_rate(successes, trials, prior_rate):
    return (successes + _PRIOR_DOCUMENTS * prior_rate) / (trials + _PRIOR_DOCUMENTS)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
