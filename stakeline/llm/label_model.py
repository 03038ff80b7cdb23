"""A generative label model that estimates P(label = 1) from noisy labeling function (LF) votes.

The label is latent. Given the label, each LF fires with its own probability, which may also depend
on one parent LF so that correlated LFs are not double-counted. The dependencies form the forest
with maximum mutual information (Chow and Liu, 1968). Expectation maximization (EM) jointly
estimates the forest and the probabilities from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

from stakeline.llm.training import sigmoid

# Prior probability that an LF fires, given label 0 and label 1 respectively.
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])
_LIKELIHOOD_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Arrays are indexed by labeling function (LF)."""

    prevalence: float
    parents: np.ndarray
    """Index of each LF's parent, or -1 if it has none."""
    firing: np.ndarray
    """Firing probability, indexed by label, LF and parent vote."""
    accuracies: np.ndarray
    """Probability of label 1 given that the LF fires."""
    correlations: np.ndarray
    """Pairwise residual correlations between LFs after conditioning on the label."""

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes with label 0 and with label 1."""
        parent_votes = (votes[:, self.parents] & (self.parents >= 0)).astype(int)
        firing_probs = self.firing[:, np.arange(len(self.parents)), parent_votes]
        log_likelihood = np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(
            axis=2
        )
        return log_likelihood + np.log([[1 - self.prevalence], [self.prevalence]])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_prob_neg, log_prob_pos = self.log_joint(votes)
        return sigmoid(log_prob_pos - log_prob_neg)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to votes weighted by ``counts`` until the penalized likelihood converges.

    ``labels`` holds each row's true label, or NaN if unlabelled. All rows may be unlabelled. A
    spurious dependency can persist by explaining correlation that is due to the label, so the
    weakest edge is pruned for as long as doing so improves the fit.
    """
    is_pruned = np.zeros((votes.shape[1],) * 2, bool)
    model, score = _run_em(
        votes, counts, labels, 1 - 0.99 * 0.6 ** votes.sum(axis=1), is_pruned
    )
    while len(children := np.flatnonzero(model.parents >= 0)):
        child = children[
            np.abs(model.correlations[children, model.parents[children]]).argmin()
        ]
        is_pruned[child, model.parents[child]] = is_pruned[
            model.parents[child], child
        ] = True
        pruned_model, pruned_score = _run_em(
            votes, counts, labels, model.posterior(votes), is_pruned
        )
        if pruned_score <= score:
            break
        model, score = pruned_model, pruned_score
    return model


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    posterior: np.ndarray,
    is_pruned: np.ndarray,
) -> tuple[LabelModel, float]:
    """Run EM from an initial P(label = 1) and return the model and its penalized log likelihood."""
    is_unlabelled = np.isnan(labels)
    best_score = -np.inf
    while True:
        posterior = np.where(is_unlabelled, posterior, labels)
        model = _m_step(votes, counts * np.array([1 - posterior, posterior]), is_pruned)
        log_prob_neg, log_prob_pos = model.log_joint(votes)
        log_prob_labelled = np.where(labels == 1, log_prob_pos, log_prob_neg)
        score = counts @ np.where(
            is_unlabelled, np.logaddexp(log_prob_neg, log_prob_pos), log_prob_labelled
        )
        score -= _bic_edge_penalty(counts.sum()) * np.count_nonzero(model.parents >= 0)
        if score - best_score <= _LIKELIHOOD_TOLERANCE * counts.sum():
            return model, score
        best_score = score
        posterior = sigmoid(log_prob_pos - log_prob_neg)


def _m_step(
    votes: np.ndarray, weights: np.ndarray, is_pruned: np.ndarray
) -> LabelModel:
    """Estimate the model from ``weights``, each row's expected counts for label 0 and label 1."""
    lf_indices = np.arange(votes.shape[1])
    one_hot_votes = np.stack([~votes, votes], axis=2).astype(float)
    joint_counts = np.einsum(
        "lr,ria,rjb->lijab", weights, one_hot_votes, one_hot_votes, optimize=True
    )
    marginal_counts = np.einsum("lr,ria->lia", weights, one_hot_votes)
    class_counts = weights.sum(axis=1)
    expected_counts = np.einsum(
        "lia,ljb,l->lijab", marginal_counts, marginal_counts, 1 / (class_counts + 1e-12)
    )

    mutual_info = (
        joint_counts * np.log((joint_counts + 1e-12) / (expected_counts + 1e-12))
    ).sum(axis=(0, 3, 4))
    parents = _maximum_spanning_forest(
        np.where(is_pruned, 0, mutual_info - _bic_edge_penalty(class_counts.sum()))
    )
    root_counts = np.stack([marginal_counts, np.zeros_like(marginal_counts)], axis=2)
    conditional_counts = np.where(
        (parents >= 0)[:, None, None], joint_counts[:, parents, lf_indices], root_counts
    )
    marginal_rates = (marginal_counts[..., 1] + _PRIOR_FIRING_RATES[:, None]) / (
        class_counts[:, None] + 1
    )

    covariances = (joint_counts - expected_counts)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return LabelModel(
        prevalence=(class_counts[1] + 0.5) / (class_counts.sum() + 2),
        parents=parents,
        firing=(conditional_counts[..., 1] + marginal_rates[..., None])
        / (conditional_counts.sum(axis=3) + 1),
        accuracies=(marginal_counts[1, :, 1] + 0.5)
        / (marginal_counts[..., 1].sum(axis=0) + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _bic_edge_penalty(num_rows: float) -> float:
    """Return the log likelihood gain an edge requires under the Bayesian information criterion."""
    return np.log(num_rows + np.e)


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest over edges with positive gain."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_gains, -np.inf).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (gains[node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[node, is_better]
    return parents
