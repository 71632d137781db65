"""A tree-structured conditional random field (CRF) over a page's DOM.

Each node is boilerplate, content, or a frame: an element that contains the article but is not part of it. A pairwise
potential links each node's state to its parent's, and is log-linear in the node's features. An upward and a downward
pass of sum-product message passing give the exact marginals of all nodes. The same two passes give the gradient of
the likelihood of labelled pages.

Messages are down-weighted so that a node's children and their descendants together influence its state no more than
two children would. Otherwise a long comment thread would outweigh the features that identify it as comments, and a
model trained on short pages would generalise poorly to long ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.extraction.forest import Forest

pickle_module_by_value(__name__)

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
# Scale up the shared weights so that they are regularised less than the parent-specific ones.
_COMMON = 1.5
_FULL_VOTES = 2


@dataclass(frozen=True)
class TreeModel:
    """A trained CRF, with weights indexed as ``weights[parent_state, node_state, feature]``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        is_content: np.ndarray,
        l2_reg: float = 0.1,
        steps: int = 120,
    ) -> TreeModel:
        """Fit the model by maximising the L2-regularised log-likelihood of pages with labelled content blocks."""
        features, num_features = forest.features()
        # Deduplicate nodes by features and vote weight, so potentials and gradients are computed once per pattern.
        patterns, pattern_ids = np.unique(
            np.vstack([features, _vote_weights(forest)]), axis=1, return_inverse=True
        )
        features, vote_weights = patterns[:-1].astype(int), patterns[-1]
        states = derive_state_labels(forest, is_content)
        observed = np.zeros((len(STATES), len(STATES), len(states)))
        observed[
            np.where(forest.is_root, FRAME, states[forest.parent]),
            states,
            np.arange(len(states)),
        ] = 1
        observed = _sum_by(pattern_ids, observed, len(vote_weights))

        def unpack_weights(params: np.ndarray) -> np.ndarray:
            """Build the weight tensor. One table is shared by all parent states, so learning transfers between them."""
            tables = params.reshape(len(STATES) + 1, len(STATES), num_features)
            return tables[:-1] + _COMMON * tables[-1]

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            potentials, correction_grad = _log_potentials(
                unpack_weights(params), features, vote_weights
            )
            log_z, pair_marginals = sum_product(
                forest, potentials.take(pattern_ids, axis=2)
            )
            residuals = (
                _sum_by(pattern_ids, pair_marginals, len(vote_weights)) - observed
            )
            residuals -= correction_grad * residuals.sum(axis=1, keepdims=True)
            weight_grad = sum(_sum_by(row, residuals, num_features) for row in features)
            gradient = np.append(weight_grad, _COMMON * weight_grad.sum(axis=0))
            return (
                log_z - (potentials * observed).sum() + l2_reg * params @ params / 2,
                gradient + l2_reg * params,
            )

        return cls(
            unpack_weights(
                _minimize_lbfgs(
                    compute_loss,
                    np.zeros((len(STATES) + 1) * len(STATES) * num_features),
                    steps,
                )
            )
        )

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        potentials, _ = _log_potentials(
            self.weights, forest.features()[0], _vote_weights(forest)
        )
        return sum_product(forest, potentials)[1][:, CONTENT].sum(axis=0)


def sum_product(forest: Forest, potentials: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the log partition function and the joint marginals of each node and its parent.

    ``potentials[parent_state, node_state, node]`` are in log space. A root is treated as the child of a frame.
    """
    incoming = np.zeros(potentials.shape[1:])
    conditionals = []
    for level in reversed(forest.levels):
        message, conditional = _logsumexp_and_softmax(
            potentials.take(level, axis=2) + incoming.take(level, axis=1)
        )
        conditionals.append(conditional)
        for state in STATES:
            np.add.at(incoming[state], forest.parent[level], message[state])
    log_z = message[FRAME].sum()

    marginals = np.zeros_like(incoming)
    pair_marginals = np.empty_like(potentials)
    marginals[FRAME] = 1
    for level in forest.levels:
        joint = (
            conditionals.pop() * marginals.take(forest.parent[level], axis=1)[:, None]
        )
        pair_marginals[:, :, level], marginals[:, level] = joint, joint.sum(axis=0)
    return log_z, pair_marginals


def derive_state_labels(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Derive node states. Content covers the paths from the innermost element enclosing all content to each block."""
    counts = forest.totals(is_content)
    has_all_content = (
        (counts == counts[forest.root])
        & (counts > 0)
        & ~forest.is_text
        & ~forest.is_root
    )
    states = np.where(counts > 0, CONTENT, BOILERPLATE)
    states[forest.parent[has_all_content]] = FRAME
    return states


def _vote_weights(forest: Forest) -> np.ndarray:
    """Return the factor that scales each node's influence on its parent."""
    sibling_counts = np.bincount(forest.parent, ~forest.is_root)[forest.parent]
    vote_weights = _FULL_VOTES / np.maximum(
        _FULL_VOTES, sibling_counts * ~forest.is_root
    )
    for level in forest.levels[1:]:
        vote_weights[level] *= vote_weights[forest.parent[level]]
    return vote_weights


def _log_potentials(
    weights: np.ndarray, features: np.ndarray, vote_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log potentials corrected for each node's vote weight, and the gradient of the correction term."""
    scores = sum(weights.take(row, axis=2) for row in features)
    message, conditional = _logsumexp_and_softmax(scores)
    return (
        scores - (1 - vote_weights) * message[:, None],
        (1 - vote_weights) * conditional,
    )


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-sum-exp and the softmax along the node state axis."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    total = exp_scores.sum(axis=1, keepdims=True)
    return (max_scores + np.log(total))[:, 0], exp_scores / total


def _sum_by(group_ids: np.ndarray, tables: np.ndarray, num_groups: int) -> np.ndarray:
    return np.array(
        [[np.bincount(group_ids, cell, num_groups) for cell in row] for row in tables]
    )


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= max(1, np.linalg.norm(gradient))
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history = [*history[-19:], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial
    return params
