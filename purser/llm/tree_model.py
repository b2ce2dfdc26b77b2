"""A tree-structured conditional random field with binary labels and exact sum-product inference.

Each feature has three weights. The first two are the log odds that a node is content given a
non-content or a content parent; they define the potential of the edge to the parent. The third is
a unary weight for the node's own label, scaled by the node's ``mass``. Masses sum to one per tree,
so children cannot dominate their parent's label by count alone.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WEIGHTS_PER_FEATURE = 3

_STEPS = 100
_ADAM_DECAYS = 0.9, 0.99
# Prevents the L2 penalty alone from zeroing the weights of features that are absent from a shard.
_DAMPING = 0.01
# Unary weights are regularized more strongly, so text alone cannot override a container's name.
_L2_PENALTIES = np.array([0.3, 0.3, 5.0])


class Forest:
    """A batch of trees stored as flat node arrays. A root is its own parent and has depth 0.

    Node ``owners[i]`` has feature ``features[i]``. Message passing is vectorized per tree level.
    """

    def __init__(
        self,
        parent: np.ndarray,
        depth: np.ndarray,
        mass: np.ndarray,
        owners: np.ndarray,
        features: np.ndarray,
    ):
        self.parent = parent
        self.depth = depth
        self.mass = mass
        self.owners, self.features = owners, features

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return log potentials by node, parent label and label; roots assume a content parent."""
        scores = np.column_stack(
            [
                np.bincount(self.owners, column[self.features], len(self.parent))
                for column in weights.T
            ]
        )
        potentials = -np.logaddexp(0, scores[:, :2, None] * [1, -1])
        potentials[:, :, 1] += (scores[:, 2] * self.mass)[:, None]
        return potentials

    def marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Return the joint marginals of parent and node labels, shaped like ``potentials``."""
        child_messages = np.zeros((len(self.parent), 2))
        edge_probs = np.empty_like(potentials)
        for level in reversed(self._levels):
            joint = potentials[level] + child_messages[level, None, :]
            message = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            edge_probs[level] = np.exp(joint - message[:, :, None])
            np.add.at(child_messages, self.parent[level], message)
        belief = np.tile([0.0, 1.0], (len(self.parent), 1))
        for level in self._levels:
            edge_probs[level] *= belief[self.parent[level], :, None]
            belief[level] = edge_probs[level].sum(axis=1)
        return edge_probs

    def content_chances(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return self.marginals(self.potentials(weights))[:, :, 1].sum(axis=1)

    def gradient(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient as observed minus expected statistics."""
        residuals = -self.marginals(self.potentials(weights))
        parent_labels = np.where(self.depth > 0, labels[self.parent], 1)
        residuals[np.arange(len(labels)), parent_labels, labels] += 1
        transition_probs = np.exp(self.potentials(weights * [1, 1, 0])[:, :, 1])
        node_grads = [
            *(residuals[:, :, 1] - residuals.sum(axis=2) * transition_probs).T,
            residuals[:, :, 1].sum(axis=1) * self.mass,
        ]
        return np.column_stack(
            [
                np.bincount(self.features, grad[self.owners], len(weights))
                for grad in node_grads
            ]
        )

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])


def improve_weights(
    weights: np.ndarray,
    batches: Sequence[tuple[Forest, np.ndarray]],
    learning_rate: float,
    batch_fraction: float,
) -> None:
    """Update weights in place with Adam to maximize the L2-regularized log-likelihood.

    Each step uses one forest. ``batch_fraction``, its fraction of all labelled trees, scales the
    L2 penalty.
    """
    moments = [np.zeros(weights.shape) for _ in _ADAM_DECAYS]
    for step in range(_STEPS):
        forest, labels = batches[step % len(batches)]
        gradient = (
            forest.gradient(weights, labels) - batch_fraction * _L2_PENALTIES * weights
        )
        for power, (moment, decay) in enumerate(zip(moments, _ADAM_DECAYS), start=1):
            moment += (
                (gradient**power - moment) * (1 - decay) / (1 - decay ** (step + 1))
            )
        weights += (
            learning_rate
            * (1 - step / _STEPS)
            * moments[0]
            / np.sqrt(moments[1] + _DAMPING)
        )
