"""Class-based hierarchical softmax with hashed feature weights.

Each outcome is reached from the root class by a few decisions among ``BRANCHING_FACTOR`` children
(Goodman, 2001). A decision's logits are the children's log priors plus one row of weights per
active feature; the row is selected by hashing the feature with the class (Mikolov et al., 2011).
The number of rows must be a power of two.
"""

from collections import deque
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

BRANCHING_FACTOR = 8

_ODD_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_MAX_LOGIT = 30.0


class ClassTree(NamedTuple):
    """A tree with outcomes as leaves and classes as internal nodes.

    ``shares`` has one row per class with its children's prior probabilities. ``place`` maps each
    node (outcomes first, then classes) to its flat index in ``shares``, or -1 for the root.
    """

    place: np.ndarray
    shares: np.ndarray


class _PathDecisions(NamedTuple):
    """Per decision: token index, weight rows, unnormalized scores, their sum, flat target index."""

    token: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    total: np.ndarray
    chosen: np.ndarray


def build_class_tree(freqs: np.ndarray) -> ClassTree:
    """Build a Huffman tree from positive frequencies, giving frequent outcomes shorter paths."""
    order = np.argsort(freqs, kind="stable")
    outcomes = deque(zip(freqs[order].tolist(), order.tolist()))
    classes = deque()
    num_classes = max(-(-(len(freqs) - 1) // (BRANCHING_FACTOR - 1)), 1)
    slots = np.full(len(freqs) + num_classes, -1, np.int32)
    priors = np.zeros((num_classes, BRANCHING_FACTOR))
    # Only the rarest class can have fewer than BRANCHING_FACTOR children.
    num_children = len(freqs) - (num_classes - 1) * (BRANCHING_FACTOR - 1)
    for class_id in range(num_classes):
        children = []
        for _ in range(num_children):
            use_class = classes and (not outcomes or classes[0] < outcomes[0])
            children.append((classes if use_class else outcomes).popleft())
        priors[class_id, :num_children], child_ids = zip(*children)
        slots[list(child_ids)] = range(
            class_id * BRANCHING_FACTOR, class_id * BRANCHING_FACTOR + num_children
        )
        classes.append((sum(freq for freq, _ in children), len(freqs) + class_id))
        num_children = BRANCHING_FACTOR
    return ClassTree(
        slots, (priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def log_probabilities(
    tree: ClassTree, weights: np.ndarray, outcomes: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each outcome's natural log probability, given its row of 32-bit feature hashes."""
    decisions = _compute_path_decisions(tree, weights, outcomes, features)
    log_probs = np.minimum(
        np.log(decisions.odds.take(decisions.chosen) / decisions.total), 0
    )
    return np.bincount(decisions.token, log_probs, len(outcomes))


def apply_adagrad_step(
    tree: ClassTree,
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    outcomes: np.ndarray,
    features: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place AdaGrad step on the log loss.

    ``grad_sq_sums`` accumulates the squared gradients of each weight row.
    """
    decisions = _compute_path_decisions(tree, weights, outcomes, features)
    gradient = decisions.odds / decisions.total.repeat(BRANCHING_FACTOR).reshape(
        -1, BRANCHING_FACTOR
    )
    gradient.ravel()[decisions.chosen] -= 1
    # The ``add.at`` fast path needs NumPy's built-in dtype instances, which unpickled arrays lack.
    squared_norms = _sum_rows(gradient * gradient).view(np.float32)
    # Scatter-add cost scales with the element count, so pack two weights into one complex number.
    weight_pairs = weights.view(np.complex64).ravel()
    pair_offsets = np.arange(BRANCHING_FACTOR // 2)[:, None]
    gradient = np.ascontiguousarray(gradient.view(np.complex64).T).view(np.float32)
    for rows in decisions.rows:
        np.add.at(grad_sq_sums, rows, squared_norms)
        step = (
            gradient * (-learning_rate / np.sqrt(grad_sq_sums.take(rows))).repeat(2)
        ).view(np.complex64)
        np.add.at(
            weight_pairs,
            (rows * (BRANCHING_FACTOR // 2) + pair_offsets).ravel(),
            step.ravel(),
        )


def _compute_path_decisions(
    tree: ClassTree, weights: np.ndarray, outcomes: np.ndarray, features: np.ndarray
) -> _PathDecisions:
    class_offset = len(tree.place) - len(tree.shares)
    steps = []
    token_indices = np.arange(len(outcomes))
    slots = tree.place.take(outcomes)
    while len(token_indices):
        steps.append((token_indices, slots))
        slots = tree.place.take(slots // BRANCHING_FACTOR + class_offset)
        non_root = np.flatnonzero(slots >= 0)
        token_indices = token_indices.take(non_root)
        slots = slots.take(non_root)
    token_indices, slots = map(np.concatenate, zip(*steps))
    class_ids = slots // BRANCHING_FACTOR

    salt = class_ids.astype(np.uint32) * _ODD_MULTIPLIERS[0]
    hashes = (
        np.ascontiguousarray(features.T).take(token_indices, axis=1) ^ salt
    ) * _ODD_MULTIPLIERS[1]
    rows = (hashes >> 32 - (len(weights) - 1).bit_length()).astype(np.intp)
    scores = reduce(iadd, (weights.take(feature_rows, axis=0) for feature_rows in rows))
    np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
    scores *= tree.shares.take(class_ids, axis=0)
    target_indices = (
        np.arange(len(token_indices)) - class_ids
    ) * BRANCHING_FACTOR + slots
    return _PathDecisions(
        token_indices, rows, scores, _sum_rows(scores), target_indices
    )


def _sum_rows(values: np.ndarray) -> np.ndarray:
    """Sum each row by pairwise addition, which is several times faster than ``sum`` on short rows."""
    sums = values.ravel()
    while len(sums) > len(values):
        sums = sums[::2] + sums[1::2]
    return sums
