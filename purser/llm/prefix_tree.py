"""Jaccard similarity join over a bounded number of ordered sets, in one prefix tree traversal."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from purser.llm.batches import lengths_to_offsets, find_run_starts


class SharedElements:
    """Ordered sets restricted to elements found in at least two sets, re-encoded in sorted order.

    Elements unique to one set cannot contribute to an overlap. Dropping them lets sets that differ
    only in such elements share a path in the prefix tree.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[codes]
        elements = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[is_shared]
        self.lengths = np.bincount(set_ids, minlength=len(sets))
        self.paths = [
            elements[start:end]
            for start, end in pairwise(lengths_to_offsets(self.lengths))
        ]
        self.bits = np.zeros(
            (len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.add.at(
            self.bits.ravel(),
            set_ids * self.bits.shape[1] + (elements >> 6),
            _bit_mask(elements),
        )
        self._up_to_word = np.cumsum(
            np.bitwise_count(self.bits), axis=1, dtype=np.int32
        )

    def count_among(self, set_ids: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Count how many of ``elements``, which must be sorted ascending, each set contains."""
        word_starts = find_run_starts(elements >> 6)
        masks = np.bitwise_or.reduceat(_bit_mask(elements), word_starts)
        intersection = self.bits[set_ids[:, None], elements[word_starts] >> 6] & masks
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def count_after(self, set_ids: np.ndarray, element: int) -> np.ndarray:
        """Count the elements greater than ``element`` in each set."""
        word, bit = divmod(element, 64)
        rest_of_word = np.bitwise_count(
            self.bits[set_ids, word] >> np.uint64(bit) >> np.uint64(1)
        )
        return self.lengths[set_ids] - self._up_to_word[set_ids, word] + rest_of_word


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed: np.ndarray,
    probes: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets with the probes that meet the Jaccard threshold, excluding self-matches.

    ``indexed`` and ``probes`` are indices into ``sets``. Sorting the indexed sets forms an implicit
    compressed prefix tree: each node is a range of sets, and its edge is the common prefix of their
    remaining elements. All probes traverse the tree together, so the overlap with a shared prefix
    is computed once per subtree. A probe is pruned when its overlap, plus the shorter of its own
    remainder and that of the longest path, is less than the subtree's smallest set requires.
    """
    shared = SharedElements(sets)
    sizes = shared.sizes
    lengths = shared.lengths
    paths = shared.paths

    def meets_threshold(
        overlap: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + threshold_percent) * overlap >= threshold_percent * (
            sizes[probes] + size
        )

    is_candidate = 100 * lengths >= threshold_percent * sizes
    indexed, probes = indexed[is_candidate[indexed]], probes[is_candidate[probes]]
    tree = np.array(
        sorted(indexed, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    stack = [(tree, 0, probes, np.zeros(len(probes), np.int64))] if len(tree) else []
    while stack:
        subtree, depth, probes, overlap = stack.pop()
        edge = _get_common_prefix(paths[subtree[0]][depth:], paths[subtree[-1]][depth:])
        if len(edge):
            depth += len(edge)
            overlap = overlap + shared.count_among(probes, edge)
            remaining = shared.count_after(probes, int(edge[-1]))
            max_overlap = overlap + np.minimum(
                remaining, lengths[subtree].max() - depth
            )
            can_match = meets_threshold(max_overlap, probes, sizes[subtree].min())
            probes, overlap = probes[can_match], overlap[can_match]
        if not len(probes):
            continue
        n_terminal = np.count_nonzero(lengths[subtree] == depth)
        for set_id in subtree[:n_terminal]:
            yield set_id, probes[
                meets_threshold(overlap, probes, sizes[set_id]) & (probes != set_id)
            ]
        subtree = subtree[n_terminal:]
        child_starts = find_run_starts(
            np.array([paths[set_id][depth] for set_id in subtree])
        )
        for start, end in pairwise([*child_starts, len(subtree)]):
            stack.append((subtree[start:end], depth, probes, overlap))


def _get_common_prefix(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    length = min(len(first), len(last))
    mismatches = np.flatnonzero(first[:length] != last[:length])
    return first[: mismatches[0] if len(mismatches) else length]


def _bit_mask(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements & 63).astype(np.uint64)
