"""Multi-string Burrows-Wheeler transforms (BWTs) and BWT merging by interleave refinement.

Each row represents one suffix of one string. Every string has a unique end marker that sorts before
all bytes, so no common prefix extends past the end of a string.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from purser.llm.batches import lengths_to_offsets

END = -1


class MergedSuffixes(NamedTuple):
    """The rows of several BWTs in merged suffix order.

    Each row is the suffix at ``offset`` of ``string`` (indexed across all shards), and shares
    ``common_prefix`` leading bytes with the previous row.
    """

    string: np.ndarray
    offset: np.ndarray
    common_prefix: np.ndarray


def transform(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings: the byte (or ``END``) preceding each sorted suffix."""
    symbols = np.insert(data.astype(np.int16), np.cumsum(lengths), END)
    num_rows = len(symbols)
    rank, depth = _rank_symbols(symbols), 1
    while True:
        # Generalized prefix doubling: pack as many ranks as fit into a single sort key.
        rank_bits = int(rank.max()).bit_length() or 1
        key = rank.astype(np.int64)
        for shift in range(depth, 63 // rank_bits * depth, depth):
            key <<= rank_bits
            key[: max(num_rows - shift, 0)] |= rank[shift:]
        order = np.argsort(key)
        rank = _dense_rank(key, order)
        depth = 63 // rank_bits * depth
        if rank[order[-1]] == num_rows - 1:
            return symbols[order - 1]


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Merge BWTs so that suffixes are sorted by at least their first ``depth`` bytes.

    Following Holt and McMillan (2014), rows are first grouped into blocks by their leading byte,
    and each round refines the blocks using those of later suffixes in the same strings. The
    pointers to those rows are derived from the BWTs alone, and pointer jumping doubles the depth
    each round. Row order within a shard never changes: a round only merges one sorted run per shard.

    Longest common prefix (LCP) lengths below ``depth`` are exact; the rest are at least ``depth``.
    """
    first_symbols, successor = _first_symbols_and_successors(transforms)
    block = _rank_symbols(first_symbols)
    jump = successor
    levels = []
    while not levels or 1 << len(levels) < depth:
        levels.append((block, jump))
        key = block.astype(np.int64) << 32 | block.take(jump)
        interleave = np.argsort(key, kind="stable")
        block = _dense_rank(key, interleave)
        jump = jump.take(jump)

    # Compute LCPs by binary lifting: advance adjacent rows by 2**level if they share a block.
    prev_rows = interleave[:-1]
    curr_rows = interleave[1:]
    lcp = (block[prev_rows] == block[curr_rows]).astype(np.int32)
    for level, (block, jump) in reversed(list(enumerate(levels))):
        same_block = block.take(prev_rows) == block.take(curr_rows)
        lcp += same_block.astype(np.int32) << level
        prev_rows = np.where(same_block, jump.take(prev_rows), prev_rows)
        curr_rows = np.where(same_block, jump.take(curr_rows), curr_rows)
    string_ids, offsets = _locate_suffixes(first_symbols, successor)
    return MergedSuffixes(
        string_ids[interleave], offsets[interleave], np.insert(lcp, 0, 0)
    )


def _first_symbols_and_successors(
    transforms: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and next shorter suffix row. End rows point to themselves."""
    offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
    successor = np.concatenate(
        [
            np.argsort(symbols, kind="stable") + start
            for symbols, start in zip(transforms, offsets)
        ]
    )
    first_symbols = np.concatenate(transforms)[successor]
    end_rows = np.flatnonzero(first_symbols == END)
    successor[end_rows] = end_rows
    return first_symbols, successor


def _locate_suffixes(
    first_symbols: np.ndarray, successor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and offset by traversing all strings backwards at once."""
    non_end_rows = np.flatnonzero(first_symbols != END)
    predecessor = np.full(len(first_symbols), -1)
    predecessor[successor[non_end_rows]] = non_end_rows
    string_ids = np.empty(len(first_symbols), np.int32)
    suffix_lengths = np.empty(len(first_symbols), np.int32)
    rows = np.flatnonzero(first_symbols == END)
    active_ids = np.arange(len(rows))
    lengths = np.empty(len(rows), np.int32)
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], lengths[active_ids] = (
            active_ids,
            steps,
            steps,
        )
        rows = predecessor[rows]
        active_ids = active_ids[rows >= 0]
        rows = rows[rows >= 0]
        steps = steps + 1
    return string_ids, lengths[string_ids] - suffix_lengths


def _rank_symbols(symbols: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(symbols == END)
    ranks = symbols.astype(np.int32) + len(end_positions)
    ranks[end_positions] = np.arange(len(end_positions))
    return ranks


def _dense_rank(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row's key."""
    sorted_keys = key.take(order)
    ranks = np.zeros(len(key), np.int32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks
