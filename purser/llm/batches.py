"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 * 2**20
_ROW_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches by row into chunks of about ``size`` bytes of ``column`` to bound memory."""
    for batch in batches:
        byte_lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        chunk_starts = find_run_starts(np.cumsum(byte_lengths + _ROW_BYTES) // size)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on ASCII whitespace. Texts must be non-null."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Strings must be non-null."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(strings)), np.uint64, len(strings)
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of uint64 values."""
    hashes = first * _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(29)
    hashes += second
    hashes *= _GOLDEN_RATIO
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    lengths = np.fromiter(map(len, arrays), np.int64, len(arrays))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_parts(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Split a numeric Arrow list array into NumPy arrays. Null lists become empty arrays."""
    values = pc.list_flatten(lists).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]
