"""Token ids by a tokenizer of the ``tokenizers`` library, encoding each distinct word only once."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from purser.llm.batches import (
    split_batches,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_SPACE_BYTE = 0x20
# In UTF-8, all white space beyond ASCII starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_CALL = 128


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode`` without added special tokens, truncation or padding.

    No token of a byte-level tokenizer reaches across the start of a space that a visible character
    follows, or from a letter into a full stop or comma. Texts are cut there, and each distinct part
    is encoded once per batch. Tokenizers of any other kind get whole texts.
    """

    def __init__(self, path: str | None = None):
        """Read a tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._token_bytes = self._opens_word = None
        parts = json.loads(self._definition)
        if _splits_at_spaces(parts):
            added = {
                token["id"]: token["content"].encode()
                for token in parts["added_tokens"]
            }
            tokens = {
                number: token for token, number in parts["model"]["vocab"].items()
            } | added
            self._token_bytes = np.zeros(max(tokens) + 1, np.int32)
            self._token_bytes[list(tokens)] = list(map(len, tokens.values()))
            self._opens_word = np.arange(256) > _SPACE_BYTE
            self._opens_word[
                _UNICODE_SPACE_LEAD_BYTES + [token[0] for token in added.values()]
            ] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of one or more texts; none may be null."""
        if self._token_bytes is None:
            yield from map(self._encode_whole, texts.to_pylist())
            return
        some_texts = split_batches([pa.record_batch({"text": texts})])
        words, counts = zip(
            *[self._cut_into_words(chunk["text"]) for chunk in some_texts]
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, first_id = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = np.diff(first_id)
        for start, end in pairwise(lengths_to_offsets(np.concatenate(counts)).tolist()):
            yield ids[
                concat_ranges(first_id[codes[start:end]], lengths[codes[start:end]])
            ]

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and how many each text has."""
        data, offsets = get_bytes_and_offsets(texts)
        begins = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        begins[spaces] = self._opens_word[data[1:][spaces]]
        begins[offsets - 1] = False
        before_stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        begins[before_stops + 1] = _IS_LETTER[data[before_stops]]
        begins[offsets] = True
        cuts = np.flatnonzero(begins).astype(np.int32)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
        return words, np.diff(np.searchsorted(cuts, offsets))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where those of each word start.

        Many words go into one call, and their ids are told apart by the bytes they stand for.
        """
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        padded = np.append(data, np.uint8(0))
        joins = (padded[starts] == _SPACE_BYTE) & self._opens_word[padded[starts + 1]]
        joins &= np.diff(offsets) > 1
        joins[::_WORDS_PER_CALL] = False
        calls = pairwise([*starts[~joins].tolist(), len(data)])
        parts = [
            self._encode_whole(data[start:end].tobytes().decode())
            for start, end in calls
        ]
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *parts])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; a thread pool of the tokenizer's own would take those of others.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _splits_at_spaces(parts: dict) -> bool:
    splitter = parts["pre_tokenizer"] or {}
    return (
        parts["normalizer"] is None
        and parts["model"]["type"] == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(" .,") & set(token["content"])
            for token in parts["added_tokens"]
        )
    )
