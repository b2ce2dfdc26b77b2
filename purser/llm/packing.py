"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k such pieces fit into a sequence but k + 1 do not, and a sequence of
that class is closed as soon as it has k pieces. Each task packs its own partition in one pass with
one open sequence per class, so packing needs no shuffle or coordination.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.batches import Batches, split_batches
from purser.llm.corpus import text_or_empty
from purser.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder
from purser.workspace import repartition_if_small

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_PIECES_PER_BATCH = 2_048
# Larger chunks have a lower proportion of previously unseen words to encode.
_ENCODE_CHUNK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id (also used for padding) and size class settings.

    Pieces of at most ``capacity / classes`` tokens share one class, packed using next-fit. A piece
    that would leave more than ``max_slack`` tokens of its slot unused is split to exactly fill a
    slot of the next class. Set ``max_slack`` to ``capacity`` to avoid splitting any document that
    fits into a sequence.
    """

    capacity: int = 1_024
    end_id: int = 0
    classes: int = 32
    max_slack: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.classes) < 1 or min(self.end_id, self.max_slack) < 0:
            raise ValueError(f"invalid settings: {self}")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per ``Piece``, with its ``sequence_id`` and ``offset`` in that sequence.

    Pieces in a sequence are contiguous from offset 0. Each document is tokenized and terminated
    with ``end_id``, and every token belongs to exactly one piece. Null or empty text yields only
    the end token. Rows are not deduplicated; document ids, including nulls, are passed through, and
    other columns are ignored. Sequence ids are unique but not consecutive. A retried task produces
    the same sequences.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    sorted_texts = repartition_if_small(texts).sortWithinPartitions("doc_id", "text")
    pack = partial(_pack_partition, TextEncoder(tokenizer_path), settings)
    return sorted_texts.mapInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return each sequence's padded ``ids``, unpadded ``n_tokens`` and piece ``starts``.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    starts = col("pieces.offset").alias("starts")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(
        settings.capacity
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        concatenated,
        padded_length.cast("int") * TOKEN_ID_DTYPE.itemsize,
        lit(_encode_end_token(settings)),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select("sequence_id", padded.alias("ids"), n_tokens, starts)
    )


def compute_piece_lengths(n_tokens: int, settings: PackingSettings) -> Iterator[int]:
    """Yield the piece lengths for a document of ``n_tokens`` tokens."""
    while n_tokens:
        size_class = settings.capacity // n_tokens
        fits_within_slack = (
            size_class
            and settings.capacity // size_class - n_tokens <= settings.max_slack
        )
        length = (
            n_tokens if fits_within_slack else settings.capacity // (size_class + 1)
        )
        yield length
        n_tokens -= length


def pack_harmonic_bins(
    pieces: Iterable[Piece], settings: PackingSettings
) -> Iterator[list[Piece]]:
    """Pack pieces into bins by size class, then repack any open bins using first-fit decreasing."""

    def has_capacity(bin_pieces: list[Piece], piece: Piece) -> bool:
        return (
            sum(other.length for other in bin_pieces) + piece.length
            <= settings.capacity
        )

    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = min(settings.capacity // piece.length, settings.classes)
        if size_class == settings.classes and not has_capacity(
            open_bins[size_class], piece
        ):
            yield open_bins.pop(size_class)
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < settings.classes:
            yield open_bins.pop(size_class)

    mixed_bins = []
    remaining_pieces = [
        piece for bin_pieces in open_bins.values() for piece in bin_pieces
    ]
    for piece in sorted(remaining_pieces, key=lambda piece: -piece.length):
        target_bin = next(
            (
                bin_pieces
                for bin_pieces in mixed_bins
                if has_capacity(bin_pieces, piece)
            ),
            None,
        )
        if target_bin is None:
            mixed_bins.append([piece])
        else:
            target_bin.append(piece)
    yield from mixed_bins


def _pack_partition(
    encoder: TextEncoder, settings: PackingSettings, batches: Batches
) -> Batches:
    bins = pack_harmonic_bins(_split_documents(encoder, settings, batches), settings)
    rows = _assign_sequence_offsets(bins, TaskContext.get().partitionId() << 32)
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)


def _split_documents(
    encoder: TextEncoder, settings: PackingSettings, batches: Batches
) -> Iterator[Piece]:
    end_token = _encode_end_token(settings)
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    for chunk in split_batches(batches, size=_ENCODE_CHUNK_BYTES):
        for doc_id, encoded in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            doc_bytes = encoded.tobytes() + end_token
            n_tokens = len(encoded) + 1
            start = 0
            for length in compute_piece_lengths(n_tokens, settings):
                piece_bytes = doc_bytes[
                    bytes_per_token * start : bytes_per_token * (start + length)
                ]
                yield Piece(doc_id, start, length, piece_bytes, n_tokens)
                start += length


def _assign_sequence_offsets(
    bins: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, bin_pieces in enumerate(bins, first_id):
        offset = 0
        for piece in bin_pieces:
            yield *piece, sequence_id, offset
            offset += piece.length


def _encode_end_token(settings: PackingSettings) -> bytes:
    return np.array(settings.end_id, TOKEN_ID_DTYPE).tobytes()
