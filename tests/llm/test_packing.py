"""Test that packed sequences round-trip to the exact token IDs of the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from purser.llm import jobs
from purser.llm.packing import (
    PackingSettings,
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_documents,
)
from purser.llm.tokenization import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"a1 .,'<\n\t\x00\x1c\x85\xa0 　é€😀",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(["left out", *texts])[1:])
        assert [ids.tolist() for ids in encoded] == [
            encode_without_special_tokens(reference, text) for text in texts
        ]

    assert_encodings_match()


def test_size_class_determines_piece_count_per_bin():
    rng = random.Random(1)
    lengths = [
        rng.randint(100 // (k + 1) + 1, 100 // k)
        for k in range(1, 8)
        for _ in range(5 * k)
    ]
    pieces = [Piece(n, 0, length, b"", length) for n, length in enumerate(lengths)]
    rng.shuffle(pieces)
    bins = list(pack_harmonic_bins(pieces, PackingSettings(capacity=100, classes=8)))
    assert len(bins) == 35
    assert all(
        100 // piece.length == len(bin_pieces)
        for bin_pieces in bins
        for piece in bin_pieces
    )


@pytest.mark.parametrize(
    "chosen", [PackingSettings(), PackingSettings(48, 9, 4, max_slack=48)]
)
def test_documents_round_trip_through_packed_sequences(spark, tokenizer, chosen):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, " a" * 1023, " a" * 1024, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randint(1, 400)) for _ in range(200)]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "ids", "offset")
    pieces = pack_documents(docs, tokenizer_path(), chosen)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, chosen).collect()
    }
    reconstructed_ids = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        assert piece.start == len(reconstructed_ids[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    expected = [
        [*encode_without_special_tokens(tokenizer, text), chosen.end_id]
        for text in texts
    ]
    assert reconstructed_ids == dict(enumerate(expected))
    for row in sequences.values():
        padded_length = (
            row.n_tokens if row.n_tokens.bit_count() == 1 else chosen.capacity
        )
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == [chosen.end_id] * (padded_length - row.n_tokens)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)])
    ).collect()
    assert sorted((row.length, row.doc_id) for row in pieces) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]
    assert pack_documents(documents(spark, [])).collect() == []


def test_job_packs_all_tokens_with_low_padding_overhead(
    spark, tokenizer, supplied_tables
):
    table = pq.read_table(f"{supplied_tables}/documents.parquet").to_pydict()
    token_ids = {
        n: [*encode_without_special_tokens(tokenizer, text), 0]
        for n, text in zip(table["doc_id"], table["text"])
    }
    sequence_lengths = defaultdict(int)
    for piece in jobs.packed_pieces(spark, supplied_tables).orderBy("offset").collect():
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 1024
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )
