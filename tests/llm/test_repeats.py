"""Test repeat detection against a brute-force sliding window, and the BWT merge against a naive suffix sort."""

import hashlib
import os.path
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import bwt, jobs
from purser.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def find_repeats_brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + window_size))
            seen.add(data[start : start + window_size])
        retained_bytes = bytearray(data)
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        yield doc_id, len(data), spans, bytes(retained_bytes)


def normalize_result(result):
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_bwt_merge_returns_suffix_and_lcp_arrays(shards):
    transforms = [
        bwt.transform(
            np.frombuffer(b"".join(shard), np.uint8), np.array(list(map(len, shard)))
        )
        for shard in shards
    ]
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], string_index, offset)
        for string_index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    merged = bwt.merge(transforms, 13)
    assert list(zip(merged.string, merged.offset)) == [
        suffix[1:] for suffix in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert merged.common_prefix.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize(
    "chosen",
    [
        RepeatSettings(),
        RepeatSettings(bucket_bytes=9_000, shards_per_bucket=5, segments_per_anchor=2),
        RepeatSettings(min_bytes=16),
    ],
)
def test_removes_duplicate_windows_and_keeps_first_occurrence(spark, chosen):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 14_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 30),
        passage + passage,
    ]
    texts += [
        f"{generate_text(rng, 9)} {rng.choice([passage, line])} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        passage[:70],
        passage[70:],
    ]
    rows = list(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    result = find_repeats(
        add_conflicting_columns(documents(spark, rows)), chosen
    ).collect()
    assert normalize_result(result) == list(
        find_repeats_brute_force(rows, chosen.min_bytes)
    )


def test_remove_repeats_preserves_columns_and_valid_utf8(spark):
    passage = generate_text(random.Random(2), 40)
    rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, passage),
    ]
    rows += [(None, f"no id: {passage}"), (4, None), (5, ""), (5, "same id")]
    docs = add_conflicting_columns(documents(spark, rows), "kept", "spans")
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [*rows[:2], (2, "new  end"), (None, "no id:"), *rows[5:]]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_job_matches_brute_force_reference(spark, supplied_tables):
    table = pq.read_table(f"{supplied_tables}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_repeats_brute_force(
            zip(table["doc_id"], table["text"]), 100
        )
    ]
    assert_rows_equal(jobs.repeated_passages(spark, supplied_tables), expected)
