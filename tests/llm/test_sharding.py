"""Test shard assignment against a recursive reference split, and the write/read round trip."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from purser.llm import jobs
from purser.llm.corpus import read_corpus_table
from purser.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_rows_equal, to_sorted_tuples


def split(records, max_bytes, prefix=""):
    if sum(size for _, _, size in records) <= max_bytes or len(records) == 1:
        return {doc_id: prefix for doc_id, _, _ in records}
    child_buckets = [
        [row for row in records if row[1][len(prefix)] == bit] for bit in "01"
    ]
    return split(child_buckets[0], max_bytes, f"{prefix}0") | split(
        child_buckets[1], max_bytes, f"{prefix}1"
    )


@pytest.mark.parametrize("limit", [900, 10**9])
def test_splits_only_oversized_buckets(spark, either_plans, limit):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 900,
        *["é" * rng.randint(0, 60) for _ in range(400)],
    ]
    docs = documents(spark, enumerate(texts))
    hashes = dict(docs.select("doc_id", xxhash64("doc_id")).collect())
    sizes = [len((text or "").encode()) for text in texts]
    records = [(n, f"{hashes[n] % 2**64:064b}", size) for n, size in enumerate(sizes)]
    prefixes = split(records, limit)
    sharded_df, directory_df = assign_shards(docs, limit)
    assert_rows_equal(
        sharded_df.select("doc_id", "shard"),
        [(n, f"h{bits}-0") for n, bits in prefixes.items()],
    )
    sizes_by_prefix = defaultdict(list)
    for doc_id, bits in prefixes.items():
        sizes_by_prefix[bits].append(sizes[doc_id])
    assert_rows_equal(
        directory_df,
        [
            (bits, len(bits), len(doc_sizes), sum(doc_sizes))
            for bits, doc_sizes in sizes_by_prefix.items()
        ],
    )


def test_skewed_key_uses_overflow_shards_and_all_rows_round_trip(spark, tmp_path):
    rows = (
        [(7, "copy " * 8)] * 90
        + [(None, f"no id {n}") for n in range(150)]
        + [(None, None)]
    )
    docs = add_conflicting_columns(documents(spark, rows), "shard", "bucket", "path")
    stored_df = write_shards(docs, str(tmp_path), 500).rows
    assert_rows_equal(stored_df.drop("shard"), to_sorted_tuples(docs.drop("shard")))
    shard_sizes = dict(
        stored_df.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
    )
    assert max(size or 0 for size in shard_sizes.values()) <= 500
    assert len(list(tmp_path.glob("*/rows/shard=*/*.parquet"))) == len(shard_sizes)


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df, directory_df = write_shards(documents(spark, []), str(tmp_path))
    assert sharded_df.collect() == directory_df.collect() == []


def test_job_writes_every_document(spark, supplied_tables):
    docs = read_corpus_table(spark, supplied_tables)
    stored_df = jobs.document_shards(spark, supplied_tables).select("doc_id", "n_bytes")
    assert_rows_equal(
        stored_df, to_sorted_tuples(docs.select("doc_id", octet_length("text")))
    )
