"""Test the unigram baseline against reference counts, and the model's normalization and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from purser.llm import jobs
from purser.llm.class_softmax import (
    BRANCHING_FACTOR,
    build_class_tree,
    log_probabilities,
)
from purser.llm.language_model import LanguageModel, ModelSettings
from purser.llm.training import train_round
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_tuples


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


@pytest.mark.parametrize("outcomes", [1, 2, 8, 9, 500])
def test_probabilities_sum_to_one_and_match_prior_with_zero_weights(outcomes):
    rng = np.random.default_rng(outcomes)
    masses = rng.pareto(1, outcomes) + 0.5
    weights = rng.normal(size=(64, BRANCHING_FACTOR)).astype(np.float32)
    context = np.tile(rng.integers(2**32, size=4, dtype=np.uint32), (outcomes, 1))
    tree = build_class_tree(masses)
    outcome_ids = np.arange(outcomes)
    probs = np.exp(log_probabilities(tree, weights, outcome_ids, context))
    assert probs.sum() == pytest.approx(1, rel=1e-5)
    prior = np.exp(log_probabilities(tree, 0 * weights, outcome_ids, context))
    assert prior == pytest.approx(masses / masses.sum(), rel=1e-5)


def test_train_round_averages_shards_weighted_by_example_count(spark):
    def set_weights_to_mean(weights, batches):
        draws = [draw for batch in batches for draw in batch["draw"].to_pylist()]
        weights[:] = sum(draws) / max(len(draws), 1)
        return len(draws)

    examples_df = spark.range(100).toDF("draw")
    assert train_round(
        examples_df, 70, np.ones(5, np.float32), set_weights_to_mean
    ) == pytest.approx([49.5] * 5)


@pytest.mark.parametrize("leaves", [0, 20, 2**18])
def test_base_scores_match_reference_regardless_of_leaf_count(spark, leaves):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 100) for _ in range(20)],
        "one",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 30_000), "never seen"]),
        (3, "one"),
        (None, "ka"),
    ]
    settings = ModelSettings(leaves, rounds=1)
    model = LanguageModel.fit(documents(spark, enumerate(train_texts)), settings)
    scored_df = model.score(
        add_conflicting_columns(documents(spark, rows), "score", "token", "number")
    )
    assert_rows_equal(
        scored_df.drop("score"), reference_unigram_scores(train_texts, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_learns_two_word_context_regardless_of_partitioning(spark):
    rng = random.Random(2)

    def generate_phrases():
        return " ".join(
            f"open{n} {generate_text(rng, 1)} close{n}"
            for n in rng.choices(range(10), k=40)
        )

    docs = documents(spark, [(n, generate_phrases()) for n in range(600)])
    settings = ModelSettings(rounds=2, tokens_per_shard=12_000)
    matched_text = generate_phrases()
    held_out_df = documents(
        spark, enumerate([matched_text, matched_text.replace("close1", "close2")])
    )
    scored_rows = to_sorted_tuples(LanguageModel.fit(docs, settings).score(held_out_df))
    (*_, base_score, score), (*_, mismatched_score) = scored_rows
    assert score > base_score + 60 and score > mismatched_score + 1
    assert_rows_equal(
        LanguageModel.fit(docs.repartition(5), settings).score(held_out_df), scored_rows
    )


def test_save_overwrites_previous_model_and_preserves_scores(spark, tmp_path):
    rng = random.Random(3)
    docs = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *[generate_text(rng, 100) for _ in range(20)]]),
    )
    for train_df in (docs.filter("false"), docs.filter("doc_id % 3 > 0")):
        model = LanguageModel.fit(
            train_df, ModelSettings(leaves=100, hash_bits=10, rounds=1)
        )
        model.save(spark, str(tmp_path))
        loaded = LanguageModel.load(spark, str(tmp_path))
        assert to_sorted_tuples(loaded.score(docs)) == to_sorted_tuples(
            model.score(docs)
        )


def test_handles_empty_training_set(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_job_outperforms_exact_unigram_baseline_on_held_out_documents(
    spark, supplied_tables
):
    table = pq.read_table(f"{supplied_tables}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    result = jobs.language_model_scores(spark, supplied_tables)
    baseline_df = result.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(baseline_df, reference_unigram_scores(train_texts, rows))
    gain_per_token = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert result.filter("held_out").agg(gain_per_token).first()[0] > 0.1
