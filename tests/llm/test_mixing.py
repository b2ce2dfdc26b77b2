"""Test quotas against hand-computed values, and sampling against a sequential pass over the epochs."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from purser.llm import jobs
from purser.llm.corpus import build_document_key
from purser.llm.mixing import MixtureSettings, count_words, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, to_sorted_tuples

RECIPE = MixtureSettings(
    domain_of_source={"small": "web", "large": "web", "library": "books"},
    domain_weights={"web": 3.0, "books": 1.0, "other": 0.0},
    max_epochs=1,
)
AVAILABLE_TOKENS = {
    ("en", "small"): 100,
    ("en", "large"): 1000,
    ("de", "large"): 2000,
    ("en", "library"): 5000,
}


@pytest.mark.parametrize(
    "budget, quotas",
    [
        pytest.param(400, [75, 75, 150, 100], id="no shortage"),
        pytest.param(2000, [100, 650, 750, 500], id="the sibling source makes up"),
        pytest.param(4000, [100, 1000, 1900, 1000], id="then the sibling language"),
        pytest.param(6000, [100, 1000, 2000, 2900], id="and last the other domain"),
        pytest.param(9000, [100, 1000, 2000, 5000], id="everything runs dry"),
    ],
)
def test_reallocates_unfilled_quota_to_siblings_before_ancestors(spark, budget, quotas):
    strata = [
        stratum
        for stratum, tokens in AVAILABLE_TOKENS.items()
        for _ in range(tokens // 25)
    ]
    strata.append(("en", "spam"))
    docs = documents(
        spark, [(n, "word " * 25, *stratum) for n, stratum in enumerate(strata)]
    )
    mixture = mix_sources(docs, replace(RECIPE, budget_tokens=budget))
    expected = [(*stratum, quota) for stratum, quota in zip(AVAILABLE_TOKENS, quotas)]
    assert_rows_equal(mixture.quotas.select("lang", "source", "quota"), expected)
    assert_rows_equal(
        mixture.rows.groupBy("lang", "source").agg(F.sum(count_words())), expected
    )


def test_selects_shuffled_prefix_closest_to_each_stratum_quota(spark, either_plans):
    rng = random.Random(1)
    sources = ["large"] * 300 + ["small"] * 25 + ["tiny"] * 2
    rows = [
        (n, generate_text(rng, rng.randint(1, 40)), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    settings = MixtureSettings(budget_tokens=3_001, seed=7)
    mixture = mix_sources(docs, settings)
    quotas = dict(mixture.quotas.select("source", "quota").collect())
    assert sum(quotas.values()) == 3_001

    expected, cumulative_tokens = [], Counter()
    for epoch in range(settings.max_epochs):
        sampling_hash = xxhash64(lit(7), lit(epoch).cast("long"), *build_document_key())
        for row in docs.orderBy(shiftrightunsigned(sampling_hash, 1)).collect():
            num_tokens = len(split_words(row.text))
            if cumulative_tokens[row.source] + num_tokens / 2 < quotas[row.source]:
                expected.append((row.doc_id, epoch))
            cumulative_tokens[row.source] += num_tokens
    assert_rows_equal(mixture.rows.select("doc_id", "epoch"), expected)


def test_preserves_edge_case_rows(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "en", None),
        (50, "twice", None, "x"),
        (50, "twice", None, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "domain", "size", "epoch")
    mixed_df = mix_sources(
        docs, MixtureSettings(budget_share=2.0, max_epochs=2), epoch_column=None
    ).rows
    assert_rows_equal(mixed_df, to_sorted_tuples(docs) * 2)


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), RECIPE).rows.collect() == []
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert mix_sources(docs, MixtureSettings(budget_tokens=0)).rows.collect() == []


def test_job_token_shares_match_domain_weights(spark, large_tables):
    mixed_df = jobs.source_mixture(spark, large_tables)
    tokens_by_domain = dict(mixed_df.groupBy("domain").agg(F.sum("n_tokens")).collect())
    shares = {
        domain: 10 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(jobs.RECIPE.domain_weights, abs=0.05)
