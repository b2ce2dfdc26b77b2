"""Test the output of each pipeline stage on a corpus with known data quality issues."""

import random

import pytest

import corpus_pipeline
from purser.sources.versions import read_published
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(200)]
    passage = generate_text(rng, 60)
    texts_with_passage = [
        f"{generate_text(rng, 100)} {n}{passage}{n} {generate_text(rng, 100)}"
        for n in range(3)
    ]
    duplicate_texts = [clean_texts[0], apply_random_edits(rng, clean_texts[1], 1)]
    low_quality_texts = [*EDGE_CASE_TEXTS, clean_texts[2].replace(" ", "### ")]
    texts = [*clean_texts, *texts_with_passage, *duplicate_texts, *low_quality_texts]
    docs = documents(
        spark, [(n, text, "en", f"src{n % 2 * 19}") for n, text in enumerate(texts)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        read_published(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, trimmed, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[:-1]
    )
    assert sorted(filtered) == list(range(205))
    assert sorted(deduplicated) == list(range(203))
    texts_without_passage = [
        text.replace(passage, "") for text in texts_with_passage[1:]
    ]
    assert [trimmed[n].text for n in sorted(trimmed)] == [
        *clean_texts,
        texts_with_passage[0],
        *texts_without_passage,
    ]
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows.values())
        for rows in (trimmed, mixed)
    )
    assert words_after == pytest.approx(0.8 * words_before, rel=0.02)
    assert {piece.doc_id for piece in pieces} == set(mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(random.Random(2), 50))] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "epoch", "kept")
    result = stage(spark, docs, "")
    assert result.count() > 0
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, documents(spark, []), "").count() == 0
