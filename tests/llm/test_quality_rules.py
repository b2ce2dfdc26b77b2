"""Test quality metrics against a pure-Python reference, and thresholds on groups with different text styles."""

import random
from collections import Counter

import pyarrow.parquet as pq

from purser.llm import jobs
from purser.llm.corpus import read_corpus_table
from purser.llm.quality_rules import COUNT_COLUMNS, assess_quality, filter_by_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    phrase = "a b c d e"
    filler = " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \n \nx\nx\r\nx ",
        "a|b <c> #*$%&",
        "a a a a a a",
        phrase,
    ]
    texts += [
        f"{phrase} {filler} {phrase}",
        f"{phrase} {filler[2:]} {phrase}",
        generate_text(rng, 60_000) * 2,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, filler)]
    result = assess_quality(
        add_conflicting_columns(documents(spark, rows), "words", "kept", "group")
    )
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )


def test_uses_per_group_thresholds_with_fallback_to_parent_groups(spark):
    rng = random.Random(2)

    def generate_code():
        return generate_text(rng, 80).replace(" ", " && ", rng.randint(20, 40))

    rows = [(n, generate_text(rng, 80), "en", None) for n in range(300)]
    rows += [(1000 + n, generate_code(), "c", "repositories") for n in range(60)]
    rows += [
        (2000, generate_code(), "c", "tiny source"),
        (2001, generate_text(rng, 80), None, None),
    ]
    rejected_rows = [
        (3000, generate_code(), "en", None),
        (3001, generate_code(), None, "tiny source"),
    ]
    rejected_rows += [(3002, generate_text(rng, 80).upper(), "en", None)]
    rejected_rows += [
        (3003, generate_text(rng, 80, "abcdefghij klmnopqrst uvwxyzabcd"), "en", None)
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + rejected_rows), "n_words", "kept"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang", "source"), rows)
    rejected_df = assess_quality(docs).filter("NOT kept")
    failed_rules = dict(rejected_df.select("doc_id", "failed_rules").collect())
    assert failed_rules == {
        3000: "symbols",
        3001: "symbols",
        3002: "capitals",
        3003: "word_length",
    }


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_job_matches_reference_and_keeps_clean_documents_without_python_udfs(
    spark, supplied_tables
):
    table = pq.read_table(f"{supplied_tables}/documents.parquet").to_pydict()
    result = jobs.quality_verdicts(spark, supplied_tables)
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in zip(table["doc_id"], table["text"])
    ]
    assert_rows_equal(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    labels = read_corpus_table(spark, supplied_tables, "labels")
    labelled_rows = result.filter("NOT base_failed").join(labels, "doc_id").collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
