"""Test message passing against brute-force enumeration, and main-text extraction on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import jobs
from purser.llm.dom import parse_page
from purser.llm.extraction import (
    Extractor,
    TrainingDataSettings,
    generate_labelled_pages,
)
from purser.llm.tree_model import Forest
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal

# All pages and their text are synthetic test data.
FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of dredging, to the relief of all crews."
SECOND_PARAGRAPH = "Larger vessels may now berth at any tide, although the north quay stays closed until May."
COMMENT_TEXT = "I have sailed from there for twenty years and never saw the channel kept in good order. "
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>At last.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Harbour reopens\n\n{FIRST_PARAGRAPH}\n\nAt last.\n\n{SECOND_PARAGRAPH}"
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Gazette</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}<footer>Filed under ports</footer></article>
        <section id="comments"><h2>Comments</h2>
        {f"<article><p>{COMMENT_TEXT * 3}</p></article>" * 9}</section>
        </main><aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Gazette</footer>""",
    "named boxes": f"""<div class="cookieBar">{COMMENT_TEXT}<button>OK</button></div>
        <div id="nav">{NAV_LINKS_HTML}</div><div class="wrap with-sidebar">
        <div class="post"><h1>Harbour reopens</h1><div class="post-body">
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COMMENT_TEXT}</div><p>At last.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="commentlist">{f"<p>{COMMENT_TEXT}</p>" * 300}</div></div>
        <div class="sidebar"><h3>About</h3><p>{COMMENT_TEXT * 2}</p></div></div>""",
    "nameless boxes": f"""<div>{NAV_LINKS_HTML}</div>
        <div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <form><p>Get our letter every week</p><input></form><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table><div>All rights reserved.</div>",
    "bare": ARTICLE_HTML,
}
MARKUP_FRAGMENTS = [
    *'<>&x"',
    "</",
    "<p>",
    "</p>",
    "<div ",
    "<a href=",
    "<!",
    "<![",
    "<!--",
    "&#",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return Extractor.fit(
        generate_labelled_pages(
            spark, TrainingDataSettings.layouts, TrainingDataSettings.seed
        )
    )


def small_forest():
    rng = np.random.default_rng(1)
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(
        parent, depth, rng.random(7), np.repeat(range(7), 2), rng.integers(4, size=14)
    )
    return forest, rng.normal(size=(4, 3))


def enumerate_labels(forest, weights):
    potentials = forest.potentials(weights)
    labellings = np.array(list(product([0, 1], repeat=7)))
    parent_labels = np.where(forest.depth > 0, labellings[:, forest.parent], 1)
    scores = np.exp(potentials[range(7), parent_labels, labellings].sum(axis=1))
    return labellings, scores / scores.sum()


def test_marginals_match_brute_force_enumeration():
    forest, weights = small_forest()
    labellings, probs = enumerate_labels(forest, weights)
    assert forest.content_chances(weights) == pytest.approx(probs @ labellings)


def test_log_likelihood_gradient_matches_finite_differences():
    forest, weights = small_forest()
    labellings, probs = enumerate_labels(forest, weights)
    deltas = 1e-7 * np.eye(12).reshape(12, 4, 3)
    perturbed_probs = [enumerate_labels(forest, weights + delta)[1] for delta in deltas]
    numerical_gradient = [
        np.log(perturbed[77] / probs[77]) / 1e-7 for perturbed in perturbed_probs
    ]
    assert forest.gradient(weights, labellings[77]).ravel() == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_parse_page_decodes_entities_and_normalizes_whitespace():
    page = parse_page(
        "<title>T</title><script>a='</p>'</script><p> one\n<b>tw</b>o&nbsp;&amp;&#233;<br>three"
        "<p><!-- no --><![odd]><style>p{}</style>four</i></div><br> <br>five<ul><li>six<li>seven"
    )
    texts = [node.text for node in page.nodes if node.text]
    assert texts == ["one two &é three", "four", "five", "six", "seven"]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
def test_returns_string_for_malformed_html(extractor, markup):
    assert isinstance(extractor.main_texts([markup])[0], str)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout]]) == [MAIN_TEXT]


def test_accuracy_on_held_out_layouts(spark, extractor):
    pages, expected_texts = zip(*generate_labelled_pages(spark, 300, seed=1).collect())
    num_correct = num_errors = 0
    for actual, expected in zip(extractor.main_texts(pages), expected_texts):
        actual = set(actual.split("\n\n"))
        expected = set(expected.split("\n\n"))
        num_correct = num_correct + len(actual & expected)
        num_errors = num_errors + len(actual ^ expected)
    assert num_errors < 0.05 * num_correct


def test_extractor_save_load_round_trip(spark, extractor, tmp_path):
    extractor.save(spark, str(tmp_path))
    loaded = Extractor.load(spark, str(tmp_path))
    assert loaded.features == extractor.features
    assert loaded.main_texts(LAYOUTS.values()) == [MAIN_TEXT] * len(LAYOUTS)


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 5_000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    cases += [
        ("<div>" * 3_000 + ARTICLE_HTML, MAIN_TEXT),
        (long_page, "\n\n".join([FIRST_PARAGRAPH] * 5_000)),
    ]
    cases += [
        (f"<p>{FIRST_PARAGRAPH} 😀 &#{'1' * 5_000};", f"{FIRST_PARAGRAPH} 😀 �")
    ] * 2
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(None, None, page) for page, _ in cases], schema)
    result = extractor.extract(add_conflicting_columns(pages, "text", "n_chars"))
    assert_rows_equal(result, [(None, None, text, len(text)) for _, text in cases])
    empty_df = spark.createDataFrame([], schema)
    assert (
        Extractor.for_crawl(empty_df, TrainingDataSettings(layouts=5))
        .extract(empty_df)
        .collect()
        == []
    )


def test_job_extracts_article_text(spark, supplied_tables):
    expected = []
    for page in pq.read_table(f"{supplied_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<[^>]*>", "", block) for block in re.split("<p>", article)]
        blocks = [" ".join(html.unescape(block).split()) for block in blocks]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_main_texts(spark, supplied_tables), expected)
