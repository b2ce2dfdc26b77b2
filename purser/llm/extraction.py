"""Extract the main text of web pages with a tree-structured graphical model over DOM nodes.

Each node has a binary content label; an element is content if any descendant text is. Sum-product
belief propagation (``tree_model``) passes messages from text nodes up to their ancestors and back
down, so a short paragraph is classified with its article and a long comment with its thread.
A text node is kept if its marginal probability of being content exceeds 0.5.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.batches import Batches, split_batches, lengths_to_offsets
from purser.llm.corpus import sample_by_hash
from purser.llm.dom import Page, parse_page
from purser.llm.page_features import extract_node_features, roles
from purser.llm.page_layouts import generate_labelled_page
from purser.llm.stored_models import load_model, save_model
from purser.llm.training import train_round
from purser.llm.tree_model import WEIGHTS_PER_FEATURE, Forest, improve_weights
from purser.workspace import checkpoint, repartition_if_small

BLOCK_SEPARATOR = "\n\n"

_LABELLED_PAGE_SCHEMA = "html string, main_text string"
_TREE_SCHEMA = pa.schema(
    {
        "parent": pa.list_(pa.int32()),
        "depth": pa.list_(pa.int32()),
        "mass": pa.list_(pa.float64()),
        "features": pa.list_(pa.list_(pa.string())),
        "label": pa.list_(pa.int32()),
    }
)
_PAGES_PER_SHARD = 600
_PAGES_PER_STEP = 50
_LEARNING_RATES = (0.15, 0.1, 0.05)


@dataclass(frozen=True)
class TrainingDataSettings:
    """Training data settings for ``for_crawl``: synthetic layouts and a bounded crawl sample."""

    layouts: int = 3_200
    crawled_pages: int = 200
    max_page_bytes: int = 2**17
    seed: int = 42


@dataclass(frozen=True)
class Extractor:
    """Main text extractor. ``features`` maps each feature name to its row in ``weights``."""

    features: Mapping[str, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_pages: DataFrame) -> "Extractor":
        """Train on any number of pages, each with ``html`` and its expected ``main_text``.

        Pages with identical labelled feature trees are deduplicated. Nulls are treated as empty.
        """
        trees = checkpoint(
            repartition_if_small(labelled_pages.select(_valid_utf8_html(), "main_text"))
            .mapInArrow(_label_trees, from_arrow_schema(_TREE_SCHEMA))
            .withColumn("draw", xxhash64(*_TREE_SCHEMA.names))
            .dropDuplicates(["draw"])
        )
        # Safe to collect: a few templates and small numbers yield only thousands of feature names.
        feature_names = trees.select(explode(flatten("features"))).distinct().collect()
        features = {name: index for index, (name,) in enumerate(sorted(feature_names))}
        weights = np.zeros((len(features), WEIGHTS_PER_FEATURE), np.float32)
        n_pages = trees.count()
        for rate in _LEARNING_RATES:
            rehashed_trees = trees.withColumn("draw", xxhash64("draw", lit(rate)))
            train_fn = partial(_train_shard, features, n_pages, rate)
            weights = train_round(
                rehashed_trees, n_pages // _PAGES_PER_SHARD + 1, weights, train_fn
            )
        return cls(features, weights)

    @classmethod
    def for_crawl(
        cls, pages: DataFrame, settings: TrainingDataSettings = TrainingDataSettings()
    ) -> "Extractor":
        """Train without manual labels, using synthetic layouts and a weakly labelled sample."""
        small_pages = pages.select(_valid_utf8_html()).where(
            octet_length("html") <= settings.max_page_bytes
        )
        sampling_hash = xxhash64(lit(settings.seed), "html")
        article_pages = label_article_pages(
            sample_by_hash(small_pages, sampling_hash, settings.crawled_pages)
        )
        synthetic_pages = generate_labelled_pages(
            pages.sparkSession, settings.layouts, settings.seed
        )
        return cls.fit(synthetic_pages.unionByName(checkpoint(article_pages)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Extractor":
        """Load the extractor most recently saved to ``model_dir``."""
        parameters = load_model(spark, model_dir)
        return cls(
            {name: index for index, name in enumerate(parameters["features"])},
            parameters["weights"],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the extractor so that later crawls can be processed consistently."""
        feature_names = sorted(self.features, key=self.features.get)
        save_model(
            spark, model_dir, {"features": feature_names, "weights": self.weights}
        )

    def main_texts(self, htmls: Iterable[str | None]) -> list[str]:
        """Extract the main text of each page in a small in-memory batch."""
        return _extract_main_texts(self.features, self.weights, htmls)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` per row, without a shuffle.

        The text consists of the content blocks of the full ``html``, as parsed by ``parse_page``,
        in document order and separated by blank lines. Null pages and pages without content yield
        empty text. IDs and URLs are passed through without deduplication; other columns are ignored.
        """
        html_df = repartition_if_small(
            pages.select("page_id", "url", _valid_utf8_html())
        )
        extract_rows = partial(_extract_rows, self.features, self.weights)
        text_df = html_df.mapInArrow(
            extract_rows, html_df.withColumnRenamed("html", "text").schema
        )
        return text_df.withColumn("n_chars", length("text").cast("long"))


def generate_labelled_pages(spark: SparkSession, n_pages: int, seed: int) -> DataFrame:
    """Generate ``n_pages`` synthetic pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            pages = [
                generate_labelled_page(f"{seed} {page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*pages)), ["html", "main_text"])

    return spark.range(n_pages).mapInArrow(generate_batches, _LABELLED_PAGE_SCHEMA)


def label_article_pages(pages: DataFrame) -> DataFrame:
    """Return pages with exactly one ``article`` element, using its content as ``main_text``."""

    def label_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "html"):
            texts = [
                _extract_article_text(parse_page(html))
                for html in chunk["html"].to_pylist()
            ]
            yield chunk.append_column("main_text", pa.array(texts, pa.string()))

    return (
        pages.select("html")
        .mapInArrow(label_batches, _LABELLED_PAGE_SCHEMA)
        .where("main_text != ''")
    )


def _extract_rows(
    features: Mapping[str, int], weights: np.ndarray, batches: Batches
) -> Batches:
    for chunk in split_batches(batches, "html", size=2**18):
        texts = _extract_main_texts(features, weights, chunk["html"].to_pylist())
        yield chunk.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_main_texts(
    features: Mapping[str, int], weights: np.ndarray, htmls: Iterable[str | None]
) -> list[str]:
    pages = list(map(parse_page, htmls))
    is_content = iter(
        _build_forest(list(map(_page_to_tree, pages)), features).content_chances(
            weights
        )
        > 0.5
    )
    return [
        BLOCK_SEPARATOR.join(
            node.text for node in compress(page.nodes, is_content) if node.text
        )
        for page in pages
    ]


def _extract_article_text(page: Page) -> str:
    article_indices = [
        index for index, node in enumerate(page.nodes) if "article" in node.tags
    ]
    if len(article_indices) != 1:
        return ""
    index, blocks = article_indices[0], []
    while index < page.nodes[article_indices[0]].end:
        node = page.nodes[index]
        boilerplate_roles = roles(node) - {"content", "header"}
        blocks += [node.text] if node.text and not boilerplate_roles else []
        index = node.end if boilerplate_roles else index + 1
    return BLOCK_SEPARATOR.join(blocks)


def _valid_utf8_html() -> Column:
    return make_valid_utf8("html").alias("html")


def _page_to_tree(page: Page) -> dict[str, list]:
    """Convert a page to the model's columnar input, with one list per node property."""
    nodes = page.nodes
    return {
        "parent": [node.parent for node in nodes],
        "depth": [node.depth for node in nodes],
        "mass": [node.chars / nodes[0].chars if node.text else 0.0 for node in nodes],
        "features": extract_node_features(page),
    }


def _label_trees(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "html"):
        trees = []
        for row in chunk.to_pylist():
            page = parse_page(row["html"])
            content_blocks = set((row["main_text"] or "").split(BLOCK_SEPARATOR)) - {""}
            labels = [int(node.text in content_blocks) for node in page.nodes]
            for index, node in reversed(list(enumerate(page.nodes))):
                labels[node.parent] |= labels[index]
            trees.append(_page_to_tree(page) | {"label": labels})
        yield pa.RecordBatch.from_pylist(trees, _TREE_SCHEMA)


def _train_shard(
    features: Mapping[str, int],
    all_pages: int,
    rate: float,
    weights: np.ndarray,
    batches: Batches,
) -> int:
    trees = (tree for batch in batches for tree in batch.to_pylist())
    minibatches = []
    n_pages = 0
    while tree_batch := list(islice(trees, _PAGES_PER_STEP)):
        minibatches.append(
            (
                _build_forest(tree_batch, features),
                np.concatenate([tree["label"] for tree in tree_batch]),
            )
        )
        n_pages += len(tree_batch)
    if minibatches:
        improve_weights(weights, minibatches, rate, min(_PAGES_PER_STEP / all_pages, 1))
    return n_pages


def _build_forest(
    trees: Sequence[Mapping[str, list]], features: Mapping[str, int]
) -> Forest:
    def flatten_field(name: str) -> list:
        return list(chain.from_iterable(tree[name] for tree in trees))

    tree_sizes = [len(tree["parent"]) for tree in trees]
    node_features = flatten_field("features")
    parent = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes) + flatten_field(
        "parent"
    )
    node_ids = np.repeat(np.arange(len(node_features)), list(map(len, node_features)))
    feature_ids = np.array(
        [features.get(name, -1) for names in node_features for name in names]
    )
    depth = np.array(flatten_field("depth"))
    mass = np.array(flatten_field("mass"))
    return Forest(
        parent, depth, mass, node_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )
