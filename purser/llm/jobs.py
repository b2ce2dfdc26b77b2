"""Corpus processing jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from purser.llm.corpus import is_in_fold, read_corpus_table, text_or_empty
from purser.llm.extraction import Extractor
from purser.llm.language_model import LanguageModel
from purser.llm.mixing import MixtureSettings, count_words, mix_sources
from purser.llm.near_duplicates import SimilarityJoinSettings, find_similarity_groups
from purser.llm.neighbours import VectorIndex
from purser.llm.packing import pack_documents
from purser.llm.quality_classifier import QualityClassifier
from purser.llm.quality_rules import assess_quality
from purser.llm.repeats import find_repeats
from purser.llm.sharding import write_shards
from purser.workspace import get_default_output_dir

# Default training mixture: the sources in each domain and the relative weights at each level.
DOMAINS = {
    "web": range(10),
    "news": range(10, 15),
    "forums": range(15, 18),
    "books": range(18, 20),
}
RECIPE = MixtureSettings(
    domain_of_source={
        f"src{n}": domain for domain, source_ids in DOMAINS.items() for n in source_ids
    },
    domain_weights={"web": 4.0, "news": 2.0, "forums": 1.0, "books": 3.0},
    lang_weights={"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
)

MIN_QUALITY_SCORE = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    settings = SimilarityJoinSettings(shingle_words=3, min_percent=90)
    return find_similarity_groups(read_corpus_table(spark, data_dir), settings)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    base_dir = output_dir or get_default_output_dir(spark, "shards", data_dir)
    sharded_docs = write_shards(
        read_corpus_table(spark, data_dir), f"{base_dir}/shards"
    ).rows
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return sharded_docs.select("doc_id", "shard", n_bytes)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return Extractor.for_crawl(pages).extract(pages)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus_table(spark, data_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, using language- and source-specific thresholds."""
    return assess_quality(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with 20% of the labels held out.

    Metadata features are derived from the text to avoid directly favouring any language or source.
    """
    n_bytes = octet_length(text_or_empty())
    n_chars = length(text_or_empty())
    metadata = {"size_class": floor(log2(n_bytes + 1)), "is_ascii": n_bytes == n_chars}
    docs = read_corpus_table(spark, data_dir).withColumns(metadata)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_in_fold(0))
    scores = QualityClassifier.fit(docs, train_labels, list(metadata)).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_in_fold(0).alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating passages of 100 bytes or more."""
    return find_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, recipe: MixtureSettings = RECIPE
) -> DataFrame:
    """Sample sources to their target weights, returning one row per selected document and epoch."""
    docs = read_corpus_table(spark, data_dir).withColumn("n_tokens", count_words())
    sampled_docs = mix_sources(docs, recipe, col("n_tokens")).rows
    return sampled_docs.select(
        "doc_id", "epoch", recipe.domain(), "lang", "source", "n_tokens"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a model trained with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        is_in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one with an ID divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )
