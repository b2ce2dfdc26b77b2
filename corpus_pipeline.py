"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. See the ``purser.llm`` operators for how null and
empty texts, null ids, duplicate rows and extra columns are handled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from purser.llm.corpus import read_corpus_table
from purser.llm.jobs import RECIPE
from purser.llm.mixing import mix_sources
from purser.llm.near_duplicates import drop_near_duplicates
from purser.llm.packing import pack_documents
from purser.llm.quality_rules import filter_by_quality
from purser.llm.repeats import remove_repeats
from purser.sources.versions import publish_table
from purser.workspace import get_default_output_dir

# Use a single epoch so that mixing does not reintroduce duplicates after deduplication.
SINGLE_EPOCH_RECIPE = replace(RECIPE, budget_share=0.8, max_epochs=1)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a threshold for their language and source."""
    return filter_by_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the words, matching the recipe's weights as closely as the sources allow."""
    return mix_sources(docs, SINGLE_EPOCH_RECIPE, epoch_column=None).rows


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack; return one row per segment with its token ids, checksum and position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, publishing each output as the next input."""
    output_root = output_dir or get_default_output_dir(spark, "corpus", sf_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
