"""Shared helpers for the corpus operators: table access, the word pattern and document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from purser.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace (space, tab through carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The key columns that identify and order documents, and their schema.
KEY_COLUMNS = ["id", "text_hash"]
KEY_SCHEMA = "id long, text_hash long"
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def build_document_key() -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions from ``doc_id`` and ``text``.

    Duplicate rows share a key. Rows with the same id but different text are distinct documents,
    ordered by text hash. Documents with a null id sort last.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``text``, deduplicated by document key."""
    return docs.select(*build_document_key(), text_or_empty()).dropDuplicates(
        KEY_COLUMNS
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def is_in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest values of ``hash_col``, a 64-bit hash.

    Rows are prefiltered by a hash threshold so that each task does not send ``max_rows`` rows.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(hash_col <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(max_rows)
    )
