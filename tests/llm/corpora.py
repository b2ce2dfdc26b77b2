"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic edge cases: null or blank text, unusual whitespace, non-Latin scripts, a NUL byte and long repeats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    " two \n words ",
    "no break em\x1cseparator\x85next",
    "École ÉCOLE école İstanbul ß",
    "日本語のテキスト 😀😀😀 nul\x00byte",
    "a" * 700,
    "la " * 400,
]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "id",
    "text_hash",
    "row",
    "count",
    "n",
    "start",
    "bytes",
    "root",
    "tokens",
    "a.b c",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ra té vo"
) -> str:
    """Generate random words of one to four syllables, separated by spaces."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            generate_text(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *[lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )
