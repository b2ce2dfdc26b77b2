"""Size-bounded sharding with extendible hashing, using only Spark SQL functions.

A bucket holds the documents whose hashed ids share a bit prefix. A bucket is split on the next bit
only when it exceeds the byte limit. As the corpus grows, a document therefore stays in its shard or
moves to one of its two children, and the shard for an id can be looked up in the directory.

A bucket id is a leading 1 bit followed by the prefix: the root bucket is 1, and bucket n splits
into 2n and 2n + 1.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    rpad,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from purser.functions.arithmetic import integer_divide
from purser.llm.corpus import text_or_empty, row_as_struct
from purser.operators.lookup import LookupTable
from purser.operators.running_totals import running_totals
from purser.sources.versions import VersionedFolder
from purser.workspace import checkpoint

MAX_SHARD_BYTES = 16 * 2**20

_HASH_BITS = 62
_BITS_PER_PASS = 8
_MAX_TASK_BITS = 17


class ShardedCorpus(NamedTuple):
    """Rows with a ``shard`` column, and a directory with one entry per non-empty bucket."""

    rows: DataFrame
    directory: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> ShardedCorpus:
    """Add a ``shard`` column, limiting each shard to ``max_bytes`` of UTF-8 text.

    Shards are named ``h<prefix>-<page>``. Rows that share an id cannot be split by hash, so if they
    alone exceed the limit their bucket gets overflow pages; all other shards are page 0. A shard
    exceeds the limit only when it consists of a single oversized text. The directory holds each
    bucket's ``prefix``, ``depth``, ``n_rows`` and ``n_bytes``.

    Null text counts as zero bytes, and rows with a null id are hashed by text. Duplicate rows and
    all other columns are preserved, except that an existing ``shard`` column is replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    doc_hash = when(col("doc_id").isNotNull(), xxhash64("doc_id")).otherwise(
        xxhash64("text")
    )
    df = docs.select(
        row_as_struct(),
        (shiftrightunsigned(doc_hash, 64 - _HASH_BITS) + 2**_HASH_BITS).alias("path"),
        octet_length(text_or_empty()).cast("long").alias("size"),
    )
    leaves_by_depth = _build_shard_directory(checkpoint(df.drop("row")), max_bytes)

    df = df.withColumns(dict.fromkeys(["bucket", "page_rows"], lit(None).cast("long")))
    buckets_df = None
    for depth, leaves_df in leaves_by_depth.items():
        resolved_cols = {
            name: coalesce(name, f"leaf_{name}") for name in ("bucket", "page_rows")
        }
        keyed_df = df.withColumn("slot", shiftright("path", _HASH_BITS - depth))
        df = (
            _build_bucket_lookup(leaves_df, depth)
            .join(keyed_df)
            .withColumns(resolved_cols)
            .select(*df.columns)
        )
        buckets_df = (
            leaves_df if buckets_df is None else buckets_df.unionByName(leaves_df)
        )

    is_overflow = col("page_rows").isNotNull()
    paged_df = df.select("row", "bucket", lit(0).alias("page"))
    if not buckets_df.filter(is_overflow).isEmpty():
        paged_df = paged_df.filter(~is_overflow).unionByName(
            _assign_overflow_pages(df.filter(is_overflow))
        )
    shard_name = format_string("h%s-%d", _bucket_prefix(), "page")
    return ShardedCorpus(
        paged_df.select(col("row").withField("shard", shard_name).alias("row")).select(
            "row.*"
        ),
        buckets_df.select(
            _bucket_prefix().alias("prefix"), "depth", "n_rows", "n_bytes"
        ),
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> ShardedCorpus:
    """Publish Parquet partitioned by shard together with the directory, and read both back."""
    spark = docs.sparkSession
    sharded_df, directory_df = assign_shards(docs, max_bytes)
    # Partition by leading prefix bits to balance tasks; hashing shard names would cause collisions.
    total_bytes = directory_df.agg(F.sum("n_bytes")).first()[0] or 0
    partition_bits = min((total_bytes // max_bytes).bit_length(), _MAX_TASK_BITS)
    prefix, page = (regexp_extract("shard", r"h(\d*)-(\d+)", group) for group in (1, 2))
    leading_bits = conv(
        concat(lit("0"), rpad(prefix, partition_bits, "0")), 2, 10
    ).cast("int")
    partitioned_df = sharded_df.repartitionById(
        2**partition_bits, leading_bits + page.cast("int")
    )
    with VersionedFolder(spark, folder).new_version() as version:
        partitioned_df.write.partitionBy("shard").parquet(f"{version.path}/rows")
        directory_df.write.parquet(f"{version.path}/directory")
    return ShardedCorpus(
        spark.read.schema(sharded_df.schema).parquet(f"{version.path}/rows"),
        spark.read.parquet(f"{version.path}/directory"),
    )


def _build_shard_directory(sizes_df: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Return the leaf buckets, keyed by the depth of the pass that found them.

    Each pass resolves the splits for several bits. The first goes deep enough for uniformly
    distributed documents; later passes read only the rows of buckets that are still oversized.
    """
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + 1
    leaves_by_depth = {}
    while True:
        buckets_df = checkpoint(
            _compute_bucket_sizes(sizes_df, min_depth, max_depth, max_bytes)
        )
        leaves_by_depth[max_depth] = buckets_df.filter(~col("splits"))
        oversized_df = buckets_df.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("bucket")
        if oversized_df.isEmpty():
            return leaves_by_depth
        sizes_df = sizes_df.withColumn(
            "bucket", shiftright("path", _HASH_BITS - max_depth)
        )
        sizes_df = checkpoint(
            LookupTable(oversized_df, ["bucket"]).join(sizes_df, "semi").drop("bucket")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _compute_bucket_sizes(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute sizes for the buckets in the depth range that are the root or result from a split."""

    def must_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash != max_hash)

    agg_exprs = [
        *[F.sum(name).alias(name) for name in ("n_rows", "n_bytes")],
        *[F.max(name).alias(name) for name in ("largest", "highest")],
        F.min("lowest").alias("lowest"),
    ]
    source_cols = {
        "n_bytes": "size",
        "largest": "size",
        "lowest": "path",
        "highest": "path",
    }
    parent_window = Window.partitionBy(shiftright("bucket", 1))
    parent_stats = [
        agg.over(parent_window)
        for agg in (F.sum("n_bytes"), F.min("lowest"), F.max("highest"))
    ]
    rows_per_page = greatest(integer_divide(lit(max_bytes), col("largest")), lit(1))
    return (
        sizes_df.withColumns(
            {"n_rows": lit(1), **{name: col(src) for name, src in source_cols.items()}}
        )
        .groupBy(shiftright("path", _HASH_BITS - max_depth).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(expr(f"slot >> ({max_depth} - depth)").alias("bucket"), "depth")
        .agg(*agg_exprs)
        .withColumn("arises", (col("bucket") == 1) | must_split(*parent_stats))
        .filter("arises")
        .select(
            "bucket",
            "depth",
            "n_rows",
            "n_bytes",
            must_split(col("n_bytes"), col("lowest"), col("highest")).alias("splits"),
            when(col("n_bytes") > max_bytes, rows_per_page).alias("page_rows"),
        )
    )


def _build_bucket_lookup(leaves_df: DataFrame, depth: int) -> LookupTable:
    """Build a lookup table from each ``depth``-bit prefix to the leaf bucket that covers it."""
    suffix_bits = f"({depth} - depth)"
    slots = expr(
        f"sequence(bucket << {suffix_bits}, ((bucket + 1) << {suffix_bits}) - 1)"
    )
    leaf_cols = [col(name).alias(f"leaf_{name}") for name in ("bucket", "page_rows")]
    return LookupTable(
        leaves_df.select(explode(slots).alias("slot"), *leaf_cols), ["slot"]
    )


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    prepared_df = df.withColumns({"rows": lit(1), "tie": monotonically_increasing_id()})
    numbered_df = running_totals(
        prepared_df, ["bucket"], [xxhash64("row.text"), "tie"], ["rows"]
    )
    page = integer_divide(col("rows_so_far") - 1, col("page_rows"))
    return numbered_df.select("row", "bucket", page.alias("page"))


def _bucket_prefix() -> Column:
    return substring(F.bin("bucket"), 2, _HASH_BITS)
