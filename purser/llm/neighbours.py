"""Euclidean nearest neighbour search using binary quantization (Gao and Long, 2024).

Each vector is centred, normalised and randomly rotated, and the sign bits form its code. Two
scalars correct for the quantization loss: the distance from the centre (radius) and the cosine
between the vector and its code (alignment). Inner products with a query are estimated using
popcounts. The exact distance is computed only for vectors that could be among the nearest given
their error bounds.

The index is a table of size-bounded blocks, which are joined with size-bounded query batches. If
the measured size of the queries is small, they are broadcast so that the index is only scanned.
Otherwise a shuffle join is used.
"""

from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from purser.llm.batches import Batches, to_list_array
from purser.llm.stored_models import load_model, save_model
from purser.settings import BROADCAST_BYTES
from purser.workspace import checkpoint

_BLOCK_SCHEMA = (
    "dims int, part long, ids array<long>, vectors array<double>, centre array<double>, "
    "codes array<long>, radius array<double>, alignment array<double>"
)
_TILE_KEY = ["dims", "part", "batch"]
_QUERY_BITS = 4
# Per-vector overhead in a batch: id, offsets and headers.
_VECTOR_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class IndexSettings:
    """Quantization and partitioning settings for a vector index.

    Codes use one bit per dimension, with a minimum of ``min_code_bits``; more bits tighten the
    error bounds, which are ``confidence`` standard errors wide. Blocks and query batches hold about
    ``part_rows`` vectors or ``part_values`` values, whichever limit is reached first. No task
    replicates a block or batch more than ``fan_out`` times.
    """

    min_code_bits: int = 256
    confidence: float = 2.5
    part_rows: int = 4_096
    part_values: int = 2**19
    fan_out: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.part_rows, self.part_values) < 1
            or self.fan_out < 2
            or self.confidence < 0
        ):
            raise ValueError(f"invalid settings: {self}")


class _PartitionedVectors(NamedTuple):
    """Valid vectors hash-partitioned by id, with the partition count and total size in bytes."""

    vectors: DataFrame
    parts: int
    n_bytes: int


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid vectors and their binary codes, split into ``parts`` partitions."""

    blocks: DataFrame
    parts: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index a table with ``vec_id`` and ``embedding``; other columns are ignored.

        A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
        non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
        vector.
        """
        vectors, n_partitions, _ = _partition_vectors(df, settings)
        blocks = vectors.groupBy("dims", "part").applyInArrow(
            lambda block: _encode_block(block, settings), _BLOCK_SCHEMA
        )
        return cls(checkpoint(blocks), n_partitions, settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load the index most recently saved to ``path``."""
        model = load_model(spark, path, "blocks")
        return cls(model.pop("blocks"), model.pop("parts"), IndexSettings(**model))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index with its settings, which queries need to reproduce the rotation."""
        parameters = {"parts": self.parts, **asdict(self.settings)}
        save_model(spark, path, parameters, blocks=self.blocks)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries are validated and deduplicated as in ``build``. Candidates are all vectors with the
        same dimension as the query and a different id; if there are fewer than ``k``, all are
        returned. The search is approximate, but ``score`` is the exact distance in double
        precision. Ties are broken by the smaller id.
        """
        vectors, n_batches, n_bytes = _partition_vectors(queries, self.settings)
        query_batches = vectors.groupBy("dims", col("part").alias("batch")).agg(
            collect_list(struct("vec_id", "vector")).alias("queries")
        )
        if n_bytes <= BROADCAST_BYTES.of(queries.sparkSession):
            tiles = self.blocks.join(broadcast(query_batches), "dims")
        else:
            blocks = _replicate_rows(
                self.blocks, "batch", n_batches, self.settings.fan_out
            )
            query_batches = _replicate_rows(
                query_batches, "part", self.parts, self.settings.fan_out
            )
            # Force a sort-merge join: Spark estimates sizes before replication and might otherwise
            # broadcast all the replicas.
            tiles = blocks.join(query_batches.hint("merge"), _TILE_KEY)
        candidates = tiles.mapInArrow(
            partial(_search_tiles, k, self.settings),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


class BinaryQuantizer:
    """Quantizes fixed-dimension vectors relative to a centre and estimates distances to a query."""

    def __init__(self, centre: np.ndarray, settings: IndexSettings):
        self._centre = centre
        self._confidence = settings.confidence
        self._bits = -(-max(len(centre), settings.min_code_bits) // 64) * 64
        gaussian_matrix = np.random.default_rng(settings.seed).standard_normal(
            (self._bits, len(centre))
        )
        self._rotation = np.linalg.qr(gaussian_matrix).Q.T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the codes (one column of 64-bit words per vector), radii and alignments."""
        radius, rotated = self._rotate(vectors)
        alignment = np.where(
            radius > 0, np.abs(rotated).sum(axis=1) / self._bits**0.5, 1.0
        )
        return _pack_bits(rotated > 0).T, radius, alignment

    def estimate(
        self,
        query: np.ndarray,
        codes: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate squared distances from a query to encoded vectors, with their error bounds."""
        query_radius, rotated = self._rotate(query)
        min_value = rotated.min()
        step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        masked_sum = min_value * _count_bits(codes) + step * sum(
            _count_bits(codes & _pack_bits(levels >> bit & 1)[:, None]) << bit
            for bit in range(_QUERY_BITS)
        )
        query_sum = min_value * self._bits + step * levels.sum()
        cosine = (2 * masked_sum - query_sum) / self._bits**0.5 / alignment
        std_error = np.sqrt(np.maximum(alignment**-2 - 1, 0) / (self._bits - 1))
        scale = 2 * radius * query_radius
        return (
            radius**2 + query_radius**2 - scale * cosine,
            scale * self._confidence * std_error,
        )

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = vectors - self._centre
        radius = np.linalg.norm(centred, axis=-1)
        return (
            radius,
            centred @ self._rotation / np.where(radius > 0, radius, 1.0)[..., None],
        )


def _partition_vectors(df: DataFrame, settings: IndexSettings) -> _PartitionedVectors:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = checkpoint(
        df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
        .withColumnRenamed("embedding", "vector")
        .filter(
            isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", size("vector"))
    )
    n_vectors, n_values = vectors.agg(count("*"), zeroifnull(F.sum("dims"))).first()
    n_partitions = (
        max(n_vectors // settings.part_rows, n_values // settings.part_values) + 1
    )
    partitioned = vectors.withColumn("part", pmod(xxhash64("vec_id"), n_partitions))
    return _PartitionedVectors(
        partitioned, n_partitions, 8 * n_values + _VECTOR_OVERHEAD_BYTES * n_vectors
    )


def _replicate_rows(
    df: DataFrame, replica_col: str, n_replicas: int, fan_out: int
) -> DataFrame:
    """Replicate each row ``n_replicas`` times, numbering the replicas in ``replica_col``.

    Counts above ``fan_out`` are produced in stages, with a shuffle between stages.
    """
    if n_replicas <= fan_out:
        first_id = lit(0).cast("long")
    else:
        df = _replicate_rows(
            df, replica_col, -(-n_replicas // fan_out), fan_out
        ).repartition(*_TILE_KEY)
        first_id = col(replica_col) * fan_out
    last_id = least(first_id + fan_out, lit(n_replicas)) - 1
    return df.withColumn(replica_col, explode(sequence(first_id, last_id)))


def _encode_block(block: pa.Table, settings: IndexSettings) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    # Use the median because, unlike the mean, it is robust to large outliers.
    centre = np.median(vectors, axis=0)
    codes, radius, alignment = BinaryQuantizer(centre, settings).encode(vectors)
    list_columns = {
        "ids": block["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "centre": centre,
        "codes": codes.ravel().view(np.int64),
        "radius": radius,
        "alignment": alignment,
    }
    list_columns = {
        name: to_list_array([values], values.dtype)
        for name, values in list_columns.items()
    }
    return pa.table(
        {"dims": block["dims"][:1], "part": block["part"][:1], **list_columns}
    )


def _search_tiles(k: int, settings: IndexSettings, batches: Batches) -> Batches:
    for batch in batches:
        for tile in batch.to_struct_array():
            yield _search_tile(tile, k, settings)


def _search_tile(
    tile: pa.StructScalar, k: int, settings: IndexSettings
) -> pa.RecordBatch:
    ids, vectors, centre, codes, radius, alignment = (
        tile[name].values.to_numpy()
        for name in ("ids", "vectors", "centre", "codes", "radius", "alignment")
    )
    vectors = vectors.reshape(len(ids), -1)
    codes = codes.view(np.uint64).reshape(-1, len(ids))
    query_ids, queries = tile["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    queries = queries.flatten().to_numpy()
    quantizer = BinaryQuantizer(centre, settings)
    results = []
    for query_id, query in zip(query_ids, queries.reshape(len(query_ids), -1)):
        estimate, error = quantizer.estimate(query, codes, radius, alignment)
        rerank_rows = candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > k:
            approx_top_k = candidates[np.argpartition(estimate[candidates], k)[:k]]
            threshold = np.square(vectors[approx_top_k] - query).sum(axis=1).max()
            within_bound = (estimate - error)[candidates] <= threshold * (1 + 1e-9)
            rerank_rows = np.union1d(approx_top_k, candidates[within_bound])
        distances = np.sqrt(np.square(vectors[rerank_rows] - query).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[rerank_rows[top_k]], distances[top_k])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _count_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.int32)
