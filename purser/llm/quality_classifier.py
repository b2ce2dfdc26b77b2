"""A factorisation machine (Rendle, 2010) that scores document quality.

The features are hashed words, structural text statistics and metadata. Each feature has a linear
weight and a short latent vector, and pairwise interactions are dot products of those vectors. The
sum over all pairs equals half of (the square of the sum minus the sum of the squares), so scoring
is linear in the number of distinct words in a document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, lit, xxhash64

from purser.llm.batches import (
    Batches,
    to_bytes_array,
    split_batches,
    hash_pairs,
    hash_strings,
    to_list_array,
    list_parts,
    tokenize_lowercase,
    find_run_starts,
)
from purser.llm.corpus import sample_by_hash, text_or_empty
from purser.llm.stored_models import load_model, save_model
from purser.llm.training import train_round
from purser.workspace import checkpoint, repartition_if_small

# The relative frequency of each character class is one of the text statistics.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>=@^~_{}[]\\/",
    b"|",
    b"!?",
    b".,;:",
    b" ",
    b"\n",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _CHARACTER_CLASSES]
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
# Each statistic in [0, 1] is encoded by linear interpolation between its two nearest knots.
_NUM_KNOTS = 8
_METADATA_BUCKETS = 2**10
_METADATA_OFFSET = _NUM_STATISTICS * _NUM_KNOTS
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS

_EXAMPLES_PER_SHARD = 4_000
_MIN_STEPS_PER_ROUND = 1_000


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters. Training uses at most ``max_examples`` labelled ids."""

    word_buckets: int = 2**16
    rank: int = 8
    rounds: int = 3
    learning_rate: float = 0.3
    penalty: float = 1e-3
    max_examples: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: metadata column names, and each feature's weight followed by its factors."""

    metadata: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> "QualityClassifier":
        """Fit a model of ``labels.quality`` on the text and the categorical ``metadata`` columns.

        Null ids and labels other than 0 or 1 are ignored; multiple labels for an id are averaged.
        If there are more than ``max_examples`` ids, those with the smallest seeded hashes are used.
        Duplicate rows count as one example. With no examples, every score is 0.5.
        """
        sampled_labels = broadcast(_sample_labels(labels, settings))
        examples = checkpoint(
            repartition_if_small(_select_inputs(docs, metadata))
            .join(sampled_labels, "doc_id")
            .withColumn("draw", xxhash64("doc_id", "text", "metadata"))
            .mapInArrow(
                partial(_build_examples, settings.word_buckets),
                "draw long, label double, inputs array<int>, values array<float>",
            )
            .dropDuplicates(["draw"])
        )
        weights = np.zeros(
            (_WORD_OFFSET + settings.word_buckets, 1 + settings.rank), np.float32
        )
        if n_shards := -(-examples.count() // _EXAMPLES_PER_SHARD):
            rng = np.random.default_rng(settings.seed)
            weights[:, 1:] = rng.normal(scale=0.01, size=(len(weights), settings.rank))
            for round_num in range(1, settings.rounds + 1):
                reshuffled = examples.withColumn(
                    "draw", xxhash64("draw", lit(round_num))
                )
                train_fn = partial(
                    _train_shard, settings.learning_rate / round_num, settings.penalty
                )
                weights = train_round(reshuffled, n_shards, weights, train_fn)
        return cls(tuple(metadata), weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityClassifier":
        """Load the most recently saved classifier from ``model_dir``."""
        model_data = load_model(spark, model_dir)
        return cls(tuple(model_data["metadata"]), model_data["weights"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier so that other corpora can be scored without the labels."""
        save_model(
            spark, model_dir, {"metadata": list(self.metadata), "weights": self.weights}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row.

        Scores depend only on text and metadata, so duplicate rows get equal scores. Null text is
        treated as empty, and null metadata as a separate category. Ids are passed through, and
        other columns are ignored.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(batches: Batches) -> Batches:
            weights = broadcast_weights.value
            for chunk in split_batches(batches):
                examples = _features(chunk, len(weights) - _WORD_OFFSET)
                logits = [
                    predict(weights[indices], values)[0] for indices, values in examples
                ]
                scores = _sigmoid(np.array(logits, np.float64))
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        inputs = repartition_if_small(_select_inputs(docs, self.metadata))
        return inputs.mapInArrow(score_batches, "doc_id long, score double")


def predict(active_weights: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the logit and weighted factor sums, given the active features' weights and values."""
    terms = active_weights * values[:, None]
    sums = values @ active_weights
    factors = terms[:, 1:]
    return sums[0] + (sums[1:] @ sums[1:] - np.vdot(factors, factors)) / 2, sums[1:]


def _train_shard(
    rate: float, penalty: float, weights: np.ndarray, batches: Batches
) -> int:
    """Minimise log loss with per-example AdaGrad updates, making several passes on small shards."""
    grad_squares = np.full_like(weights, 0.1)
    n_examples = 0
    for batch in batches:
        columns = batch["label"].to_pylist(), *map(
            list_parts, (batch["inputs"], batch["values"])
        )
        n_passes = 1 if n_examples else -(-_MIN_STEPS_PER_ROUND // len(batch))
        for label, indices, values in list(zip(*columns)) * n_passes:
            active_weights = weights[indices]
            logit, factor_sums = predict(active_weights, values)
            logit_grad = np.ones_like(active_weights)
            logit_grad[:, 1:] = factor_sums - active_weights[:, 1:] * values[:, None]
            grad = (
                (_sigmoid(logit) - label) * logit_grad + penalty * active_weights
            ) * values[:, None]
            grad_squares[indices] = sum_squares = grad_squares[indices] + grad**2
            weights[indices] = active_weights - rate * grad / np.sqrt(sum_squares)
        n_examples += len(batch)
    return n_examples


def _sample_labels(labels: DataFrame, settings: ClassifierSettings) -> DataFrame:
    mean_labels = checkpoint(
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
    )
    return sample_by_hash(
        mean_labels, xxhash64(lit(settings.seed), "doc_id"), settings.max_examples
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    hashes = array(
        *[xxhash64(lit(name), col(name).cast("string")) for name in metadata]
    )
    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty(),
        hashes.cast("array<long>").alias("metadata"),
    )


def _build_examples(word_buckets: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        indices, values = zip(*_features(chunk, word_buckets))
        features = {
            "inputs": to_list_array(indices, np.int32),
            "values": to_list_array(values, np.float32),
        }
        yield pa.record_batch(
            {"draw": chunk["draw"], "label": chunk["label"], **features}
        )


def _features(
    chunk: pa.RecordBatch, word_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's distinct feature indices and values. Word features are L2-normalised."""
    words = tokenize_lowercase(chunk["text"])
    hashes = hash_strings(words.vocabulary)[words.codes]
    rows = zip(
        to_bytes_array(chunk["text"]),
        pairwise(words.offsets),
        list_parts(chunk["metadata"]),
    )
    for text, (start, end), metadata in rows:
        buckets = np.sort((hashes[start:end] % word_buckets).astype(np.int32))
        run_starts = find_run_starts(buckets)
        term_freqs = (np.append(run_starts[1:], end - start) - run_starts) / max(
            end - start, 1
        )
        scaled = _compute_text_statistics(text, hashes[start:end], term_freqs) * (
            _NUM_KNOTS - 1
        )
        knot = np.minimum(scaled.astype(np.int64), _NUM_KNOTS - 2)
        knot_indices = np.arange(_NUM_STATISTICS) * _NUM_KNOTS + knot
        metadata_indices = np.unique(metadata % _METADATA_BUCKETS) + _METADATA_OFFSET
        values = [
            knot + 1 - scaled,
            scaled - knot,
            np.ones(len(metadata_indices)),
            np.sqrt(term_freqs),
        ]
        indices = [
            knot_indices,
            knot_indices + 1,
            metadata_indices,
            buckets[run_starts] + _WORD_OFFSET,
        ]
        yield np.concatenate(indices), np.concatenate(values, dtype=np.float32)


def _compute_text_statistics(
    text: bytes, word_hashes: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute the ``_NUM_STATISTICS`` statistics of a text, each in [0, 1]."""
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    bigrams = np.sort(hash_pairs(word_hashes[:-1], word_hashes[1:]))
    n_words = max(len(word_hashes), 1)
    word_stats = [
        len(term_freqs) / n_words,
        term_freqs.max(initial=0) ** 0.5,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / n_words,
        min(np.log2(n_words) / 16, 1),
        min(len(word_hashes) / 50, 1),
    ]
    return np.concatenate([np.sqrt(class_counts / max(len(text), 1)), word_stats])


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
