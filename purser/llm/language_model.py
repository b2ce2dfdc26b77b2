"""Score texts with a hashed maximum-entropy language model.

Texts are tokenized into ASCII-lowercased words plus an end-of-text token. The most frequent tokens
are leaves of a hierarchical softmax (``class_softmax``); rare tokens share one extra leaf, whose
probability is split by their counts. Exact counts of all tokens stay in a DataFrame of any size.

The features at each position are the previous token, the previous bigram, the token two positions
back (a skip-gram), and the previous word's suffix, which also provides a signal for rare words.
With all-zero weights this is a unigram model with add-0.5 smoothing; training improves on that.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from purser.llm.batches import (
    Batches,
    split_batches,
    get_bytes_and_offsets,
    hash_pairs,
    tokenize_lowercase,
    lengths_to_offsets,
)
from purser.llm.class_softmax import (
    BRANCHING_FACTOR,
    ClassTree,
    build_class_tree,
    apply_adagrad_step,
    log_probabilities,
)
from purser.llm.corpus import build_document_key, text_or_empty
from purser.llm.stored_models import load_model, save_model
from purser.llm.training import train_round
from purser.workspace import checkpoint, repartition_if_small

# Words are never empty, so the empty string is a safe end-of-text marker.
END = ""

# Longer tokens never get their own leaf, which bounds the size of the broadcast vocabulary.
_MAX_LEAF_BYTES = 64
_TOKENS_PER_STEP = 2_048
# Use large chunks, since each one is matched against the whole vocabulary.
_CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training settings. Training is one epoch split into ``rounds`` equal parts.

    Once a round reaches ``max_shards``, the shard size grows instead of the shard count.
    """

    leaves: int = 2**18
    hash_bits: int = 18
    rounds: int = 4
    tokens_per_shard: int = 2**21
    max_shards: int = 2**14
    learning_rate: float = 0.2
    seed: int = 42


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens (``codes`` into ``distinct``) with their leaves and features."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    leaves: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained model: token counts, frequent tokens, smoothed leaf counts (``masses``), weights."""

    counts: DataFrame
    train_tokens: int
    frequent: pa.Array
    masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train on all tokens of all rows, including duplicates. Null text is treated as empty."""
        sampling_hash = xxhash64(lit(settings.seed), *build_document_key())
        texts = docs.select(sampling_hash.alias("draw"), text_or_empty())
        counts = checkpoint(
            repartition_if_small(texts.select("text"))
            .mapInArrow(_count_tokens, "token string, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        n_distinct, n_tokens = counts.agg(count("*"), zeroifnull(F.sum("n"))).first()
        frequent_tokens = _get_frequent_tokens(counts, settings.leaves)
        leaf_counts = frequent_tokens["n"].to_numpy() + 0.5
        leaf_counts = np.append(
            leaf_counts, n_tokens + (n_distinct + 1) / 2 - leaf_counts.sum()
        )
        frequent_tokens = frequent_tokens["token"].combine_chunks()

        vocabulary = _broadcast_vocabulary(docs, frequent_tokens, leaf_counts)
        weights = np.zeros((2**settings.hash_bits, BRANCHING_FACTOR), np.float32)
        n_shards = n_tokens // (settings.rounds * settings.tokens_per_shard) + 1
        n_shards = min(n_shards, settings.max_shards)
        for round_index in range(settings.rounds):
            round_texts = texts.filter(
                pmod(xxhash64("draw"), settings.rounds) == round_index
            )
            train_fn = partial(
                _train_shard,
                vocabulary,
                settings.learning_rate / (round_index + 1) ** 0.5,
            )
            weights = train_round(round_texts, n_shards, weights, train_fn)
        return cls(counts, n_tokens, frequent_tokens, leaf_counts, weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load the model most recently saved to ``model_dir``."""
        parameters = load_model(spark, model_dir, "counts")
        return cls(
            **parameters | {"frequent": pa.array(parameters["frequent"], pa.string())}
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model so that it can be reused to score other corpora."""
        parameters = {
            "train_tokens": self.train_tokens,
            "frequent": self.frequent.to_pylist(),
            "masses": self.masses,
            "weights": self.weights,
        }
        save_model(spark, model_dir, parameters, counts=self.counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the whole text, ``base_score`` is the unigram baseline,
        and ``n_known`` counts the tokens seen in training. Unseen words are treated as one unknown
        token. Null or blank text is scored as just ``END``; a model trained on no data scores 0.
        IDs are passed through, so duplicate rows get equal scores; other columns are ignored.
        """
        vocabulary = _broadcast_vocabulary(docs, self.frequent, self.masses)
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        leaf_scores = checkpoint(
            repartition_if_small(
                docs.select(col("doc_id").cast("long"), text_or_empty())
            )
            .mapInArrow(
                partial(_score_leaves, vocabulary, weights),
                "doc_id long, n_tokens long, base_score double, score double, rare array<string>",
            )
            .withColumn("number", monotonically_increasing_id())
        )
        log_prob_in_leaf = log10((zeroifnull("n") + 0.5) / float(self.masses[-1]))
        rare_tokens = leaf_scores.select("number", explode("rare").alias("token"))
        rare_token_scores = (
            rare_tokens.join(self.counts, "token", "left")
            .groupBy("number")
            .agg(
                # Sum as decimals so the result does not depend on aggregation order.
                F.sum(log_prob_in_leaf.cast("decimal(17, 14)"))
                .cast("double")
                .alias("within"),
                count_if(col("n").isNull()).alias("unknown"),
            )
        )
        return leaf_scores.join(rare_token_scores, "number", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("unknown")).alias("n_known"),
            (col("base_score") + zeroifnull("within")).alias("base_score"),
            (col("score") + zeroifnull("within")).alias("score"),
        )


def _get_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` top tokens, taking whole frequency buckets to avoid a global sort."""
    short_tokens = counts.filter(octet_length("token") <= _MAX_LEAF_BYTES)
    bucketed_tokens = short_tokens.withColumn("band", floor(8 * log2("n")))
    histogram = sorted(bucketed_tokens.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    top_buckets = [
        bucket
        for (bucket, _), size in zip(histogram, cumulative_sizes)
        if size <= limit
    ]
    frequent_tokens = (
        bucketed_tokens.filter(col("band").isin(top_buckets))
        .select("token", "n")
        .toArrow()
    )
    return frequent_tokens.sort_by([("n", "descending"), ("token", "ascending")])


def _broadcast_vocabulary(
    docs: DataFrame, frequent_tokens: pa.Array, leaf_counts: np.ndarray
) -> Broadcast:
    unigram_log_probs = np.log10(leaf_counts / leaf_counts.sum())
    return docs.sparkSession.sparkContext.broadcast(
        (frequent_tokens, unigram_log_probs, *build_class_tree(leaf_counts))
    )


def _count_tokens(batches: Batches) -> Batches:
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        distinct_tokens, codes, _ = _tokenize_with_end_markers(chunk["text"])
        yield pa.record_batch({"token": distinct_tokens, "n": np.bincount(codes)})


def _train_shard(
    vocabulary: Broadcast, rate: float, weights: np.ndarray, batches: Batches
) -> int:
    frequent_tokens, _, *tree_fields = vocabulary.value
    squared_grad_sums = np.ones(len(weights), np.float32)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        tokens = _build_token_batch(chunk["text"], frequent_tokens)
        shuffled_indices = rng.permutation(len(tokens.leaves))
        for step_indices in np.array_split(
            shuffled_indices, len(shuffled_indices) // _TOKENS_PER_STEP + 1
        ):
            features = tokens.features.take(step_indices, axis=0)
            apply_adagrad_step(
                ClassTree(*tree_fields),
                weights,
                squared_grad_sums,
                tokens.leaves[step_indices],
                features,
                rate,
            )
        n_tokens += len(shuffled_indices)
    return n_tokens


def _score_leaves(
    vocabulary: Broadcast, weights: Broadcast, batches: Batches
) -> Batches:
    """Sum leaf log probabilities per document and list rare tokens for within-leaf scoring."""
    frequent_tokens, unigram_log_probs, *tree_fields = vocabulary.value
    score_fn = partial(log_probabilities, ClassTree(*tree_fields), weights.value)
    for chunk in split_batches(batches, size=_CHUNK_BYTES):
        tokens = _build_token_batch(chunk["text"], frequent_tokens)
        split_points = range(_TOKENS_PER_STEP, len(tokens.leaves), _TOKENS_PER_STEP)
        log_probs = map(
            score_fn,
            np.split(tokens.leaves, split_points),
            np.split(tokens.features, split_points),
        )
        is_rare = tokens.leaves == len(frequent_tokens)
        doc_starts = tokens.offsets[:-1]
        rare_offsets = lengths_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
        rare_tokens = tokens.distinct.take(tokens.codes[is_rare])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "base_score": np.add.reduceat(
                    unigram_log_probs[tokens.leaves], doc_starts
                ),
                "score": np.add.reduceat(np.concatenate(list(log_probs)), doc_starts)
                / np.log(10),
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            }
        )


def _tokenize_with_end_markers(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with ``tokenize_lowercase`` and append ``END`` to every text."""
    words, codes, offsets = tokenize_lowercase(texts)
    distinct_tokens = pa.concat_arrays([words.cast(pa.string()), pa.array([END])])
    return (
        distinct_tokens,
        np.insert(codes, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _build_token_batch(texts: pa.Array, frequent_tokens: pa.Array) -> _TokenBatch:
    distinct_tokens, codes, offsets = _tokenize_with_end_markers(texts)
    leaves = (
        pc.index_in(distinct_tokens, frequent_tokens)
        .fill_null(len(frequent_tokens))
        .to_numpy()[codes]
    )
    token_bytes, byte_offsets = get_bytes_and_offsets(distinct_tokens)
    token_bytes = np.append(token_bytes, 0)
    ends = byte_offsets[1:]
    lengths = np.diff(byte_offsets)
    suffixes = token_bytes[ends - 1] * (lengths > 0) + 256 * token_bytes[
        np.maximum(ends - 2, 0)
    ] * (lengths > 1)

    def lag(values: np.ndarray) -> np.ndarray:
        """Return the previous token's value plus 1, reserving 0 for the start of each text."""
        shifted = np.roll(values, 1).astype(np.uint64) + np.uint64(1)
        shifted[offsets[:-1]] = 0
        return shifted

    lag1 = lag(leaves)
    lag2 = lag(lag1)
    contexts = [lag1, hash_pairs(lag1, lag2), lag2, lag(suffixes[codes])]
    features = np.empty((len(leaves), len(contexts)), np.uint32)
    for feature_index, context in enumerate(contexts):
        features[:, feature_index] = hash_pairs(
            context, np.uint64(feature_index)
        ) >> np.uint64(32)
    return _TokenBatch(distinct_tokens, codes, offsets, leaves, features)
