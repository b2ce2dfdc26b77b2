"""Distributed gradient training by iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from purser.llm.batches import Batches

# Trains on one shard, updating the weights in place, and returns the number of examples processed.
ShardTrainer = Callable[[np.ndarray, Batches], int]

_WEIGHT_DELTA_SCHEMA = "block long, origin long, examples long, change binary"
_WEIGHTS_PER_BLOCK = 2**16
_FAN_IN = 64


def train_round(
    df: DataFrame, num_shards: int, weights: np.ndarray, trainer: ShardTrainer
) -> np.ndarray:
    """Train a copy of the float32 weights on each shard and return the example-weighted average.

    Rows are partitioned and sorted by the hash column ``draw``, so the result is independent of
    input partitioning and task retries. Weight deltas are summed per block by tree aggregation,
    so the driver collects a single model-sized result regardless of the number of shards.
    """
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Batches) -> Batches:
        local_weights = broadcast_weights.value.copy()
        partition_id = TaskContext.get().partitionId()
        if num_examples := trainer(local_weights, batches):
            delta = ((local_weights - broadcast_weights.value) * num_examples).ravel()
            for offset in range(0, len(delta), _WEIGHTS_PER_BLOCK):
                yield _build_delta_batch(
                    offset,
                    partition_id,
                    num_examples,
                    delta[offset : offset + _WEIGHTS_PER_BLOCK],
                )

    sharded_df = df.repartitionById(num_shards, pmod("draw", num_shards).cast("int"))
    deltas_df = sharded_df.sortWithinPartitions("draw").mapInArrow(
        train_shard, _WEIGHT_DELTA_SCHEMA
    )
    while num_shards > 1:
        num_shards = -(-num_shards // _FAN_IN)
        grouped = deltas_df.withColumn("group", col("origin") % num_shards).groupBy(
            "block", "group"
        )
        deltas_df = grouped.applyInArrow(_sum_weight_deltas, _WEIGHT_DELTA_SCHEMA)
    averaged_weights = weights.copy()
    for offset, _, num_examples, delta in deltas_df.collect():
        delta = np.frombuffer(delta, np.float32)
        averaged_weights.ravel()[offset : offset + len(delta)] += delta / num_examples
    broadcast_weights.destroy()
    return averaged_weights


def _sum_weight_deltas(changes: pa.Table) -> pa.Table:
    changes = changes.sort_by("origin").to_pydict()
    total_delta = sum(np.frombuffer(delta, np.float32) for delta in changes["change"])
    batch = _build_delta_batch(
        changes["block"][0], changes["group"][0], sum(changes["examples"]), total_delta
    )
    return pa.Table.from_batches([batch])


def _build_delta_batch(
    offset: int, shard_id: int, num_examples: int, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "block": offset,
                "origin": shard_id,
                "examples": num_examples,
                "change": delta.tobytes(),
            }
        ]
    )
