"""Distributed training of a single model for all assets using parameter averaging (McDonald et al., 2010).

Sequences are hash-partitioned into shards of a fixed target size. Each epoch has several rounds, each of which trains
one model replica per shard on a subset of the shards and averages the replicas. Shards and seeds depend only on the
data, so the model is independent of the task count. Each task sums its replicas and returns one weight vector per round.

With n shards, an epoch has about sqrt(n) rounds of sqrt(n) parallel shards. Both optimizer steps and parallelism thus
grow with the data; with a fixed number of rounds, more data would only make the same few steps less noisy.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, floor, lit, pmod, xxhash64

from marketloom.cluster import materialize
from marketloom.functions.forecasts import directional_error
from marketloom.kernels.arrays import from_lists, to_lists, to_ragged_lists
from marketloom.kernels.fitting import (
    EarlyStopping,
    Examples,
    Learner,
    Recipe,
    initial_weights,
)
from marketloom.kernels.gru import Shape, predict
from marketloom.operators.sequences import SEQUENCE_KEY
from marketloom.sources.tables import materialize_with_stats

# A small network trained on all assets needs neither dropout nor weight regularization.
POOLED_RECIPE = Recipe(
    units_1=16,
    units_2=8,
    dropout=0.0,
    penalty=0.0,
    batch_size=128,
    max_epochs=8,
    patience=2,
)
SHARE_ROWS = 2048
MIN_AVERAGING_ROUNDS = 4
# Approximate number of shards that each task sorts and serializes during sharding.
SHARDS_PER_TASK = 64


class PooledModel(NamedTuple):
    """The model shared by all assets. Accepts sequences of any length."""

    shape: Shape
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model's dimensions and weights as a single-row DataFrame."""
        dims = [lit(size).alias(name) for name, size in self.shape._asdict().items()]
        return spark.createDataFrame(
            pa.table({"weights": to_lists(self.weights[None])})
        ).select(*dims, "weights")

    @classmethod
    def from_table(cls, table: DataFrame) -> "PooledModel":
        """Load a model from the output of ``to_table``."""
        *dims, weights = table.select(*Shape._fields, "weights").first()
        return cls(Shape(*dims), np.array(weights))


def predict_pooled(sequences: DataFrame, model: PooledModel) -> DataFrame:
    """Add ``pred_return`` to the output of ``make_sequences``."""

    @arrow_udf("double")
    def predict_returns(x: pa.Array) -> pa.Array:
        predictions = np.empty(len(x))
        for indices, x_group in _group_by_length(x, model.shape.inputs):
            predictions[indices] = predict(*model, x_group)
        return pa.array(predictions)

    return sequences.withColumn("pred_return", predict_returns("x"))


def train_pooled(
    sequences: DataFrame, inputs: int, recipe: Recipe
) -> tuple[PooledModel, EarlyStopping]:
    """Train on materialized sequences with ``inputs`` features per time step; return the model and loss history."""
    model = PooledModel(
        recipe.shape(inputs),
        initial_weights(recipe.shape(inputs), np.random.default_rng(recipe.seed)),
    )
    shards_by_round = _partition_into_shards(sequences.filter(col("split") == "fit"))
    early_stopping = EarlyStopping(recipe)
    if not shards_by_round:
        return model, early_stopping
    validation = materialize(
        sequences.filter(col("split") == "validation").select(
            _cast_to_float32("x"), "target"
        )
    )
    while not early_stopping.done:
        totals = np.zeros(2)
        for shards in shards_by_round:
            model, *loss_and_count = _train_and_average(
                shards, model, recipe, len(early_stopping.loss)
            )
            totals += loss_and_count
        val_loss = (
            predict_pooled(validation, model)
            .agg(avg(directional_error("target", "pred_return")))
            .first()[0]
        )
        early_stopping.record(model.weights, float(totals[0] / totals[1]), val_loss)
    return model._replace(weights=early_stopping.best_weights), early_stopping


def averaging_rounds_per_epoch(n_shards: int) -> int:
    """Return the number of parameter averaging rounds per epoch for ``n_shards`` shards."""
    return min(n_shards, max(MIN_AVERAGING_ROUNDS, math.isqrt(n_shards)))


def _cast_to_float32(array_col: str) -> Column:
    return col(array_col).cast("array<float>").alias(array_col)


def _partition_into_shards(train_sequences: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per averaging round, with a row per shard. Hashing makes each shard an unbiased sample.

    A round waits for its slowest task, so its shards are distributed evenly across one file per core.
    """
    n_shards = math.ceil(train_sequences.count() / SHARE_ROWS)
    if not n_shards:
        return []
    n_rounds = averaging_rounds_per_epoch(n_shards)
    parallelism = min(
        train_sequences.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_shards / n_rounds),
    )
    n_waves = min(n_rounds, math.ceil(n_shards / (parallelism * SHARDS_PER_TASK)))
    key_hash = xxhash64(*SEQUENCE_KEY)
    round_id = col("share") % n_rounds
    partition_id = (
        round_id % n_waves * parallelism + floor(col("share") / n_rounds) % parallelism
    ).cast("int")
    shards = (
        train_sequences.select(
            pmod(key_hash, lit(n_shards)).alias("share"),
            key_hash.alias("draw"),
            _cast_to_float32("x"),
            "target",
        )
        .withColumns({"task": partition_id, "target": col("target").cast("double")})
        .repartitionById(n_waves * parallelism, "task")
        .groupBy("task", "share")
        .applyInArrow(
            _serialize_shard, "share bigint, lengths binary, x binary, targets binary"
        )
        .withColumn("turn", round_id)
    )
    materialized = materialize_with_stats(shards, "pooled-shares", folders_by=["turn"])
    return [
        materialized.filter(col("turn") == round_id).drop("turn")
        for round_id in range(n_rounds)
    ]


def _serialize_shard(share: pa.Table) -> pa.Table:
    """Serialize a shard into one row of raw buffers, so each epoch can read it without per-value conversion."""
    share = share.sort_by([("draw", "ascending"), ("target", "ascending")])
    arrays = {
        "lengths": pc.list_value_length(share["x"]),
        "x": pc.list_flatten(share["x"]),
        "targets": share["target"],
    }
    return pa.table(
        {"share": share["share"][:1]}
        | {name: [arr.to_numpy().tobytes()] for name, arr in arrays.items()}
    )


def _deserialize_shard(share: pa.StructScalar) -> tuple[pa.ListArray, np.ndarray]:
    """Deserialize a shard into its flattened sequences and their targets."""
    dtypes = {"lengths": np.int32, "x": np.float32, "targets": np.float64}
    lengths, x, targets = (
        np.frombuffer(share[name].as_buffer(), dtype) for name, dtype in dtypes.items()
    )
    return to_ragged_lists(x, lengths), targets


def _train_and_average(
    shares: DataFrame, model: PooledModel, recipe: Recipe, epoch: int
) -> tuple[PooledModel, float, int]:
    """Train one replica per shard; return the weighted average model, the total loss and the sequence count."""

    def train_replica(share: pa.StructScalar) -> np.ndarray:
        rng = np.random.default_rng([recipe.seed, epoch, share["share"].as_py()])
        learner, (x, targets) = Learner(*model, recipe, rng), _deserialize_shard(share)
        batches = [
            batch
            for indices, x_group in _group_by_length(x, model.shape.inputs)
            for batch in Examples(x_group, targets[indices]).shuffled_batches(
                recipe.batch_size, rng
            )
        ]
        rng.shuffle(batches)
        loss = sum(learner.learn(batch) * len(batch.y) for batch in batches)
        return np.append(
            learner.weights.astype(np.float64) * len(targets), [loss, len(targets)]
        )

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replica_results = (
            train_replica(shard)
            for batch in record_batches
            for shard in batch.to_struct_array()
        )
        yield pa.record_batch(
            {"sums": [sum(replica_results, np.zeros(len(model.weights) + 2)).tobytes()]}
        )

    sums = sum(
        np.frombuffer(row.sums)
        for row in shares.mapInArrow(train_partition, "sums binary").collect()
    )
    weighted_sum = sums[:-2]
    loss = float(sums[-2])
    n_sequences = int(sums[-1])
    return (
        model._replace(weights=(weighted_sum / n_sequences).astype(np.float32)),
        loss,
        n_sequences,
    )


def _group_by_length(
    x: pa.Array, inputs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group flattened sequences by length, yielding each group's indices and a (batch, steps, inputs) array."""
    lengths = pc.list_value_length(x).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, from_lists(x.take(indices)).reshape(len(indices), -1, inputs)
