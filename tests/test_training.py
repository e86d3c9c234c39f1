"""Tests for the training jobs: stored artifacts must be consistent with reported results."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import input_file_name

from marketloom.cluster import materialize, session_setting
from marketloom.operators import pooled
from marketloom.plans import runs
from marketloom.plans.backtests_sql import BASELINE_METRICS
from marketloom.plans.datasets_sql import (
    ASSET_LOOKBACK,
    ROBUST_SCALERS,
    SEQUENCES,
    TRAINING_ELIGIBILITY,
    TRAINING_ROWS,
)
from tests.builders import values
from tests.compare import run_sql
from tests.plain_models import network_output


def reference_outputs(model, sequences):
    layer_sizes = model.units_1, model.units_2
    return np.array(
        [
            network_output(model.weights, x.reshape(-1, 7), *layer_sizes)
            for x in sequences.x
        ]
    )


def test_pooled_weights_are_independent_of_shuffle_partition_count(
    spark, market, monkeypatch
):
    monkeypatch.setattr(pooled, "SHARE_ROWS", 256)
    sequences_df = materialize(spark.createDataFrame(run_sql(SEQUENCES, market)))
    weights = []
    for n_partitions in (4, 32):
        with session_setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)):
            model, _ = pooled.train_pooled(
                sequences_df, 7, pooled.POOLED_RECIPE._replace(max_epochs=1)
            )
        weights.append(model.weights)
    np.testing.assert_allclose(*weights, atol=1e-6)


def test_pooled_training_scales_averaging_rounds_with_data_and_uses_each_sequence_once(
    spark, monkeypatch
):
    def spy_train_and_average(*args):
        result = original_train_and_average(*args)
        sequences_per_round.append(result[2])
        return result

    sequences_per_round = []
    original_train_and_average = pooled._train_and_average
    monkeypatch.setattr(pooled, "_train_and_average", spy_train_and_average)
    monkeypatch.setattr(pooled, "SHARE_ROWS", 20)
    columns = (
        "string(id) AS ticker",
        "DATE '2020-01-01' AS anchor_date",
        "array(sin(id)) AS x",
        "0.01D AS target",
    )
    sequences_df = spark.range(730).selectExpr(
        *columns, "if(id < 720, 'fit', 'validation') AS split"
    )
    pooled.train_pooled(
        materialize(sequences_df), 1, pooled.POOLED_RECIPE._replace(max_epochs=1)
    )
    assert len(sequences_per_round) == 6 and sum(sequences_per_round) == 720
    assert [
        pooled.averaging_rounds_per_epoch(n_shards) for n_shards in (1, 3, 20, 10_000)
    ] == [1, 3, 4, 100]


def test_pooled_shards_serialize_losslessly_and_are_balanced_across_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(pooled, "SHARE_ROWS", 20)
    columns = (
        "string(id) AS ticker",
        "DATE '2020-01-01' AS anchor_date",
        "double(id) AS target",
    )
    round_dfs = pooled._partition_into_shards(
        spark.range(720).selectExpr(
            *columns, "array_repeat(id / 2, int(id % 3) + 1) AS x"
        )
    )
    assert [
        values(round_df.groupBy(input_file_name()).count(), "count")
        for round_df in round_dfs
    ] == [[2, 2, 2]] * 6
    shards = [
        pooled._deserialize_shard(shard)
        for round_df in round_dfs
        for shard in round_df.toArrow().to_struct_array()
    ]
    examples = sorted(
        example for x, targets in shards for example in zip(targets, x.to_pylist())
    )
    assert examples == [
        (row_id, [row_id / 2] * (row_id % 3 + 1)) for row_id in range(720)
    ]
