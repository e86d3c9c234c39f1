"""Tests for stored model validation and its query plan. Weights are synthetic, and some are deliberately corrupted."""

import math
import re

import pytest

from marketloom.cluster import session_setting
from marketloom.stores.models import ModelSet, load_models
from tests.builders import day, make_df, make_input_folder

N_WEIGHTS = 41
EDGE_CASE_WEIGHTS = {
    "HUGE": 3.4e38,
    "LOW": -3.4e38,
    "NULL": None,
    "NAN": math.nan,
    "UP": math.inf,
    "DOWN": -math.inf,
}


@pytest.fixture
def stored(spark, tmp_path):
    """Load one asset per edge-case weight. Its ensemble members hold that weight at the first, middle or last index."""
    models = [
        (
            ticker,
            member_no,
            1,
            ["rsi"],
            1,
            1,
            [edge_weight if i == edge_idx else 0.5 for i in range(N_WEIGHTS)],
            day(0),
        )
        for ticker, edge_weight in EDGE_CASE_WEIGHTS.items()
        for member_no, edge_idx in enumerate([0, 20, N_WEIGHTS - 1])
    ]
    missing_weights = [None, [], [None] * N_WEIGHTS]
    models += [
        ("BLANK", member_no, 1, ["rsi"], 1, 1, weights, day(0))
        for member_no, weights in enumerate(missing_weights)
    ]
    scalers = [
        (ticker, "rsi", 0, 50.0, 10.0) for ticker in (*EDGE_CASE_WEIGHTS, "BLANK")
    ]
    return load_models(
        spark, make_input_folder(tmp_path, stored_models=models, stored_scalers=scalers)
    )


def test_single_null_or_non_finite_weight_invalidates_model(stored):
    statuses_df = stored.checked().groupBy("ticker", "status").count()
    expected = {
        (ticker, "ok" if ticker in ("HUGE", "LOW") else "bad_model", 3)
        for ticker in (*EDGE_CASE_WEIGHTS, "BLANK")
    }
    assert set(statuses_df.collect()) == expected


def test_validation_by_asset_matches_join_for_null_and_duplicate_keys(spark):
    keys = [
        ("A", 0),
        ("A", 1),
        ("A", None),
        (None, 0),
        ("TWICE", 0),
        ("TWICE", 0),
        ("NO SCALER", 0),
        ("SCALERS", 0),
    ]
    models = [(*key, 1, ["rsi"], 1, 1, [0.5] * N_WEIGHTS, day(0)) for key in keys]
    models += [
        ("A", 2, 1, None, 1, 1, None, None),
        ("A", 1, 1, ["other"], 1, 1, [0.25] * N_WEIGHTS, day(0)),
    ]
    scalers = [
        (ticker, "rsi", 0, 50.0, 10.0)
        for ticker in ("A", None, "TWICE", "SCALERS", "SCALERS", "NO MODEL")
    ]
    model_set = ModelSet(
        make_df("stored_models", models), make_df("stored_scalers", scalers)
    )
    by_asset_rows, joined_rows = (
        sorted(model_set.checked(by_asset=flag).collect(), key=str)
        for flag in (True, False)
    )
    assert by_asset_rows == joined_rows and len(by_asset_rows) == len(models)
    assert [row[:2] for row in by_asset_rows if row.status == "ok"] == [
        ("A", 0),
        ("A", 1),
        ("A", 1),
    ]


def test_status_plan_avoids_shuffling_weights_and_per_weight_lambdas(
    spark, stored, capsys
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        stored.checked().select("ticker", "status").explain()
    plan = capsys.readouterr().out
    post_shuffle, pre_shuffle = plan.split("Exchange", 1)
    assert "weights#" in pre_shuffle and "weights#" not in post_shuffle
    assert not re.search(r"weights#\d+, lambdafunction", plan)
