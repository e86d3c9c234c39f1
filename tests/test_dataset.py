"""Tests for training rows, scalers and sequences."""

import numpy as np
import pytest

from marketloom.operators import dataset, scaling, sequences
from marketloom.plans import datasets
from marketloom.plans.datasets_sql import INPUTS, TRAINING_ELIGIBILITY, TRAINING_ROWS
from tests.builders import day, make_df, make_input_folder
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def split_history(**row_counts):
    rows = [
        (ticker, day(i), i, 0, i)
        for ticker, n_rows in row_counts.items()
        for i in range(n_rows)
    ]
    history_df = make_df(
        "ticker string, trade_date date, close_price double, log_returns double, target double",
        rows,
    )
    return dataset.chrono_split(dataset.min_history(history_df))


def test_market_fixture_covers_every_eligibility_status(market):
    statuses = set(run_sql(TRAINING_ELIGIBILITY, market)["status"].to_pylist())
    assert statuses == {"ok", "short_history", "no_test_sequence"}


def test_keeps_rows_without_sentiment_when_news_is_empty(spark, market, tmp_path, out):
    expected = run_sql(
        TRAINING_ROWS, make_input_folder(tmp_path / "quiet", market, headlines=[])
    )
    assert len(expected) > len(run_sql(TRAINING_ROWS, market))
    assert_same_rows(
        datasets.training_rows(spark, market, sentiment_path=out), expected
    )


def test_new_scalers_cannot_overwrite_serving_scalers(spark, market):
    with pytest.raises(ValueError, match="overwrite its input"):
        datasets.fit_robust_scaler(spark, market, out_dir=f"file://{market}/")


def test_features_are_selected_in_order_and_zero_filled():
    df = make_df("news_volume bigint, other double, rsi double", [(None, None, 70)])
    assert dataset.select_features(df) == ["rsi", "news_volume"]
    assert dataset.fill_missing_features(
        df, ["rsi", "usd_inr", "news_volume"]
    ).first() == (0, None, 70, 0)


def test_first_test_sequence_needs_101_rows():
    counts_df = (
        sequences.make_sequences(split_history(A=99, B=100, C=101))
        .groupBy("ticker", "split")
        .count()
    )
    expected = [
        ("B", "fit", 56),
        ("B", "validation", 14),
        ("C", "fit", 56),
        ("C", "test", 1),
        ("C", "validation", 14),
    ]
    assert sorted(counts_df.collect()) == expected


@pytest.mark.parametrize("include_anchor, first_anchor", [(False, 15), (True, 14)])
def test_sequence_ends_before_or_on_its_anchor(include_anchor, first_anchor):
    first_row = (
        sequences.make_sequences(split_history(A=100), include_anchor)
        .orderBy("anchor_date")
        .first()
    )
    assert (first_row.anchor_date, first_row.target) == (
        day(first_anchor),
        first_anchor,
    )
    assert first_row.x[::2] == pytest.approx([(close - 42) / 42 for close in range(15)])


def test_scaler_ignores_test_rows_and_uses_unit_scale_for_constant_feature():
    rows = [("A", "train", close, 5) for close in (1, 2, 3, 4)] + [
        ("A", "test", 1000, 1000)
    ]
    scalers_df = scaling.fit_robust_scaler(
        make_df("ticker string, split string, close_price double, rsi double", rows)
    )
    assert scalers_df.collect() == [
        ("A", "close_price", 0, 2.5, 1.5),
        ("A", "rsi", 1, 5, 1),
    ]


def test_pooled_quartiles_are_within_rank_error_bounds(spark, market):
    train_pdf = run_sql(TRAINING_ROWS, market).to_pandas().query("split == 'train'")
    estimates = datasets.approx_pooled_scaler(spark, market).collect()
    assert sorted(row.feature_name for row in estimates) == sorted(INPUTS)
    for feature, count, *quartiles in estimates:
        assert count == len(train_pdf)
        for quantile, estimate in zip(scaling.QUARTILES, quartiles):
            assert (
                np.sum(train_pdf[feature] < estimate - 1e-9)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                np.sum(train_pdf[feature] <= estimate + 1e-9)
                >= (quantile - 0.001) * count - 1
            )
