"""Tests for linear forecasters, ensemble weights and error quantiles against brute-force references."""

import numpy as np
import pytest

from marketloom.kernels.linear import best_mix, ensemble_mae
from marketloom.operators.sequences import make_sequences
from marketloom.plans import backtests
from marketloom.plans.datasets_sql import SEQUENCES
from marketloom.plans.inputs import Inputs
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, run_sql
from tests.plain_models import ridge_predictions

WEIGHT_GRID = (
    np.array([(a, b, 200 - a - b) for a in range(201) for b in range(201 - a)]) / 200
)


def grid_search_min_mae(forecasts, y_true):
    return np.abs(y_true[:, None] - forecasts @ WEIGHT_GRID.T).mean(axis=0).min()


def linear_forecasts(sequences, left_out=()):
    """Yield test sequences and ridge predictions per asset with test data, dropping feature indices in ``left_out``."""
    for _, asset_pdf in sequences.to_pandas().groupby("ticker"):
        features = np.stack(asset_pdf.x).reshape(
            len(asset_pdf), asset_pdf.lookback.iloc[0], -1
        )
        x = np.delete(features, list(left_out), axis=2).reshape(len(asset_pdf), -1)
        is_test = asset_pdf.split == "test"
        if is_test.any():
            yield asset_pdf[is_test], ridge_predictions(
                x[~is_test], asset_pdf.target[~is_test], x[is_test]
            )


def expected_ablation(sequences, group_name, left_out):
    rows = []
    for (test_pdf, full_pred), (_, ablated_pred) in zip(
        linear_forecasts(sequences), linear_forecasts(sequences, left_out)
    ):
        full_mae, ablated_mae = (
            np.abs(test_pdf.target - y_pred).mean()
            for y_pred in (full_pred, ablated_pred)
        )
        rows.append(
            (
                test_pdf.ticker.iloc[0],
                len(test_pdf),
                full_mae,
                ablated_mae,
                ablated_mae - full_mae,
            )
        )
    metrics_schema = f"mae_with_{group_name} double, mae_without_{group_name} double, {group_name}_gain double"
    return make_arrow_table(f"ticker string, n_test bigint, {metrics_schema}", rows)


def test_ridge_equals_least_squares(spark, market):
    expected = [
        row
        for test_pdf, y_pred in linear_forecasts(run_sql(SEQUENCES, market))
        for row in zip(test_pdf.ticker, test_pdf.anchor_date, test_pdf.target, y_pred)
    ]
    schema = "ticker string, anchor_date date, target double, pred_return double"
    assert_same_rows(
        backtests.ridge_forecaster(spark, market), make_arrow_table(schema, expected)
    )


def test_sentiment_ablation(spark, market):
    expected = expected_ablation(run_sql(SEQUENCES, market), "news", left_out=(5, 6))
    assert_same_rows(backtests.sentiment_ablation(spark, market), expected)


def test_exchange_rate_ablation(spark, market):
    sequences = make_sequences(
        Inputs(spark, market, exchange_rate=True).training_rows()
    ).toArrow()
    expected = expected_ablation(sequences, "rate", left_out=(4,))
    assert_same_rows(backtests.exchange_rate_ablation(spark, market), expected)


@pytest.mark.parametrize("members", [(0, 1, 2), (0, 1, 1), (0, 0, 1), (1, 1, 1)])
@pytest.mark.parametrize("count", [1, 2, 5, 200])
def test_fitted_ensemble_weights_are_no_worse_than_grid_search(count, members):
    rng = np.random.default_rng(count)
    forecasts = rng.normal(0, 0.01, (count, 3))[:, members]
    y_true = rng.normal(0, 0.01, count)
    weights = best_mix(forecasts, y_true)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert (
        ensemble_mae(forecasts, y_true, weights)
        <= grid_search_min_mae(forecasts, y_true) + 1e-12
    )
