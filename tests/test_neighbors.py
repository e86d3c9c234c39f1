"""Tests for nearest-neighbor search against brute-force pairwise comparison."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from marketloom.plans import backtests
from marketloom.plans.datasets_sql import INPUTS, SEQUENCES, TRAINING_ROWS
from tests.builders import make_arrow_table, day
from tests.compare import assert_same_rows, run_sql, sample_data
from tests.plain_models import cosine_distances, get_lookback, robust_scale

POINTS_SCHEMA = "ticker string, anchor_date date, split string, lookback int, x array<double>, target double"


def validate_and_compute_recall(neighbors_df, sequences_pdf):
    """Validate every query-neighbor pair and return the fraction that are among the exact 20 nearest neighbors."""
    neighbors_by_query, hits = defaultdict(list), []
    for row in sorted(neighbors_df.collect()):
        neighbors_by_query[row.ticker, row.anchor_date].append(row)
    for _, group_pdf in sequences_pdf.groupby("lookback"):
        train_pdf = group_pdf[group_pdf.split != "test"].sort_values("anchor_date")
        index_by_key = {
            key: i for i, key in enumerate(zip(train_pdf.anchor_date, train_pdf.ticker))
        }
        vectors = np.stack(train_pdf.x)
        targets = train_pdf.target.to_numpy()
        for query in group_pdf[group_pdf.split == "test"].itertuples():
            exact_distances = cosine_distances(
                query.x,
                vectors[: train_pdf.anchor_date.searchsorted(query.anchor_date)],
            )
            neighbors = neighbors_by_query.pop((query.ticker, query.anchor_date), [])
            sort_keys = [
                (row.distance, row.neighbor_date, row.neighbor_ticker)
                for row in neighbors
            ]
            indices = [index_by_key[key[1:]] for key in sort_keys]
            assert sort_keys == sorted(set(sort_keys))
            assert [row.neighbor_rank for row in neighbors] == list(
                range(1, min(20, len(exact_distances)) + 1)
            )
            np.testing.assert_allclose(
                [row.neighbor_target for row in neighbors], targets[indices], rtol=1e-12
            )
            np.testing.assert_allclose(
                [row.distance for row in neighbors], exact_distances[indices], atol=1e-9
            )
            hits += list(
                exact_distances[indices]
                <= np.sort(exact_distances)[:20].max(initial=0) + 1e-9
            )
    assert not neighbors_by_query
    return np.mean(hits)


def test_cross_asset_search_meets_recall_threshold(spark):
    data_dir = sample_data("sf0.01")
    sequences_pdf = run_sql(SEQUENCES, data_dir).to_pandas()
    assert (
        validate_and_compute_recall(
            backtests.approx_cross_asset_neighbors(spark, data_dir), sequences_pdf
        )
        >= 0.9
    )


def test_walk_forward_backtest_has_no_lookahead(spark, market):
    expected = []
    for ticker, asset_pdf in (
        run_sql(f"FROM ({TRAINING_ROWS}) ORDER BY trade_date", market)
        .to_pandas()
        .groupby("ticker")
    ):
        asset_pdf = asset_pdf.reset_index(drop=True)
        quarters = asset_pdf.trade_date.map(
            lambda date: date.replace(month=(date.month - 1) // 3 * 3 + 1, day=1)
        )
        for quarter, test_pdf in asset_pdf.groupby(quarters):
            if len(train_pdf := asset_pdf[: test_pdf.index[0]]) < 100:
                continue
            lookback = get_lookback(ticker, train_pdf.log_returns)
            features = robust_scale(asset_pdf[list(INPUTS)], train_pdf[list(INPUTS)])
            candidates = np.array(
                [
                    features[i - lookback : i].ravel()
                    for i in range(lookback, len(train_pdf))
                ]
            )
            neighbor_indices = [
                cosine_distances(
                    features[i - lookback : i].ravel(), candidates
                ).argsort()[:20]
                for i in test_pdf.index
            ]
            predicted = asset_pdf.target.to_numpy()[
                lookback + np.array(neighbor_indices)
            ].mean(axis=1)
            mapes = (
                100 * np.abs(1 - np.exp(pred_return - test_pdf.target)).mean()
                for pred_return in (predicted, 0)
            )
            expected.append(
                (ticker, quarter, lookback, len(train_pdf), len(test_pdf), *mapes)
            )
    schema = (
        "ticker string, quarter_start date, lookback int, n_history bigint, n_test bigint, mape double, "
        "naive_mape double"
    )
    assert_same_rows(
        backtests.walk_forward_backtest(spark, market),
        make_arrow_table(schema, expected),
    )
