"""Tests against small hand-computed cases, and tests for job logging. All headlines are synthetic."""

import logging
from hashlib import md5
from math import exp, inf, log, nan, sqrt

import pytest

from marketloom.operators import indicators
from marketloom.operators.bars import adjust_prices
from marketloom.plans import backtests, datasets, prices, runs
from marketloom.sources.schemas import BARS
from tests.builders import (
    make_bars_from_closes,
    day,
    make_bar_row,
    evening,
    make_df,
    make_input_folder,
)

pytestmark = pytest.mark.usefixtures("spark")

WEIGHTS = [("up", 800, 0, 0), ("down", 0, 800, 0)]
RISING_CLOSES = range(101, 301)
# Yields 200 rows with complete features and a target: 170 train and 30 test.
ALTERNATING_CLOSES = [100, 101] * 200


def make_price_history(ticker, closes):
    return [
        make_bar_row(ticker, offset, float(close))
        for offset, close in enumerate(closes)
    ]


def make_headline_rows(*dated_titles):
    indexed = enumerate(dated_titles)
    return [
        (i, int(f"{day(offset):%Y%m%d}"), None, title, evening(day(offset)))
        for i, (offset, title) in indexed
    ]


def make_forecast_row(ticker, anchor_offset, pred_return, member=0, days_late=0):
    return (
        ticker,
        day(anchor_offset),
        member,
        pred_return,
        evening(day(anchor_offset), days_late),
    )


def assert_rows(df, columns, expected):
    rows = sorted(map(tuple, df.select(*columns.split()).collect()))
    assert rows == [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in expected
    ]


def test_dividend_adjustment_scales_all_ohlc_prices():
    bars = [
        ("A", day(0), 90, 120, 80, 100, 7, 50),
        ("B", day(0), 90, 120, -1, 100, 7, None),
    ]
    adjusted_df = adjust_prices(make_df(f"{BARS}, adj_close double", bars))
    expected = [("A", 45, 60, 40, 50, 7), ("B", 90, 120, None, 100, 7)]
    assert_rows(
        adjusted_df,
        "ticker open_price high_price low_price close_price volume",
        expected,
    )


def test_price_features_for_linearly_rising_closes():
    bars = [
        (ticker, day(close), close, close + 3, close - 1, close, 1)
        for ticker in ("A", "BANK")
        for close in RISING_CLOSES
    ]
    latest_df = indicators.compute_price_features(make_df(BARS, bars)).filter(
        "close_price = 300"
    )
    # The 50-day and 200-day SMAs are 275.5 and 200.5.
    common = (5 / 295, 10 / 290, 5 / 295 - 10 / 290, 4 / 300, 24.5 / 275.5, 1)
    columns = "ticker momentum_5 momentum_10 price_acceleration price_range sma_distance above_sma_50 yield_curve_proxy"
    assert_rows(
        latest_df, columns, [("A", *common, None), ("BANK", *common, 200.5 / 275.5)]
    )


def test_spot_check_samples_by_hash_among_assets_with_over_100_rows(spark, tmp_path):
    too_short, sampled, other = sorted(
        "ABC", key=lambda ticker: md5(f"42{ticker}".encode()).hexdigest()
    )
    bars = (
        make_price_history(too_short, RISING_CLOSES[:149])
        + make_price_history(sampled, RISING_CLOSES[:150])
        + make_price_history(other, RISING_CLOSES)
    )
    expected = [(sampled, close, close - 24.5) for close in range(151, 251)]
    sample_df = prices.spot_check(spark, make_input_folder(tmp_path, price_bars=bars))
    assert_rows(sample_df, "ticker close_price sma_50", expected)


def test_catalog_shows_mismatches_between_ticker_flags_and_listed_types(
    spark, tmp_path
):
    assets = [
        ("HDFCNIFTY", "etf", None),
        ("HDFCNIFTY", "stock", None),
        ("GOLDBEES", "etf", None),
    ]
    data_dir = make_input_folder(
        tmp_path,
        assets=assets,
        price_bars=make_price_history("HDFCNIFTY", [1, 2])
        + make_price_history("Bank", [1]),
    )
    assert sorted(prices.asset_catalog(spark, data_dir).collect()) == [
        ("Bank", None, True, False, False, False, 1),
        ("GOLDBEES", "etf", False, True, False, False, None),
        ("HDFCNIFTY", "etf", True, False, True, True, 2),
    ]


def test_lookback_prioritizes_volatility_over_asset_type(spark, tmp_path):
    bars = (
        make_price_history("A", ALTERNATING_CLOSES)
        + make_price_history("ETF", ALTERNATING_CLOSES)
        + make_price_history("WILD ETF", [100, 103] * 200)
    )
    low_vol, high_vol = (log(ratio) * sqrt(200 / 199) for ratio in (1.01, 1.03))
    lookbacks_df = datasets.asset_lookback(
        spark, make_input_folder(tmp_path, price_bars=bars)
    )
    assert_rows(
        lookbacks_df,
        "ticker volatility lookback",
        [("A", low_vol, 15), ("ETF", low_vol, 20), ("WILD ETF", high_vol, 10)],
    )


def test_eligibility_counts_rows_after_each_stage(spark, tmp_path):
    bars = (
        make_price_history("A", ALTERNATING_CLOSES)
        + make_price_history("B", ALTERNATING_CLOSES[:300])
        + make_price_history("C", ALTERNATING_CLOSES[:299])
        + [make_bar_row("C", 500, 1, 0)]
    )
    assert sorted(
        datasets.training_eligibility(
            spark, make_input_folder(tmp_path, price_bars=bars)
        ).collect()
    ) == [
        ("A", "ok", 400, 400, 351, 200, 170 - 15, 30 - 15),
        ("B", "no_test_sequence", 300, 300, 251, 100, 85 - 15, 0),
        ("C", "short_history", 300, 299, 250, 99, 0, 0),
    ]


def test_baseline_backtest_on_alternating_closes(spark, tmp_path):
    # All but one of the 15 returns cancel out. All neighbors are in phase, so they predict the actual return exactly.
    def expected_mape(predicted_fraction):
        error_ratio = 1.01 ** (1 - predicted_fraction)
        return 100 * (8 * (1 - 1 / error_ratio) + 7 * (error_ratio - 1)) / 15

    metrics_df = backtests.baseline_backtest(
        spark,
        make_input_folder(
            tmp_path, price_bars=make_price_history("A", ALTERNATING_CLOSES)
        ),
    )
    assert_rows(
        metrics_df,
        "lookback n_test mape naive_mape",
        [(15, 15, expected_mape(0.7 / 15 + 0.3), expected_mape(0))],
    )


def test_blends_logged_forecasts_on_alternating_closes(spark, tmp_path):
    forecast_rows = [
        make_forecast_row("A", 384, 0.01),
        make_forecast_row("A", 384, 0.03, member=1),
    ]
    data_dir = make_input_folder(
        tmp_path,
        price_bars=make_price_history("A", ALTERNATING_CLOSES),
        forecast_log=forecast_rows,
    )
    blends_df = backtests.blend_predictions(spark, data_dir)
    blended_return = 0.7 * 0.02 + 0.3 * log(1.01)
    expected = [
        (0, -log(1.01), None, None),
        (2, log(1.01), blended_return, 100 * exp(blended_return)),
    ]
    columns = "n_members neighbor_bias blended_return pred_price"
    assert_rows(blends_df.filter(blends_df.anchor_date <= day(385)), columns, expected)
    sweep_df = backtests.blend_sweep(spark, data_dir).filter("n_neighbors = 5")
    expected = [
        (percent, 100 * ((exp(0.02) / 1.01) ** (percent / 100) - 1))
        for percent in range(0, 101, 10)
    ]
    assert_rows(sweep_df, "model_pct mean_mape", expected)


def test_run_summary_excludes_null_and_non_finite_values_per_metric(spark, tmp_path):
    rows = [("A", 4, 1, 2, -1), ("B", 1, 3, None, 0.5), ("C", 1, inf, 4, 0.5)]
    rows += [("D", 2, 2, 6, 1), ("E", nan, 6, 0, nan)]
    metrics = [("one.csv", *row) for row in rows] + [("two.csv", "A", None, 1, 1, None)]
    assert sorted(
        runs.run_summary(
            spark, make_input_folder(tmp_path, run_metrics=metrics)
        ).collect()
    ) == [
        ("one.csv", 5, 2, 3, 3, 0.25, "B", "D", "A"),
        ("two.csv", 1, None, 1, 1, None, None, None, None),
    ]


def test_bollinger_bands():
    bands_df = indicators.bollinger_bands(make_bars_from_closes([10] * 19 + [30]))
    assert_rows(
        bands_df,
        "band_low band_mid band_high breach",
        [(11 - 2 * sqrt(19), 11.0, 11 + 2 * sqrt(19), 1)],
    )


def test_true_range_includes_gap_from_previous_close():
    ohlc_rows = [(10, 12, 10, 11), (14, 15, 14, 14), (8, 9, 8, 8)]
    bars_df = make_df(
        BARS, [("A", day(offset), *ohlc, 1) for offset, ohlc in enumerate(ohlc_rows)]
    )
    assert_rows(
        indicators.average_true_range(bars_df, length=2),
        "true_range atr",
        [(2, None), (4, 3.0), (6, 4.5)],
    )


def test_missing_sessions_counts_days_when_other_assets_traded(spark, tmp_path):
    bars = [make_bar_row("A", offset, 1.0) for offset in (0, 1, 2, 5, 6)]
    bars += [
        make_bar_row("B", 0, 1.0),
        make_bar_row("B", 2, 1.0, volume=0),
        make_bar_row("B", 6, 1.0),
    ]
    gaps_df = prices.missing_sessions(
        spark, make_input_folder(tmp_path, price_bars=bars)
    )
    assert gaps_df.collect() == [("B", day(0), day(6), 3, 1)]


def test_peer_indicators_compare_with_other_assets_in_sector(spark, tmp_path):
    bars = (
        make_price_history("AUTO", [10, 20])
        + make_price_history("B", [10, 40])
        + make_price_history("C", [10, 5])
    )
    sector_changes = [
        ("B", " Auto ", day(0)),
        ("B", "pharma", day(2)),
        ("C", "auto", day(0)),
        ("C", "pharma", day(1)),
    ] * 2
    data_dir = make_input_folder(
        tmp_path, price_bars=bars, assets=[], asset_sectors=sector_changes
    )
    features_df = prices.sector_peer_indicators(spark, data_dir)
    expected = [
        ("AUTO", "auto", log(4), None),
        ("B", "auto", log(2), None),
        ("C", "pharma", None, log(0.5)),
    ]
    assert_rows(
        features_df.filter(features_df.trade_date == day(1)),
        "ticker sector peer_return overnight_gap",
        expected,
    )


def test_beta_is_two_when_asset_returns_are_twice_oil_returns(spark, tmp_path):
    oil_prices = [50.0 + offset * 7 % 11 for offset in range(80)]
    quotes = [
        ("brent", day(offset), price, evening(day(offset)))
        for offset, price in enumerate(oil_prices)
    ]
    data_dir = make_input_folder(
        tmp_path,
        price_bars=make_price_history("A", [price**2 for price in oil_prices]),
        macro_quotes=quotes,
    )
    sensitivity_df = prices.macro_sensitivity(spark, data_dir).filter(
        "series_name = 'brent'"
    )
    assert_rows(sensitivity_df, "n_pairs beta correlation", [(79, 2.0, 1.0)])


def test_sector_features_use_as_of_sector_and_windows_span_sector_changes(
    spark, tmp_path
):
    oil_prices = [50.0 + offset % 2 for offset in range(54)]
    quotes = [
        ("brent", day(offset), price, evening(day(offset)))
        for offset, price in enumerate(oil_prices)
    ]
    quotes += [("usd_inr", day(0), 80.0, evening(day(0)))]
    sector_changes = [
        ("A", " AUTO ", day(10)),
        ("A", "pharma", day(51)),
        ("A", "", day(52)),
        ("A", "Énergie", day(53)),
    ] * 2
    bars = make_price_history("A", [price**2 for price in oil_prices])
    assets = [("A", "etf", None)]
    data_dir = make_input_folder(
        tmp_path,
        price_bars=bars,
        macro_quotes=quotes,
        assets=assets,
        asset_sectors=sector_changes,
    )
    expected = [
        (day(49), "auto", 0.0, None, None, None),
        (day(50), "auto", 0.0, 2.0, None, None),
        (day(51), "pharma", None, None, 2 * log(1.02) * sqrt(50 / 49), None),
        (day(52), "fund", None, None, None, None),
        (day(53), "Énergie", None, None, None, None),
    ]
    columns = (
        "trade_date sector_name momentum_20 brent_beta volatility_50d usd_inr_beta"
    )
    assert_rows(prices.sector_features(spark, data_dir), columns, expected)


def test_jobs_log_result_summaries(spark, tmp_path, caplog):
    data_dir = make_input_folder(
        tmp_path,
        assets=[("A", "stock", None), ("B", "stock", None)],
        price_bars=make_price_history("A", [1]),
        run_metrics=[
            ("metrics.csv", ticker, error, 1, 1, 1)
            for error, ticker in enumerate("CAB")
        ],
        training_logs=[("C", 0, [2, 1], [2, 1])],
    )
    with caplog.at_level(logging.INFO, "marketloom"):
        for job in (prices.ingest_status, prices.ingest_bars, runs.loss_curve_report):
            job(spark, data_dir)
    for message in (
        "Loaded 1 of 2 listed",
        "without bars: 1,",
        "best asset is C, with 2",
        "worst asset is B, with 0",
    ):
        assert message in caplog.text
