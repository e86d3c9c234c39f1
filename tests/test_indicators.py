"""Tests for indicators against pandas and hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from marketloom.operators import indicators
from marketloom.operators.bars import traded_bars
from marketloom.operators.breadth import compute_median_rsi
from tests.builders import make_bars_from_closes, day, make_bar_row, make_df, values
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def random_closes(count):
    return pd.Series(
        100 * np.exp(np.random.default_rng(0).normal(0, 0.01, count).cumsum())
    )


def to_sorted_pandas(df):
    return df.toArrow().sort_by("trade_date").to_pandas()


def test_zero_volume_days_are_dropped_before_windowing():
    zero_volume_revision = make_bar_row("ABC", 1, 999.0, volume=0, days_late=3)
    raw_bars = [
        make_bar_row("ABC", 0, 100.0),
        zero_volume_revision,
        make_bar_row("ABC", 1, 105.0),
        make_bar_row("ABC", 2, 110.0),
    ]
    returns_df = indicators.log_returns(traded_bars(make_df("price_bars", raw_bars)))
    assert values(returns_df, "log_returns", "trade_date") == [
        None,
        pytest.approx(math.log(1.1)),
    ]


def test_warm_up_drops_first_49_rows():
    features_pdf = to_sorted_pandas(
        indicators.compute_price_features(make_bars_from_closes(range(1, 61)))
    )
    assert (
        len(features_pdf),
        features_pdf.sma_50[0],
        features_pdf.sma_200.count(),
    ) == (11, 25.5, 0)


def test_rsi_matches_hand_computed_values():
    bars_df = make_bars_from_closes(
        [10, 11, 10, 12, 11, 13, 12, 14, 13, 15, 14, 16, 15, 17, 16]
    )
    assert values(indicators.rsi(bars_df), "rsi", "trade_date") == pytest.approx(
        [*[None] * 13, 69.300117, 63.973425]
    )


def test_constant_price_is_not_above_sma_and_has_zero_volatility():
    features_df = indicators.compute_price_features(
        make_bars_from_closes([100.05] * 60).union(
            make_bars_from_closes([0.1] * 60, "XYZ")
        )
    )
    actual = features_df.select(
        "rsi", "volatility_20d", "volatility_ratio", "above_sma_50"
    ).collect()
    assert set(actual) == {(100, 0, None, 0)}


def test_rolling_windows_of_any_length_match_pandas_with_null_close():
    closes = random_closes(150).mask(lambda series: series.index == 70)
    bars_df = indicators.log_returns(
        make_bars_from_closes(closes.replace({np.nan: None}))
    )
    result_pdf = to_sorted_pandas(
        indicators.rolling_volatility(indicators.sma(bars_df, (7, 21, 30)), (3, 12))
    )
    for length in (7, 21, 30):
        np.testing.assert_allclose(
            result_pdf[f"sma_{length}"], closes.rolling(length).mean(), rtol=1e-12
        )
    for length in (3, 12):
        expected = np.log(closes).diff().rolling(length).std()
        np.testing.assert_allclose(
            result_pdf[f"volatility_{length}d"], expected, atol=1e-12
        )


def test_exponential_smoothing_is_numerically_stable_over_long_history():
    closes = random_closes(25_000)
    bars_df = make_bars_from_closes(closes)
    gain, loss = (
        (sign * closes.diff()).clip(0).fillna(0).ewm(alpha=1 / 14, adjust=False).mean()
        for sign in (1, -1)
    )
    macd_line = (
        closes.ewm(span=12, adjust=False).mean()
        - closes.ewm(span=26, adjust=False).mean()
    )[25:]
    signal = macd_line.ewm(span=9, adjust=False).mean()[8:]
    np.testing.assert_allclose(
        to_sorted_pandas(indicators.rsi(bars_df)).rsi[13:],
        (100 * gain / (gain + loss))[13:],
        1e-11,
    )
    np.testing.assert_allclose(
        to_sorted_pandas(indicators.macd(bars_df)).macd_signal[33:],
        signal,
        rtol=0,
        atol=1e-9,
    )


def test_features_have_no_leakage_from_future_rows_or_other_assets():
    closes = random_closes(260)
    multi_asset_df = (
        make_bars_from_closes(closes)
        .union(make_bars_from_closes(closes[::-1], "ABD"))
        .repartition(5)
    )
    actual_df = indicators.compute_price_features(multi_asset_df).where(
        f"ticker = 'ABC' AND trade_date < '{day(230)}'"
    )
    assert_same_rows(
        actual_df,
        indicators.compute_price_features(make_bars_from_closes(closes[:230])),
        tolerance=0,
    )


def test_median_is_exact_across_bins_and_with_duplicates():
    groups = {
        "one": [5.0],
        "far": [0.0, 100.0],
        "near": [50.01, 50.02, 50.03, 50.09],
        "copies": [100.0] * 99 + [1.0],
    }
    rows = [(day(0), name, value) for name, group in groups.items() for value in group]
    medians_df = compute_median_rsi(
        make_df("trade_date date, asset_group string, rsi double", rows)
    ).drop("trade_date")
    assert dict(medians_df.collect()) == {
        name: np.median(group) for name, group in groups.items()
    }
