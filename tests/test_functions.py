"""Tests for column expressions against hand-computed values."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from marketloom.functions import dates, forecasts, numeric, text, tickers
from tests.builders import make_df

pytestmark = pytest.mark.usefixtures("spark")


def apply(column_fn, data_type, inputs):
    df = make_df(f"value {data_type}", zip(inputs)).select(column_fn(col("value")))
    return [result for (result,) in df.collect()]


def test_invalid_numbers_become_null():
    numbers = [2.0, 0.0, -1.0, nan, inf, -inf, None]
    assert apply(numeric.finite, "double", numbers) == [
        2.0,
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.positive, "double", numbers) == [2.0, *[None] * 6]


def test_trade_date_ignores_time_and_offset():
    date_strings = [
        "2024-01-02 00:00:00+05:30",
        "2024-01-02T23:30-05:00",
        "2024-02-30",
        "2024-1-2",
        "Date",
        None,
    ]
    assert (
        apply(dates.local_trade_date, "string", date_strings)
        == [date(2024, 1, 2)] * 2 + [None] * 4
    )


def test_news_dates_require_valid_yyyymmdd():
    date_ints = [
        20200229,
        20210229,
        2020011,
        202001011,
        20201301,
        20200100,
        -20200101,
        None,
    ]
    assert apply(dates.parse_publish_date, "int", date_ints) == [
        date(2020, 2, 29),
        *[None] * 7,
    ]
    date_strings = ["20200229", " 20200229", "20200229\n", "2020-2-9", "00000101"]
    assert apply(dates.parse_compact_date, "string", date_strings) == [
        date(2020, 2, 29),
        *[None] * 4,
    ]


def test_utc_date_ignores_session_time_zone():
    assert apply(
        dates.utc_date, "timestamp", [datetime(2024, 1, 2, 0, 30, tzinfo=UTC)]
    ) == [date(2024, 1, 2)]


def test_forecast_date_after_friday_is_saturday():
    assert apply(dates.forecast_date, "date", [date(2024, 1, 5)]) == [date(2024, 1, 6)]


def test_ticker_flags_match_case_sensitive_substrings():
    symbols = ["BANKBEES.NS", "AXISNIFTY.NS", "bankbees.NS"]
    assert apply(tickers.is_etf, "string", symbols) == [True, False, False]
    assert apply(tickers.is_financial, "string", symbols) == [True, True, False]
    assert apply(tickers.asset_group, "string", symbols) == [
        "etf",
        "financial",
        "other",
    ]


@pytest.mark.parametrize(
    "whole_word, expected",
    [(False, [1, 1, 1, 0, 0, None]), (True, [1, 0, 1, 0, 0, None])],
)
def test_keywords_match_literally_and_ignore_only_ascii_case(whole_word, expected):
    titles = [
        "rbi_holds",
        "Turbine",
        "s&p (500) up",
        "S&P 500",
        "mar\N{KELVIN SIGN}et",
        None,
    ]
    keywords = ["RBI", "S&P (500)", "Market", "^-]&&"]
    assert (
        apply(
            lambda title: text.contains_keyword(title, keywords, whole_word),
            "string",
            titles,
        )
        == expected
    )


@pytest.mark.parametrize("keywords", ["Gold", [], ["Gold", ""]])
def test_rejects_keywords_that_would_match_everything(keywords):
    with pytest.raises(ValueError, match="keywords"):
        text.contains_keyword("title", keywords)


def test_words_extracts_ascii_alphanumeric_tokens():
    assert apply(text.words, "string", ["Q4 café_up-5%", " "]) == [
        ["Q4", "caf", "up", "5"],
        [],
    ]


def test_dynamic_lookback_prioritizes_volatility_over_asset_type():
    df = make_df(
        "ticker string, volatility double",
        [("XETF", 0.03), ("XETF", 0.025), ("X", 0.025)],
    )
    assert df.select(forecasts.dynamic_lookback("ticker", "volatility")).collect() == [
        (10,),
        (20,),
        (15,),
    ]


def test_price_error_metrics():
    prices_df = make_df(
        "actual_price double, pred_price double", [(100, 110), (200, 210), (300, 310)]
    )
    metrics = prices_df.agg(
        forecasts.mape(), forecasts.rmse(), forecasts.mae(), forecasts.r2_score()
    ).first()
    assert list(metrics) == pytest.approx([6.111111, 10, 10, 0.985])


@pytest.mark.parametrize(
    "predicted, expected", [([0.1], None), ([0.1, 0.1, 0.1], 1), ([0.1, 0.1, 0.2], 0)]
)
def test_r2_of_constant_prices(predicted, expected):
    prices_df = make_df(
        "actual_price double, pred_price double", [(0.1, price) for price in predicted]
    )
    assert prices_df.agg(forecasts.r2_score()).first()[0] == expected


def test_slope_and_correlation_with_constant_column():
    pairs_df = make_df("x double, y double", [(0.1, 1), (0.1, 2), (0.1, 4)])
    agg_exprs = (
        numeric.slope("x", "y"),
        numeric.slope("y", "x"),
        numeric.correlation("x", "y"),
    )
    assert pairs_df.agg(*agg_exprs).first() == (None, 0, None)
