"""Tests comparing forecasts from stored models with a reference implementation that uses SQL-computed features."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from marketloom.plans.datasets_sql import INPUTS, LABELLED_FEATURES
from marketloom.plans.news_sql import SENTIMENT_FEATURES
from marketloom.plans.prices_sql import IS_COMPLETE, MACRO_FEATURES, PRICE_FEATURES
from marketloom.plans.runs_sql import METRIC_LOOKUP
from marketloom.plans.serving_sql import MODEL_STATUS
from marketloom.sources.sharded import read_sharded
from marketloom.streaming.forecasts import stream_next_day_forecast
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, run_sql
from tests.plain_models import network_output

SERVABLE_MODELS = f"FROM stored_models JOIN ({MODEL_STATUS}) USING (ticker, member_no) WHERE status = 'ok'"
CONTEXT_FEATURES = ["usd_inr", "daily_sentiment_score", "news_volume"]
COMPLETE_ROWS = f"""
SELECT complete.*, target, {", ".join(f"coalesce({name}, 0) AS {name}" for name in CONTEXT_FEATURES)}
FROM (FROM ({PRICE_FEATURES}) WHERE {IS_COMPLETE}) AS complete
JOIN ({LABELLED_FEATURES}) USING (ticker, trade_date) JOIN ({MACRO_FEATURES}) USING (ticker, trade_date)
LEFT JOIN ({SENTIMENT_FEATURES}) ON trade_date = news_date ORDER BY trade_date
"""
FORECASTS_SCHEMA = (
    "ticker string, last_date date, forecast_date date, n_members int, last_close double, pred_return double, "
    "pred_price double, change_pct double, r2_score double"
)


def output(model, features_pdf):
    sequence = features_pdf.reindex(columns=model.features, fill_value=0).to_numpy(
        float
    )[-model.lookback :]
    return network_output(
        model.weights,
        (sequence - model.centers) / model.spreads,
        model.units_1,
        model.units_2,
    )


def mean_output(models, features_pdf):
    return np.mean([output(model, features_pdf) for model in models])


@pytest.fixture(scope="module")
def assets(market):
    """Return each servable asset's ticker, complete feature rows and the models whose lookback those rows cover."""
    models_pdf = run_sql(SERVABLE_MODELS, market).to_pandas()
    servable_assets = []
    for ticker, features_pdf in (
        run_sql(COMPLETE_ROWS, market).to_pandas().groupby("ticker")
    ):
        if eligible_models := list(
            models_pdf[
                (models_pdf.ticker == ticker)
                & (models_pdf.lookback <= len(features_pdf))
            ].itertuples()
        ):
            servable_assets.append((ticker, features_pdf, eligible_models))
    return servable_assets


@pytest.fixture(scope="module")
def forecasts(market, assets):
    r2_by_ticker = {
        row["ticker"]: row["r2_score"]
        for row in run_sql(METRIC_LOOKUP, market).to_pylist()
    }
    expected = []
    for ticker, features_pdf, models in assets:
        pred_return, (last_date, last_close) = (
            mean_output(models, features_pdf.drop(columns=CONTEXT_FEATURES)),
            features_pdf.iloc[-1][["trade_date", INPUTS[0]]],
        )
        price_fields = (
            last_close,
            pred_return,
            last_close * np.exp(pred_return),
            100 * np.expm1(pred_return),
        )
        expected.append(
            (
                ticker,
                last_date,
                last_date + timedelta(1),
                len(models),
                *price_fields,
                r2_by_ticker[ticker],
            )
        )
    return make_arrow_table(FORECASTS_SCHEMA, expected)


def test_final_streaming_forecast_matches_batch_forecast(spark, market, forecasts):
    assert_same_rows(
        stream_next_day_forecast(spark, market), forecasts.drop_columns("r2_score")
    )
