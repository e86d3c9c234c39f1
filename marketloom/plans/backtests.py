"""Jobs for holdout backtesting and similarity search over historical patterns."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from marketloom.cluster import get_job_output_dir, materialize
from marketloom.functions.forecasts import STOCK_LOOKBACK
from marketloom.kernels.fitting import Recipe
from marketloom.operators import analogs, evaluation, neighbors, ridge
from marketloom.operators.dataset import NEWS_INPUTS
from marketloom.operators.models import filter_servable_models
from marketloom.operators.pattern_index import with_codes
from marketloom.operators.pattern_search import (
    SearchSettings,
    cross_asset_neighbors,
    search,
    without_surplus_copies,
)
from marketloom.operators.runs import METRIC_NAMES, mean_metrics
from marketloom.operators.sequences import (
    SEQUENCE_KEY,
    make_sequences,
    find_skipped_assets,
)
from marketloom.operators.serving import predict_test_sequences
from marketloom.plans.inputs import Inputs
from marketloom.plans.training import train_and_store
from marketloom.sources.tables import input_path, write_report, write_table
from marketloom.stores.patterns import PatternLibrary

log = logging.getLogger(__name__)

RESULTS_FILE = "holdout_metrics.csv"


def backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    recipe: Recipe = Recipe(),
    features_path: str | None = None,
    sentiment_path: str | None = None,
    exchange_rate: bool = False,
) -> DataFrame:
    """Train each asset's ensemble, blend it with nearest-neighbor returns, and evaluate it on the last 15% of days.

    Writes the models, scalers, losses, holdout prices and metrics to the output directory, which can be used
    directly for serving and reporting. The input options are the same as for ``train_forecasters``.
    """
    inputs = Inputs(spark, data_dir, features_path, sentiment_path, exchange_rate)
    job_dir = inputs.folder_for_tables(out_dir, "backtest")
    sequence_rows = materialize(inputs.sequence_rows())
    return train_and_score(
        sequence_rows, inputs.tickers(), job_dir, run_date or date.today(), recipe
    )


def train_and_score(
    sequence_rows: DataFrame,
    tickers: DataFrame,
    job_dir: str,
    run_date: date,
    recipe: Recipe,
) -> DataFrame:
    """Backtest materialized sequence rows, write to ``job_dir``, and report ``tickers`` with no test sequences."""
    _, trained_models = train_and_store(sequence_rows, job_dir, run_date, recipe)
    predictions = evaluation.blend(
        predict_test_sequences(
            sequence_rows, filter_servable_models(trained_models.checked(eager=True))
        )
    )
    return _score(predictions, find_skipped_assets(tickers, sequence_rows), job_dir)


def baseline_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the backtest with each sequence's mean return as the model, as a baseline for the neural networks."""
    inputs = Inputs(spark, data_dir)
    job_dir = inputs.folder_for_tables(out_dir, "baseline")
    sequence_rows = materialize(inputs.sequence_rows())
    return _score(
        evaluation.predict_baseline(sequence_rows),
        find_skipped_assets(inputs.tickers(), sequence_rows),
        job_dir,
    )


def _score(
    predictions: DataFrame, skipped_assets: DataFrame, job_dir: str
) -> DataFrame:
    prices = predictions.select(
        *SEQUENCE_KEY,
        "lookback",
        "base_close",
        "pred_return",
        "pred_price",
        "actual_price",
    )
    metrics = evaluation.compute_holdout_metrics(
        write_table(prices, f"{job_dir}/holdout_prices")
    )
    metrics = write_table(
        metrics.withColumn("file_path", lit(RESULTS_FILE)),
        input_path(job_dir, "run_metrics"),
    )
    write_table(
        metrics.select("ticker", *METRIC_NAMES), f"{job_dir}/{RESULTS_FILE}", "csv"
    )
    write_report(
        skipped_assets, f"{job_dir}/skipped_assets", "Assets that cannot be backtested"
    )
    log.info("Backtest finished: %s", metrics.agg(*mean_metrics()).first().asDict())
    return metrics.drop("file_path")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quarterly walk-forward backtest of the nearest-neighbor forecaster, without look-ahead."""
    predictions = neighbors.walk_forward(Inputs(spark, data_dir).training_rows())
    return evaluation.compute_quarterly_metrics(
        evaluation.returns_to_prices(predictions)
    )


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test sequence's 20 nearest training sequences from the same asset by cosine distance."""
    return neighbors.cosine_neighbors(Inputs(spark, data_dir).sequence_rows())


def approx_cross_asset_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbors for each test sequence across the history of all assets."""
    return cross_asset_neighbors(
        make_sequences(Inputs(spark, data_dir).training_rows())
    )


def analog_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_path: str | None = None,
    lookback: int = STOCK_LOOKBACK,
    count: int = neighbors.N_NEIGHBORS,
    recall: float = SearchSettings().recall,
) -> DataFrame:
    """Forecast each asset's next close from the outcomes of the nearest historical return windows across all assets.

    The windows are indexed in ``out_dir``; later runs add only new and corrected ones. ``recall`` is the target
    fraction of the true ``count`` nearest neighbors to retrieve. Assets whose latest ``lookback`` returns are
    incomplete or all zero are omitted.
    """
    features = Inputs(spark, data_dir, features_path).features()
    patterns = materialize(analogs.build_return_patterns(features, lookback))
    historical_patterns = patterns.filter(isnotnull("target")).select(
        "id", "lookback", "x", "target"
    )
    library = PatternLibrary(
        spark, f"{get_job_output_dir(spark, out_dir, 'analogs')}/pattern_library"
    )
    index = library.update(without_surplus_copies(historical_patterns, count))
    latest_patterns = materialize(
        with_codes(
            patterns.filter("is_latest").select("id", "lookback", "x", "base_close")
        )
    )
    matches = search(
        index, latest_patterns.drop("base_close"), count, SearchSettings(recall)
    )
    return analogs.forecast_from_analogs(latest_patterns, matches)


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the logged holdout forecasts with the target returns of their nearest historical neighbors."""
    return _blend_logged_forecasts(Inputs(spark, data_dir)).select(
        *(*SEQUENCE_KEY, "n_members", "base_return", "neighbor_bias"),
        col("pred_return").alias("blended_return"),
        "pred_price",
    )


def blend_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep blend weights and neighbor counts to validate the defaults of 70% model weight and 20 neighbors."""
    return evaluation.sweep_blend_params(
        _blend_logged_forecasts(Inputs(spark, data_dir))
    )


def _blend_logged_forecasts(inputs: Inputs) -> DataFrame:
    forecasts = evaluation.get_latest_member_forecasts(inputs.table("forecast_log"))
    return evaluation.blend_with_patterns(
        forecasts, neighbors.similar_patterns(inputs.sequence_rows())
    )


def ridge_forecaster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a ridge regression model per asset, and return its holdout forecasts."""
    models = ridge.fit_ridge(Inputs(spark, data_dir).sequence_rows())
    stored_models = write_table(
        models, f"{get_job_output_dir(spark, out_dir, 'ridge')}/ridge_models"
    )
    return ridge.explode_ridge_forecasts(stored_models).drop("variant")


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per asset whether news improves the forecast, by fitting the same model with and without it."""
    return ridge.run_ablation(
        Inputs(spark, data_dir).sequence_rows(), "news", NEWS_INPUTS
    )


def exchange_rate_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per asset whether the exchange rate improves the forecast, before training neural networks with it."""
    return ridge.run_ablation(
        Inputs(spark, data_dir, exchange_rate=True).sequence_rows(), "rate", ["usd_inr"]
    )
