"""Compare forecasts with actual outcomes and aggregate error metrics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from marketloom.cluster import partition_by_asset
from marketloom.functions.forecasts import (
    LOOKBACKS,
    HIGH_VOLATILITY_THRESHOLD,
    blend_prediction,
    directional_error,
    is_large_move,
    mae,
    mape,
    percent_error,
    r2_score,
    return_to_price,
    rmse,
    same_direction,
)
from marketloom.functions.numeric import is_finite, log_ratio
from marketloom.functions.tickers import asset_group
from marketloom.functions.windows import ordered_asset_window, asset_window
from marketloom.kernels.arrays import to_matrix
from marketloom.kernels.linear import best_mix, ensemble_mae
from marketloom.operators.indicators import log_returns, rolling_volatility, sma
from marketloom.operators.neighbors import neighbor_bias, similar_patterns
from marketloom.operators.ordering import last_rows, get_latest_records
from marketloom.operators.sequences import SEQUENCE_KEY

FORECAST_KEY = (*SEQUENCE_KEY, "member_no")


def latest_issues(log: DataFrame) -> DataFrame:
    """Return the most recently issued forecast per ensemble member, asset and day."""
    return get_latest_records(log, FORECAST_KEY, "issued_at")


def get_latest_member_forecasts(log: DataFrame) -> DataFrame:
    """Return each member's current forecasts. A revision without a finite value retracts the earlier forecast."""
    return latest_issues(log).filter(is_finite("pred_return")).drop("issued_at")


def compute_ensemble_mean(forecasts: DataFrame) -> DataFrame:
    """Compute the ensemble member count and mean predicted log return per asset and day."""
    return forecasts.groupBy(*SEQUENCE_KEY).agg(
        count("*").cast("int").alias("n_members"),
        avg("pred_return").alias("pred_return"),
    )


def compute_outcomes(traded_bars: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Pair each traded bar with the next bar's date and close, and compute the realized log return."""
    window = ordered_asset_window()
    return (
        traded_bars.select(
            "ticker",
            col("trade_date").alias("anchor_date"),
            lead("trade_date").over(window).alias("target_date"),
            col("close_price").alias("base_close"),
            lead("close_price").over(window).alias("actual_price"),
            *carry,
        )
        .dropna(subset=["base_close", "actual_price"])
        .withColumn("true_return", log_ratio("actual_price", "base_close"))
    )


def align_predictions(forecasts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join forecasts to ``anchors`` on asset and anchor date, dropping unmatched forecasts."""
    return forecasts.join(anchors, list(SEQUENCE_KEY))


def compute_ensemble_prices(
    log: DataFrame, traded_bars: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each day's ensemble mean forecast and actual outcome as one-step-ahead returns and prices."""
    return align_predictions(
        compute_ensemble_mean(get_latest_member_forecasts(log)),
        compute_outcomes(traded_bars, carry),
    ).select(
        *(
            *SEQUENCE_KEY,
            "target_date",
            "n_members",
            "pred_return",
            "true_return",
            "base_close",
        ),
        return_to_price("pred_return").alias("pred_price"),
        "actual_price",
        *carry,
    )


def returns_to_prices(predictions: DataFrame) -> DataFrame:
    """Add ``pred_price`` and ``actual_price`` to rows with ``base_close``, ``pred_return`` and ``target``."""
    return predictions.withColumns(
        {
            "pred_price": return_to_price("pred_return"),
            "actual_price": return_to_price("target"),
        }
    )


def _price_errors() -> list[Column]:
    return [
        mape().alias("mape"),
        rmse().alias("rmse"),
        mae().alias("mae"),
        r2_score().alias("r2_score"),
    ]


def _model_and_naive_mape() -> list[Column]:
    return [mape().alias("mape"), mape("base_close").alias("naive_mape")]


def _month_start() -> Column:
    return trunc("anchor_date", "month").alias("month_start")


def compute_forecast_metrics(prices: DataFrame) -> DataFrame:
    """Compute MAPE, RMSE, MAE and R-squared of the price forecasts for each asset."""
    return prices.groupBy("ticker").agg(
        count("*").alias("n_forecasts"), *_price_errors()
    )


def compute_holdout_metrics(prices: DataFrame) -> DataFrame:
    """Compute backtest error metrics per asset and lookback.

    ``naive_mape`` is included as a baseline, because predicting no change from the actual close also scores well.
    """
    return prices.groupBy("ticker", "lookback").agg(
        count("*").alias("n_test"),
        *_price_errors(),
        mape("base_close").alias("naive_mape"),
    )


def compute_quarterly_metrics(prices: DataFrame) -> DataFrame:
    """Compute walk-forward MAPE per asset and quarter for the model and the naive no-change baseline."""
    return prices.groupBy("ticker", "quarter_start", "lookback", "n_history").agg(
        count("*").alias("n_test"), *_model_and_naive_mape()
    )


def compute_monthly_errors(prices: DataFrame) -> DataFrame:
    """Compute the forecast count, directional hit count, MAPE and MAE per asset and month."""
    return prices.groupBy("ticker", _month_start()).agg(
        count("*").alias("n_forecasts"),
        count_if(same_direction("true_return", "pred_return")).alias("n_hits"),
        mape().alias("mape"),
        mae().alias("mae"),
    )


def compare_to_naive_forecast(prices: DataFrame) -> DataFrame:
    """Compare each asset's forecasts with the no-change baseline; ``skill`` is the relative reduction in MAPE."""
    hit_rate = avg(same_direction("true_return", "pred_return").cast("int")).alias(
        "hit_rate"
    )
    return (
        prices.groupBy("ticker")
        .agg(count("*").alias("n_forecasts"), *_model_and_naive_mape(), hit_rate)
        .select(
            *("ticker", "n_forecasts", "mape", "naive_mape"),
            (1 - try_divide("mape", "naive_mape")).alias("skill"),
            (col("mape") < col("naive_mape")).alias("beats_naive"),
            "hit_rate",
        )
    )


def compute_directional_loss(log: DataFrame, traded_bars: DataFrame) -> DataFrame:
    """Evaluate the training loss per asset and member, counting wrong-direction and large-move penalties."""
    return (
        align_predictions(
            get_latest_member_forecasts(log), compute_outcomes(traded_bars)
        )
        .groupBy("ticker", "member_no")
        .agg(
            count("*").alias("n_forecasts"),
            count_if(~same_direction("true_return", "pred_return")).alias(
                "n_wrong_direction"
            ),
            count_if(is_large_move("true_return")).alias("n_large_moves"),
            avg(directional_error("true_return", "pred_return")).alias("loss"),
        )
    )


def get_validation_tail(prices: DataFrame, n_rows: int = 80) -> DataFrame:
    """Return each asset's last ``n_rows`` actual and predicted prices, numbered from 0, with its overall MAPE."""
    window = asset_window()
    sample_no = least("_n_forecasts", lit(n_rows)) - 1 - col("rows_back")
    return (
        prices.withColumns(
            {"mape": mape().over(window), "_n_forecasts": count("*").over(window)}
        )
        .transform(last_rows, n_rows, "anchor_date")
        .select(
            *SEQUENCE_KEY,
            sample_no.cast("int").alias("sample_no"),
            "actual_price",
            "pred_price",
            "mape",
        )
    )


def compute_accuracy_by_regime(log: DataFrame, traded_bars: DataFrame) -> DataFrame:
    """Compute MAPE by asset group and the anchor date's volatility regime, with 'all' for subtotals.

    The regime is 'unknown' during indicator warm-up, at the start of the history or after a missing close.
    """
    regime = (
        when(isnull("sma_50"), "unknown")
        .when(col("volatility_20d") > HIGH_VOLATILITY_THRESHOLD, "volatile")
        .otherwise("calm")
    )
    bars = rolling_volatility(sma(log_returns(traded_bars), [50]), [20]).withColumn(
        "regime", regime
    )
    asset_metrics = (
        compute_ensemble_prices(log, bars, carry=["regime"])
        .groupBy("ticker", asset_group().alias("asset_group"), "regime")
        .agg(count("*").alias("n"), *_model_and_naive_mape())
    )
    return (
        asset_metrics.cube("asset_group", "regime")
        .agg(
            count_distinct("ticker").alias("n_assets"),
            F.sum("n").alias("n_forecasts"),
            *(
                (F.sum(col("n") * col(name)) / F.sum("n")).alias(name)
                for name in ("mape", "naive_mape")
            ),
        )
        .fillna("all", ["asset_group", "regime"])
    )


def approx_error_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate monthly percent error quantiles across all assets, with relative rank error 1 / ``accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        percent_error(), list(probabilities.values()), accuracy
    )
    return prices.groupBy(_month_start()).agg(
        count("*").alias("n_forecasts"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(percent_error()).alias("max_error"),
    )


def blend_with_patterns(forecasts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Left-join the ensemble mean to the output of ``similar_patterns`` as ``base_return``, then apply ``blend``."""
    ensemble_mean = compute_ensemble_mean(forecasts).withColumnRenamed(
        "pred_return", "base_return"
    )
    return blend(
        patterns.join(ensemble_mean, list(SEQUENCE_KEY), "left").fillna(
            {"n_members": 0}
        )
    )


def blend(patterns: DataFrame) -> DataFrame:
    """Add ``neighbor_bias``, blend it with ``base_return`` into ``pred_return``, and convert returns to prices."""
    with_bias = patterns.withColumn("neighbor_bias", neighbor_bias())
    return returns_to_prices(
        with_bias.withColumn(
            "pred_return", blend_prediction("base_return", "neighbor_bias")
        )
    )


def predict_baseline(df: DataFrame) -> DataFrame:
    """Generate blended forecasts for the test sequences, using each sequence's mean return as the base model."""
    window = ordered_asset_window()
    rolling_means = [
        when(
            col("lookback") == lookback,
            avg("log_returns").over(window.rowsBetween(-lookback, -1)),
        )
        for lookback in LOOKBACKS
    ]
    df = df.withColumn("base_return", coalesce(*rolling_means))
    return blend(similar_patterns(df, carry=["lookback", "base_return"]))


def sweep_blend_params(
    blended: DataFrame,
    neighbor_counts: Sequence[int] = (5, 10, 20),
    model_pcts: Sequence[int] = range(0, 101, 10),
) -> DataFrame:
    """Compute the mean and worst per-asset MAPE for each combination of neighbor count and model weight."""
    pred_return = blend_prediction(
        "base_return", "neighbor_bias", col("model_pct") / 100
    )
    return (
        blended.filter(isnotnull("base_return"))
        .withColumn("n_neighbors", explode(lit(list(neighbor_counts))))
        .withColumn("neighbor_bias", neighbor_bias(col("n_neighbors")))
        .withColumn("model_pct", explode(lit(list(model_pcts))))
        .groupBy("n_neighbors", "model_pct", "ticker")
        .agg(count("*").alias("n"), mape(return_to_price(pred_return)).alias("mape"))
        .groupBy("n_neighbors", "model_pct")
        .agg(
            count("*").alias("n_assets"),
            F.sum("n").alias("n_forecasts"),
            avg("mape").alias("mean_mape"),
            F.max("mape").alias("worst_mape"),
        )
    )


def fit_ensemble_weights(log: DataFrame, traded_bars: DataFrame) -> DataFrame:
    """Fit per-asset weights for members 0, 1 and 2 that minimize MAE on days when all three have a forecast."""
    member_cols = [f"member_{member_no}" for member_no in range(3)]

    def fit_asset_weights(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor_date")
        forecasts = to_matrix(table, member_cols)
        true_returns = table["true_return"].to_numpy()
        weights = best_mix(forecasts, true_returns)
        result = {"ticker": table["ticker"][0].as_py(), "n_forecasts": len(table)}
        result |= {
            f"weight_{member_no}": weight for member_no, weight in enumerate(weights)
        }
        result["fitted_mae"] = ensemble_mae(forecasts, true_returns, weights)
        result["equal_mae"] = ensemble_mae(forecasts, true_returns, np.full(3, 1 / 3))
        return pa.Table.from_pylist([result])

    pivot_exprs = [
        F.max(when(col("member_no") == member_no, col("pred_return"))).alias(name)
        for member_no, name in enumerate(member_cols)
    ]
    full_ensembles = (
        get_latest_member_forecasts(log)
        .groupBy(*SEQUENCE_KEY)
        .agg(*pivot_exprs)
        .dropna()
    )
    samples = align_predictions(full_ensembles, compute_outcomes(traded_bars)).select(
        *SEQUENCE_KEY, *member_cols, "true_return"
    )
    schema = (
        "ticker string, n_forecasts bigint, weight_0 double, weight_1 double, weight_2 double, "
        "fitted_mae double, equal_mae double"
    )
    return (
        partition_by_asset(samples)
        .groupBy("ticker")
        .applyInArrow(fit_asset_weights, schema)
    )
