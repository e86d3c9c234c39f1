"""Analog forecasting: predict an asset's next close from what followed similar return sequences in any asset's history.

Cosine distance is scale-invariant, so sequences from different assets are comparable without a scaler. A sequence
therefore does not change as new data arrives, and only needs to be indexed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    isnull,
    lead,
    lit,
    min_by,
    size,
    stddev_samp,
    struct,
)

from marketloom.functions.forecasts import STOCK_LOOKBACK, return_to_price
from marketloom.functions.windows import ordered_asset_window
from marketloom.operators.dataset import with_next_return_target


def build_return_patterns(
    features: DataFrame, lookback: int = STOCK_LOOKBACK
) -> DataFrame:
    """Build a pattern vector for each feature row whose trailing ``lookback`` returns are non-null and not all zero.

    ``x`` holds those returns, oldest first, and ``target`` is the next return, if known. ``is_latest`` flags
    each asset's most recent row.
    """
    if lookback < 1:
        raise ValueError("A pattern needs at least one return")
    asset_window = ordered_asset_window()
    patterns = with_next_return_target(features).select(
        struct(col("trade_date").alias("anchor_date"), "ticker").alias("id"),
        lit(lookback).alias("lookback"),
        collect_list("log_returns")
        .over(asset_window.rowsBetween(1 - lookback, 0))
        .alias("x"),
        "target",
        col("close_price").alias("base_close"),
        isnull(lead("trade_date").over(asset_window)).alias("is_latest"),
    )
    return patterns.filter(
        (size("x") == lookback) & ((array_min("x") != 0) | (array_max("x") != 0))
    )


def forecast_from_analogs(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """For each query, return the mean and standard deviation of its matches' next returns, and the implied close.

    A query without matches has ``n_analogs`` set to 0 and null forecast columns.
    """
    analog_stats = matches.groupBy("id").agg(
        count("*").alias("n_analogs"),
        min_by("neighbor.ticker", "rank").alias("closest_ticker"),
        min_by("neighbor.anchor_date", "rank").alias("closest_date"),
        avg("distance").alias("mean_distance"),
        avg((col("target") > 0).cast("double")).alias("share_rising"),
        stddev_samp("target").alias("return_spread"),
        avg("target").alias("pred_return"),
    )
    forecasts = (
        queries.select("id", "base_close")
        .join(analog_stats, "id", "left")
        .fillna(0, ["n_analogs"])
    )
    pred_price = return_to_price("pred_return").alias("pred_price")
    return forecasts.select(
        "id.ticker",
        "id.anchor_date",
        "base_close",
        *analog_stats.columns[1:],
        pred_price
    )
