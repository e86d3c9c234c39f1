"""Backtest of a strategy that trades on the sign of the predicted return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    signum,
    when,
)

from marketloom.functions.dates import utc_date
from marketloom.functions.windows import (
    ordered_asset_window,
    ordered_market_window,
    expanding_frame,
)

# Predicted returns within this distance of 0 produce no trading signal.
SIGNAL_THRESHOLD = 1e-9


def drop_late_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep only forecasts issued by the end of their ``anchor_date`` in UTC."""
    return forecast_log.filter(utc_date("issued_at") <= col("anchor_date"))


def compute_daily_results(prices: DataFrame) -> DataFrame:
    """Compute mean strategy and always-long returns per exit date, with cumulative totals and drawdown.

    Each row from ``compute_ensemble_prices`` is an equal-sized trade, with no compounding or transaction costs.
    """
    position = col("position")
    actual_return = col("actual_price") / col("base_close") - 1
    expanding_window = expanding_frame(ordered_market_window("target_date"))
    peak = greatest(F.max("strategy_total").over(expanding_window), lit(0.0))
    return (
        prices.withColumn(
            "position",
            when(
                F.abs("pred_return") > SIGNAL_THRESHOLD, signum("pred_return")
            ).otherwise(0),
        )
        .withColumn(
            "change",
            F.abs(
                position - lag(position, 1, 0).over(ordered_asset_window("anchor_date"))
            ),
        )
        .groupBy("target_date")
        .agg(
            count("*").alias("n_trades"),
            count_if(position > 0).alias("n_long"),
            count_if(position < 0).alias("n_short"),
            avg(position * actual_return).alias("strategy_return"),
            avg(actual_return).alias("hold_return"),
            avg("change").alias("turnover"),
        )
        .withColumns(
            {
                f"{prefix}_total": F.sum(f"{prefix}_return").over(expanding_window)
                for prefix in ("strategy", "hold")
            }
        )
        .withColumn("drawdown", peak - col("strategy_total"))
    )
