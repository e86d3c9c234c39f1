"""Column expressions for converting predicted returns to prices and computing forecast metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    exp,
    greatest,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from marketloom.functions.numeric import ColumnOrName, column, is_non_constant
from marketloom.functions.tickers import is_etf

# Daily volatility above which an asset is classed as volatile, and the lookback length for each asset type.
HIGH_VOLATILITY_THRESHOLD = 0.025
VOLATILE_LOOKBACK, STOCK_LOOKBACK, FUND_LOOKBACK = LOOKBACKS = (10, 15, 20)

# Weight of the model prediction in a blended forecast; the rest comes from similar historical patterns.
MODEL_WEIGHT = 0.7

# Training loss multipliers for wrong-direction predictions and large moves.
WRONG_DIRECTION_WEIGHT = 6.0
LARGE_MOVE_WEIGHT = 2.0
LARGE_MOVE_THRESHOLD = 0.01


def dynamic_lookback(ticker: ColumnOrName, volatility: ColumnOrName) -> Column:
    """Return the lookback in days: shortest for volatile assets (including ETFs), longest for low-volatility ETFs."""
    return (
        when(column(volatility) > HIGH_VOLATILITY_THRESHOLD, VOLATILE_LOOKBACK)
        .when(is_etf(ticker), FUND_LOOKBACK)
        .otherwise(STOCK_LOOKBACK)
    )


def blend_prediction(
    base: ColumnOrName, bias: ColumnOrName, weight: Column | float = MODEL_WEIGHT
) -> Column:
    """Compute the weighted average of the model's predicted return and the return following similar patterns."""
    return column(base) * weight + column(bias) * (1 - weight)


def return_to_price(
    log_return: ColumnOrName, close: ColumnOrName = "base_close"
) -> Column:
    """Apply a log return to ``close`` to get the next closing price."""
    return column(close) * exp(log_return)


def change_pct(price: ColumnOrName, last_close: ColumnOrName) -> Column:
    """Compute the percent change from the last close."""
    return 100 * try_divide(column(price) - column(last_close), last_close)


def same_direction(true_return: ColumnOrName, pred_return: ColumnOrName) -> Column:
    """Check whether two returns have the same sign; zero only matches zero."""
    return signum(true_return) == signum(pred_return)


def is_large_move(true_return: ColumnOrName) -> Column:
    """Check whether the absolute return is large enough to get extra weight in the training loss."""
    return F.abs(true_return) > LARGE_MOVE_THRESHOLD


def directional_error(true_return: ColumnOrName, pred_return: ColumnOrName) -> Column:
    """Compute the per-forecast training loss: absolute error weighted by direction and move size."""
    return (
        F.abs(column(true_return) - column(pred_return))
        * when(same_direction(true_return, pred_return), 1.0).otherwise(
            WRONG_DIRECTION_WEIGHT
        )
        * when(is_large_move(true_return), LARGE_MOVE_WEIGHT).otherwise(1.0)
    )


def percent_error(
    predicted: ColumnOrName = "pred_price", actual: ColumnOrName = "actual_price"
) -> Column:
    """Compute a forecast's absolute error as a percentage of the actual price."""
    return F.abs(change_pct(predicted, actual))


def mape(
    predicted: ColumnOrName = "pred_price", actual: ColumnOrName = "actual_price"
) -> Column:
    """Aggregate function: return the mean absolute percentage error."""
    return avg(percent_error(predicted, actual))


def mae(
    predicted: ColumnOrName = "pred_price", actual: ColumnOrName = "actual_price"
) -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(F.abs(column(actual) - column(predicted)))


def rmse(
    predicted: ColumnOrName = "pred_price", actual: ColumnOrName = "actual_price"
) -> Column:
    """Aggregate function: return the root mean squared error, floored at the MAE to guard against rounding error."""
    return greatest(
        sqrt(_mean_squared_error(predicted, actual)), mae(predicted, actual)
    )


def r2_score(
    predicted: ColumnOrName = "pred_price", actual: ColumnOrName = "actual_price"
) -> Column:
    """Aggregate function: return the coefficient of determination (R-squared), which may be negative.

    The result is null for a single row. For constant actual prices, it is 1 if the predictions are exact, else 0.
    """
    mse = _mean_squared_error(predicted, actual)
    r2 = when(is_non_constant(actual), 1 - try_divide(mse, var_pop(actual)))
    return when(count(actual) > 1, r2.otherwise((mse == 0).cast("double")))


def _mean_squared_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    error = column(actual) - column(predicted)
    return avg(error * error)
