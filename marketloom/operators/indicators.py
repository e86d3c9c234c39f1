"""Technical indicators over traded bars.

Windows are row-based (not calendar-based), end at the current row and require a full frame of non-null values.
All of them partition by ticker, so any chain of these operators shares one shuffle.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    least,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from marketloom.functions.numeric import log_ratio
from marketloom.functions.tickers import is_etf, is_financial
from marketloom.functions.windows import (
    ordered_asset_window,
    expanding_frame,
    rolling_aggregate,
)
from marketloom.operators.bars import BAR_COLUMNS, BAR_KEY, mark_latest
from marketloom.operators.smoothing import decayed_sums, exponential_mean, with_bar_no
from marketloom.sources.schemas import BARS

FEATURES = (
    "rsi",
    "sma_20",
    "sma_50",
    "sma_200",
    "log_returns",
    "volatility_5d",
    "volatility_20d",
    "volatility_ratio",
    "momentum_5",
    "momentum_10",
    "price_acceleration",
    "price_range",
    "yield_curve_proxy",
    "sma_distance",
    "above_sma_50",
)
FEATURE_SCHEMA = ", ".join(
    [BARS, *(f"{name} double" for name in FEATURES[:-1]), "above_sma_50 int"]
)

RSI_LENGTH = 14

# Floating-point error can put the mean of a flat price slightly below it, so ignore relative differences this small.
SUMMATION_TOLERANCE = 1e-13
# Margin by which a close must cross an outer band to count as a breach, as a fraction of the middle band.
BREACH_MARGIN = 1e-6


def log_returns(bars: DataFrame) -> DataFrame:
    """Add ``log_returns``, the log ratio of the close to the previous close."""
    return bars.withColumn(
        "log_returns",
        log_ratio("close_price", F.lag("close_price").over(ordered_asset_window())),
    )


def sma(bars: DataFrame, lengths: Sequence[int] = (20, 50, 200)) -> DataFrame:
    """Add ``sma_N``, the simple moving average of the last N closes, for each length.

    Spark recomputes a sliding frame for every row, so long rolling sums are built from lagged
    shorter ones. For example, a 200-row sum is four 50-row sums.
    """
    window = ordered_asset_window()
    spans = [math.gcd(10, *lengths)]
    bars = bars.withColumn(
        f"_sum_{spans[0]}", rolling_aggregate(F.sum, "close_price", spans[0], window)
    )
    for length in sorted(lengths):
        block_size = max(span for span in spans if length % span == 0)
        lagged_sums = [
            F.lag(f"_sum_{block_size}", lag).over(window)
            for lag in range(block_size, length, block_size)
        ]
        bars = bars.withColumn(
            f"_sum_{length}", sum(lagged_sums, col(f"_sum_{block_size}"))
        )
        spans.append(length)
    means = {f"sma_{length}": col(f"_sum_{length}") / length for length in lengths}
    return bars.withColumns(means).drop(*(f"_sum_{span}" for span in spans))


def with_variances(
    bars: DataFrame, value_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Add ``_variance_N``, the population variance of the last N values, for each length.

    As in ``sma``, a long frame is built from shorter blocks: its variance is the mean of the block variances plus
    the variance of the block means. Unlike the sum-of-squares formula, this gives exactly 0 for constant values.
    """
    window = ordered_asset_window()
    block_size = math.gcd(5, *lengths)
    mean = col("_mean")
    variance = col("_variance")

    def combined_variance(length: int) -> Column:
        lags = range(block_size, length, block_size)
        n_blocks = length // block_size
        deltas = [F.lag(mean, lag).over(window) - mean for lag in lags]
        second_moments = [
            F.lag(variance, lag).over(window) + delta * delta
            for lag, delta in zip(lags, deltas)
        ]
        return sum(second_moments, variance) / n_blocks - (sum(deltas) / n_blocks) ** 2

    frame = window.rowsBetween(1 - block_size, 0)
    return (
        bars.withColumns(
            {
                "_mean": avg(value_col).over(frame),
                "_variance": rolling_aggregate(var_pop, value_col, block_size, window),
            }
        )
        .withColumns(
            {f"_variance_{length}": combined_variance(length) for length in lengths}
        )
        .drop("_mean", "_variance")
    )


def rolling_volatility(bars: DataFrame, lengths: Sequence[int] = (5, 20)) -> DataFrame:
    """Add ``volatility_Nd``, the sample standard deviation of the last N ``log_returns``."""
    stddevs = [
        sqrt(col(f"_variance_{n}") * (n / (n - 1))).alias(f"volatility_{n}d")
        for n in lengths
    ]
    return with_variances(bars, "log_returns", lengths).select(*bars.columns, *stddevs)


def momentum(bars: DataFrame, lengths: Sequence[int] = (5, 10)) -> DataFrame:
    """Add ``momentum_N``, the fractional change of the close over N rows."""
    lagged_closes = {
        length: F.lag("close_price", length).over(ordered_asset_window())
        for length in lengths
    }
    return bars.withColumns(
        {
            f"momentum_{length}": try_divide("close_price", close) - 1
            for length, close in lagged_closes.items()
        }
    )


def rsi(bars: DataFrame, length: int = RSI_LENGTH) -> DataFrame:
    """Add Wilder's relative strength index ``rsi`` and its state columns ``mean_gain`` and ``mean_loss``.

    RSI is 100 while the mean loss is 0, and null for an asset's first ``length - 1`` rows. Input that starts
    mid-history must have a ``resume`` struct holding the ``bar_no`` and both means of its first row.
    """
    change = col("close_price") - F.lag("close_price").over(ordered_asset_window())
    terms = {
        "mean_gain": when(change > 0, change / length),
        "mean_loss": when(change < 0, -change / length),
    }
    bars = with_bar_no(bars)
    if "resume" in bars.columns:
        bars = bars.withColumn(
            "bar_no", col("bar_no") + zeroifnull(col("resume.bar_no") - 1)
        )
        is_first = col("bar_no") == col("resume.bar_no")
        terms = {
            name: when(is_first, col(f"resume.{name}")).otherwise(term)
            for name, term in terms.items()
        }
    gain = col("mean_gain")
    loss = col("mean_loss")
    rsi_value = when(loss == 0, 100.0).otherwise(100 * try_divide(gain, gain + loss))
    smoothed = decayed_sums(bars, terms, (length - 1) / length)
    return smoothed.withColumn("rsi", when(col("bar_no") >= length, rsi_value))


def volatility_ratio(rows: DataFrame) -> DataFrame:
    """Add the ratio of 5-day to 20-day volatility; null while prices are flat."""
    return rows.withColumn(
        "volatility_ratio", try_divide("volatility_5d", "volatility_20d")
    )


def price_acceleration(rows: DataFrame) -> DataFrame:
    """Add the 5-day momentum minus the 10-day momentum."""
    return rows.withColumn("price_acceleration", col("momentum_5") - col("momentum_10"))


def price_range(rows: DataFrame) -> DataFrame:
    """Add the daily high-low range as a fraction of the close."""
    return rows.withColumn(
        "price_range", try_divide(col("high_price") - col("low_price"), "close_price")
    )


def yield_curve_proxy(rows: DataFrame) -> DataFrame:
    """Add the ratio of the 200-day to the 50-day SMA for financial companies. No yield data is used."""
    return rows.withColumn(
        "yield_curve_proxy", when(is_financial(), try_divide("sma_200", "sma_50"))
    )


def sma_distance(rows: DataFrame) -> DataFrame:
    """Add the signed distance of the close from its 50-day SMA, as a fraction of the SMA."""
    return rows.withColumn("sma_distance", try_divide("close_price", "sma_50") - 1)


def above_sma(rows: DataFrame) -> DataFrame:
    """Add ``above_sma_50``: 1 if the close exceeds its 50-day SMA, else 0."""
    is_above = col("close_price") > col("sma_50") * (1 + SUMMATION_TOLERANCE)
    return rows.withColumn("above_sma_50", when(is_above, 1).otherwise(0))


def drop_warmup(rows: DataFrame) -> DataFrame:
    """Drop rows without a 50-day SMA. The remaining rows also have a close, a return and an RSI."""
    return rows.filter(isnotnull("sma_50"))


def with_indicators(traded_bars: DataFrame) -> DataFrame:
    """Add all fifteen features and the RSI state columns. Features are null where history is too short."""
    return (
        traded_bars.transform(log_returns)
        .transform(momentum)
        .transform(sma)
        .transform(rolling_volatility)
        .transform(rsi)
        .transform(volatility_ratio)
        .transform(price_acceleration)
        .transform(price_range)
        .transform(yield_curve_proxy)
        .transform(sma_distance)
        .transform(above_sma)
        .withColumn("sma_20", when(~is_etf(), col("sma_20")))
    )


def select_feature_rows(rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Drop warm-up rows from ``with_indicators`` output and select the bar columns, features and ``extra_cols``."""
    return drop_warmup(rows).select(*BAR_COLUMNS, *FEATURES, *extra_cols)


def compute_price_features(
    traded_bars: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return traded bars after warm-up, with all fifteen features and any intermediate columns in ``extra_cols``."""
    return select_feature_rows(with_indicators(traded_bars), extra_cols)


def is_complete() -> Column:
    """Check that a feature row has every value common to all assets, which requires 200 bars of history.

    A non-null 200-day SMA implies all other close-derived features, except the volatility ratio for flat prices.
    Checking only these columns lets Spark prune the features that downstream steps do not use.
    """
    required_cols = (
        "open_price",
        "high_price",
        "low_price",
        "sma_200",
        "volatility_ratio",
    )
    return reduce(and_, map(isnotnull, required_cols))


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows that satisfy ``is_complete``."""
    return features.filter(is_complete())


def get_latest_indicators(rows: DataFrame) -> DataFrame:
    """Return the main indicators of each asset's latest traded bar from ``with_indicators`` output."""
    return (
        mark_latest(rows)
        .filter("is_latest")
        .select(
            "ticker",
            col("bar_no").cast("bigint").alias("n_traded"),
            col("trade_date").alias("last_date"),
            *(
                "close_price",
                "log_returns",
                "sma_50",
                "sma_200",
                "volatility_20d",
                "rsi",
            ),
        )
    )


def macd(
    traded_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the moving average convergence divergence and its signal line, skipping bars without a close."""
    bar_no = col("bar_no")
    signal_line = when(bar_no >= slow + signal - 1, col("_signal"))
    return (
        with_bar_no(traded_bars.dropna(subset="close_price"))
        .transform(exponential_mean, "close_price", fast, "_fast")
        .transform(exponential_mean, "close_price", slow, "_slow")
        .withColumn("macd", when(bar_no >= slow, col("_fast") - col("_slow")))
        .transform(exponential_mean, "macd", signal, "_signal", first_bar=slow)
        .select(
            *BAR_KEY,
            "macd",
            signal_line.alias("macd_signal"),
            (col("macd") - signal_line).alias("macd_diff"),
        )
    )


def bollinger_bands(
    traded_bars: DataFrame, length: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands. ``breach`` is 1 for a close above the upper band, -1 below the lower band, else 0."""
    window = ordered_asset_window()
    close = col("close_price")
    middle = col("band_mid")
    width = col("_width")
    breach = (
        when(close - col("band_high") > BREACH_MARGIN * middle, 1)
        .when(col("band_low") - close > BREACH_MARGIN * middle, -1)
        .otherwise(0)
    )
    return (
        traded_bars.withColumns(
            {
                "band_mid": rolling_aggregate(avg, close, length, window),
                "_width": n_stddevs
                * rolling_aggregate(stddev_pop, close, length, window),
            }
        )
        .filter(middle.isNotNull())
        .withColumns({"band_low": middle - width, "band_high": middle + width})
        .select(
            *BAR_KEY, close, "band_low", "band_mid", "band_high", breach.alias("breach")
        )
    )


def average_true_range(traded_bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's true range and its smoothed average ``atr`` over bars with a close and high >= low."""
    window = ordered_asset_window()
    high = col("high_price")
    low = col("low_price")
    bar_no = col("bar_no")
    prev_close = F.lag("close_price").over(window)
    seed_sum = F.sum("true_range").over(expanding_frame(window))
    atr_term = (
        when(bar_no == length, seed_sum).when(bar_no > length, col("true_range"))
        / length
    )
    return (
        with_bar_no(traded_bars.filter((high >= low) & isnotnull("close_price")))
        .withColumn("true_range", greatest(high, prev_close) - least(low, prev_close))
        .transform(decayed_sums, {"atr": atr_term}, (length - 1) / length)
        .select(*BAR_KEY, "true_range", when(bar_no >= length, col("atr")).alias("atr"))
    )
