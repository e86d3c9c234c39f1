"""Build labelled datasets from features and sentiment, with chronological splits and per-asset lookbacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lead,
    lit,
    row_number,
    stddev_samp,
    when,
)

from marketloom.functions.forecasts import dynamic_lookback
from marketloom.functions.numeric import log_ratio
from marketloom.functions.tickers import is_etf
from marketloom.functions.windows import ordered_asset_window, unbounded_frame
from marketloom.operators.bars import BAR_KEY, current_bars, mark_traded
from marketloom.operators.indicators import is_complete
from marketloom.operators.sentiment import join_sentiment

# All supported model input features, in their order within a time step.
SUPPORTED_INPUTS = (
    "close_price",
    "log_returns",
    "rsi",
    "sma_50",
    "usd_inr",
    "volatility_20d",
    "daily_sentiment_score",
    "news_volume",
)
NEWS_INPUTS = ("daily_sentiment_score", "news_volume")

MIN_ROWS = 100
TRAIN_PERCENT = 85


def select_features(
    rows: DataFrame, feature_cols: Sequence[str] = SUPPORTED_INPUTS
) -> list[str]:
    """Return the names in ``feature_cols`` that are columns of ``rows``, preserving order."""
    available_cols = set(rows.columns)
    return [name for name in feature_cols if name in available_cols]


def fill_missing_features(
    rows: DataFrame, feature_cols: Sequence[str] = SUPPORTED_INPUTS
) -> DataFrame:
    """Fill missing values in ``feature_cols`` with 0, adding any missing columns as zeros."""
    available_cols = select_features(rows, feature_cols)
    return rows.fillna(0, available_cols).withColumns(
        {name: lit(0.0) for name in feature_cols if name not in available_cols}
    )


def with_next_return_target(features: DataFrame) -> DataFrame:
    """Add ``target``, the log return to the asset's next row."""
    return features.withColumn(
        "target",
        log_ratio(lead("close_price").over(ordered_asset_window()), "close_price"),
    )


def build_labelled_rows(
    features: DataFrame, daily_sentiment: DataFrame, strict: bool = True
) -> DataFrame:
    """Add the target, daily sentiment and a ``usable`` training flag to every feature row.

    A usable row has a target, and an exchange rate if that is among the features. If ``strict``, it must
    also be complete and fall on a day with news, unless there is no news at all. That emptiness check
    triggers an action on ``daily_sentiment``, so pass a stored or materialized DataFrame.
    """
    is_usable = isnotnull("target")
    if "usd_inr" in features.columns:
        is_usable &= isnotnull("usd_inr")
    if strict:
        is_usable &= (
            is_complete()
            if daily_sentiment.isEmpty()
            else is_complete() & col("has_news")
        )
    news = daily_sentiment.select("news_date", *NEWS_INPUTS)
    return join_sentiment(with_next_return_target(features), news).withColumn(
        "usable", is_usable
    )


def min_history(rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Keep assets with at least ``min_rows`` rows, adding a date-ordered ``row_no`` and the count ``n_rows``."""
    window = ordered_asset_window()
    window_cols = {
        "row_no": row_number().over(window),
        "n_rows": count("*").over(unbounded_frame(window)),
    }
    return rows.withColumns(window_cols).filter(col("n_rows") >= min_rows)


def split_row_count(n_rows: Column, percent: int) -> Column:
    """Return ``percent`` percent of ``n_rows``, rounded down."""
    return floor(n_rows * percent / 100)


def chrono_split(rows: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Split each asset's rows from ``min_history`` chronologically into 'train' and 'test'."""
    is_train = col("row_no") <= split_row_count(col("n_rows"), train_percent)
    return rows.withColumn("split", when(is_train, "train").otherwise("test"))


def training_rows(
    features: DataFrame, daily_sentiment: DataFrame, strict: bool = True
) -> DataFrame:
    """Return unscaled model inputs, ``target`` and ``split`` for the usable rows of assets with enough history."""
    return _split_by_time(
        build_labelled_rows(features, daily_sentiment, strict).filter("usable")
    )


def training_rows_from_available_inputs(
    features: DataFrame, daily_sentiment: DataFrame, is_usable: Column
) -> DataFrame:
    """Build rows like ``training_rows`` from only the available inputs, skipping ``daily_sentiment`` if empty.

    ``is_usable`` selects the complete feature rows. An input that is entirely missing for an asset stays null.
    """
    rows = with_next_return_target(features).filter(is_usable & isnotnull("target"))
    if not daily_sentiment.isEmpty():
        news_inputs = select_features(daily_sentiment, NEWS_INPUTS)
        news = daily_sentiment.select(
            col("news_date").alias("trade_date"), *news_inputs
        ).fillna(0, news_inputs)
        rows = rows.join(broadcast(news), "trade_date")
    return _split_by_time(rows)


def _split_by_time(usable_rows: DataFrame) -> DataFrame:
    rows = usable_rows.transform(min_history).transform(chrono_split)
    return rows.select(*BAR_KEY, "row_no", "split", *select_features(rows), "target")


def asset_volatility(train_only: bool = False) -> Column:
    """Return an aggregate expression for the sample standard deviation of daily returns."""
    returns = col("log_returns")
    return stddev_samp(
        when(col("split") == "train", returns) if train_only else returns
    )


def compute_asset_lookback(rows: DataFrame) -> DataFrame:
    """Compute each asset's volatility and lookback, over both the full dataset and the 'train' split alone."""
    return (
        rows.groupBy("ticker")
        .agg(
            asset_volatility().alias("volatility"),
            asset_volatility(train_only=True).alias("train_volatility"),
        )
        .select(
            "ticker",
            is_etf().alias("is_etf"),
            "volatility",
            dynamic_lookback("ticker", "volatility").alias("lookback"),
            "train_volatility",
            dynamic_lookback("ticker", "train_volatility").alias("train_lookback"),
        )
    )


def check_training_eligibility(
    downloads: DataFrame,
    features: DataFrame,
    daily_sentiment: DataFrame,
    without_volume: DataFrame | None = None,
) -> DataFrame:
    """Report each asset's row count after each preparation stage and whether it can be backtested.

    Sequences are counted without being generated: each split yields its row count minus the lookback.
    """
    bar_counts = (
        mark_traded(current_bars(downloads), without_volume)
        .groupBy("ticker")
        .agg(count("*").alias("n_days"), count_if("is_traded").alias("n_traded"))
    )
    is_usable = col("usable")
    feature_stats = (
        build_labelled_rows(features, daily_sentiment)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_features"),
            count_if(is_usable).alias("n_complete"),
            stddev_samp(when(is_usable, col("log_returns"))).alias("volatility"),
        )
    )
    n_complete = col("n_complete")
    n_train = split_row_count(n_complete, TRAIN_PERCENT)

    def count_sequences(n_rows: Column) -> Column:
        lookback = dynamic_lookback("ticker", "volatility")
        return when(
            (n_complete >= MIN_ROWS) & (n_rows > lookback), n_rows - lookback
        ).otherwise(0)

    n_test_sequences = count_sequences(n_complete - n_train)
    status = (
        when(n_complete < MIN_ROWS, "short_history")
        .when(n_test_sequences == 0, "no_test_sequence")
        .otherwise("ok")
    )
    return (
        bar_counts.join(feature_stats, "ticker", "left")
        .fillna(0, ["n_features", "n_complete"])
        .select(
            "ticker",
            status.alias("status"),
            *("n_days", "n_traded", "n_features", "n_complete"),
            count_sequences(n_train).alias("n_train_sequences"),
            n_test_sequences.alias("n_test_sequences"),
        )
    )
