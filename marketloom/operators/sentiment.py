"""Aggregate scored headlines into daily sentiment and join it to price bars.

Daily grouping uses partial aggregation, so even a day with a third of all headlines does not cause skew.
The daily table has at most one row per calendar day, so it is small enough for unpartitioned windows and
broadcast joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    try_divide,
)

from marketloom.functions.dates import utc_date
from marketloom.functions.numeric import correlation
from marketloom.functions.text import is_word, words
from marketloom.functions.windows import (
    ordered_asset_window,
    ordered_market_window,
    expanding_frame,
    unbounded_frame,
    rolling_aggregate,
)
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.indicators import log_returns
from marketloom.operators.lookups import semi_join_by_key
from marketloom.operators.scoring import Scorer, score_headlines

DAILY_STATS = ("daily_sentiment_score", "sentiment_volatility", "news_volume")
SENTIMENT_FEATURES = (
    *DAILY_STATS,
    "sentiment_ma_5",
    "sentiment_momentum",
    "news_volume_ma",
)
SENTIMENT_SCHEMA = (
    "news_date date, daily_sentiment_score double, sentiment_volatility double, news_volume bigint, "
    "sentiment_ma_5 double, sentiment_momentum double, news_volume_ma double"
)
TREND_DAYS = 5


def drop_late_headlines(headlines: DataFrame) -> DataFrame:
    """Keep only headlines received by the end of their ``news_date`` in UTC."""
    return headlines.filter(utc_date("received_at") <= col("news_date"))


def daily_sentiment_stats(scores: DataFrame, *further: Column) -> DataFrame:
    """Compute the daily score mean, sample standard deviation, counts and any extra aggregates in ``further``.

    Rows with a null ``news_date`` are excluded.
    """
    label = col("sentiment_label")
    return (
        scores.filter(isnotnull("news_date"))
        .groupBy("news_date")
        .agg(
            avg("sentiment_score").alias("daily_sentiment_score"),
            stddev_samp("sentiment_score").alias("sentiment_volatility"),
            F.count("*").alias("news_volume"),
            count_if(label == "positive").alias("n_positive"),
            count_if(label == "negative").alias("n_negative"),
            *further,
        )
    )


def aggregate_daily_sentiment(scores: DataFrame) -> DataFrame:
    """Compute the mean score per day, including the zero scores of neutral headlines."""
    return daily_sentiment_stats(scores).select("news_date", "daily_sentiment_score")


def sentiment_trend(daily: DataFrame) -> DataFrame:
    """Add the score's moving average over the last five days with news, and the day's score minus that average."""
    moving_avg = rolling_aggregate(
        avg, "daily_sentiment_score", TREND_DAYS, ordered_market_window("news_date")
    )
    return daily.withColumns(
        {
            "sentiment_ma_5": moving_avg,
            "sentiment_momentum": col("daily_sentiment_score") - moving_avg,
        }
    )


def news_volume_ma(daily: DataFrame) -> DataFrame:
    """Add the moving average of the headline count over the last five days with news."""
    return daily.withColumn(
        "news_volume_ma",
        rolling_aggregate(
            avg, "news_volume", TREND_DAYS, ordered_market_window("news_date")
        ),
    )


def fill_gaps(daily: DataFrame, backfill: bool = True) -> DataFrame:
    """Forward-fill nulls, then backward-fill if ``backfill`` is set, and replace any remaining nulls with 0."""
    window = ordered_market_window("news_date")
    expanding_window = expanding_frame(window)
    unbounded_window = unbounded_frame(window)
    filled_columns = {}
    for name in daily.drop("news_date").columns:
        # Only leading nulls remain after the forward fill, so their next value is the column's first non-null value.
        backfill_exprs = (
            [first(name, ignorenulls=True).over(unbounded_window)] if backfill else []
        )
        filled_columns[name] = coalesce(
            last(name, ignorenulls=True).over(expanding_window), *backfill_exprs, lit(0)
        )
    return daily.withColumns(filled_columns)


def sentiment_features(scores: DataFrame, backfill: bool = True) -> DataFrame:
    """Compute the six daily sentiment features with nulls filled. Disable ``backfill`` to avoid look-ahead bias."""
    daily = daily_sentiment_stats(scores).select("news_date", *DAILY_STATS)
    return (
        daily.transform(sentiment_trend)
        .transform(news_volume_ma)
        .transform(fill_gaps, backfill)
    )


def join_sentiment(rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``has_news`` and the sentiment for ``trade_date``. Score and volume are 0 on days without news."""
    return (
        rows.join(broadcast(daily), col("trade_date") == col("news_date"), "left")
        .select(
            *rows.columns,
            isnotnull("news_date").alias("has_news"),
            *daily.drop("news_date").columns,
        )
        .fillna(0, ["daily_sentiment_score", "news_volume"])
    )


def aggregate_session_sentiment(traded_bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate sentiment for each traded bar over all calendar days since the asset's previous bar."""
    first_day = coalesce(
        lag("trade_date").over(ordered_asset_window()) + 1, "trade_date"
    )
    total_volume = coalesce(F.sum("news_volume"), lit(0))
    weighted_score = try_divide(
        F.sum(col("news_volume") * col("daily_sentiment_score")), total_volume
    )
    return (
        traded_bars.select(*BAR_KEY, first_day.alias("first_day"))
        .withColumn("news_date", explode(sequence("first_day", "trade_date")))
        .join(broadcast(daily), "news_date", "left")
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            total_volume.alias("news_volume"),
            coalesce(weighted_score, lit(0.0)).alias("sentiment_score"),
        )
    )


def correlate_sentiment_with_returns(
    traded_bars: DataFrame, daily: DataFrame, max_horizon: int = 5
) -> DataFrame:
    """Compute the per-asset correlation between daily sentiment and the return ``horizon`` traded bars later."""
    window = ordered_asset_window()
    forward_returns = [
        lead("log_returns", horizon).over(window)
        for horizon in range(1, max_horizon + 1)
    ]
    return (
        log_returns(traded_bars)
        .select(*BAR_KEY, array("log_returns", *forward_returns).alias("returns"))
        .join(broadcast(daily), col("trade_date") == col("news_date"))
        .select(
            "ticker",
            "daily_sentiment_score",
            posexplode("returns").alias("horizon", "later_return"),
        )
        .dropna()
        .groupBy("ticker", "horizon")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("daily_sentiment_score", "later_return").alias("correlation"),
        )
    )


def get_asset_names(assets: DataFrame) -> DataFrame:
    """Return distinct ``ticker`` and lowercase ``name`` pairs for asset names that are a single token."""
    return (
        assets.filter(is_word("asset_name"))
        .select("ticker", lower("asset_name").alias("name"))
        .distinct()
    )


def find_asset_mentions(headlines: DataFrame, asset_names: DataFrame) -> DataFrame:
    """Match title tokens against ``get_asset_names`` output and return the sorted ``names`` per matching headline."""
    tokens = headlines.select(
        "headline_id", explode(words("title")).alias("name")
    ).withColumn("name", lower("name"))
    mentions = semi_join_by_key(tokens, asset_names, "name", deal_by="headline_id")
    return mentions.groupBy("headline_id").agg(
        sort_array(collect_set("name")).alias("names")
    )


def aggregate_asset_sentiment(
    headlines: DataFrame, scorer: Scorer, assets: DataFrame
) -> DataFrame:
    """Compute mention counts and mean score per asset and day, counting each headline once per asset.

    Only headlines with a mention are scored. They are pre-aggregated by day and set of names before the join to
    tickers, which avoids join fan-out when a name is shared by many assets and appears in many headlines.
    """
    asset_names = get_asset_names(assets)
    label = col("sentiment_label")
    dated_headlines = headlines.filter(isnotnull("news_date")).select(
        "headline_id", "news_date", "title"
    )
    counts = {
        "n_mentions": F.count("*"),
        "n_positive": count_if(label == "positive"),
        "n_negative": count_if(label == "negative"),
    }
    return (
        score_headlines(
            dated_headlines.join(
                find_asset_mentions(dated_headlines, asset_names), "headline_id"
            ),
            scorer,
        )
        .groupBy("news_date", "names")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum("sentiment_score").alias("total"),
        )
        .withColumn("name", explode("names"))
        .join(asset_names, "name")
        .drop("name")
        .distinct()
        .groupBy("ticker", "news_date")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("total") / F.sum("n_mentions")).alias("mean_score"),
        )
    )
