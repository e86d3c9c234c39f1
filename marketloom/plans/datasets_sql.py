"""DuckDB reference queries that compute the training data jobs' results from the input tables."""

from marketloom.plans.news_sql import CAUSAL_SENTIMENT_FEATURES, SENTIMENT_FEATURES
from marketloom.plans.prices_sql import (
    CURRENT_BARS,
    IS_COMPLETE,
    IS_ETF,
    PRICE_FEATURES,
    TIMELINE_WINDOW,
)

INPUTS = (
    "close_price",
    "log_returns",
    "rsi",
    "sma_50",
    "volatility_20d",
    "daily_sentiment_score",
    "news_volume",
)

LABELLED_FEATURES = f"""
SELECT *, ln(lead(close_price) OVER timeline / close_price) AS target FROM ({PRICE_FEATURES}) {TIMELINE_WINDOW}
"""

USABLE_ROWS = f"""
WITH news AS ({SENTIMENT_FEATURES})
FROM (FROM ({LABELLED_FEATURES}) WHERE {IS_COMPLETE}) LEFT JOIN news ON trade_date = news_date
WHERE news_date IS NOT NULL OR NOT EXISTS (FROM news)
"""

USABLE_CAUSAL_ROWS = f"""
FROM ({LABELLED_FEATURES}) LEFT JOIN ({CAUSAL_SENTIMENT_FEATURES}) ON trade_date = news_date WHERE target IS NOT NULL
"""


def _split_by_time(source_query: str) -> str:
    return f"""
SELECT ticker, trade_date, (row_number() OVER timeline)::INT AS row_no,
    CASE WHEN row_no <= 85 * count(*) OVER (PARTITION BY ticker) // 100 THEN 'train' ELSE 'test' END AS split,
    close_price, log_returns, rsi, sma_50, volatility_20d,
    coalesce(daily_sentiment_score, 0) AS daily_sentiment_score, coalesce(news_volume, 0) AS news_volume, target
FROM ({source_query}) {TIMELINE_WINDOW} QUALIFY count(*) OVER (PARTITION BY ticker) >= 100
"""


def lookback_sql(volatility_expr: str) -> str:
    """Return a SQL expression that selects the lookback from the row's ticker and the given volatility."""
    return (
        f"CASE WHEN {volatility_expr} > 0.025 THEN 10 WHEN {IS_ETF} THEN 20 ELSE 15 END"
    )


def scaler_of(name: str) -> str:
    """Return a SQL aggregate for a column's center (median) and spread (IQR, or 1 if that is zero or null)."""
    iqr_expr = f"quantile_cont({name}, 0.75) - quantile_cont({name}, 0.25)"
    return f"struct_pack(center := median({name}), spread := coalesce(nullif({iqr_expr}, 0), 1))"


SCALERS = ", ".join(f"{scaler_of(name)} AS {name}_by" for name in INPUTS)
SCALED_STEP = (
    "["
    + ", ".join(f"({name} - {name}_by.center) / {name}_by.spread" for name in INPUTS)
    + "]"
)

TRAINING_ROWS = _split_by_time(USABLE_ROWS)

ASSET_LOOKBACK = f"""
SELECT ticker, {IS_ETF} AS is_etf,
    stddev_samp(log_returns) AS volatility, {lookback_sql("volatility")} AS lookback,
    stddev_samp(log_returns) FILTER (split = 'train') AS train_volatility,
    {lookback_sql("train_volatility")} AS train_lookback
FROM ({TRAINING_ROWS}) GROUP BY ticker
"""

ROBUST_SCALERS = f"""
WITH fitted AS (
    SELECT ticker, [{", ".join(map(scaler_of, INPUTS))}] AS scalers
    FROM ({TRAINING_ROWS}) WHERE split = 'train' GROUP BY ticker
)
SELECT ticker, unnest({list(INPUTS)}) AS feature_name, unnest(range(7))::INT AS feature_no,
    unnest(scalers, recursive := true)
FROM fitted
"""


def _sequences_sql(source_query: str, skipped_rows: int, volatility_from: str) -> str:
    return f"""
WITH days AS MATERIALIZED ({source_query}),
scalers AS (SELECT ticker, {SCALERS} FROM days WHERE split = 'train' GROUP BY ticker),
lookbacks AS (
    SELECT ticker, {lookback_sql("stddev_samp(log_returns)")} AS lookback
    FROM days WHERE split IN ({volatility_from}) GROUP BY ticker
),
anchors AS (
    SELECT *, list({SCALED_STEP}) OVER (
        PARTITION BY ticker, split ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND {skipped_rows} PRECEDING
    ) AS steps
    FROM days JOIN scalers USING (ticker) JOIN lookbacks USING (ticker) QUALIFY len(steps) >= lookback
)
SELECT ticker, trade_date AS anchor_date,
    CASE
        WHEN split = 'test' THEN 'test'
        WHEN row_number() OVER timeline <= 8 * count(*) OVER (PARTITION BY ticker, split) // 10 THEN 'fit'
        ELSE 'validation'
    END AS split,
    lookback, flatten(steps[-lookback:]) AS x, target, close_price AS base_close
FROM anchors {TIMELINE_WINDOW}
"""


SEQUENCES = _sequences_sql(
    TRAINING_ROWS, skipped_rows=1, volatility_from="'train', 'test'"
)

CAUSAL_SEQUENCES = _sequences_sql(
    _split_by_time(USABLE_CAUSAL_ROWS), skipped_rows=0, volatility_from="'train'"
)

TRAINING_ELIGIBILITY = f"""
WITH stages AS (
    SELECT ticker, if(volume > 0, 'traded', 'untraded') AS stage FROM ({CURRENT_BARS})
    UNION ALL SELECT ticker, 'feature' FROM ({PRICE_FEATURES})
    UNION ALL SELECT ticker, 'complete' FROM ({USABLE_ROWS})
    UNION ALL SELECT ticker, split FROM ({SEQUENCES})
),
counts AS (
    SELECT ticker, count(*) FILTER (stage IN ('traded', 'untraded')) AS n_days,
        count(*) FILTER (stage = 'traded') AS n_traded,
        count(*) FILTER (stage = 'feature') AS n_features,
        count(*) FILTER (stage = 'complete') AS n_complete,
        count(*) FILTER (stage IN ('fit', 'validation')) AS n_train_sequences,
        count(*) FILTER (stage = 'test') AS n_test_sequences
    FROM stages GROUP BY ticker
)
SELECT ticker,
    CASE WHEN n_complete < 100 THEN 'short_history' WHEN n_test_sequences = 0 THEN 'no_test_sequence' ELSE 'ok' END
        AS status,
    * EXCLUDE (ticker)
FROM counts
"""
