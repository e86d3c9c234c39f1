"""DuckDB batch queries that define each stream's expected output once all input has been processed."""

from marketloom.plans.accuracy_sql import ENSEMBLE_PRICES, MAPE
from marketloom.plans.files_sql import LAST_LINE_PER_DAY
from marketloom.plans.news_sql import (
    DAILY_STATS,
    HEADLINE_SCORES,
    LABEL_COUNTS,
    RECEIVED_ON,
    RECEIVED_SCORES,
)
from marketloom.plans.prices_sql import TRADED_BARS, build_indicators_query

STORED_FILE_BARS = f"SELECT * EXCLUDE (header) FROM ({LAST_LINE_PER_DAY})"

LATEST_INDICATORS = f"""
SELECT ticker, count(*) OVER asset AS n_traded, trade_date AS last_date,
    close_price, log_returns, sma_50, sma_200, volatility_20d, rsi
FROM ({build_indicators_query(TRADED_BARS)})
WINDOW asset AS (PARTITION BY ticker) QUALIFY trade_date = max(trade_date) OVER asset
"""

SCORES_WITH_DELAY = f"""
SELECT * EXCLUDE (received_at), ({RECEIVED_ON} - news_date)::INT AS days_late FROM ({RECEIVED_SCORES})
"""

DAILY_SENTIMENT = f"""
SELECT news_date, {DAILY_STATS}, {LABEL_COUNTS} FROM ({HEADLINE_SCORES}) WHERE news_date IS NOT NULL GROUP BY ALL
"""

MONTHLY_ERRORS = f"""
SELECT ticker, date_trunc('month', anchor_date)::DATE AS month_start, count(*) AS n_forecasts,
    count(*) FILTER (sign(pred_return) = sign(true_return)) AS n_hits,
    {MAPE} AS mape, avg(abs(actual_price - pred_price)) AS mae
FROM ({ENSEMBLE_PRICES}) GROUP BY ALL
"""
