"""DuckDB SQL reference queries that compute the accuracy jobs' results from the input tables."""

from marketloom.plans.prices_sql import (
    ASSET_GROUP,
    PRICE_FEATURES,
    TIMELINE_WINDOW,
    TRADED_BARS,
)

MAPE = "100 * avg(abs(actual_price - pred_price) / actual_price)"
NAIVE_MAPE = "100 * avg(abs(actual_price - base_close) / actual_price)"
PRICE_ERRORS = f"""
{MAPE} AS mape, sqrt(avg((actual_price - pred_price) ** 2)) AS rmse, avg(abs(actual_price - pred_price)) AS mae,
CASE
    WHEN count(*) = 1 THEN NULL
    WHEN count(DISTINCT actual_price) = 1 THEN bool_and(actual_price = pred_price)::DOUBLE
    ELSE 1 - avg((actual_price - pred_price) ** 2) / var_pop(actual_price)
END AS r2_score
"""

MEMBER_FORECASTS = """
FROM (
    FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY ticker, anchor_date, member_no ORDER BY issued_at DESC) = 1
)
WHERE isfinite(pred_return)
"""

MEAN_FORECASTS = f"""
SELECT ticker, anchor_date, count(*)::INT AS n_members, avg(pred_return) AS pred_return
FROM ({MEMBER_FORECASTS}) GROUP BY ALL
"""

OUTCOMES = f"""
SELECT ticker, trade_date AS anchor_date, lead(trade_date) OVER timeline AS target_date, close_price AS base_close,
    lead(close_price) OVER timeline AS actual_price, ln(actual_price / base_close) AS true_return
FROM ({TRADED_BARS}) {TIMELINE_WINDOW} QUALIFY true_return IS NOT NULL
"""

ENSEMBLE_PRICES = f"""
SELECT ticker, anchor_date, target_date, n_members, pred_return, true_return, base_close,
    base_close * exp(pred_return) AS pred_price, actual_price
FROM ({MEAN_FORECASTS}) JOIN ({OUTCOMES}) USING (ticker, anchor_date)
"""

FORECAST_METRICS = f"SELECT ticker, count(*) AS n_forecasts, {PRICE_ERRORS} FROM ({ENSEMBLE_PRICES}) GROUP BY ticker"

DIRECTIONAL_LOSS = f"""
WITH terms AS (
    SELECT *, sign(true_return) <> sign(pred_return) AS is_wrong, abs(true_return) > 0.01 AS is_large
    FROM ({MEMBER_FORECASTS}) JOIN ({OUTCOMES}) USING (ticker, anchor_date)
)
SELECT ticker, member_no, count(*) AS n_forecasts, count(*) FILTER (is_wrong) AS n_wrong_direction,
    count(*) FILTER (is_large) AS n_large_moves,
    avg(abs(true_return - pred_return) * if(is_wrong, 6, 1) * if(is_large, 2, 1)) AS loss
FROM terms GROUP BY ALL
"""

FORECAST_VS_NAIVE = f"""
SELECT ticker, count(*) AS n_forecasts, {MAPE} AS mape, {NAIVE_MAPE} AS naive_mape,
    1 - mape / nullif(naive_mape, 0) AS skill, mape < naive_mape AS beats_naive,
    avg((sign(pred_return) = sign(true_return))::INT) AS hit_rate
FROM ({ENSEMBLE_PRICES}) GROUP BY ticker
"""

VALIDATION_TAIL = f"""
WITH kept AS (
    SELECT *, {MAPE} OVER (PARTITION BY ticker) AS mape FROM ({ENSEMBLE_PRICES})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY anchor_date DESC) <= 80
)
SELECT ticker, anchor_date, (row_number() OVER (PARTITION BY ticker ORDER BY anchor_date) - 1)::INT AS sample_no,
    actual_price, pred_price, mape
FROM kept
"""

ACCURACY_BY_REGIME = f"""
WITH volatility AS (SELECT ticker, trade_date AS anchor_date, volatility_20d FROM ({PRICE_FEATURES})),
classed AS (
    SELECT *, {ASSET_GROUP} AS kind,
        CASE WHEN volatility_20d > 0.025 THEN 'volatile' WHEN volatility_20d <= 0.025 THEN 'calm' ELSE 'unknown' END
            AS conditions
    FROM ({ENSEMBLE_PRICES}) LEFT JOIN volatility USING (ticker, anchor_date)
)
SELECT coalesce(kind, 'all') AS asset_group, coalesce(conditions, 'all') AS regime,
    count(DISTINCT ticker) AS n_assets, count(*) AS n_forecasts, {MAPE} AS mape, {NAIVE_MAPE} AS naive_mape
FROM classed GROUP BY CUBE (kind, conditions) HAVING n_forecasts > 0
"""

TRADING_RESULTS = f"""
WITH timely AS (FROM forecast_log WHERE epoch_us(issued_at) < epoch_us((anchor_date + 1)::TIMESTAMP)),
trades AS (
    WITH forecast_log AS (FROM timely)
    SELECT *, (pred_return > 1e-9)::INT - (pred_return < -1e-9)::INT AS side, actual_price / base_close - 1 AS gain
    FROM ({ENSEMBLE_PRICES})
),
days AS (
    SELECT target_date, count(*) AS n_trades, count(*) FILTER (side = 1) AS n_long,
        count(*) FILTER (side = -1) AS n_short, avg(side * gain) AS strategy_return, avg(gain) AS hold_return,
        avg(abs(side - earlier)) AS turnover
    FROM (SELECT *, lag(side, 1, 0) OVER (PARTITION BY ticker ORDER BY anchor_date) AS earlier FROM trades)
    GROUP BY target_date
),
totals AS (
    SELECT *, sum(strategy_return) OVER by_day AS strategy_total, sum(hold_return) OVER by_day AS hold_total
    FROM days WINDOW by_day AS (ORDER BY target_date)
)
SELECT *, greatest(max(strategy_total) OVER (ORDER BY target_date), 0) - strategy_total AS drawdown FROM totals
"""
