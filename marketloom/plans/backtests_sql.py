"""DuckDB reference queries for the similarity search jobs, using brute-force pairwise comparison."""

from marketloom.plans.accuracy_sql import MAPE, MEAN_FORECASTS, NAIVE_MAPE, PRICE_ERRORS
from marketloom.plans.datasets_sql import SEQUENCES, TRAINING_ROWS
from marketloom.plans.prices_sql import PRICE_FEATURES

_NEAREST_PAIRS = f"""
WITH sequences AS MATERIALIZED ({SEQUENCES}),
pairs AS (
    SELECT ticker, test.anchor_date, test.lookback, test.target, test.base_close,
        past.anchor_date AS neighbor_date, past.target AS neighbor_target,
        1 - coalesce(
            list_dot_product(test.x, past.x)
            / nullif(sqrt(list_dot_product(test.x, test.x) * list_dot_product(past.x, past.x)), 0),
            0
        ) AS distance
    FROM (FROM sequences WHERE split = 'test') AS test
    JOIN (FROM sequences WHERE split <> 'test') AS past USING (ticker)
)
SELECT *, (row_number() OVER (PARTITION BY ticker, anchor_date ORDER BY distance, neighbor_date))::INT AS neighbor_rank
FROM pairs QUALIFY neighbor_rank <= 20
"""

COSINE_NEIGHBORS = f"""
SELECT ticker, anchor_date, neighbor_rank, neighbor_date, distance, neighbor_target FROM ({_NEAREST_PAIRS})
"""

EXACT_ANALOG_FORECASTS = f"""
WITH runs AS MATERIALIZED (
    SELECT ticker, trade_date AS anchor_date, close_price AS base_close,
        list(log_returns) OVER (timeline ROWS 14 PRECEDING) AS x,
        lead(log_returns) OVER timeline AS target, lead(trade_date) OVER timeline IS NULL AS is_latest
    FROM ({PRICE_FEATURES}) WINDOW timeline AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY list_count(x) = 15 AND (list_min(x) <> 0 OR list_max(x) <> 0)
),
analogs AS (
    SELECT latest.ticker, latest.anchor_date, latest.base_close, past.target,
        past.ticker AS analog_ticker, past.anchor_date AS analog_date,
        round(1 - list_cosine_similarity(latest.x, past.x), 12) AS distance,
        row_number() OVER (PARTITION BY latest.ticker ORDER BY distance, analog_date, analog_ticker) AS place
    FROM (FROM runs WHERE is_latest) AS latest
    LEFT JOIN (FROM runs WHERE target IS NOT NULL) AS past ON past.anchor_date < latest.anchor_date
    QUALIFY place <= 20
)
SELECT ticker, anchor_date, base_close, count(target) AS n_analogs,
    arg_min(analog_ticker, place) AS closest_ticker, arg_min(analog_date, place) AS closest_date,
    avg(distance) AS mean_distance, avg((target > 0)::INT) AS share_rising, stddev_samp(target) AS return_spread,
    avg(target) AS pred_return, base_close * exp(avg(target)) AS pred_price
FROM analogs GROUP BY ticker, anchor_date, base_close
"""

NEIGHBOR_BIASES = f"""
SELECT ticker, anchor_date, lookback, base_close, base_close * exp(target) AS actual_price, n_neighbors,
    avg(neighbor_target) AS neighbor_bias
FROM (SELECT *, unnest([5, 10, 20]) AS n_neighbors FROM ({_NEAREST_PAIRS}))
WHERE neighbor_rank <= n_neighbors GROUP BY ALL
"""

BLENDED_PREDICTIONS = f"""
SELECT ticker, anchor_date, coalesce(n_members, 0) AS n_members, pred_return AS base_return, neighbor_bias,
    0.7 * base_return + 0.3 * neighbor_bias AS blended_return, base_close * exp(blended_return) AS pred_price
FROM ({NEIGHBOR_BIASES}) LEFT JOIN ({MEAN_FORECASTS}) USING (ticker, anchor_date) WHERE n_neighbors = 20
"""

BLEND_SWEEP = f"""
WITH settings AS (
    SELECT *, unnest(range(0, 101, 10))::INT AS model_pct
    FROM ({NEIGHBOR_BIASES}) JOIN ({MEAN_FORECASTS}) USING (ticker, anchor_date)
),
priced AS (
    SELECT *, base_close * exp((model_pct * pred_return + (100 - model_pct) * neighbor_bias) / 100) AS pred_price
    FROM settings
),
per_asset AS (SELECT n_neighbors, model_pct, ticker, count(*) AS n, {MAPE} AS mape FROM priced GROUP BY ALL)
SELECT n_neighbors, model_pct, count(*) AS n_assets, sum(n)::BIGINT AS n_forecasts,
    avg(mape) AS mean_mape, max(mape) AS worst_mape
FROM per_asset GROUP BY ALL
"""

BASELINE_METRICS = f"""
WITH recent AS (
    SELECT ticker, trade_date AS anchor_date, list(log_returns) OVER (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS returns
    FROM ({TRAINING_ROWS})
),
priced AS (
    SELECT *, base_close * exp(0.7 * list_avg(returns[-lookback:]) + 0.3 * neighbor_bias) AS pred_price
    FROM ({NEIGHBOR_BIASES}) JOIN recent USING (ticker, anchor_date) WHERE n_neighbors = 20
)
SELECT ticker, lookback, count(*) AS n_test, {PRICE_ERRORS}, {NAIVE_MAPE} AS naive_mape FROM priced GROUP BY ALL
"""
