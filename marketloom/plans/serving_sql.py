"""DuckDB SQL reference queries over the input tables for serving jobs that do not run model inference."""

from marketloom.plans.prices_sql import PRICE_FEATURES

USABLE_SCALERS = (
    "FROM stored_scalers WHERE isfinite(center) AND isfinite(spread) AND spread > 0"
)

MODEL_STATUS = f"""
WITH wanted AS (
    SELECT ticker, member_no, unnest(features) AS feature_name, generate_subscripts(features, 1) AS place
    FROM stored_models
),
scaling AS (
    SELECT ticker, member_no, list(center ORDER BY place) AS centers, list(spread ORDER BY place) AS spreads
    FROM wanted JOIN ({USABLE_SCALERS}) USING (ticker, feature_name) GROUP BY ALL
),
sized AS (
    SELECT *, len(features)::HUGEINT AS f, units_1::HUGEINT AS u, units_2::HUGEINT AS v,
        [abs(weight::DOUBLE) FOR weight IN weights IF isfinite(weight)] AS magnitudes
    FROM stored_models
)
SELECT ticker, member_no,
    CASE
        WHEN least(lookback, f, u, v) <= 0 OR len(magnitudes) <> len(weights)
            OR len(weights) <> 6 * u * (f + u + 2) + 3 * v * (2 * u + v + 2) + v + 1 THEN 'bad_model'
        WHEN len(centers) = f THEN 'ok' ELSE 'bad_scaler'
    END AS status,
    f::INT AS n_features, len(weights)::INT AS n_weights,
    if(status = 'ok', list_sum(magnitudes), NULL) AS weight_abs_sum,
    if(status = 'ok', centers, NULL) AS centers, if(status = 'ok', spreads, NULL) AS spreads
FROM sized LEFT JOIN scaling USING (ticker, member_no)
"""

FEATURE_DRIFT = f"""
WITH fresh AS (
    SELECT ticker, close_price, log_returns, rsi, sma_50, volatility_20d FROM ({PRICE_FEATURES}) AS bars
    WHERE trade_date > (SELECT max(trained_on) FROM stored_models WHERE stored_models.ticker = bars.ticker)
),
scaled AS (
    SELECT ticker, feature_name, (value - center) / spread AS value
    FROM (FROM fresh UNPIVOT (value FOR feature_name IN (close_price, log_returns, rsi, sma_50, volatility_20d)))
    JOIN ({USABLE_SCALERS}) USING (ticker, feature_name)
)
SELECT ticker, feature_name, count(*) AS n_rows, count(*) FILTER (abs(value) > 3) AS n_outside,
    avg(value) AS mean_scaled, max(abs(value)) AS max_abs_scaled
FROM scaled GROUP BY ALL
"""
