"""DuckDB SQL reference queries that reproduce the price jobs' results from the input tables."""

from string import ascii_lowercase, ascii_uppercase


def _clean_price(name: str) -> str:
    return f"CASE WHEN isfinite({name}) AND {name} > 0 THEN {name} END AS {name}"


def _rolling_aggregate(agg_func: str, expr: str, window_size: int) -> str:
    window = (
        f"(PARTITION BY ticker ORDER BY trade_date ROWS {window_size - 1} PRECEDING)"
    )
    return f"CASE WHEN count({expr}) OVER {window} = {window_size} THEN {agg_func}({expr}) OVER {window} END"


_CANDLE = ", ".join(
    map(_clean_price, ("open_price", "high_price", "low_price", "close_price"))
)
TIMELINE_WINDOW = "WINDOW timeline AS (PARTITION BY ticker ORDER BY trade_date)"
IS_ETF = "regexp_matches(ticker, 'ETF|BEES')"
IS_FINANCIAL = "regexp_matches(ticker, 'BANK|FIN|HDFC|ICICI|AXIS')"
ASSET_GROUP = f"CASE WHEN {IS_ETF} THEN 'etf' WHEN {IS_FINANCIAL} THEN 'financial' ELSE 'other' END"

CURRENT_BARS = """
SELECT * FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) = 1
"""

TRADED_BARS = f"SELECT ticker, trade_date, {_CANDLE}, volume FROM ({CURRENT_BARS}) WHERE volume > 0"

ADJUSTED_BARS = f"""
WITH clean AS (
    SELECT ticker, trade_date, {_CANDLE}, {_clean_price("adj_close")}, volume, fetched_at
    FROM ({CURRENT_BARS})
    WHERE ticker IN (SELECT ticker FROM assets) AND trade_date >= DATE '2015-01-01'
)
SELECT ticker, trade_date,
    open_price * coalesce(adj_close / close_price, 1) AS open_price,
    high_price * coalesce(adj_close / close_price, 1) AS high_price,
    low_price * coalesce(adj_close / close_price, 1) AS low_price,
    CASE WHEN close_price IS NOT NULL THEN coalesce(adj_close, close_price) END AS close_price,
    volume, fetched_at
FROM clean
"""

INGESTED_BARS = f"SELECT * EXCLUDE (fetched_at) FROM ({ADJUSTED_BARS}) WHERE trade_date < DATE '2025-12-31'"

LISTED_ASSETS = """
SELECT ticker, CASE WHEN bool_or(asset_class = 'etf') THEN 'etf' ELSE 'stock' END AS asset_class
FROM assets GROUP BY ticker
"""

INGEST_STATUS = f"""
SELECT ticker, asset_class, CASE WHEN count(trade_date) > 0 THEN 'loaded' ELSE 'failed' END AS status,
    count(trade_date) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({LISTED_ASSETS}) LEFT JOIN ({INGESTED_BARS}) USING (ticker)
GROUP BY ticker, asset_class
"""

ASSET_CATALOG = f"""
WITH priced AS (SELECT ticker, row_number() OVER (ORDER BY ticker) AS list_pos FROM price_bars GROUP BY ticker)
SELECT ticker, asset_class AS listed_class, list_pos IS NOT NULL AS has_bars,
    {IS_ETF} AS is_etf, {IS_FINANCIAL} AS is_financial,
    coalesce(is_etf <> (asset_class = 'etf'), false) AS class_mismatch, list_pos
FROM ({LISTED_ASSETS}) FULL JOIN priced USING (ticker)
"""

BAR_DEFECTS = f"""
WITH bars AS (SELECT ticker, trade_date, {_CANDLE}, volume, fetched_at FROM ({CURRENT_BARS})),
checked AS (
    SELECT ticker, trade_date, unnest([
        CASE WHEN ticker NOT IN (SELECT ticker FROM assets) THEN 'unlisted' END,
        CASE WHEN coalesce(volume, 0) <= 0 THEN 'not_traded' END,
        CASE
            WHEN open_price + high_price + low_price + close_price IS NULL THEN 'bad_price'
            WHEN high_price < low_price
                OR open_price NOT BETWEEN low_price AND high_price
                OR close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
        END
    ]) AS defect, fetched_at
    FROM bars
)
SELECT * FROM checked WHERE defect IS NOT NULL
"""

MISSING_SESSIONS = f"""
WITH traded AS ({TRADED_BARS}),
spans AS (SELECT ticker, lag(trade_date) OVER timeline AS prev_date, trade_date AS next_date FROM traded {TIMELINE_WINDOW})
SELECT spans.ticker, prev_date, next_date, count(*)::INT AS n_missing, count(own.ticker)::INT AS n_untraded
FROM spans
JOIN (SELECT DISTINCT trade_date AS day FROM traded) ON day > prev_date AND day < next_date
LEFT JOIN ({CURRENT_BARS}) AS own ON own.ticker = spans.ticker AND own.trade_date = day
GROUP BY ALL
"""


def build_indicators_query(traded_bars_sql: str) -> str:
    """Build a query that computes the fifteen features for every traded bar, including warm-up rows."""
    return f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER timeline AS bar_no,
        coalesce(close_price - lag(close_price) OVER timeline, 0) AS change,
        ln(close_price / lag(close_price) OVER timeline) AS log_returns
    FROM ({traded_bars_sql}) {TIMELINE_WINDOW}
),
smoothed AS (
    SELECT ticker, bar_no, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.ticker, bars.bar_no, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
    CASE WHEN bar_no < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS rsi,
    CASE WHEN NOT {IS_ETF} THEN {_rolling_aggregate("avg", "close_price", 20)} END AS sma_20,
    {_rolling_aggregate("avg", "close_price", 50)} AS sma_50,
    {_rolling_aggregate("avg", "close_price", 200)} AS sma_200,
    log_returns,
    {_rolling_aggregate("stddev_samp", "log_returns", 5)} AS volatility_5d,
    {_rolling_aggregate("stddev_samp", "log_returns", 20)} AS volatility_20d,
    volatility_5d / nullif(volatility_20d, 0) AS volatility_ratio,
    close_price / lag(close_price, 5) OVER timeline - 1 AS momentum_5,
    close_price / lag(close_price, 10) OVER timeline - 1 AS momentum_10,
    momentum_5 - momentum_10 AS price_acceleration,
    (high_price - low_price) / close_price AS price_range,
    CASE WHEN {IS_FINANCIAL} THEN sma_200 / sma_50 END AS yield_curve_proxy,
    close_price / sma_50 - 1 AS sma_distance,
    (close_price > sma_50)::INT AS above_sma_50
FROM bars JOIN smoothed USING (ticker, bar_no) {TIMELINE_WINDOW}
"""


PRICE_FEATURES = (
    f"SELECT * FROM ({build_indicators_query(TRADED_BARS)}) WHERE sma_50 IS NOT NULL"
)

IS_COMPLETE = "COLUMNS(* EXCLUDE (sma_20, yield_curve_proxy)) IS NOT NULL"

RECENT_CANDLES = f"""
SELECT ticker, trade_date, (row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) - 1)::INT AS rows_back,
    open_price, high_price, low_price, close_price
FROM ({PRICE_FEATURES}) WHERE {IS_COMPLETE} QUALIFY rows_back < 35
"""

SPOT_CHECK = f"""
WITH features AS ({PRICE_FEATURES})
SELECT ticker, trade_date, close_price, sma_50 FROM features
WHERE ticker = (SELECT ticker FROM features GROUP BY ticker HAVING count(*) > 100 ORDER BY md5('42' || ticker) LIMIT 1)
ORDER BY trade_date DESC LIMIT 100
"""

MARKET_BREADTH = f"""
SELECT trade_date, {ASSET_GROUP} AS asset_group, count(*) AS n_assets,
    count(*) FILTER (above_sma_50 = 1) AS n_above,
    count(*) FILTER (log_returns > 0) AS n_up,
    count(*) FILTER (log_returns < 0) AS n_down,
    avg(log_returns) AS mean_return, avg(sma_distance) AS mean_sma_distance, median(rsi) AS median_rsi
FROM ({PRICE_FEATURES}) GROUP BY ALL
"""

MACD = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER timeline AS bar_no FROM ({TRADED_BARS}) WHERE close_price IS NOT NULL {TIMELINE_WINDOW}
),
means AS (
    SELECT ticker, trade_date, bar_no, close_price AS fast, close_price AS slow, NULL::DOUBLE AS line
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.ticker, bars.trade_date, bars.bar_no,
        fast + (close_price - fast) * 2 / 13 AS next_fast,
        slow + (close_price - slow) * 2 / 27 AS next_slow,
        CASE WHEN bars.bar_no = 26 THEN next_fast - next_slow ELSE line + (next_fast - next_slow - line) / 5 END
    FROM means JOIN bars ON bars.ticker = means.ticker AND bars.bar_no = means.bar_no + 1
)
SELECT ticker, trade_date, CASE WHEN bar_no >= 26 THEN fast - slow END AS macd,
    CASE WHEN bar_no >= 34 THEN line END AS macd_signal, macd - macd_signal AS macd_diff
FROM means
"""

BOLLINGER_BANDS = f"""
WITH bands AS (
    SELECT *, {_rolling_aggregate("avg", "close_price", 20)} AS band_mid,
        2 * {_rolling_aggregate("stddev_pop", "close_price", 20)} AS width
    FROM ({TRADED_BARS})
)
SELECT ticker, trade_date, close_price, band_mid - width AS band_low, band_mid, band_mid + width AS band_high,
    (close_price - band_high > band_mid / 1e6)::INT - (band_low - close_price > band_mid / 1e6)::INT AS breach
FROM bands WHERE band_mid IS NOT NULL
"""

AVERAGE_TRUE_RANGE = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ticker, trade_date, row_number() OVER timeline AS bar_no, lag(close_price) OVER timeline AS previous,
        greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous)) AS true_range
    FROM ({TRADED_BARS}) WHERE high_price >= low_price AND close_price IS NOT NULL {TIMELINE_WINDOW}
),
smoothed AS (
    SELECT ticker, 14::BIGINT AS bar_no, avg(true_range) AS atr FROM bars WHERE bars.bar_no <= 14 GROUP BY ticker
    UNION ALL
    SELECT bars.ticker, bars.bar_no, (13 * atr + true_range) / 14
    FROM smoothed JOIN bars ON bars.ticker = smoothed.ticker AND bars.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, true_range, atr FROM bars LEFT JOIN smoothed USING (ticker, bar_no)
"""

SECTOR_PEER_INDICATORS = f"""
WITH moves AS (SELECT DISTINCT ticker AS moved, valid_from, lower(trim(sector_name)) AS listed FROM asset_sectors),
bars AS (
    SELECT traded.*,
        CASE
            WHEN listed IN ('banking', 'financial') THEN 'financial'
            WHEN listed IN ('auto', 'diversified', 'energy', 'fund', 'metals', 'pharma', 'software') THEN listed
            WHEN asset_class = 'etf' OR {IS_ETF} THEN 'fund'
            WHEN regexp_matches(ticker, 'AUTO|MOTOR|MOTOCO|MARUTI|EICHER|M&M') THEN 'auto'
            WHEN regexp_matches(ticker, 'PHARM|CIPLA|DRREDDY|DIVISLAB|LUPIN|BIOCON') THEN 'pharma'
            WHEN {IS_FINANCIAL} THEN 'financial' ELSE 'other'
        END AS sector,
        ln(close_price / lag(close_price) OVER timeline) AS log_returns,
        ln(open_price / lag(close_price) OVER timeline) AS gap
    FROM ({TRADED_BARS}) AS traded LEFT JOIN ({LISTED_ASSETS}) USING (ticker)
    ASOF LEFT JOIN moves ON ticker = moved AND trade_date >= valid_from {TIMELINE_WINDOW}
),
compared AS (
    SELECT *, avg(log_returns) OVER peers AS peer_return, log_returns - peer_return AS excess,
        (log_returns < 0)::INT * log_returns ** 2 AS squared_fall
    FROM bars
    WINDOW peers AS (
        PARTITION BY sector, trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT ticker, trade_date, sector, close_price, log_returns, peer_return,
    {_rolling_aggregate("sum", "excess", 20)} AS relative_strength_20,
    if(sector = 'auto', close_price / lag(close_price, 60) OVER timeline - 1, NULL) AS cycle_momentum_60,
    if(sector = 'auto', close_price / {_rolling_aggregate("max", "close_price", 60)} - 1, NULL) AS drawdown_60,
    if(sector = 'auto', volume / {_rolling_aggregate("avg", "volume", 20)}, NULL) AS volume_surge_20,
    if(sector = 'pharma', gap, NULL) AS overnight_gap,
    if(sector = 'pharma', {_rolling_aggregate("sum", "(abs(gap) > 0.02)::INT", 60)}, NULL)::BIGINT AS news_gaps_60,
    if(sector = 'pharma', sqrt({_rolling_aggregate("avg", "squared_fall", 20)}), NULL) AS downside_volatility_20,
    if(
        sector = 'financial', {_rolling_aggregate("avg", "close_price", 200)} / {_rolling_aggregate("avg", "close_price", 50)}, NULL
    ) AS yield_curve_proxy,
    if(sector = 'fund', {_rolling_aggregate("stddev_samp", "excess", 20)}, NULL) AS tracking_error_20
FROM compared {TIMELINE_WINDOW}
"""

MACRO_FEATURES = f"""
WITH fetched AS (
    SELECT * FROM macro_quotes
    QUALIFY row_number() OVER (PARTITION BY series_name, quote_date ORDER BY fetched_at DESC) = 1
),
quotes AS (SELECT * FROM fetched WHERE isfinite(quote_value) AND quote_value > 0)
SELECT ticker, trade_date, close_price, rate.quote_value AS usd_inr, rate.quote_date AS usd_inr_date,
    oil.quote_value AS brent, oil.quote_date AS brent_date
FROM ({TRADED_BARS})
ASOF LEFT JOIN (FROM quotes WHERE series_name = 'usd_inr') AS rate ON trade_date >= rate.quote_date
ASOF LEFT JOIN (FROM quotes WHERE series_name = 'brent') AS oil ON trade_date >= oil.quote_date
"""

MACRO_SENSITIVITY = f"""
WITH levels AS (
    SELECT *, unnest(['usd_inr', 'brent']) AS series_name, unnest([usd_inr, brent]) AS level FROM ({MACRO_FEATURES})
),
moves AS (
    SELECT ticker, series_name, ln(level / lag(level) OVER series) AS x,
        ln(close_price / lag(close_price) OVER series) AS y
    FROM levels WINDOW series AS (PARTITION BY ticker, series_name ORDER BY trade_date)
)
SELECT ticker, series_name, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM moves WHERE x + y IS NOT NULL GROUP BY ALL
"""


def _rolling_beta_sql(factor: str) -> str:
    window = "(PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING)"
    is_defined = f"count(own_move + {factor}) OVER {window} = 50 AND min({factor}) OVER {window} < max({factor}) OVER {window}"
    return f"CASE WHEN {is_defined} THEN covar_pop(own_move, {factor}) OVER {window} / var_pop({factor}) OVER {window} END"


SECTOR_FEATURES = f"""
WITH moves AS (
    SELECT ticker, trade_date, close_price / lag(close_price, 20) OVER timeline - 1 AS momentum,
        ln(close_price / lag(close_price) OVER timeline) AS own_move,
        ln(brent / lag(brent) OVER timeline) AS oil_move, ln(usd_inr / lag(usd_inr) OVER timeline) AS rate_move
    FROM ({MACRO_FEATURES}) {TIMELINE_WINDOW}
),
rolled AS (
    SELECT ticker, trade_date, momentum, {_rolling_aggregate("stddev_samp", "own_move", 50)} AS volatility,
        {_rolling_beta_sql("oil_move")} AS oil_beta, {_rolling_beta_sql("rate_move")} AS rate_beta
    FROM moves
),
sectors AS (
    SELECT DISTINCT ticker AS moved, valid_from,
        nullif(translate(trim(sector_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS name
    FROM asset_sectors
)
SELECT ticker, trade_date, coalesce(name, if(asset_class = 'etf', 'fund', 'unknown')) AS sector_name,
    close_price, sma_20, yield_curve_proxy,
    if(name = 'auto', momentum, NULL) AS momentum_20, if(name = 'auto', oil_beta, NULL) AS brent_beta,
    if(name = 'pharma', volatility, NULL) AS volatility_50d, if(name = 'pharma', rate_beta, NULL) AS usd_inr_beta
FROM ({PRICE_FEATURES}) JOIN rolled USING (ticker, trade_date) LEFT JOIN ({LISTED_ASSETS}) USING (ticker)
ASOF LEFT JOIN sectors ON ticker = moved AND trade_date >= valid_from
"""
