"""DuckDB reference queries that compute the news jobs' results from the input tables."""

from string import ascii_lowercase, ascii_uppercase

from marketloom.operators.headlines import FINANCE_KEYWORDS
from marketloom.plans.prices_sql import PRICE_FEATURES, TIMELINE_WINDOW, TRADED_BARS


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


RECEIVED_ON = "make_timestamp(epoch_us(received_at))::DATE"

PARSED_HEADLINES = f"""
SELECT headline_id, headline_category, headline_text AS title, {_ascii_lower("headline_text")} AS folded, received_at,
    CASE WHEN publish_date BETWEEN 10000000 AND 99999999
        THEN try_strptime(publish_date::VARCHAR, '%Y%m%d')::DATE END AS news_date
FROM headlines
"""

FINANCE_HEADLINES = f"FROM ({PARSED_HEADLINES}) WHERE regexp_matches(folded, '{'|'.join(FINANCE_KEYWORDS).lower()}')"

CLEAN_HEADLINES = f"""
SELECT headline_id, news_date, headline_category, title,
    row_number() OVER (ORDER BY news_date NULLS LAST, headline_id) AS sort_pos
FROM ({FINANCE_HEADLINES})
"""

LATEST_HEADLINES = f"""
SELECT headline_id, (row_number() OVER (ORDER BY sort_pos DESC))::INT AS recency_rank, news_date, title
FROM ({CLEAN_HEADLINES}) QUALIFY recency_rank <= 30000
"""

KEYWORD_HITS = f"""
WITH keywords AS (SELECT unnest({list(FINANCE_KEYWORDS)}) AS keyword),
hits AS (
    SELECT keyword, count(*) OVER (PARTITION BY headline_id) AS n_keywords,
        regexp_matches(folded, '(^|[^a-z0-9])' || lower(keyword) || '([^a-z0-9]|$)') AS whole
    FROM ({PARSED_HEADLINES}) JOIN keywords ON contains(folded, lower(keyword))
)
SELECT keyword, count(whole) AS n_matches, count(*) FILTER (whole) AS n_whole_word,
    count(*) FILTER (n_keywords = 1) AS n_sole
FROM keywords LEFT JOIN hits USING (keyword) GROUP BY keyword
"""


def _scores_sql(headlines_query: str) -> str:
    weight_sums = ", ".join(
        f"coalesce(sum(w_{label}) FILTER (isfinite(w_{label})), 0) AS {label}"
        for label in ("positive", "negative", "neutral")
    )
    return f"""
WITH titles AS ({headlines_query}),
tokens AS (SELECT headline_id, unnest(regexp_extract_all(folded, '[a-z0-9]+')[:64]) AS token FROM titles),
sums AS (
    SELECT headline_id, news_date, received_at, {weight_sums}, greatest(positive, negative, neutral) AS best
    FROM titles LEFT JOIN (tokens JOIN scorer_weights USING (token)) USING (headline_id)
    GROUP BY headline_id, news_date, received_at
)
SELECT headline_id, news_date,
    CASE best WHEN neutral THEN 'neutral' WHEN positive THEN 'positive' ELSE 'negative' END AS sentiment_label,
    1 / (exp(positive - best) + exp(negative - best) + exp(neutral - best)) AS confidence,
    CASE sentiment_label WHEN 'positive' THEN confidence WHEN 'negative' THEN -confidence ELSE 0 END
        AS sentiment_score,
    received_at
FROM sums
"""


RECEIVED_SCORES = _scores_sql(FINANCE_HEADLINES)

HEADLINE_SCORES = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_SCORES})"

DAILY_STATS = """
avg(sentiment_score) AS daily_sentiment_score, stddev_samp(sentiment_score) AS sentiment_volatility,
count(*) AS news_volume
"""

LABEL_COUNTS = """
count(*) FILTER (sentiment_label = 'positive') AS n_positive,
count(*) FILTER (sentiment_label = 'negative') AS n_negative
"""


def _daily_features(predicate: str, backfill: bool) -> str:
    def fill_nulls(column: str) -> str:
        directions = ("ASC", "DESC") if backfill else ("ASC",)
        fill_exprs = (
            f"last_value({column} IGNORE NULLS) OVER (ORDER BY news_date {direction})"
            for direction in directions
        )
        return f"coalesce({', '.join(fill_exprs)}, 0) AS {column}"

    return f"""
WITH days AS (
    SELECT news_date, {DAILY_STATS} FROM ({RECEIVED_SCORES}) WHERE news_date IS NOT NULL AND {predicate} GROUP BY ALL
),
smoothed AS (
    SELECT *, CASE WHEN count(*) OVER recent = 5 THEN avg(daily_sentiment_score) OVER recent END AS sentiment_ma_5,
        daily_sentiment_score - sentiment_ma_5 AS sentiment_momentum,
        CASE WHEN count(*) OVER recent = 5 THEN avg(news_volume) OVER recent END AS news_volume_ma
    FROM days WINDOW recent AS (ORDER BY news_date ROWS 4 PRECEDING)
)
SELECT news_date, daily_sentiment_score, {fill_nulls("sentiment_volatility")}, news_volume,
    {fill_nulls("sentiment_ma_5")}, {fill_nulls("sentiment_momentum")}, {fill_nulls("news_volume_ma")}
FROM smoothed
"""


SENTIMENT_FEATURES = _daily_features("true", backfill=True)

CAUSAL_SENTIMENT_FEATURES = _daily_features(
    f"{RECEIVED_ON} <= news_date", backfill=False
)

FEATURES_WITH_SENTIMENT = f"""
SELECT ticker, trade_date, close_price, log_returns, news_date IS NOT NULL AS has_news,
    coalesce(daily_sentiment_score, 0) AS daily_sentiment_score, sentiment_volatility,
    coalesce(news_volume, 0) AS news_volume, sentiment_ma_5, sentiment_momentum, news_volume_ma
FROM ({PRICE_FEATURES}) LEFT JOIN ({SENTIMENT_FEATURES}) ON trade_date = news_date
"""

SESSION_SENTIMENT = f"""
WITH spans AS (
    SELECT ticker, trade_date, coalesce(lag(trade_date) OVER timeline, trade_date - 1) AS previous
    FROM ({TRADED_BARS}) {TIMELINE_WINDOW}
),
days AS (SELECT news_date, count(*) AS n, sum(sentiment_score) AS total FROM ({HEADLINE_SCORES}) GROUP BY ALL)
SELECT ticker, trade_date, (trade_date - previous)::INT AS n_days, coalesce(sum(n), 0)::BIGINT AS news_volume,
    coalesce(sum(total) / sum(n), 0) AS sentiment_score
FROM spans LEFT JOIN days ON news_date > previous AND news_date <= trade_date GROUP BY ALL
"""

ASSET_NEWS_SENTIMENT = f"""
WITH tokens AS (
    SELECT headline_id, unnest(regexp_extract_all(folded, '[a-z0-9]+')) AS token FROM ({PARSED_HEADLINES})
),
names AS (SELECT DISTINCT ticker, {_ascii_lower("asset_name")} AS token FROM assets),
mentions AS (SELECT DISTINCT headline_id, ticker FROM tokens JOIN names USING (token))
SELECT ticker, news_date, count(*) AS n_mentions, {LABEL_COUNTS}, avg(sentiment_score) AS mean_score
FROM mentions JOIN ({_scores_sql(PARSED_HEADLINES)}) USING (headline_id)
WHERE news_date IS NOT NULL GROUP BY ALL
"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH bars AS (
    SELECT ticker, trade_date, row_number() OVER timeline AS bar_no,
        ln(close_price / lag(close_price) OVER timeline) AS y
    FROM ({TRADED_BARS}) {TIMELINE_WINDOW}
),
asked AS (
    SELECT ticker, bar_no, daily_sentiment_score AS x, unnest(range(6))::INT AS horizon
    FROM bars JOIN ({SENTIMENT_FEATURES}) ON trade_date = news_date
)
SELECT asked.ticker, horizon, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM asked JOIN bars ON bars.ticker = asked.ticker AND bars.bar_no = asked.bar_no + horizon
WHERE y IS NOT NULL GROUP BY ALL
"""

SCORER_AGREEMENT = f"""
WITH verdicts AS (
    SELECT DISTINCT headline_id, reviewer, lower(trim(sentiment_label, ' ')) AS reviewer_label FROM headline_labels
),
judged AS (
    SELECT reviewer_label, sentiment_label AS scorer_label, confidence
    FROM verdicts JOIN ({HEADLINE_SCORES}) USING (headline_id)
),
cells AS (
    SELECT *, unnest(['positive', 'negative', 'neutral']) AS scorer_label
    FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS reviewer_label)
)
SELECT reviewer_label, scorer_label, count(confidence) AS n_verdicts,
    n_verdicts / nullif(sum(n_verdicts) OVER (PARTITION BY reviewer_label), 0) AS label_share,
    avg(confidence) AS mean_confidence
FROM cells LEFT JOIN judged USING (reviewer_label, scorer_label) GROUP BY reviewer_label, scorer_label
"""
