"""Extract finance headlines from a general news feed."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from marketloom.errors import NoMatchingHeadlinesError
from marketloom.functions.dates import parse_publish_date
from marketloom.functions.text import contains_keyword
from marketloom.functions.windows import ordered_market_window, expanding_frame
from marketloom.operators.ordering import number_rows

# Companies, indices and topics used to identify finance headlines.
FINANCE_KEYWORDS = (
    "Reliance",
    "TCS",
    "HDFC",
    "Infosys",
    "ICICI",
    "SBI",
    "Adani",
    "Nifty",
    "Sensex",
    "Bank Nifty",
    "Gold",
    "Market",
    "Economy",
    "RBI",
    "Inflation",
    "GDP",
    "Profit",
    "Loss",
)
MAX_SCORED_HEADLINES = 30_000


def parse_headlines(feed: DataFrame) -> DataFrame:
    """Convert the raw feed columns to ``news_date`` and ``title``. Invalid dates become null."""
    return feed.withColumn(
        "publish_date", parse_publish_date("publish_date")
    ).withColumnsRenamed({"publish_date": "news_date", "headline_text": "title"})


def filter_by_keywords(
    headlines: DataFrame,
    keywords: Sequence[str] = FINANCE_KEYWORDS,
    whole_word: bool = False,
) -> DataFrame:
    """Keep headlines whose title contains a keyword. Unless ``whole_word`` is set, 'turbine' matches RBI."""
    return headlines.filter(contains_keyword("title", keywords, whole_word))


def finance_headlines(
    feed: DataFrame, keywords: Sequence[str] = FINANCE_KEYWORDS
) -> DataFrame:
    """Parse the feed and return the headlines that contain a keyword."""
    return filter_by_keywords(parse_headlines(feed), keywords)


def require_matches(matches: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Raise if ``matches`` is empty, to avoid overwriting valid output. The check stops at the first match."""
    if matches.isEmpty():
        raise NoMatchingHeadlinesError(
            f"No headline contains any of the keywords: {', '.join(keywords)}"
        )
    return matches


def sort_headlines(headlines: DataFrame) -> DataFrame:
    """Sort headlines by ascending date, nulls last, and number them with ``sort_pos``."""
    return number_rows(
        headlines, [asc_nulls_last("news_date"), "headline_id"], "sort_pos"
    )


def clean_headlines(
    feed: DataFrame, keywords: Sequence[str] = FINANCE_KEYWORDS
) -> DataFrame:
    """Return the feed's finance headlines in date order. Raise ``NoMatchingHeadlinesError`` if there are none."""
    matches = require_matches(finance_headlines(feed, keywords), keywords)
    # A sort reads its input twice, first to sample range partition bounds. Persist to avoid rescanning the feed.
    cached = matches.select(
        "headline_id", "news_date", "headline_category", "title"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        return sort_headlines(cached)
    finally:
        cached.unpersist()


def get_latest_headlines(
    headlines: DataFrame, limit: int = MAX_SCORED_HEADLINES
) -> DataFrame:
    """Return the latest ``limit`` headlines, ranked newest first by ``recency_rank``. Null dates rank as newest.

    Cumulative daily counts identify the days needed to reach the limit, so only those days are sorted.
    """
    newest_first = desc_nulls_first("news_date")
    n_newer = F.sum("count").over(
        expanding_frame(ordered_market_window(newest_first))
    ) - col("count")
    candidate_days = (
        headlines.groupBy("news_date")
        .count()
        .select(col("news_date").alias("_day"), n_newer.alias("_newer"))
        .filter(col("_newer") < limit)
    )
    recent = headlines.join(
        broadcast(candidate_days), col("news_date").eqNullSafe(col("_day")), "left_semi"
    )
    ranked = number_rows(recent, [newest_first, desc("headline_id")], "recency_rank")
    return ranked.filter(col("recency_rank") <= limit).withColumn(
        "recency_rank", col("recency_rank").cast("int")
    )


def count_keyword_hits(
    headlines: DataFrame, keywords: Sequence[str] = FINANCE_KEYWORDS
) -> DataFrame:
    """Count the headlines that match each keyword as a substring, as a whole word, and as their only keyword."""
    keywords = list(dict.fromkeys(keywords))
    match_exprs = [
        when(
            contains_keyword("title", [keyword]),
            struct(
                lit(keyword).alias("keyword"),
                contains_keyword("title", [keyword], True).alias("whole"),
            ),
        )
        for keyword in keywords
    ]
    counts = (
        filter_by_keywords(headlines, keywords)
        .select(array_compact(array(*match_exprs)).alias("hits"))
        .select((size("hits") == 1).alias("sole"), inline_outer("hits"))
        .groupBy("keyword")
        .agg(
            count("*").alias("n_matches"),
            count_if("whole").alias("n_whole_word"),
            count_if("sole").alias("n_sole"),
        )
    )
    all_keywords = headlines.sparkSession.tvf.explode(lit(keywords)).toDF("keyword")
    return all_keywords.join(broadcast(counts), "keyword", "left").fillna(0)
