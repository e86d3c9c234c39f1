"""Streaming jobs that score headlines and aggregate their sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_diff

from marketloom.cluster import get_job_output_dir
from marketloom.functions.dates import utc_date
from marketloom.operators.headlines import finance_headlines
from marketloom.operators.scoring import Scorer, WordScorer, score_headlines
from marketloom.sources.tables import read_input, scan_optional, write_table
from marketloom.stores.sentiment import DailySentiment
from marketloom.streaming.base import Stream


class _HeadlineStream(Stream):
    feeds = ("headlines",)

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self._scorer = scorer


class ScoreStream(_HeadlineStream):
    """Appends scores for incoming finance headlines. Each batch writes its own partition, overwritten on replay."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days_late = date_diff(utc_date("received_at"), "news_date").alias("days_late")
        headlines = finance_headlines(batch_df).select(
            "headline_id", "news_date", days_late, "title"
        )
        write_table(
            score_headlines(headlines, self._scorer),
            f"{self.folder}/scores/batch_no={batch_id}",
        )

    def result(self) -> DataFrame:
        schema = (
            "headline_id bigint, news_date date, sentiment_label string, confidence double, "
            "sentiment_score double, days_late int"
        )
        return scan_optional(self.spark, f"{self.folder}/scores", schema).drop(
            "batch_no"
        )


class DailySentimentStream(_HeadlineStream):
    """Incrementally aggregates headline sentiment by news date, with no cutoff for late data."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder, scorer)
        self._days = DailySentiment(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.add(finance_headlines(batch_df), self._scorer)

    def result(self) -> DataFrame:
        return self._days.table.read().drop("n_batches")


def stream_score_headlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Filter and score headlines as they arrive, appending each to the stored scores exactly once."""
    scorer = WordScorer(read_input(spark, data_dir, "scorer_weights"))
    return ScoreStream(
        spark, get_job_output_dir(spark, out_dir, "score-stream"), scorer
    ).run(data_dir, inbox, every)


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily market sentiment from incoming headlines, including late arrivals."""
    scorer = WordScorer(read_input(spark, data_dir, "scorer_weights"))
    stream = DailySentimentStream(
        spark, get_job_output_dir(spark, out_dir, "sentiment-stream"), scorer
    )
    return stream.run(data_dir, inbox, every)
