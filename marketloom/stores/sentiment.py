"""Daily sentiment storage that ingests new and late-arriving headlines without rescoring existing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, isnotnull, lit, size

from marketloom.cluster import materialize
from marketloom.operators.scoring import Scorer, score_headlines
from marketloom.operators.sentiment import daily_sentiment_stats
from marketloom.sources.sharded import ShardedTable

SCORES_SCHEMA = "headline_id bigint, news_date date, sentiment_label string, sentiment_score double, batch_no int"
DAILY_SCHEMA = (
    "news_date date, daily_sentiment_score double, sentiment_volatility double, news_volume bigint, "
    "n_positive bigint, n_negative bigint, n_batches int"
)


class DailySentiment:
    """Per-headline scores and one aggregate row per news date; ``n_batches`` counts a date's contributing batches.

    Headlines are deduplicated by id and date, both within and across batches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._scores = ShardedTable(
            spark,
            f"{base_dir}/headline_scores",
            SCORES_SCHEMA,
            ["headline_id"],
            "news_date",
        )
        self.table = ShardedTable(
            spark,
            f"{base_dir}/sentiment_by_day",
            DAILY_SCHEMA,
            ["news_date"],
            "news_date",
        )

    def add(self, headlines: DataFrame, scorer: Scorer) -> None:
        """Score new parsed headlines and recompute the batch's dates. After a failure, retry with the same batch."""
        valid_df = headlines.filter(isnotnull("news_date")).select(
            "headline_id", "news_date", "title"
        )
        batch = materialize(valid_df.dropDuplicates(["headline_id", "news_date"]))
        dates = batch.select("news_date").distinct()
        unscored = batch.join(
            self._scores.read_periods(dates), ["headline_id", "news_date"], "left_anti"
        )
        self._scores.append(
            score_headlines(unscored, scorer).withColumn(
                "batch_no", lit(self._scores.version)
            )
        )
        scores = self._scores.read_periods(dates).join(
            broadcast(dates), "news_date", "left_semi"
        )
        self.table.replace(
            dates,
            daily_sentiment_stats(
                scores, size(collect_set("batch_no")).alias("n_batches")
            ),
        )
