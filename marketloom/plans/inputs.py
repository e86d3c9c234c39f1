"""Input loading and preprocessing shared across jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.cluster import (
    get_job_output_dir,
    materialize,
    partition_by_asset,
    task_count_for_size,
)
from marketloom.operators import (
    bars,
    dataset,
    evaluation,
    headlines,
    indicators,
    sentiment,
    sequences,
)
from marketloom.operators.assets import get_distinct_tickers
from marketloom.operators.headlines import FINANCE_KEYWORDS
from marketloom.operators.macro import join_macro
from marketloom.operators.ordering import union_batches
from marketloom.operators.scoring import Scorer, WordScorer, score_headlines
from marketloom.sources.feature_files import scan_daily_sentiment
from marketloom.sources.filesystem import absolute_uri, size_in_bytes
from marketloom.sources.tables import (
    empty_table,
    has_input,
    input_path,
    read_input,
    scan,
    scan_optional,
)

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 << 20
WITHOUT_VOLUME = "tickers_without_volume"


@dataclass(frozen=True)
class Inputs:
    """Loader for the tables in an input directory and the common datasets derived from them.

    Features and daily sentiment are computed from the raw tables unless ``features_path`` and
    ``sentiment_path`` point to precomputed data; the sentiment may be a CSV file. ``exchange_rate`` adds
    ``usd_inr`` to the features, and therefore to the model inputs. ``only_tickers`` filters every scan of
    per-asset data to those tickers.
    """

    spark: SparkSession
    data_dir: str
    features_path: str | None = None
    sentiment_path: str | None = None
    exchange_rate: bool = False
    only_tickers: Sequence[str] | None = None

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter to ``only_tickers``, if set. A DataFrame without a ticker column is returned unchanged."""
        if self.only_tickers is None or "ticker" not in df.columns:
            return df
        return df.filter(col("ticker").isin(list(self.only_tickers)))

    def table(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table. A missing ``optional`` table yields an empty DataFrame."""
        return self.chosen(read_input(self.spark, self.data_dir, name, optional))

    def folder_for_tables(self, out_dir: str | None, job_name: str) -> str:
        """Resolve the output directory for a job whose outputs share input table names and must not overwrite them."""
        if out_dir and absolute_uri(self.spark, out_dir) == absolute_uri(
            self.spark, self.data_dir
        ):
            raise ValueError(
                "This job would overwrite its input; give an output folder apart from it"
            )
        return get_job_output_dir(self.spark, out_dir, job_name)

    def tickers(self) -> DataFrame:
        """Return the distinct tickers that have price data."""
        return get_distinct_tickers(self.table("price_bars"))

    def traded_bars(self) -> DataFrame:
        """Return the most recently fetched bar for each day on which an asset traded."""
        return self.traded_days(self.table("price_bars"))

    def traded_days(self, price_history: DataFrame) -> DataFrame:
        """Return the traded bars from any price history of this directory's assets, such as adjusted prices."""
        return bars.traded_bars(
            price_history, self.bytes_of_bars(), self.without_volume()
        )

    def bytes_of_bars(self) -> int:
        """Estimate the scan size of the price bars in bytes, which determines the task count."""
        return self._bytes_of(input_path(self.data_dir, "price_bars"))

    def without_volume(self) -> DataFrame | None:
        """Read the tickers whose source reports no volume, or return None if that table is missing."""
        if has_input(self.spark, self.data_dir, WITHOUT_VOLUME):
            return scan(
                self.spark, input_path(self.data_dir, WITHOUT_VOLUME), "ticker string"
            )
        return None

    def features(self) -> DataFrame:
        """Load or compute the price features of the traded bars, joining the exchange rate if enabled."""
        features = (
            self._stored_features()
            if self.features_path
            else indicators.compute_price_features(self.traded_bars())
        )
        return (
            join_macro(features, self.table("macro_quotes"), ["usd_inr"])
            if self.exchange_rate
            else features
        )

    def finance_headlines(
        self, keywords: Sequence[str] = FINANCE_KEYWORDS
    ) -> DataFrame:
        """Return the parsed headlines that contain any of the keywords."""
        return headlines.finance_headlines(self.table("headlines"), keywords)

    def bytes_of_headlines(self) -> int:
        """Return the on-disk size of the headlines table in bytes, which determines the task count."""
        return size_in_bytes(self.spark, input_path(self.data_dir, "headlines"))

    def use_all_cores(self, titles: DataFrame) -> DataFrame:
        """Repartition headlines into size-bounded partitions if the scan has too few tasks to use all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        stored_bytes = self.bytes_of_headlines()
        needs_repartition = stored_bytes < num_cores * ROW_GROUP_BYTES
        return (
            titles.repartition(
                task_count_for_size(stored_bytes, num_cores), "headline_id"
            )
            if needs_repartition
            else titles
        )

    def scorer(self) -> Scorer:
        """Create the default sentiment scorer from the pretrained word weights."""
        return WordScorer(self.table("scorer_weights"))

    def scores(
        self, parsed_headlines: DataFrame | None = None, scorer: Scorer | None = None
    ) -> DataFrame:
        """Score the sentiment of ``parsed_headlines``, defaulting to all finance headlines."""
        titles = (
            self.finance_headlines() if parsed_headlines is None else parsed_headlines
        ).select("headline_id", "news_date", "title")
        return score_headlines(self.use_all_cores(titles), scorer or self.scorer())

    def sentiment(self) -> DataFrame:
        """Return the six daily sentiment features."""
        return self._per_day(sentiment.sentiment_features)

    def causal_sentiment(self) -> DataFrame:
        """Compute point-in-time sentiment features using only the data available at the end of each day."""
        on_time_headlines = sentiment.drop_late_headlines(self.finance_headlines())
        return sentiment.sentiment_features(
            self.scores(on_time_headlines), backfill=False
        )

    def daily_news(self) -> DataFrame:
        """Materialize the two daily sentiment features used as model inputs, to avoid recomputing them."""
        return materialize(
            self._per_day(sentiment.daily_sentiment_stats).select(
                "news_date", *dataset.NEWS_INPUTS
            )
        )

    def training_rows(self) -> DataFrame:
        """Return the model inputs and target for each usable day, with a chronological train/test split."""
        return dataset.training_rows(self.features(), self.daily_news())

    def sequence_rows(self) -> DataFrame:
        """Return the scaled training rows, each annotated with the sequence it anchors."""
        return sequences.sequence_rows(self.training_rows())

    def ensemble_prices(self) -> DataFrame:
        """Return the logged ensemble forecasts joined with the actual prices."""
        return evaluation.compute_ensemble_prices(
            self.table("forecast_log"), self.traded_bars()
        )

    def _per_day(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Load or aggregate daily sentiment. News is optional for forecasting, so a missing table yields no rows."""
        if self.sentiment_path and self.sentiment_path.lower().endswith(".csv"):
            csv_sentiment = scan_daily_sentiment(self.spark, self.sentiment_path)
            return union_batches(
                empty_table(self.spark, sentiment.SENTIMENT_SCHEMA), csv_sentiment
            )
        if self.sentiment_path:
            return scan_optional(
                self.spark, self.sentiment_path, sentiment.SENTIMENT_SCHEMA
            )
        if not has_input(self.spark, self.data_dir, "headlines"):
            return empty_table(self.spark, sentiment.SENTIMENT_SCHEMA)
        return aggregate_fn(self.scores())

    def _stored_features(self) -> DataFrame:
        features = self.chosen(
            scan(self.spark, self.features_path, indicators.FEATURE_SCHEMA)
        )
        return partition_by_asset(features, self._bytes_of(self.features_path))

    def _bytes_of(self, path: str) -> int:
        """Estimate a table's scan size in bytes, treating it as negligible when ``only_tickers`` is set."""
        return size_in_bytes(self.spark, path) if self.only_tickers is None else 0
