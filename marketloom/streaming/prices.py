"""Streaming jobs that ingest price files and bars and compute indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from marketloom.cluster import get_job_output_dir
from marketloom.operators import bars
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.indicators import get_latest_indicators
from marketloom.operators.ordering import get_latest_records
from marketloom.plans.inputs import Inputs
from marketloom.sources import price_files
from marketloom.sources.drop_folder import read_lines, unpack_files
from marketloom.sources.schemas import BARS
from marketloom.sources.sharded import ShardedTable
from marketloom.sources.tables import read_input
from marketloom.stores.prices import BarLog, get_earliest_change_dates
from marketloom.streaming.base import Stream


class PriceFileStream(Stream):
    """Loads each CSV file that lands in ``<inbox>/stocks``. Deduplicates bars, keeping the one from the latest file."""

    feeds = ("landed_files",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._bars = ShardedTable(
            spark,
            f"{folder}/file_bars",
            f"{BARS}, n_lines int, batch_no bigint",
            BAR_KEY,
        )
        self._watched: str | None = None

    def arrivals(self, inbox: str, options: dict[str, object]) -> DataFrame:
        self._watched = f"{inbox}/stocks"
        return read_lines(self.spark.readStream.options(**options), self._watched)

    def deliver(
        self, files_df: DataFrame, inbox: str, feed: str, delivery_id: int
    ) -> None:
        unpack_files(files_df, inbox, "stocks")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to broadcast: there is one layout per file, and the number of files per batch is capped.
        layouts = broadcast(price_files.arrived_layouts(batch_df, self._watched))
        daily_bars = price_files.last_line_per_day(
            price_files.parse_arrived_lines(batch_df, layouts)
        )
        self._bars.append(
            daily_bars.withColumn("batch_no", lit(batch_id).cast("bigint")),
            self._latest,
        )

    def result(self) -> DataFrame:
        return self._latest(self._bars.read()).drop("batch_no")

    @staticmethod
    def _latest(bars_df: DataFrame) -> DataFrame:
        return get_latest_records(bars_df, BAR_KEY, "batch_no")


class IngestStream(Stream):
    """Upserts bars into the adjusted price history of the listed assets. An older fetch never replaces a newer one."""

    feeds = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str, assets: DataFrame):
        super().__init__(spark, folder)
        self._assets = assets
        schema = f"{BARS}, fetched_at timestamp"
        self._history = ShardedTable(
            spark, f"{folder}/price_history", schema, BAR_KEY, "trade_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.merge(
            bars.ingest_bars(batch_df.drop("feed"), self._assets), bars.current_bars
        )

    def result(self) -> DataFrame:
        return self._history.read()


class IndicatorStream(Stream):
    """Maintains one row of latest indicators per asset, updating only the assets in each batch."""

    feeds = ("price_bars",)

    def __init__(
        self, spark: SparkSession, folder: str, without_volume: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._bars = BarLog(spark, f"{folder}/bars", without_volume)
        schema = (
            "ticker string, n_traded bigint, last_date date, close_price double, log_returns double, "
            "sma_50 double, sma_200 double, volatility_20d double, rsi double"
        )
        self._latest = ShardedTable(spark, f"{folder}/latest_indicators", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bars.add(batch_df)
        indicators, start_dates = self._bars.recompute(
            get_earliest_change_dates(batch_df)
        )
        self._latest.replace(
            start_dates.select("ticker"), get_latest_indicators(indicators)
        )

    def result(self) -> DataFrame:
        return self._latest.read()


def stream_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the drop folder and load each arriving price file into the stored bars exactly once."""
    return PriceFileStream(
        spark, get_job_output_dir(spark, out_dir, "file-stream")
    ).run(data_dir, inbox, every)


def stream_ingest_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of new, duplicate and corrected bars into the adjusted price history."""
    stream = IngestStream(
        spark,
        get_job_output_dir(spark, out_dir, "ingest-stream"),
        read_input(spark, data_dir, "assets"),
    )
    return stream.run(data_dir, inbox, every)


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each asset's latest indicators, handling late and corrected historical bars."""
    folder = get_job_output_dir(spark, out_dir, "indicator-stream")
    return IndicatorStream(spark, folder, Inputs(spark, data_dir).without_volume()).run(
        data_dir, inbox, every
    )
