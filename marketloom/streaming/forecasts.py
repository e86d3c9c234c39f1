"""Streaming jobs that generate and evaluate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from marketloom.cluster import get_job_output_dir, materialize
from marketloom.operators.evaluation import (
    FORECAST_KEY,
    compute_ensemble_prices,
    latest_issues,
    compute_monthly_errors,
)
from marketloom.operators.indicators import select_feature_rows
from marketloom.operators.models import filter_servable_models
from marketloom.operators.serving import longest_lookbacks, next_day_forecast
from marketloom.plans.inputs import Inputs
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.sharded import ShardedTable
from marketloom.stores.models import ModelSet, load_models
from marketloom.stores.prices import BarLog, TradedMonths, get_earliest_change_dates
from marketloom.streaming.base import Stream


class ForecastStream(Stream):
    """Refreshes the forecast for each asset in a batch, deleting it if the asset is no longer eligible."""

    feeds = ("price_bars",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: ModelSet,
        without_volume: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._models = materialize(filter_servable_models(models.checked()))
        self._lookbacks = materialize(longest_lookbacks(self._models))
        self._bars = BarLog(spark, f"{folder}/bars", without_volume)
        schema = (
            "ticker string, last_date date, forecast_date date, n_members int, last_close double, "
            "pred_return double, pred_price double, change_pct double"
        )
        self._forecasts = ShardedTable(spark, f"{folder}/forecasts", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bars.add(batch_df)
        changes = get_earliest_change_dates(batch_df)
        features = select_feature_rows(
            self._bars.recompute(changes.join(self._lookbacks, "ticker", "left")).rows
        )
        models = self._models.join(changes, "ticker", "left_semi")
        self._forecasts.replace(
            changes.select("ticker"), next_day_forecast(features, models)
        )

    def result(self) -> DataFrame:
        return self._forecasts.read()


class ForecastErrorStream(Stream):
    """Maintains monthly error metrics from the forecast and price bar feeds, regardless of arrival order.

    Both feeds are retained in full, because a reissued forecast, a correction or a late bar between two others
    changes pairs that were already aggregated. Each asset is rejoined from the month of its last unchanged bar.
    """

    feeds = ("forecast_log", "price_bars")

    def __init__(
        self, spark: SparkSession, folder: str, without_volume: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._bars = BarLog(spark, f"{folder}/bars", without_volume)
        self._months = TradedMonths(spark, f"{folder}/traded_months", self._bars)
        log_schema = INPUT_SCHEMAS["forecast_log"]
        self._log = ShardedTable(
            spark, f"{folder}/forecast_log", log_schema, FORECAST_KEY, "anchor_date"
        )
        schema = "ticker string, month_start date, n_forecasts bigint, n_hits bigint, mape double, mae double"
        self._errors = ShardedTable(
            spark,
            f"{folder}/monthly_errors",
            schema,
            ("ticker", "month_start"),
            "month_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df.filter(col("feed") == "forecast_log"), latest_issues)
        self._bars.add(batch_df.filter(col("feed") == "price_bars"))
        traded_bars, start_months = self._months.reopen(
            get_earliest_change_dates(batch_df, coalesce("trade_date", "anchor_date"))
        )
        prices = compute_ensemble_prices(
            self._log.read_since(start_months), traded_bars
        )
        self._errors.replace_since(start_months, compute_monthly_errors(prices))

    def result(self) -> DataFrame:
        return self._errors.read()


def stream_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh an asset's next-day forecast whenever a new or corrected bar for it arrives."""
    folder = get_job_output_dir(spark, out_dir, "forecast-stream")
    stream = ForecastStream(
        spark,
        folder,
        load_models(spark, data_dir),
        Inputs(spark, data_dir).without_volume(),
    )
    return stream.run(data_dir, inbox, every)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the forecast and price bar streams and incrementally update each asset's monthly error metrics."""
    folder = get_job_output_dir(spark, out_dir, "error-stream")
    return ForecastErrorStream(
        spark, folder, Inputs(spark, data_dir).without_volume()
    ).run(data_dir, inbox, every)
