"""Jobs that ingest, validate and enrich daily price bars."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from marketloom.cluster import get_job_output_dir, materialize, shuffles_sized_for
from marketloom.operators import assets, bars, breadth, indicators, macro, sectors
from marketloom.operators.bars import BAR_KEY, HISTORY_START, PRICES
from marketloom.operators.ordering import last_rows
from marketloom.operators.pages import N_CANDLES
from marketloom.plans.inputs import Inputs
from marketloom.sources.schemas import BARS
from marketloom.sources.sharded import ShardedTable
from marketloom.sources.tables import write_report, write_table

log = logging.getLogger(__name__)


def ingest_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the downloaded bars of listed assets into a dividend-adjusted price history.

    Loads bars from ``start`` (inclusive) to ``run_date`` (exclusive, default today). Only assets with incoming rows
    are overwritten, so a failed download preserves the asset's history and is reported in ``failed_assets``.
    """
    inputs = Inputs(spark, data_dir)
    job_dir = get_job_output_dir(spark, out_dir, "ingest")
    assets_df = inputs.table("assets")
    raw_bars_df = inputs.table("price_bars")
    run_date = run_date or date.today()
    loaded_df = bars.filter_listed_bars(
        assets.get_distinct_tickers(
            bars.filter_by_date_range(raw_bars_df, start, run_date)
        ),
        assets_df,
    )
    history = ShardedTable(spark, f"{job_dir}/price_history", BARS, BAR_KEY)
    history.replace(
        loaded_df, bars.ingest_bars(raw_bars_df, assets_df, start, run_date)
    )
    write_report(
        assets.find_missing_tickers(assets_df, loaded_df),
        f"{job_dir}/failed_assets",
        "Listed assets without bars",
    )
    return history.read()


def ingest_status(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    run_date: date | None = None,
) -> DataFrame:
    """Return the ingestion status and date range of each listed asset."""
    inputs = Inputs(spark, data_dir)
    raw_bars_df = bars.filter_by_date_range(
        inputs.table("price_bars"), start, run_date or date.today()
    )
    status_df = materialize(
        assets.get_ingest_status(inputs.table("assets"), raw_bars_df)
    )
    log.info(
        "Loaded %d of %d listed assets",
        *status_df.agg(F.count("first_date"), F.count("*")).first(),
    )
    return status_df


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known assets with their flags, marking mismatches between ticker-derived and listed asset class."""
    inputs = Inputs(spark, data_dir)
    return assets.build_asset_catalog(
        inputs.table("assets"), inputs.table("price_bars")
    )


def validate_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the current bars into valid and quarantined tables, and return one row per defect."""
    inputs = Inputs(spark, data_dir)
    job_dir = get_job_output_dir(spark, out_dir, "validation")
    current_df = bars.current_bars(inputs.table("price_bars"))
    checked_df = materialize(
        bars.with_defects(current_df, inputs.table("assets"), inputs.without_volume())
    )
    is_valid = size("defects") == 0
    write_table(checked_df.filter(is_valid).drop("defects"), f"{job_dir}/sound_bars")
    quarantined_df = write_table(
        checked_df.filter(~is_valid), f"{job_dir}/quarantined_bars"
    )
    return quarantined_df.select(
        *BAR_KEY, explode("defects").alias("defect"), "fetched_at"
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each asset's history, which indicators using row-based windows would silently span."""
    inputs = Inputs(spark, data_dir)
    return bars.find_missing_sessions(
        inputs.table("price_bars"), inputs.without_volume()
    )


def price_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fifteen technical features for each asset and trading day.

    The output is plain Parquet, with all rows of an asset in the same file. It is stored separately from the raw
    bars, so a rerun does not drop additional rows for the warm-up period.
    """
    inputs = Inputs(spark, data_dir)
    job_dir = get_job_output_dir(spark, out_dir, "features")
    with shuffles_sized_for(spark, inputs.bytes_of_bars()):
        features_df = write_table(
            inputs.features().sortWithinPartitions(*BAR_KEY),
            f"{job_dir}/price_features",
        )
    missing_tickers_df = assets.find_missing_tickers(
        inputs.table("price_bars"), features_df
    )
    write_report(
        missing_tickers_df,
        f"{job_dir}/assets_without_features",
        "Assets without a feature row",
    )
    return features_df


def recent_candles(
    spark: SparkSession,
    data_dir: str,
    count: int = N_CANDLES,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest complete candles for all assets, or the given ``tickers``, to display with the forecast."""
    complete_df = indicators.filter_complete_rows(
        Inputs(spark, data_dir, only_tickers=tickers).features()
    )
    return last_rows(complete_df, count).select(*BAR_KEY, "rows_back", *PRICES)


def spot_check(
    spark: SparkSession, data_dir: str, seed: int = 42, count: int = 100
) -> DataFrame:
    """Sample one asset using ``seed`` and return its latest closes and 50-day SMAs for manual inspection."""
    closes_df = (
        Inputs(spark, data_dir).features().select(*BAR_KEY, "close_price", "sma_50")
    )
    return assets.sample_asset_tail(closes_df, seed, count)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: counts of assets advancing or above their SMA, plus summary statistics."""
    return breadth.compute_market_breadth(Inputs(spark, data_dir).features())


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's moving average convergence divergence (MACD) and signal line."""
    return indicators.macd(Inputs(spark, data_dir).traded_bars())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 20-day Bollinger Bands and flag closes outside them."""
    return indicators.bollinger_bands(Inputs(spark, data_dir).traded_bars())


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's true range and smoothed 14-day average true range (ATR)."""
    return indicators.average_true_range(Inputs(spark, data_dir).traded_bars())


def sector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features by point-in-time sector: momentum and oil beta for auto, volatility and USD/INR beta for pharma."""
    inputs = Inputs(spark, data_dir)
    assets_df = inputs.table("assets")
    sectors_df = inputs.table("asset_sectors", optional=True)
    quotes_df = inputs.table("macro_quotes", optional=True)
    return sectors.compute_sector_features(
        inputs.traded_bars(), quotes_df, assets_df, sectors_df
    )


def sector_peer_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset with its sector peers, and add cycle, news gap and tracking error indicators."""
    inputs = Inputs(spark, data_dir)
    assets_df = inputs.table("assets")
    sectors_df = inputs.table("asset_sectors", optional=True)
    return sectors.compute_sector_peer_indicators(
        inputs.traded_bars(), assets_df, sectors_df
    )


def macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the exchange rate and oil price to each traded bar, forward-filling over holidays and gaps."""
    inputs = Inputs(spark, data_dir)
    return macro.join_macro(
        inputs.traded_bars().select(*BAR_KEY, "close_price"),
        inputs.table("macro_quotes"),
    )


def macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each asset's returns to the exchange rate and oil price."""
    return macro.compute_macro_sensitivity(macro_features(spark, data_dir))
