"""Build the asset universe and reconcile it with the price data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    md5,
    when,
)

from marketloom.functions.tickers import is_etf, is_financial
from marketloom.operators.ordering import last_rows, number_rows, union_batches


def create_tickers_df(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a sequence of tickers."""
    return spark.tvf.explode(lit(list(tickers)).cast("array<string>")).toDF("ticker")


def build_asset_universe(stocks: DataFrame, etfs: DataFrame) -> DataFrame:
    """Union the curated stock and ETF lists into an ``assets`` table with null names, keeping duplicates."""
    tickers_by_class = {"stock": stocks, "etf": etfs}
    return _with_null_asset_name(
        union_batches(
            *(
                df.withColumn("asset_class", lit(asset_class))
                for asset_class, df in tickers_by_class.items()
            )
        )
    )


def infer_assets_from_tickers(bars: DataFrame) -> DataFrame:
    """Infer an ``assets`` table with null names from ``bars``, for use when no asset lists are provided."""
    return _with_null_asset_name(
        get_distinct_tickers(bars).withColumn(
            "asset_class", when(is_etf(), "etf").otherwise("stock")
        )
    )


def _with_null_asset_name(assets: DataFrame) -> DataFrame:
    return assets.withColumn("asset_name", lit(None).cast("string"))


def deduplicate_assets(assets: DataFrame) -> DataFrame:
    """Return one row per ticker. A ticker listed as both a stock and an ETF is classified as an ETF."""
    asset_class = when(bool_or(col("asset_class") == "etf"), "etf").otherwise("stock")
    return assets.groupBy("ticker").agg(asset_class.alias("asset_class"))


def with_asset_flags(df: DataFrame) -> DataFrame:
    """Add the ``is_etf`` and ``is_financial`` flags, derived from the ticker."""
    return df.withColumns({"is_etf": is_etf(), "is_financial": is_financial()})


def get_distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``df``."""
    return df.select("ticker").distinct()


def find_missing_tickers(source: DataFrame, results: DataFrame) -> DataFrame:
    """Return the tickers in ``source`` that are missing from ``results``."""
    return get_distinct_tickers(source).join(
        get_distinct_tickers(results), "ticker", "left_anti"
    )


def list_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``bars``, numbered by ``list_pos`` in binary sort order."""
    return number_rows(get_distinct_tickers(bars), ["ticker"], "list_pos")


def sample_asset_tail(df: DataFrame, seed: int, n_rows: int) -> DataFrame:
    """Sample one asset with more than ``n_rows`` rows and return its last ``n_rows`` rows.

    Sampling uses a hash of the seed and ticker, so it is independent of partitioning and row order.
    """
    candidates = df.groupBy("ticker").count().filter(col("count") > n_rows)
    sampled_ticker = candidates.orderBy(md5(concat(lit(str(seed)), "ticker"))).limit(1)
    return last_rows(
        df.join(broadcast(sampled_ticker), "ticker", "left_semi"), n_rows
    ).drop("rows_back")


def get_ingest_status(assets: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each listed asset's status ('loaded' or 'failed'), bar count and date range."""
    coverage = bars.groupBy("ticker").agg(
        count_distinct("trade_date").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    status = when(isnull("first_date"), "failed").otherwise("loaded")
    return (
        deduplicate_assets(assets)
        .join(coverage, "ticker", "left")
        .select(
            "ticker",
            "asset_class",
            status.alias("status"),
            "n_bars",
            "first_date",
            "last_date",
        )
        .fillna({"n_bars": 0})
    )


def build_asset_catalog(assets: DataFrame, bars: DataFrame) -> DataFrame:
    """Return all known tickers with flags; ``class_mismatch`` is true if the inferred and listed classes differ."""
    mismatch = col("is_etf") != (col("asset_class") == "etf")
    return with_asset_flags(
        deduplicate_assets(assets).join(list_tickers(bars), "ticker", "full")
    ).select(
        "ticker",
        col("asset_class").alias("listed_class"),
        isnotnull("list_pos").alias("has_bars"),
        "is_etf",
        "is_financial",
        coalesce(mismatch, lit(False)).alias("class_mismatch"),
        "list_pos",
    )
