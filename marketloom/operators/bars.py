"""Deduplicate, clean and validate raw downloads to produce one bar per asset and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    nvl2,
    row_number,
    try_divide,
    when,
)

from marketloom.cluster import partition_by_asset
from marketloom.functions.numeric import finite, positive
from marketloom.functions.windows import ordered_asset_window, ordered_market_window
from marketloom.operators.ordering import get_latest_records

BAR_KEY = ("ticker", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_COLUMNS = (*BAR_KEY, *PRICES, "volume")

HISTORY_START = date(2015, 1, 1)


def current_bars(downloads: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and day."""
    return get_latest_records(downloads, BAR_KEY, "fetched_at")


def filter_by_date_range(
    bars: DataFrame, start: date = HISTORY_START, end: date | None = None
) -> DataFrame:
    """Keep bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    bars = bars.filter(col("trade_date") >= start)
    return bars.filter(col("trade_date") < end) if end else bars


def filter_listed_bars(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep bars whose ticker has an exact match in ``assets``."""
    return bars.join(assets.select("ticker").distinct(), "ticker", "left_semi")


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace non-finite and non-positive prices with null."""
    return bars.withColumns(
        {
            name: positive(name)
            for name in (*PRICES, "adj_close")
            if name in bars.columns
        }
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale OHLC prices so that the close equals ``adj_close``, making returns dividend-adjusted.

    Bars missing either close are left unadjusted, as are all bars if there is no ``adj_close`` column.
    """
    bars = clean_prices(bars)
    if "adj_close" not in bars.columns:
        return bars
    factor = try_divide("adj_close", "close_price")
    adjusted = {name: col(name) * coalesce(factor, lit(1.0)) for name in PRICES}
    adjusted["close_price"] = nvl2(factor, "adj_close", "close_price")
    return bars.withColumns(adjusted).drop("adj_close")


def ingest_bars(
    downloads: DataFrame,
    assets: DataFrame,
    start: date = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Build the adjusted price history of the listed assets, keeping untraded days and days without prices."""
    return adjust_prices(
        filter_listed_bars(
            current_bars(filter_by_date_range(downloads, start, end)), assets
        )
    )


def mark_traded(bars: DataFrame, without_volume: DataFrame | None = None) -> DataFrame:
    """Add ``is_traded``, which is true where volume is positive, or for all rows if there is no volume column.

    Tickers in ``without_volume`` come from a source that does not report volume, so their nulls count as traded.
    """
    has_volume = col("volume") > 0 if "volume" in bars.columns else lit(True)
    if without_volume is None:
        return bars.withColumn("is_traded", has_volume & isnotnull(has_volume))
    no_volume_tickers = without_volume.select(
        "ticker", lit(True).alias("_unreported")
    ).distinct()
    is_traded = coalesce(has_volume, "_unreported", lit(False))
    return bars.join(no_volume_tickers, "ticker", "left").select(
        *bars.columns, is_traded.alias("is_traded")
    )


def traded_bars(
    bars: DataFrame, stored_bytes: int = 0, without_volume: DataFrame | None = None
) -> DataFrame:
    """Return traded bars (see ``mark_traded``) with cleaned prices. This is the input to every indicator.

    Raw downloads, identified by a ``fetched_at`` column, are first deduplicated to the latest fetch, because a
    correction may turn a traded day into an untraded one.
    """
    if "fetched_at" in bars.columns:
        bars = current_bars(bars)
    bars = mark_traded(bars, without_volume).filter("is_traded")
    bars = bars.select([name for name in BAR_COLUMNS if name in bars.columns])
    return partition_by_asset(clean_prices(bars), stored_bytes)


def mark_latest(bars: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true on each asset's last bar."""
    return bars.withColumn(
        "is_latest", isnull(lead("trade_date").over(ordered_asset_window()))
    )


def normalize_downloads(downloads: DataFrame) -> DataFrame:
    """Prepare downloads for ``merge_fetches``: set NaN and infinite prices to null and add ``first_fetched_at``."""
    prices = {name: finite(name) for name in (*PRICES, "adj_close")}
    return downloads.withColumns(prices | {"first_fetched_at": col("fetched_at")})


def merge_fetches(fetches: DataFrame) -> DataFrame:
    """Return each bar's latest values and first fetch time, regardless of input order or duplicates."""
    latest_values = [
        max_by(name, "fetched_at").alias(name)
        for name in (*PRICES, "adj_close", "volume")
    ]
    return fetches.groupBy(*BAR_KEY).agg(
        *latest_values,
        F.max("fetched_at").alias("fetched_at"),
        F.min("first_fetched_at").alias("first_fetched_at")
    )


def with_defects(
    bars: DataFrame, assets: DataFrame, without_volume: DataFrame | None = None
) -> DataFrame:
    """Add ``defects``, an array of the data quality checks each current bar fails; it is empty for valid bars."""
    has_valid_prices = array_size(array_compact(array(*map(positive, PRICES)))) == len(
        PRICES
    )
    outside_range = (least(*PRICES) < col("low_price")) | (
        greatest(*PRICES) > col("high_price")
    )
    checks = {
        "unlisted": isnull("_listed"),
        "not_traded": ~col("is_traded"),
        "bad_price": ~has_valid_prices,
        "bad_range": has_valid_prices & outside_range,
    }
    defects = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    listed_tickers = assets.select("ticker").distinct().withColumn("_listed", lit(True))
    flagged_bars = mark_traded(bars, without_volume).join(
        listed_tickers, "ticker", "left"
    )
    return flagged_bars.select(*bars.columns, defects.alias("defects"))


def find_missing_sessions(
    downloads: DataFrame, without_volume: DataFrame | None = None
) -> DataFrame:
    """Find gaps in each asset's trading history, measured in sessions (days on which any asset traded).

    ``n_untraded`` counts the missing sessions for which the asset has a bar that ``mark_traded`` flags as untraded.
    """
    daily_flags = partition_by_asset(
        mark_traded(current_bars(downloads), without_volume).select(
            *BAR_KEY, "is_traded"
        )
    )
    sessions = (
        daily_flags.filter("is_traded")
        .select("trade_date")
        .distinct()
        .withColumn(
            "session_no", row_number().over(ordered_market_window("trade_date"))
        )
    )
    window = ordered_asset_window()
    return (
        daily_flags.join(broadcast(sessions), "trade_date")
        .withColumn("bar_no", row_number().over(window))
        .filter("is_traded")
        .select(
            "ticker",
            lag("trade_date").over(window).alias("prev_date"),
            col("trade_date").alias("next_date"),
            (col("session_no") - lag("session_no").over(window) - 1).alias("n_missing"),
            (col("bar_no") - lag("bar_no").over(window) - 1).alias("n_untraded"),
        )
        .filter(col("n_missing") > 0)
    )
