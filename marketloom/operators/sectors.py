"""Sector-specific indicators and asset performance relative to sector peers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lag,
    lit,
    nullif,
    regr_count,
    regr_slope,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from marketloom.functions.numeric import log_ratio
from marketloom.functions.tickers import FINANCIAL_MARKERS, has_marker, is_etf
from marketloom.functions.windows import ordered_asset_window, rolling_aggregate
from marketloom.operators.assets import deduplicate_assets
from marketloom.operators.bars import BAR_KEY
from marketloom.operators.indicators import (
    drop_warmup,
    log_returns,
    momentum,
    rolling_volatility,
    sma,
    with_indicators,
)
from marketloom.operators.macro import MACRO_SERIES, join_macro

SECTORS = (
    "auto",
    "diversified",
    "energy",
    "financial",
    "fund",
    "metals",
    "pharma",
    "software",
)
# Ticker substrings used to infer a company's sector; the first matching sector takes precedence.
SECTOR_KEYWORDS = {
    "auto": ("AUTO", "MOTOR", "MOTOCO", "MARUTI", "EICHER", "M&M"),
    "pharma": ("PHARM", "CIPLA", "DRREDDY", "DIVISLAB", "LUPIN", "BIOCON"),
    "financial": FINANCIAL_MARKERS,
}
MONTH, QUARTER = 20, 60
BETA_DAYS = 50
# An absolute overnight log return above this is treated as news, such as a trial result, approval or inspection.
NEWS_GAP_THRESHOLD = 0.02


def with_listed_sector(
    rows: DataFrame, assets: DataFrame, asset_sectors: DataFrame
) -> DataFrame:
    """Add ``asset_class`` and the ``listed_sector`` as of ``trade_date``; null if missing from the lookup tables.

    Assets rarely change sector, so each asset's history is joined as an array to avoid an as-of join.
    """
    normalized_name = nullif(
        translate(trim("sector_name"), ascii_uppercase, ascii_lowercase), lit("")
    )
    sector_history = sort_array(
        collect_set(struct("valid_from", normalized_name.alias("sector"))), asc=False
    )
    effective_sector = get(
        F.filter("_moves", lambda change: change["valid_from"] <= col("trade_date")), 0
    )["sector"]
    return (
        rows.join(deduplicate_assets(assets), "ticker", "left")
        .join(
            asset_sectors.groupBy("ticker").agg(sector_history.alias("_moves")),
            "ticker",
            "left",
        )
        .select(*rows.columns, "asset_class", effective_sector.alias("listed_sector"))
    )


def compute_sector_features(
    traded_bars: DataFrame,
    quotes: DataFrame,
    assets: DataFrame,
    asset_sectors: DataFrame,
) -> DataFrame:
    """Compute sector features per feature row. ``sector_name`` is that day's listed sector, else 'fund' or 'unknown'.

    Auto companies get momentum and beta to oil; pharma companies get volatility and beta to the exchange rate.
    Windows span all traded bars, regardless of sector changes, and must be full with no missing values.
    """
    window = ordered_asset_window()

    def rolling_beta(series: str) -> Column:
        frame = window.rowsBetween(1 - BETA_DAYS, Window.currentRow)
        is_full_window = regr_count("log_returns", series).over(frame) == BETA_DAYS
        return when(is_full_window, regr_slope("log_returns", series).over(frame))

    macro_returns = {
        series: log_ratio(series, lag(series).over(window)) for series in MACRO_SERIES
    }
    rows = with_indicators(join_macro(traded_bars, quotes).withColumns(macro_returns))
    rows = rolling_volatility(momentum(rows, [MONTH]), [BETA_DAYS])
    rows = drop_warmup(
        rows.withColumns(
            {f"{series}_beta": rolling_beta(series) for series in MACRO_SERIES}
        )
    )
    sector = coalesce(
        "listed_sector", when(col("asset_class") == "etf", "fund").otherwise("unknown")
    )
    sector_by_feature = {
        "momentum_20": "auto",
        "brent_beta": "auto",
        "volatility_50d": "pharma",
        "usd_inr_beta": "pharma",
    }
    return with_listed_sector(rows, assets, asset_sectors).select(
        *BAR_KEY,
        sector.alias("sector_name"),
        *("close_price", "sma_20", "yield_curve_proxy"),
        *(
            when(sector == feature_sector, col(name)).alias(name)
            for name, feature_sector in sector_by_feature.items()
        ),
    )


def with_sector(
    rows: DataFrame, assets: DataFrame, asset_sectors: DataFrame
) -> DataFrame:
    """Add ``sector``, the asset's peer group on ``trade_date``.

    If the listed sector does not map to one of ``SECTORS``, fall back to 'fund' when the asset class or ticker
    indicates an ETF, then to a ``SECTOR_KEYWORDS`` match, then to 'other'.
    """
    listed_sector = col("listed_sector")
    sector = when(listed_sector == "banking", "financial").when(
        listed_sector.isin(*SECTORS), listed_sector
    )
    sector = sector.when((col("asset_class") == "etf") | is_etf(), "fund")
    for inferred_sector, keywords in SECTOR_KEYWORDS.items():
        sector = sector.when(has_marker("ticker", keywords), inferred_sector)
    enriched_rows = with_listed_sector(rows, assets, asset_sectors)
    return enriched_rows.select(
        *rows.columns, sector.otherwise("other").alias("sector")
    )


def compute_sector_peer_indicators(
    traded_bars: DataFrame, assets: DataFrame, asset_sectors: DataFrame
) -> DataFrame:
    """Compute peer and sector indicators per traded bar. Each is null outside its sector and until its window is full.

    - All sectors: ``peer_return``, the mean return of the sector's other assets that day, and
      ``relative_strength_20``, the asset's cumulative excess return over its peers for a month.
    - Auto (cyclical, driven by monthly sales figures): ``cycle_momentum_60``, the return over a quarter;
      ``drawdown_60``, the decline from the quarter's peak; ``volume_surge_20``, volume divided by its rolling mean.
    - Pharma (sensitive to after-hours regulatory decisions): ``overnight_gap``, the close-to-open log return;
      ``news_gaps_60``, the number of large gaps in a quarter; ``downside_volatility_20``.
    - Financial: ``yield_curve_proxy``, the ratio of the 200-day to the 50-day moving average.
    - Funds: ``tracking_error_20``, the standard deviation of the excess return over other funds.
    """
    window = ordered_asset_window()
    close = col("close_price")
    asset_return = col("log_returns")
    excess_return = col("_excess")
    bars = with_sector(log_returns(traded_bars), assets, asset_sectors)
    # One row per sector and calendar day, so small enough to broadcast.
    daily_sector_totals = bars.groupBy("sector", "trade_date").agg(
        F.sum(asset_return).alias("_total"), count(asset_return).alias("_members")
    )
    peer_return = try_divide(
        col("_total") - coalesce(asset_return, lit(0.0)),
        col("_members") - asset_return.isNotNull().cast("int"),
    )
    bars = bars.join(
        broadcast(daily_sector_totals), ["sector", "trade_date"]
    ).withColumns(
        {
            "peer_return": peer_return,
            "_excess": asset_return - peer_return,
            "_gap": log_ratio("open_price", lag(close).over(window)),
        }
    )
    squared_downside = when(asset_return >= 0, 0.0).otherwise(
        asset_return * asset_return
    )
    indicators_by_sector = {
        "auto": {
            "cycle_momentum_60": try_divide(close, lag(close, QUARTER).over(window))
            - 1,
            "drawdown_60": try_divide(
                close, rolling_aggregate(F.max, close, QUARTER, window)
            )
            - 1,
            "volume_surge_20": try_divide(
                "volume", rolling_aggregate(avg, "volume", MONTH, window)
            ),
        },
        "pharma": {
            "overnight_gap": col("_gap"),
            "news_gaps_60": rolling_aggregate(
                F.sum, (F.abs("_gap") > NEWS_GAP_THRESHOLD).cast("int"), QUARTER, window
            ),
            "downside_volatility_20": sqrt(
                rolling_aggregate(avg, squared_downside, MONTH, window)
            ),
        },
        "financial": {"yield_curve_proxy": try_divide("sma_200", "sma_50")},
        "fund": {
            "tracking_error_20": rolling_aggregate(
                stddev_samp, excess_return, MONTH, window
            )
        },
    }
    return sma(bars, (50, 200)).select(
        *BAR_KEY,
        "sector",
        close,
        asset_return,
        "peer_return",
        rolling_aggregate(F.sum, excess_return, MONTH, window).alias(
            "relative_strength_20"
        ),
        *(
            when(col("sector") == sector, indicator).alias(name)
            for sector, indicators in indicators_by_sector.items()
            for name, indicator in indicators.items()
        ),
    )
