"""Join macro series (exchange rate and oil price) to bars and measure each asset's sensitivity to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    least,
    sequence,
    when,
)

from marketloom.functions.numeric import correlation, log_ratio, positive, slope
from marketloom.functions.windows import (
    ordered_asset_window,
    ordered_market_window,
    expanding_frame,
)
from marketloom.operators.ordering import get_latest_records

MACRO_SERIES = ("usd_inr", "brent")


def build_macro_calendar(
    quotes: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Forward-fill each series' latest valid value and its date for every ``calendar_day`` in the quote date range."""
    series_quotes = quotes.filter(col("series_name").isin(*series))
    latest_quotes = get_latest_records(
        series_quotes, ["series_name", "quote_date"], "fetched_at"
    )
    daily_quotes = latest_quotes.groupBy("quote_date").agg(
        *(
            F.max(when(col("series_name") == name, positive("quote_value"))).alias(name)
            for name in series
        )
    )
    window = ordered_market_window("quote_date")
    fill_cols = {"_until": coalesce(lead("quote_date").over(window) - 1, "quote_date")}
    for name in series:
        valid_quote_date = when(isnotnull(name), col("quote_date"))
        fill_cols[name] = last(name, ignorenulls=True).over(expanding_frame(window))
        fill_cols[f"{name}_date"] = last(valid_quote_date, ignorenulls=True).over(
            expanding_frame(window)
        )
    return (
        daily_quotes.withColumns(fill_cols)
        .select(
            explode(sequence("quote_date", "_until")).alias("calendar_day"), *fill_cols
        )
        .drop("_until")
    )


def join_macro(
    df: DataFrame, quotes: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Add each series' latest value as of ``trade_date``, and its quote date as ``<series>_date``.

    Forward-filling the calendar turns the as-of join into an equi-join against a table with one row per day,
    small enough to broadcast. Rows dated after the last quote join to the calendar's last day.
    """
    last_quote_date = (
        quotes.filter(col("series_name").isin(*series))
        .select(F.max("quote_date"))
        .scalar()
    )
    return (
        df.withColumn("calendar_day", least("trade_date", last_quote_date))
        .join(broadcast(build_macro_calendar(quotes, series)), "calendar_day", "left")
        .drop("calendar_day")
    )


def compute_macro_sensitivity(
    bars: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Compute the beta and correlation of each asset's daily log returns against those of each macro series."""
    returns = {
        name: log_ratio(name, lag(name).over(ordered_asset_window()))
        for name in ("close_price", *series)
    }
    return (
        bars.select(
            "ticker",
            returns.pop("close_price").alias("y"),
            *(expr.alias(name) for name, expr in returns.items()),
        )
        .unpivot(["ticker", "y"], list(series), "series_name", "x")
        .dropna()
        .groupBy("ticker", "series_name")
        .agg(
            count("*").alias("n_pairs"),
            slope("x", "y").alias("beta"),
            correlation("x", "y").alias("correlation"),
        )
    )
