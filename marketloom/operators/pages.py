"""Build the items for each asset's dashboard page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, row_number

from marketloom.functions.windows import ordered_asset_window
from marketloom.operators.bars import PRICES
from marketloom.operators.ordering import union_batches
from marketloom.sources.schemas import CANDLE

N_CANDLES = 35
PAGE_SCHEMA = (
    f"ticker string, item_no int, item_kind string, item_date date, {CANDLE}, pred_price double, "
    "change_pct double, r2_score double"
)


def build_page_items(
    tickers: DataFrame, candles: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each ticker's candles and forecast, numbered by date from 0, or one 'missing' item if no forecast exists."""
    matched_candles = candles.join(forecasts, "ticker", "left_semi")
    items_by_kind = {
        "candle": matched_candles.select(
            "ticker", col("trade_date").alias("item_date"), *PRICES
        ),
        "forecast": forecasts.select(
            "ticker",
            col("forecast_date").alias("item_date"),
            "pred_price",
            "change_pct",
        ),
        "missing": tickers.join(forecasts, "ticker", "left_anti"),
    }
    items = union_batches(
        *(df.withColumn("item_kind", lit(kind)) for kind, df in items_by_kind.items())
    )
    return items.withColumn(
        "item_no", row_number().over(ordered_asset_window("item_date")) - 1
    )
