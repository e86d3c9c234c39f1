"""Market breadth: daily cross-sectional statistics for each asset group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, floor, lit

from marketloom.cluster import materialize
from marketloom.functions.tickers import asset_group
from marketloom.functions.windows import expanding_frame

DAY_AND_GROUP = ("trade_date", "asset_group")
BINS_PER_RSI_POINT = 10


def compute_market_breadth(features: DataFrame) -> DataFrame:
    """Compute advance, decline and above-SMA counts, means and median RSI per day and asset group."""
    df = materialize(
        features.select(
            "trade_date",
            asset_group().alias("asset_group"),
            "above_sma_50",
            "log_returns",
            "sma_distance",
            "rsi",
        )
    )
    daily_stats = df.groupBy(*DAY_AND_GROUP).agg(
        F.count("*").alias("n_assets"),
        F.sum("above_sma_50").alias("n_above"),
        count_if(col("log_returns") > 0).alias("n_up"),
        count_if(col("log_returns") < 0).alias("n_down"),
        avg("log_returns").alias("mean_return"),
        avg("sma_distance").alias("mean_sma_distance"),
    )
    return daily_stats.join(compute_median_rsi(df), list(DAY_AND_GROUP))


def compute_median_rsi(df: DataFrame) -> DataFrame:
    """Compute the exact median ``rsi`` per day and asset group without collecting a group's values.

    RSI is bounded between 0 and 100, so a histogram locates the bins containing the two middle values. Only
    the distinct values in those bins are sorted. There are at most two such bins per day and group, so
    their number is bounded by the date range and they can be broadcast.
    """
    binned = df.select(
        *DAY_AND_GROUP, "rsi", floor(col("rsi") * BINS_PER_RSI_POINT).alias("bin")
    )
    histogram = binned.groupBy(*DAY_AND_GROUP, "bin").count()
    histogram = histogram.withColumn(
        "total", F.sum("count").over(Window.partitionBy(*DAY_AND_GROUP))
    )
    median_bins = _filter_median_rows(histogram, DAY_AND_GROUP, "bin", lit(0)).drop(
        "count"
    )

    value_counts = (
        binned.join(broadcast(median_bins), [*DAY_AND_GROUP, "bin"])
        .groupBy(*median_bins.columns, "rsi")
        .count()
    )
    median_values = _filter_median_rows(
        value_counts, (*DAY_AND_GROUP, "bin"), "rsi", col("below")
    )
    return median_values.groupBy(*DAY_AND_GROUP).agg(avg("rsi").alias("median_rsi"))


def _filter_median_rows(
    counts: DataFrame, partition_cols: Sequence[str], order_col: str, offset: Column
) -> DataFrame:
    """Keep the one or two rows of a frequency table that span the median position of ``total`` values."""
    count = col("count")
    below = col("below")
    midpoint = col("total") / 2
    running_count = F.sum(count).over(
        expanding_frame(Window.partitionBy(*partition_cols).orderBy(order_col))
    )
    return counts.withColumn("below", offset + running_count - count).filter(
        (below <= midpoint) & (below + count >= midpoint)
    )
