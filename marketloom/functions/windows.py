"""Shared window specs. Partition size is bounded by the number of calendar days, regardless of input size.

Per-asset windows run on data already deduplicated to one row per ticker and day, so even an asset with
heavy duplication in the feed has only a few thousand rows here.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count, when

from marketloom.functions.numeric import ColumnOrName


def asset_window() -> WindowSpec:
    """Return a window partitioned by ticker."""
    return Window.partitionBy("ticker")


def ordered_asset_window(date_col: ColumnOrName = "trade_date") -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ``date_col``."""
    return asset_window().orderBy(date_col)


def ordered_market_window(date_col: ColumnOrName) -> WindowSpec:
    """Return an unpartitioned window ordered by ``date_col``. Use only on aggregates with one row per day."""
    return Window.orderBy(date_col)


def rolling_aggregate(
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    window_size: int,
    window: WindowSpec,
) -> Column:
    """Aggregate the last ``window_size`` rows, including the current row; null unless all exist and are non-null."""
    frame = window.rowsBetween(1 - window_size, Window.currentRow)
    return when(count(value).over(frame) == window_size, agg_func(value).over(frame))


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition. Spark evaluates it in the same pass as the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def expanding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
