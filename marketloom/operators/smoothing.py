"""Exponential smoothing implemented as window sums, so that recursive indicators need no Python UDFs."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, lit, row_number, when

from marketloom.functions.windows import ordered_asset_window, expanding_frame

# Natural log of the maximum scale factor applied to a term; a double overflows near exp(709).
MAX_LOG_GROWTH = 400


def with_bar_no(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, the 1-based row number within each asset."""
    return bars.withColumn("bar_no", row_number().over(ordered_asset_window()))


def decayed_sums(
    bars: DataFrame, impulses: Mapping[str, Column], decay: float
) -> DataFrame:
    """Add a column per entry in ``impulses`` with the recurrence ``state = decay * state + impulse``, starting at 0.

    ``bars`` must have ``bar_no``. Null impulses are treated as 0.

    The state at row t is ``decay**t`` times the running sum of ``impulse / decay**row``. That sum would
    overflow on a long history, so it is computed in blocks of a few thousand rows, each carrying over the final
    state of the previous block. Older contributions are negligible, having decayed by a factor of ``exp(-400)``.
    """
    impulses = {name: coalesce(impulse, lit(0.0)) for name, impulse in impulses.items()}
    if decay == 0:
        return bars.withColumns(impulses)
    block_size = int(MAX_LOG_GROWTH / -math.log(decay))
    block_window = expanding_frame(
        Window.partitionBy("ticker", "_stretch").orderBy("bar_no")
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("_stretch", "bar_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("bar_no") % block_size
    decay_factor = col("_fade")

    def compute_carryover(name: str) -> Column:
        previous_state = last(
            when(offset == block_size - 1, col(name)), ignorenulls=True
        ).over(preceding_window)
        return decay_factor * coalesce(previous_state, lit(0.0))

    return (
        bars.withColumns(
            impulses
            | {
                "_stretch": floor(col("bar_no") / block_size),
                "_fade": F.pow(decay, offset + 1),
            }
        )
        .withColumns(
            {
                name: decay_factor * F.sum(col(name) / decay_factor).over(block_window)
                for name in impulses
            }
        )
        .withColumns({name: col(name) + compute_carryover(name) for name in impulses})
        .drop("_stretch", "_fade")
    )


def exponential_mean(
    bars: DataFrame, value: str, span: int, name: str, first_bar: int = 1
) -> DataFrame:
    """Add an exponential moving average with alpha = 2 / (span + 1), seeded with ``value`` at ``first_bar``."""
    alpha = 2 / (span + 1)
    weight = when(col("bar_no") == first_bar, 1.0).when(
        col("bar_no") > first_bar, alpha
    )
    return decayed_sums(bars, {name: weight * col(value)}, 1 - alpha)
