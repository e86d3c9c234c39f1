"""Lookback sequences, in a compact form for per-asset processing and an expanded form for other uses.

Consecutive sequences overlap in all but one step. The compact form, ``sequence_rows``, stores one step per
row and only marks the rows that anchor a sequence; tasks then slice the sequences as array views. This
makes shuffles and transfers to Python about fifteen times smaller than with ``make_sequences``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    isnull,
    when,
)

from marketloom.functions.forecasts import LOOKBACKS, dynamic_lookback
from marketloom.functions.windows import ordered_asset_window, asset_window
from marketloom.operators.dataset import asset_volatility, split_row_count
from marketloom.operators.scaling import robust_scale

FIT_PERCENT = 80
SEQUENCE_KEY = ("ticker", "anchor_date")


def with_lookback(rows: DataFrame, train_only: bool = False) -> DataFrame:
    """Add the asset's ``lookback`` to each of its training rows."""
    return rows.withColumn(
        "lookback",
        dynamic_lookback("ticker", asset_volatility(train_only).over(asset_window())),
    )


def validation_split(
    rows: DataFrame, lead_in: Column | int, fit_percent: int = FIT_PERCENT
) -> DataFrame:
    """Add ``role``, the split of the sequence anchored on each row, or null if the row is not an anchor.

    An asset's ``n_train`` train rows and its test rows form separate segments. The first ``lead_in`` rows
    of each are warm-up rows, not anchors. Train anchors are split chronologically into 'fit' and
    'validation'; the remaining anchors are 'test'.
    """
    is_train = col("split") == "train"
    n_train = col("n_train")
    anchor_no = col("row_no") - when(is_train, 0).otherwise(n_train) - lead_in
    role = (
        when(anchor_no < 1, None)
        .when(~is_train, "test")
        .when(anchor_no <= split_row_count(n_train - lead_in, fit_percent), "fit")
        .otherwise("validation")
    )
    return rows.withColumn(
        "n_train", count(when(is_train, 1)).over(asset_window())
    ).withColumn("role", role)


def sequence_rows(rows: DataFrame) -> DataFrame:
    """Add the scaled ``step``, the asset's ``lookback`` and the sequence ``role`` to each training row."""
    return (
        rows.transform(robust_scale)
        .transform(with_lookback)
        .transform(validation_split, col("lookback"))
    )


def flatten_sequence(steps: Column | str, length: Column | int) -> Column:
    """Flatten the last ``length`` elements of ``steps`` into one vector, oldest first."""
    return flatten(F.slice(steps, -length, length))


def make_sequences(
    rows: DataFrame, include_anchor: bool = False, train_only: bool = False
) -> DataFrame:
    """Build one row per sequence from the training rows, with its steps flattened into ``x``, oldest first.

    By default ``x`` ends on the row before the anchor. ``include_anchor`` ends it on the anchor, as in
    serving, and ``train_only`` excludes test days from lookback selection.
    """
    end_offset = 0 if include_anchor else 1
    max_lookback_window = ordered_asset_window().rowsBetween(
        1 - end_offset - max(LOOKBACKS), -end_offset
    )
    return (
        rows.transform(robust_scale)
        .transform(with_lookback, train_only)
        .transform(validation_split, col("lookback") + end_offset - 1)
        .withColumn("steps", collect_list("step").over(max_lookback_window))
        .filter(isnotnull("role"))
        .select(
            "ticker",
            col("trade_date").alias("anchor_date"),
            col("role").alias("split"),
            "lookback",
            flatten_sequence("steps", col("lookback")).alias("x"),
            "target",
            col("close_price").alias("base_close"),
        )
    )


def find_skipped_assets(tickers: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the ``tickers`` that have no test sequence in the sequence rows, with the ``reason``."""
    test_counts = rows.groupBy("ticker").agg(
        count_if(col("role") == "test").alias("n_test")
    )
    reason = when(isnull("n_test"), "short_history").when(
        col("n_test") == 0, "no_test_sequence"
    )
    return (
        tickers.join(test_counts, "ticker", "left")
        .select("ticker", reason.alias("reason"))
        .dropna()
    )
