"""Queries over the results files and loss histories of previous runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    size,
    substring_index,
    when,
)

from marketloom.functions.numeric import finite, is_finite
from marketloom.functions.text import contains_keyword
from marketloom.kernels.fitting import Recipe
from marketloom.operators.ordering import number_rows

METRIC_NAMES = ("mape", "rmse", "mae", "r2_score")
ROLES = ("best", "median", "worst")


def find_latest_results_file(
    files: DataFrame, name_contains: str = "metrics"
) -> str | None:
    """Return the lexicographically last ``file_path`` whose file name contains ``name_contains``.

    Matching is case-insensitive and ignores directory names.
    """
    is_results_file = contains_keyword(
        substring_index("file_path", "/", -1), [name_contains]
    )
    return files.filter(is_results_file).agg(F.max("file_path")).first()[0]


def filter_metrics_by_file(run_metrics: DataFrame, file_path: str | None) -> DataFrame:
    """Return the rows of one results file, or an empty DataFrame if there is no such file."""
    return run_metrics.filter(col("file_path") == file_path)


def join_latest_metrics(tickers: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Add each ticker's finite metrics from the latest results file, with no fallback to older files."""
    latest_path = find_latest_results_file(run_metrics)
    return tickers.join(
        filter_metrics_by_file(run_metrics, latest_path), "ticker", "left"
    ).select(
        *tickers.columns,
        lit(latest_path).cast("string").alias("file_path"),
        isnotnull("file_path").alias("has_metrics"),
        *(finite(name).alias(name) for name in METRIC_NAMES),
    )


def with_recorded_r2(forecasts: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Add the asset's ``r2_score`` from the latest results file, or null if unavailable."""
    return join_latest_metrics(forecasts, run_metrics).select(
        *forecasts.columns, "r2_score"
    )


def select_best_median_worst(run_metrics: DataFrame) -> DataFrame:
    """Select each file's assets with the lowest, upper median and highest finite ``mape``, labelled by ``role_name``.

    A file has a row for every asset, so ranking is distributed across tasks instead of using one window partition.
    """
    valid_metrics = run_metrics.filter(is_finite("mape")).select(
        "file_path", "mape", "ticker"
    )
    ranked = number_rows(valid_metrics, valid_metrics.columns, "place")
    min_rank = F.min("place")
    max_rank = F.max("place")
    ranks = array(min_rank, min_rank + floor(count("*") / 2), max_rank)
    role_ranks = (
        ranked.groupBy("file_path")
        .agg(map_from_arrays(lit(list(ROLES)), ranks).alias("places"))
        .select(explode("places").alias("role_name", "place"))
    )
    return ranked.join(role_ranks, "place").select(
        "file_path", "role_name", "ticker", "mape"
    )


def mean_metrics() -> list[Column]:
    """Return aggregate expressions for the asset count and the unweighted mean of each metric's finite values."""
    means = [
        avg(finite(name)).alias(f"mean_{name.removesuffix('_score')}")
        for name in METRIC_NAMES
    ]
    return [count("*").alias("n_assets"), *means]


def summarize_runs(run_metrics: DataFrame) -> DataFrame:
    """Return the mean metrics and the best, median and worst asset for each results file."""
    ticker_aggs = [
        F.max(when(col("role_name") == role, col("ticker"))).alias(f"{role}_ticker")
        for role in ROLES
    ]
    selected_assets = (
        select_best_median_worst(run_metrics).groupBy("file_path").agg(*ticker_aggs)
    )
    return (
        run_metrics.groupBy("file_path")
        .agg(*mean_metrics())
        .join(selected_assets, "file_path", "left")
    )


def _entries(name: str) -> Column:
    return coalesce(name, array().cast("array<double>")).alias(name)


def explode_loss_history(
    logs: DataFrame, keys: Sequence[str] = ("ticker", "member_no")
) -> DataFrame:
    """Return one row per fit and epoch, padding the shorter loss array with nulls. Non-finite losses become null."""
    epochs = posexplode(arrays_zip(_entries("loss"), _entries("val_loss"))).alias(
        "epoch_no", "epoch"
    )
    return logs.select(*keys, epochs).select(
        *keys,
        "epoch_no",
        finite("epoch.loss").alias("loss"),
        finite("epoch.val_loss").alias("val_loss"),
    )


def get_loss_curves(logs: DataFrame, selected_assets: DataFrame) -> DataFrame:
    """Return the loss history of the three assets that ``select_best_median_worst`` selected from one file."""
    selected_logs = logs.join(broadcast(selected_assets), "ticker")
    return explode_loss_history(
        selected_logs, ["role_name", "member_no", "ticker", "mape"]
    ).select("role_name", "member_no", "epoch_no", "ticker", "mape", "loss", "val_loss")


def summarize_early_stopping(
    logs: DataFrame, patience: int = Recipe().patience
) -> DataFrame:
    """Return each fit's best epoch, that epoch's validation-train loss gap, and patience and divergence flags."""
    best_val_loss = array_min(F.filter("val_loss", is_finite))
    best_epoch = col("best_epoch")
    n_epochs = col("n_epochs")
    losses = _entries("loss"), _entries("val_loss")
    diverged = exists(concat(*losses), lambda loss: ~is_finite(loss))
    return logs.withColumns(
        {
            "n_epochs": greatest(*map(size, losses)),
            "best_epoch": (array_position("val_loss", best_val_loss) - 1).cast("int"),
            "best_val_loss": best_val_loss,
        }
    ).select(
        *("ticker", "member_no", "n_epochs", "best_epoch", "best_val_loss"),
        (col("best_val_loss") - finite(get("loss", best_epoch))).alias("loss_gap"),
        coalesce(n_epochs - 1 - best_epoch >= patience, lit(False)).alias(
            "patience_exhausted"
        ),
        coalesce(diverged, lit(False)).alias("diverged"),
    )
