"""Jobs that report on the results files and training logs of previous runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.cluster import get_job_output_dir, materialize
from marketloom.errors import MissingInputError
from marketloom.operators import runs
from marketloom.plans.inputs import Inputs
from marketloom.sources.results_files import find_metrics
from marketloom.sources.tables import read_input
from marketloom.stores.models import LossHistory

log = logging.getLogger(__name__)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each previous run: asset count, mean metrics, and best, median and worst asset."""
    return runs.summarize_runs(read_input(spark, data_dir, "run_metrics"))


def lookup_asset_metrics(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Look up accuracy metrics in the latest results file for all assets with price data, or the given ``tickers``."""
    inputs = Inputs(spark, data_dir, only_tickers=tickers)
    return runs.join_latest_metrics(
        inputs.tickers(), inputs.table("run_metrics", optional=True)
    )


def loss_curve_report(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the loss curves of the best, median and worst assets in the latest results file.

    The file is selected from the CSV files under ``results_dir`` if given, otherwise from the ``run_metrics`` table.
    """
    metrics_df = (
        find_metrics(spark, results_dir)
        if results_dir
        else read_input(spark, data_dir, "run_metrics")
    )
    latest_file = runs.find_latest_results_file(metrics_df)
    if latest_file is None:
        raise MissingInputError(
            f"No results file in {data_dir} has 'metrics' in its name"
        )
    selected_df = materialize(
        runs.select_best_median_worst(
            runs.filter_metrics_by_file(metrics_df, latest_file)
        )
    )
    curves_df = materialize(
        runs.get_loss_curves(read_input(spark, data_dir, "training_logs"), selected_df)
    )
    epoch_counts = dict(curves_df.groupBy("role_name").count().take(len(runs.ROLES)))
    log.info("Results file: %s", latest_file)
    for role, ticker in selected_df.select("role_name", "ticker").take(len(runs.ROLES)):
        log.info(
            "The %s asset is %s, with %d logged epochs",
            role,
            ticker,
            epoch_counts.get(role, 0),
        )
    return curves_df


def store_loss_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logged losses to a long-format table with one row per asset, ensemble member and epoch."""
    history = LossHistory(spark, get_job_output_dir(spark, out_dir, "history"))
    history.record(read_input(spark, data_dir, "training_logs"))
    return history.table.read()


def early_stopping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the convergence of each logged fit: best epoch, early stopping and train/validation loss gap."""
    return runs.summarize_early_stopping(read_input(spark, data_dir, "training_logs"))
