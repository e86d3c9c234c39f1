"""Jobs that prepare features and sentiment for training."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import dataset, scaling, sequences
from marketloom.plans.inputs import Inputs
from marketloom.sources.tables import input_path, write_table


def training_rows(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    sentiment_path: str | None = None,
) -> DataFrame:
    """Join features with sentiment, label each day with the next return, and split each asset chronologically.

    Features and sentiment are recomputed unless their paths are given. If there is no sentiment data at all,
    the sentiment inputs default to 0.
    """
    return Inputs(spark, data_dir, features_path, sentiment_path).training_rows()


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain for every asset how many rows survive each stage, and why it can or cannot be backtested."""
    inputs = Inputs(spark, data_dir)
    raw_bars = inputs.table("price_bars")
    return dataset.check_training_eligibility(
        raw_bars, inputs.features(), inputs.daily_news(), inputs.without_volume()
    )


def asset_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's lookback with and without holdout data, to show whether that data affects the choice."""
    return dataset.compute_asset_lookback(training_rows(spark, data_dir))


def fit_robust_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save the median and interquartile range per asset and feature, using only the training split."""
    inputs = Inputs(spark, data_dir)
    path = input_path(inputs.folder_for_tables(out_dir, "scalers"), "stored_scalers")
    return write_table(scaling.fit_robust_scaler(inputs.training_rows()), path)


def approx_pooled_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each feature across all assets, to scale the inputs of a pooled model."""
    return scaling.fit_approx_pooled_scaler(training_rows(spark, data_dir))


def make_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled fit, validation and test sequences from each asset's scaled history."""
    return sequences.make_sequences(training_rows(spark, data_dir))


def causal_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences that match serving: include the anchor day, keep days without news, and avoid test leakage."""
    inputs = Inputs(spark, data_dir)
    training_df = dataset.training_rows(
        inputs.features(), inputs.causal_sentiment(), strict=False
    )
    return sequences.make_sequences(training_df, include_anchor=True, train_only=True)
