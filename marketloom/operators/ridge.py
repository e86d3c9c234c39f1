"""Per-asset ridge regression: a fast, deterministic baseline for the neural networks."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count_if, inline, when

from marketloom.functions.forecasts import mae
from marketloom.kernels.arrays import to_lists
from marketloom.kernels.history import HISTORY_COLUMNS, TRAIN_ROLES, AssetHistory
from marketloom.kernels.linear import ridge
from marketloom.operators.dataset import select_features

RIDGE_PENALTY = 0.001


def fit_ridge(
    rows: DataFrame,
    variants: Mapping[str, Sequence[str]] | None = None,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit ridge regression on each asset's training sequences.

    Returns one row per asset and variant with the model and its test forecasts. ``variants`` maps variant
    names to feature sets and defaults to a single variant, 'all'. ``coefficients`` are ordered by time step,
    oldest first, then by ``features``.
    """
    all_features = select_features(rows)
    variants = variants or {"all": all_features}

    def fit_asset(table: pa.Table) -> pa.Table:
        asset = AssetHistory(table)
        train_anchors = asset.anchors(*TRAIN_ROLES)
        test_anchors = asset.anchors("test")
        fits = []
        for variant, features in variants.items():
            feature_indices, width = [
                all_features.index(name) for name in features
            ], asset.lookback * len(features)
            train_x, test_x = (
                asset.sequences(anchors)[:, :, feature_indices].reshape(-1, width)
                for anchors in (train_anchors, test_anchors)
            )
            intercept, coefficients = ridge(
                train_x, asset.targets[train_anchors], penalty
            )
            array_columns = {
                "coefficients": coefficients,
                "anchor_date": asset.rows["trade_date"].to_numpy()[test_anchors],
                "target": asset.targets[test_anchors],
                "pred_return": intercept + test_x @ coefficients,
            }
            model = {
                "ticker": [asset.ticker],
                "variant": [variant],
                "features": [features],
                "intercept": [intercept],
            }
            fits.append(
                pa.table(
                    model
                    | {
                        name: to_lists(values[None])
                        for name, values in array_columns.items()
                    }
                )
            )
        return pa.concat_tables(fits)

    schema = (
        "ticker string, variant string, features array<string>, intercept double, coefficients array<double>, "
        "anchor_date array<date>, target array<double>, pred_return array<double>"
    )
    forecasts = arrays_zip("anchor_date", "target", "pred_return").alias("forecasts")
    fits = (
        rows.select(*HISTORY_COLUMNS).groupBy("ticker").applyInArrow(fit_asset, schema)
    )
    return fits.select(
        "ticker", "variant", "features", "intercept", "coefficients", forecasts
    )


def explode_ridge_forecasts(fits: DataFrame) -> DataFrame:
    """Return one row per fitted model and test sequence, with ``target`` and ``pred_return``."""
    return fits.select("ticker", "variant", inline("forecasts"))


def run_ablation(
    rows: DataFrame, name: str, excluded_features: Sequence[str]
) -> DataFrame:
    """Compare per-asset test MAE with and without ``excluded_features``.

    ``<name>_gain`` is the reduction in MAE from including them.
    """
    features = select_features(rows)
    variants = {
        f"with_{name}": features,
        f"without_{name}": [
            feature for feature in features if feature not in excluded_features
        ],
    }
    errors = [
        mae(when(col("variant") == variant, col("pred_return")), "target").alias(
            f"mae_{variant}"
        )
        for variant in variants
    ]
    return (
        explode_ridge_forecasts(fit_ridge(rows, variants))
        .groupBy("ticker")
        .agg(count_if(col("variant") == f"with_{name}").alias("n_test"), *errors)
        .withColumn(
            f"{name}_gain", col(f"mae_without_{name}") - col(f"mae_with_{name}")
        )
    )
