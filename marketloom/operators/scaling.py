"""Robust scaling of features by each asset's median and interquartile range (IQR) on the training split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    sort_array,
    struct,
)

from marketloom.functions.windows import asset_window
from marketloom.operators.dataset import select_features

QUARTILES = (0.25, 0.5, 0.75)
# An IQR below this fraction of the median is floating-point error in a constant feature and is treated as zero.
IQR_TOLERANCE = 1e-13


def fit_robust_scaler(rows: DataFrame) -> DataFrame:
    """Compute ``center`` and ``spread`` per asset and feature on the training split, omitting all-null features."""
    features = select_features(rows)
    scalers = (
        f"struct('{name}' AS name, {_center(name)} AS center, {_spread(name)} AS spread)"
        for name in features
    )
    return (
        rows.groupBy("ticker")
        .agg(*(_train_quartiles(name).alias(f"_quartiles_{name}") for name in features))
        .selectExpr(
            "ticker",
            f"posexplode(filter(array({', '.join(scalers)}), scaler -> scaler.center IS NOT NULL))",
        )
        .select("ticker", "col.name", "pos", "col.center", "col.spread")
        .toDF("ticker", "feature_name", "feature_no", "center", "spread")
    )


def group_scalers_by_asset(scalers: DataFrame) -> DataFrame:
    """Group a scaler table into one row per asset, with ordered ``features``, ``centers`` and ``spreads`` arrays."""
    sorted_scalers = sort_array(
        collect_list(struct("feature_no", "feature_name", "center", "spread"))
    )
    return scalers.groupBy("ticker").agg(
        sorted_scalers.feature_name.alias("features"),
        sorted_scalers.center.alias("centers"),
        sorted_scalers.spread.alias("spreads"),
    )


def robust_scale(rows: DataFrame) -> DataFrame:
    """Add ``step``, an ordered array of the row's features, each scaled as (value - center) / spread.

    Uses the same statistics as ``fit_robust_scaler``, computed as window aggregates to avoid a second
    scan and a join.
    """
    features = select_features(rows)
    window = asset_window()
    quartiles = {
        f"_quartiles_{name}": _train_quartiles(name).over(window) for name in features
    }
    scaled = (f"({name} - {_center(name)}) / {_spread(name)}" for name in features)
    return rows.withColumns(quartiles).selectExpr(
        *rows.columns, f"array({', '.join(scaled)}) AS step"
    )


def fit_approx_pooled_scaler(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate feature quartiles over all assets' training days, with relative rank error up to 1 / ``accuracy``."""
    quartiles = percentile_approx("value", QUARTILES, accuracy)
    estimates = [
        quartiles[index].alias(f"q{100 * quantile:.0f}")
        for index, quantile in enumerate(QUARTILES)
    ]
    return (
        rows.filter(col("split") == "train")
        .unpivot([], select_features(rows), "feature_name", "value")
        .groupBy("feature_name")
        .agg(count("*").alias("n_values"), *estimates)
    )


def _train_quartiles(name: str) -> Column:
    return expr(f"percentile(if(split = 'train', {name}, NULL), array{QUARTILES})")


def _center(name: str) -> str:
    return f"_quartiles_{name}[1]"


def _spread(name: str) -> str:
    iqr = f"_quartiles_{name}[2] - _quartiles_{name}[0]"
    return f"if({iqr} > {IQR_TOLERANCE} * abs({_center(name)}), {iqr}, 1)"
