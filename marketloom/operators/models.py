"""Validate stored models against their scalers and decide which need retraining."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from marketloom.cluster import partition_by_asset
from marketloom.functions.numeric import all_finite, is_finite, positive
from marketloom.operators.dataset import select_features
from marketloom.operators.ordering import union_batches
from marketloom.operators.training import ENSEMBLE_SIZE
from marketloom.sources.tables import materialize_with_stats

MODEL_KEY = ("ticker", "member_no")
# A scaled input whose absolute value exceeds this is considered outside the training distribution.
DRIFT_THRESHOLD = 3


def filter_valid_scalers(scalers: DataFrame) -> DataFrame:
    """Return the scaler rows with a finite center and a finite positive spread."""
    return scalers.filter(is_finite("center") & positive("spread").isNotNull())


def is_valid_model() -> Column:
    """Check that a model has positive dimensions and exactly the expected number of weights, all finite."""
    n_inputs, units_1, units_2 = (
        size.cast("double")
        for size in (F.size("features"), col("units_1"), col("units_2"))
    )
    n_weights = (
        6 * units_1 * (n_inputs + units_1 + 2)
        + 3 * units_2 * (2 * units_1 + units_2 + 2)
        + units_2
        + 1
    )
    is_valid = (
        (least("lookback", n_inputs, units_1, units_2) > 0)
        & (F.size("weights") == n_weights)
        & all_finite("weights")
    )
    return coalesce(is_valid, lit(False))


def validate_models(
    models: DataFrame, scalers: DataFrame, eager: bool = False, by_asset: bool = False
) -> DataFrame:
    """Add ``status`` ('ok', 'bad_model' or 'bad_scaler') and the ``centers`` and ``spreads`` of the features.

    Scalers are joined to the feature lists without the weights, which are the bulk of the table. Weights are validated
    in the scan stage, so they are not shuffled if only the status is selected. If the weights are needed too, set
    ``eager`` to materialize the scaler parameters: Spark then knows their size and can broadcast them if small.
    Set ``by_asset`` if the models will be combined with per-asset rows, so that both steps share one shuffle.
    """
    scaler_params = (
        models.select(*MODEL_KEY, posexplode("features").alias("place", "feature_name"))
        .join(filter_valid_scalers(scalers), ["ticker", "feature_name"])
        .groupBy(*MODEL_KEY)
        .agg(
            sort_array(collect_list(struct("place", "center", "spread"))).alias(
                "scaling"
            )
        )
    )
    scaler_params = (
        materialize_with_stats(scaler_params, "model-scaling")
        if eager
        else scaler_params
    )
    status = when(~col("is_sound"), "bad_model").when(
        F.size("scaling") == F.size("features"), "ok"
    )
    flagged_models = models.withColumn("is_sound", is_valid_model())
    joined = (
        _join_scalers_by_asset(flagged_models, scaler_params)
        if by_asset
        else flagged_models.join(scaler_params, list(MODEL_KEY), "left")
    )
    return joined.select(
        *models.columns,
        status.otherwise("bad_scaler").alias("status"),
        col("scaling.center").alias("centers"),
        col("scaling.spread").alias("spreads"),
    )


def _join_scalers_by_asset(
    flagged_models: DataFrame, scaler_params: DataFrame
) -> DataFrame:
    """Left join models to their scalers, partitioned by asset. A regular join would partition by the full key."""
    combined = partition_by_asset(
        union_batches(flagged_models, scaler_params.dropna(subset=list(MODEL_KEY)))
    )
    model_scaling = first("scaling", ignorenulls=True).over(
        Window.partitionBy(*MODEL_KEY)
    )
    return combined.withColumn("scaling", model_scaling).filter(isnotnull("is_sound"))


def filter_servable_models(validated_models: DataFrame) -> DataFrame:
    """Return the models that passed validation."""
    return validated_models.filter(col("status") == "ok").drop("status")


def filter_invalid_models(validated_models: DataFrame) -> DataFrame:
    """Return the key and status of each model that failed validation."""
    return validated_models.filter(col("status") != "ok").select(*MODEL_KEY, "status")


def plan_retraining(
    validated_models: DataFrame, trainable_tickers: DataFrame, fresh_since: date
) -> DataFrame:
    """Assign a ``model_action`` to each asset that has a model or is in ``trainable_tickers``.

    The action is 'kept' if the whole ensemble is servable and was trained on or after ``fresh_since``.
    Otherwise it is 'retrained' if the asset is trainable, and 'skipped' if not.
    """
    is_fresh = (col("status") == "ok") & (col("trained_on") >= fresh_since)
    fresh_counts = validated_models.groupBy("ticker").agg(
        count_if(is_fresh & col("member_no").between(0, ENSEMBLE_SIZE - 1)).alias(
            "n_fresh"
        )
    )
    action = when(col("n_fresh") == ENSEMBLE_SIZE, "kept").when(
        col("trainable"), "retrained"
    )
    return fresh_counts.join(
        trainable_tickers.withColumn("trainable", lit(True)), "ticker", "full"
    ).select("ticker", action.otherwise("skipped").alias("model_action"))


def summarize_retraining(
    plan: DataFrame, validated_models: DataFrame, new_losses: DataFrame
) -> DataFrame:
    """Add servable model statistics to the retraining plan. ``mean_val_loss`` is null if an asset's training failed."""
    servable_stats = (
        filter_servable_models(validated_models)
        .groupBy("ticker")
        .agg(
            count("*").cast("int").alias("n_servable"),
            F.max("trained_on").alias("trained_on"),
        )
    )
    best_losses = new_losses.groupBy(*MODEL_KEY).agg(
        F.min("val_loss").alias("val_loss")
    )
    return (
        plan.join(servable_stats, "ticker", "left")
        .join(
            best_losses.groupBy("ticker").agg(avg("val_loss").alias("mean_val_loss")),
            "ticker",
            "left",
        )
        .fillna({"n_servable": 0})
    )


def compute_feature_drift(
    features: DataFrame, models: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Compute drift statistics per asset and input feature from scaled values since the asset was last trained."""
    input_cols = select_features(features)
    training_dates = models.groupBy("ticker").agg(
        F.max("trained_on").alias("trained_on")
    )
    scaler_params = (
        filter_valid_scalers(scalers)
        .filter(col("feature_name").isin(input_cols))
        .groupBy("ticker")
        .agg(collect_list(struct("feature_name", "center", "spread")).alias("scaling"))
    )
    value = coalesce(
        *(when(col("feature_name") == name, col(name)) for name in input_cols)
    )
    scaled = (value - col("center")) / col("spread")
    return (
        features.join(training_dates.join(scaler_params, "ticker"), "ticker")
        .filter(col("trade_date") > col("trained_on"))
        .select("ticker", *input_cols, inline("scaling"))
        .groupBy("ticker", "feature_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(F.abs(scaled) > DRIFT_THRESHOLD).alias("n_outside"),
            avg(scaled).alias("mean_scaled"),
            F.max(F.abs(scaled)).alias("max_abs_scaled"),
        )
    )
