"""Storage for deployed models, their scalers and their loss histories."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from marketloom.operators.models import MODEL_KEY, validate_models
from marketloom.operators.runs import explode_loss_history
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.sharded import ShardedTable
from marketloom.sources.tables import input_path, read_input, write_table


class ModelSet(NamedTuple):
    """Models and the scalers they were trained with, which must be used together."""

    models: DataFrame
    scalers: DataFrame

    def checked(self, eager: bool = False, by_asset: bool = False) -> DataFrame:
        """Return each model with its validation status and scaling parameters; see ``validate_models``."""
        return validate_models(self.models, self.scalers, eager, by_asset)

    def save(self, base_dir: str) -> "ModelSet":
        """Write both tables in the layout ``load_models`` expects, and read them back."""
        return ModelSet(
            write_table(self.models, input_path(base_dir, "stored_models")),
            write_table(self.scalers, input_path(base_dir, "stored_scalers")),
        )


class ModelStore:
    """A persisted model set that supports per-asset updates.

    Models and scalers share one table, so a single commit replaces both atomically and readers never pair
    a new model with a stale scaler.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            f"ticker string, model struct<{INPUT_SCHEMAS['stored_models']}>, "
            f"scaler struct<{INPUT_SCHEMAS['stored_scalers']}>"
        )
        self.table = ShardedTable(spark, f"{base_dir}/model_store", schema)

    def read(self) -> ModelSet:
        """Read the models and scalers from the latest commit."""
        df = self.table.read()
        return ModelSet(
            *(
                df.filter(isnotnull(column)).select(f"{column}.*")
                for column in ("model", "scaler")
            )
        )

    def replace(self, replacement: ModelSet) -> None:
        """Replace all models and scalers for the assets in ``replacement``."""
        models = replacement.models.select("ticker", struct("*").alias("model"))
        scalers = replacement.scalers.select("ticker", struct("*").alias("scaler"))
        df = models.unionByName(scalers, allowMissingColumns=True)
        self.table.replace(df.select("ticker").distinct(), df)


def load_models(spark: SparkSession, base_dir: str) -> ModelSet:
    """Load the model store in ``base_dir``, falling back to its ``stored_models`` and ``stored_scalers`` tables."""
    store = ModelStore(spark, base_dir)
    if store.table.version:
        return store.read()
    return ModelSet(
        read_input(spark, base_dir, "stored_models"),
        read_input(spark, base_dir, "stored_scalers"),
    )


class LossHistory:
    """Training and validation loss per asset, ensemble member and epoch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            "ticker string, member_no int, epoch_no int, loss double, val_loss double"
        )
        self.table = ShardedTable(
            spark, f"{base_dir}/loss_history", schema, (*MODEL_KEY, "epoch_no")
        )

    def record(self, logs: DataFrame) -> None:
        """Replace the history of each member in ``logs`` with its exploded ``loss`` and ``val_loss`` arrays."""
        self.table.replace(logs.select(*MODEL_KEY), explode_loss_history(logs))
