"""Nightly pipeline for ingestion, features, news and forecasts, with each stage persisted to a table.

A stage is complete only once its completion record exists, which is written after its table. A rerun
for the same run date skips completed stages and overwrites any partial output from an interrupted run.
"""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from marketloom.cluster import get_job_output_dir, materialize
from marketloom.operators import bars, headlines, indicators, sentiment, serving
from marketloom.operators.models import filter_servable_models
from marketloom.operators.ordering import union_batches
from marketloom.operators.runs import with_recorded_r2
from marketloom.operators.scoring import Scorer
from marketloom.plans.inputs import Inputs
from marketloom.sources.filesystem import (
    list_child_names,
    exists,
    read_record,
    size_in_bytes,
    write_record,
)
from marketloom.sources.tables import check_inputs, read_input, scan, write_table
from marketloom.stores.models import load_models

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    name: str
    date_column: str
    build: Callable[[], DataFrame]

    def figures(self) -> list[Column]:
        """Return the row count and date range aggregates. Dates are cast to strings for JSON serialization."""
        return [
            count("*").alias("n_rows"),
            F.min(self.date_column).cast("string").alias("first_date"),
            F.max(self.date_column).cast("string").alias("last_date"),
        ]


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    stop_after: str = "forecasts",
    model_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run or resume the stages for ``run_date`` (default today) through ``stop_after``, and summarize each output.

    The models and word scorer default to those in the input directory.
    """
    run_date = run_date or date.today()
    required_tables = ["assets", "price_bars", "headlines"]
    required_tables += [] if scorer else ["scorer_weights"]
    required_tables += [] if model_dir else ["stored_models", "stored_scalers"]
    check_inputs(spark, data_dir, required_tables)

    store = _RunStore(
        spark, f"{get_job_output_dir(spark, out_dir, 'nightly')}/{run_date}"
    )
    stages = _build_stages(
        Inputs(spark, data_dir), store, run_date, model_dir or data_dir, scorer
    )
    stage_names = [stage.name for stage in stages]
    if stop_after not in stage_names:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(stage_names)}"
        )
    selected_stages = stages[: stage_names.index(stop_after) + 1]
    store.run(selected_stages)
    return union_batches(
        *(
            store.describe(stage_no, stage)
            for stage_no, stage in enumerate(selected_stages, 1)
        )
    )


class _RunStore:
    """Storage for the stage tables and completion records of a single run date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def run(self, stages: list[_Stage]) -> None:
        attempt_no = len(list_child_names(self._spark, f"{self._folder}/starts")) + 1
        write_record(
            self._spark,
            f"{self._folder}/starts/{attempt_no}.json",
            {"stop_after": stages[-1].name},
        )
        for stage in stages:
            if exists(self._spark, self._record_path(stage.name)):
                log.info("Stage %s is complete already", stage.name)
                continue
            observation = Observation()
            table = write_table(
                stage.build().observe(observation, *stage.figures()),
                f"{self._folder}/{stage.name}",
            )
            record = {
                "attempt_no": attempt_no,
                "schema": table.schema.jsonValue(),
                "figures": observation.get,
                "stored_bytes": self._stored_bytes(stage.name),
            }
            write_record(self._spark, self._record_path(stage.name), record)
            log.info("Stage %s written", stage.name)

    def table(self, name: str) -> DataFrame:
        """Read the output table of a completed stage."""
        return scan(
            self._spark,
            f"{self._folder}/{name}",
            StructType.fromJson(self._record(name)["schema"]),
        )

    def describe(self, number: int, stage: _Stage) -> DataFrame:
        """Return a stage's write-time metrics, recomputing them unless the table's size matches the recorded size."""
        table = self.table(stage.name)
        record = self._record(stage.name)
        if record.get("stored_bytes") == self._stored_bytes(stage.name):
            recorded_metrics = (
                lit(value).alias(name) for name, value in record["figures"].items()
            )
            metrics = self._spark.range(1, numPartitions=1).select(*recorded_metrics)
        else:
            metrics = table.agg(*stage.figures())
        return metrics.select(
            lit(number).alias("stage_no"),
            lit(stage.name).alias("stage_name"),
            lit(record["attempt_no"]).alias("attempt_no"),
            col("n_rows").cast("bigint"),
            col("first_date").cast("date"),
            col("last_date").cast("date"),
        )

    def _stored_bytes(self, name: str) -> int:
        return size_in_bytes(self._spark, f"{self._folder}/{name}")

    def _record(self, name: str) -> dict:
        return read_record(self._spark, self._record_path(name))

    def _record_path(self, name: str) -> str:
        return f"{self._folder}/complete/{name}.json"


def _build_stages(
    inputs: Inputs,
    store: _RunStore,
    run_date: date,
    model_dir: str,
    scorer: Scorer | None,
) -> list[_Stage]:
    models = load_models(inputs.spark, model_dir)

    def ingest() -> DataFrame:
        price_history = bars.ingest_bars(
            inputs.table("price_bars"), inputs.table("assets"), end=run_date
        )
        return price_history.select(*bars.BAR_COLUMNS)

    def forecast() -> DataFrame:
        # Materialize the models because they are read twice: once for lookbacks and once for weights.
        servable_models = materialize(filter_servable_models(models.checked()))
        forecasts = serving.next_day_forecast(store.table("features"), servable_models)
        return with_recorded_r2(
            forecasts, read_input(inputs.spark, model_dir, "run_metrics", optional=True)
        )

    def aggregate_sentiment() -> DataFrame:
        return sentiment.sentiment_features(
            inputs.scores(store.table("headlines"), scorer)
        )

    return [
        _Stage("bars", "trade_date", ingest),
        _Stage(
            "features",
            "trade_date",
            lambda: indicators.compute_price_features(
                inputs.traded_days(store.table("bars"))
            ),
        ),
        _Stage(
            "headlines",
            "news_date",
            lambda: headlines.clean_headlines(inputs.table("headlines")),
        ),
        _Stage("sentiment", "news_date", aggregate_sentiment),
        _Stage("forecasts", "forecast_date", forecast),
    ]
