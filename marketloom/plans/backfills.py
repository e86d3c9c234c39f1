"""Jobs that merge an input directory into the incremental stores.

By default the directory is loaded as a single batch, as in daily runs. ``cuts`` splits its rows at the given
timestamps so that a long history can be backfilled one period at a time. Merges are idempotent and independent
of batch order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.cluster import get_job_output_dir
from marketloom.operators.scoring import Scorer
from marketloom.plans.inputs import Inputs
from marketloom.stores.prices import BarHistory, FeatureStore
from marketloom.stores.sentiment import DailySentiment


def upsert_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Upsert new, late-arriving and corrected bars into the bar history."""
    history = BarHistory(
        spark, f"{get_job_output_dir(spark, out_dir, 'bar-upserts')}/current_bars"
    )
    for batch in split_into_batches(
        Inputs(spark, data_dir).table("price_bars"), "fetched_at", cuts
    ):
        history.merge(batch)
    return history.table.read()


def refresh_price_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Incrementally refresh the stored features for the assets and dates affected by the downloaded bars."""
    inputs = Inputs(spark, data_dir)
    store = FeatureStore(
        spark,
        get_job_output_dir(spark, out_dir, "feature-store"),
        inputs.without_volume(),
    )
    for batch in split_into_batches(inputs.table("price_bars"), "fetched_at", cuts):
        store.refresh(batch)
    return store.table.read()


def upsert_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
    scorer: Scorer | None = None,
) -> DataFrame:
    """Merge previously unseen finance headlines into the stored daily sentiment, scoring each only once."""
    inputs = Inputs(spark, data_dir)
    store = DailySentiment(
        spark, get_job_output_dir(spark, out_dir, "sentiment-upserts")
    )
    for batch in split_into_batches(inputs.finance_headlines(), "received_at", cuts):
        store.add(batch, scorer or inputs.scorer())
    return store.table.read()


def split_into_batches(
    rows: DataFrame, timestamp_column: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into consecutive batches at the ``cuts`` timestamps. Rows on a boundary go to the later batch."""
    batches = []
    for cutoff in sorted(cuts):
        batches.append(rows.filter(col(timestamp_column) < cutoff))
        rows = rows.filter(col(timestamp_column) >= cutoff)
    return [*batches, rows]
