"""Storage for price bars and the features derived from them."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    trunc,
    try_element_at,
    zeroifnull,
)

from marketloom.cluster import materialize, partition_by_asset, shuffles_sized_for
from marketloom.functions.windows import ordered_asset_window, expanding_frame
from marketloom.operators.bars import (
    BAR_KEY,
    current_bars,
    merge_fetches,
    normalize_downloads,
    traded_bars,
)
from marketloom.operators.indicators import (
    FEATURE_SCHEMA,
    select_feature_rows,
    is_complete,
    with_indicators,
)
from marketloom.sources.schemas import BARS, INPUT_SCHEMAS
from marketloom.sources.sharded import ShardedTable
from marketloom.sources.tables import materialize_with_stats

# Number of traded bars between checkpoints of an asset's running state.
CHECKPOINT_INTERVAL_BARS = 50
# Number of checkpoints spanned by the longest window (200 bars).
WARMUP_CHECKPOINTS = 4
# Size of a stored feature row, assuming no compression.
FEATURE_ROW_BYTES = 160

_CHECKPOINT_TYPE = "struct<trade_date: date, bar_no: int, mean_gain: double, mean_loss: double, n_complete: bigint>"


class BarHistory:
    """The latest fetch per ticker and date, in a table that needs no deduplication on read."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{INPUT_SCHEMAS['price_bars']}, first_fetched_at timestamp"
        self.table = ShardedTable(spark, path, schema, BAR_KEY, "trade_date")

    def merge(self, downloads: DataFrame) -> None:
        """Upsert bars, keeping the latest fetch regardless of batch order."""
        self.table.merge(normalize_downloads(downloads), merge_fetches)


def get_earliest_change_dates(
    batch: DataFrame, date_col: Column | str = "trade_date"
) -> DataFrame:
    """Return each ticker's earliest date in the batch as ``since``; results may have changed from that date on."""
    return materialize(batch.groupBy("ticker").agg(F.min(date_col).alias("since")))


class RecomputedBars(NamedTuple):
    """All traded bars ``with_indicators`` on or after ``since`` for each ticker in ``starts``."""

    rows: DataFrame
    starts: DataFrame


class BarLog:
    """A log of the bars a job has ingested, supporting incremental recomputation.

    A daily batch affects nearly every asset, so it is appended and deduplicated to the latest fetch on read.
    Periodic checkpoints (``marks``) hold state that a bounded window cannot recover: the row count and the RSI's
    running means. Computation resumes from a checkpoint shortly before an asset's earliest change, regardless of
    history length. See ``traded_bars`` for ``without_volume``.
    """

    def __init__(
        self, spark: SparkSession, path: str, without_volume: DataFrame | None = None
    ):
        self._without_volume = without_volume
        self.table = ShardedTable(
            spark,
            f"{path}/fetches",
            f"{BARS}, fetched_at timestamp",
            BAR_KEY,
            "trade_date",
        )
        self._marks = ShardedTable(
            spark, f"{path}/marks", f"ticker string, marks array<{_CHECKPOINT_TYPE}>"
        )

    def add(self, downloads: DataFrame) -> None:
        """Append a batch. Out-of-order and duplicate batches do not affect read results."""
        self.table.append(downloads, current_bars)

    def traded_since(self, start_dates: DataFrame) -> DataFrame:
        """Return the traded bars on or after ``since`` for each ticker in ``start_dates``."""
        return traded_bars(
            self.table.read_since(start_dates), without_volume=self._without_volume
        )

    def recompute(self, changes: DataFrame) -> RecomputedBars:
        """Recompute indicators, starting at least one unchanged bar before each ticker's earliest change.

        ``changes`` comes from ``get_earliest_change_dates``. If it has a ``lookback`` column, the result also
        covers that many preceding complete feature rows.
        """
        indicators, start_dates = self._resume(changes)
        return RecomputedBars(partition_by_asset(indicators.drop("since")), start_dates)

    def recompute_changed(self, changes: DataFrame) -> DataFrame:
        """Like ``recompute``, but return only rows from each change on, keeping the existing partitioning by asset."""
        return (
            self._resume(changes)
            .rows.filter(col("trade_date") >= col("since"))
            .drop("since")
        )

    def _resume(self, changes: DataFrame) -> RecomputedBars:
        plan = materialize(self._plan(changes))
        warmup_starts = plan.select("ticker", _checkpoint_date("resume").alias("since"))
        # With a power-of-two partition count, all assets in a partition map to one bucket of a sharded table.
        with shuffles_sized_for(
            self.table.spark, 1 << self.table.stored_bytes().bit_length()
        ):
            bars = self.traded_since(warmup_starts).join(
                plan.select("ticker", "since", "resume", "anchor"), "ticker"
            )
            indicators = materialize(
                with_indicators(bars).filter(
                    col("trade_date") >= _checkpoint_date("anchor")
                )
            )

        is_new = col("trade_date") > _checkpoint_date("anchor")
        n_complete = zeroifnull("anchor.n_complete") + count_if(is_complete()).over(
            expanding_frame(ordered_asset_window())
        )
        new_checkpoints = (
            indicators.filter(is_new)
            .withColumn(
                "mark",
                struct(
                    "trade_date", "bar_no", "mean_gain", "mean_loss", n_complete
                ).cast(_CHECKPOINT_TYPE),
            )
            .filter(col("bar_no") % CHECKPOINT_INTERVAL_BARS == 0)
            .groupBy("ticker")
            .agg(sort_array(collect_list("mark")).alias("added"))
        )
        checkpoints = plan.join(new_checkpoints, "ticker", "left").withColumn(
            "marks", coalesce(concat("marks", "added"), "marks")
        )
        self._marks.replace(plan.select("ticker"), checkpoints)
        start_dates = plan.select("ticker", _checkpoint_date("anchor").alias("since"))
        return RecomputedBars(indicators.drop("resume", "anchor"), start_dates)

    def _plan(self, changes: DataFrame) -> DataFrame:
        """Return each ticker's retained checkpoints (``marks``), the last (``anchor``) and the ``resume`` point."""
        lookback = zeroifnull("lookback") if "lookback" in changes.columns else lit(0)
        unchanged = F.filter(
            coalesce("marks", array()), lambda ckpt: ckpt["trade_date"] < col("since")
        )
        return (
            changes.join(self._marks.lookup(changes.select("ticker")), "ticker", "left")
            .withColumn("marks", unchanged)
            .withColumn(
                "n_spare", try_element_at("marks", lit(-1))["n_complete"] - lookback
            )
            .withColumn(
                "marks",
                F.filter("marks", lambda ckpt: ckpt["n_complete"] <= col("n_spare")),
            )
            .select(
                *("ticker", "since", "marks"),
                try_element_at("marks", lit(-1)).alias("anchor"),
                try_element_at("marks", lit(-1 - WARMUP_CHECKPOINTS)).alias("resume"),
            )
        )


def _checkpoint_date(checkpoint_col: str) -> Column:
    """Return a checkpoint's trade date, or the minimum date if the checkpoint is null."""
    return _coalesce_min_date(col(f"{checkpoint_col}.trade_date"))


def _coalesce_min_date(date_col: Column) -> Column:
    return coalesce(date_col, lit(date.min.isoformat()).cast("date"))


class TradedMonths:
    """Each asset's first trade date per month, for monthly results that need no indicators.

    These dates bound how far back the last unchanged bar can be, even across a long suspension, without reading bars.
    """

    def __init__(self, spark: SparkSession, path: str, bars: BarLog):
        self._bars = bars
        self._table = ShardedTable(spark, path, "ticker string, first_days array<date>")

    def reopen(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return whole months of traded bars and their start dates, given the output of ``get_earliest_change_dates``.

        A ticker's start date, ``since``, is the month of its last traded bar before the change. This is idempotent.
        """
        unchanged = F.filter(
            coalesce("first_days", array()), lambda day: day < col("since")
        )
        plan = materialize(
            changes.join(self._table.lookup(changes.select("ticker")), "ticker", "left")
            .select("ticker", unchanged.alias("kept"))
            .withColumn("since", _coalesce_min_date(trunc(array_max("kept"), "month")))
        )
        start_dates = plan.select("ticker", "since")
        traded = materialize(self._bars.traded_since(start_dates))
        months = traded.groupBy("ticker", trunc("trade_date", "month")).agg(
            F.min("trade_date").alias("first_day")
        )
        updates = months.groupBy("ticker").agg(collect_list("first_day").alias("found"))
        first_days = array_union("kept", coalesce("found", array())).alias("first_days")
        self._table.replace(
            plan.select("ticker"),
            plan.join(updates, "ticker", "left").select("ticker", first_days),
        )
        return traded, start_dates


class FeatureStore:
    """Price features, rewritten for each asset in a batch from its earliest changed date on.

    ``is_new`` flags rows added after the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        without_volume: DataFrame | None = None,
    ):
        self._bars = BarLog(spark, f"{base_dir}/bars", without_volume)
        schema = f"{FEATURE_SCHEMA}, is_new boolean"
        self.table = ShardedTable(
            spark, f"{base_dir}/features", schema, BAR_KEY, "trade_date"
        )

    def refresh(self, downloads: DataFrame) -> None:
        """Apply a batch. After a failure, retry with the same batch."""
        changes = materialize_with_stats(
            get_earliest_change_dates(downloads), "feature-changes"
        )
        self._bars.add(downloads)
        features = select_feature_rows(self._bars.recompute_changed(changes))
        if self.table.version:
            existing = self.table.read_since(changes).select(*BAR_KEY, "is_new")
            self.table.replace_ends(
                changes,
                features.join(existing, list(BAR_KEY), "left").fillna({"is_new": True}),
            )
        else:
            self.table.load(
                features.withColumn("is_new", lit(False)), FEATURE_ROW_BYTES
            )
