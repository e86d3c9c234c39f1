"""Base class for streams: a landing directory, checkpointing and idempotent micro-batches.

Bars get corrected and headlines arrive weeks late, and neither may be dropped, so there is no watermark
to expire state. State is kept in sharded tables instead of the state store, so a batch rewrites only
the affected shards and other jobs can read the state.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators.ordering import union_batches
from marketloom.sources.filesystem import exists
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.tables import read_input, write_table

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class Stream(ABC):
    """A streaming job that stores its tables and checkpoint under ``base_dir``.

    New rows for each table in ``feeds`` arrive as Parquet files under ``<landing_dir>/<table>``.
    """

    feeds: Sequence[str]

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. After a failure, Spark replays the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def arrivals(self, landing_dir: str, options: dict[str, object]) -> DataFrame:
        """Union all feeds into one stream, with a ``feed`` column identifying each row's source table."""
        reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
        streams = [
            reader.schema(INPUT_SCHEMAS[feed])
            .parquet(f"{landing_dir}/{feed}")
            .withColumn("feed", lit(feed))
            for feed in self.feeds
        ]
        return union_batches(*streams)

    def deliver(
        self, df: DataFrame, landing_dir: str, feed: str, delivery_id: int
    ) -> None:
        """Write a feed's rows to the landing directory, unless this delivery has already been written."""
        path = f"{landing_dir}/{feed}/delivery-{delivery_id}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            write_table(df, path)

    def start(
        self, landing_dir: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at ``interval`` if given; otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals(
                landing_dir,
                {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE},
            )
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, data_dir: str, landing_dir: str | None = None, interval: str | None = None
    ) -> DataFrame:
        """Stream from ``landing_dir`` if given, otherwise backfill from ``data_dir``; return the stored result."""
        if landing_dir:
            self.start(landing_dir, interval).awaitTermination()
        else:
            self.replay(data_dir)
        return self.result()

    def replay(self, data_dir: str, n_deliveries: int = 3) -> None:
        """Backfill from historical data through a landing directory under the stream's base directory.

        Rows are hash-partitioned into deliveries, so they arrive out of event-time order. The stream stops
        after each delivery and resumes from its checkpoint for the next.
        """
        landing_dir = f"{self.folder}/inbox"
        for delivery_id in range(n_deliveries):
            for feed in self.feeds:
                df = read_input(self.spark, data_dir, feed)
                in_delivery = pmod(xxhash64(*df.columns), n_deliveries) == delivery_id
                self.deliver(df.filter(in_delivery), landing_dir, feed, delivery_id)
            self.start(landing_dir).awaitTermination()
