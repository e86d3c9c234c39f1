"""Cluster utilities: session setup, shared storage and partition sizing."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows take up to 40x their Parquet size in a task's sort buffers and hash tables.
STORED_BYTES_PER_TASK = 8 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI. Jobs also work with an externally created session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single chain of window functions generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With artifact isolation, each streaming query start recompiles its code and launches new Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("marketloom").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_job_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Upstream shuffle files are no longer needed, so Spark cleans them up immediately.
    """
    get_shared_dir(rows.sparkSession)
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return rows.select("*").checkpoint()


def task_count(spark: SparkSession) -> int:
    """One task for every core, or more if the session sets ``spark.sql.shuffle.partitions`` higher."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def task_count_for_size(stored_bytes: int, min_tasks: int) -> int:
    """Return the number of tasks needed to bound partition size for a table of this on-disk size."""
    return max(min_tasks, stored_bytes // STORED_BYTES_PER_TASK)


@contextmanager
def shuffles_sized_for(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Scale the shuffle partition count to a table's on-disk size for joins and aggregations run in the block."""
    with session_setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(task_count_for_size(stored_bytes, task_count(spark))),
    ):
        yield


def partition_by_asset(rows: DataFrame, stored_bytes: int = 0) -> DataFrame:
    """Repartition by ticker so downstream windows, aggregations and per-asset tasks reuse a single shuffle.

    The partition count is explicit because these rows are narrow but expensive to process: size-based
    coalescing would leave cores idle. It scales with ``stored_bytes``, the on-disk size of the source table.
    """
    return rows.repartition(
        task_count_for_size(stored_bytes, task_count(rows.sparkSession)), "ticker"
    )
