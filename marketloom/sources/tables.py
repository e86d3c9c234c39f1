"""Read input tables and write full result tables and reports."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.cluster import get_job_output_dir
from marketloom.errors import MissingInputError
from marketloom.sources.filesystem import exists, remove_folder
from marketloom.sources.schemas import INPUT_SCHEMAS

log = logging.getLogger(__name__)

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Readers decode thousands of rows per batch. When rows hold model weights, only the row group size bounds memory use.
PARQUET_OPTIONS = {"parquet.block.size": 32 << 20}
FORMAT_OPTIONS = {"parquet": PARQUET_OPTIONS, "csv": CSV_OPTIONS}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame; ``limit(0)`` tells the optimizer it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return (
        spark.read.schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
        .format(file_format)
        .load(path)
    )


def scan_optional(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Like ``scan``, but return an empty DataFrame if the table is missing."""
    return (
        scan(spark, path, schema, file_format)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return exists(spark, input_path(data_dir, name))


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table. If ``optional``, a missing table is read as empty."""
    return (scan_optional if optional else scan)(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name]
    )


def check_inputs(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise an error listing all missing tables and columns; an explicit schema would read such columns as null."""
    errors = []
    for name in names:
        if not has_input(spark, data_dir, name):
            errors.append(f"table {name} is missing")
            continue
        actual_cols = spark.read.parquet(input_path(data_dir, name)).columns
        expected_cols = StructType.fromDDL(INPUT_SCHEMAS[name]).names
        errors += [
            f"table {name} lacks column {column}"
            for column in expected_cols
            if column not in actual_cols
        ]
    if errors:
        raise MissingInputError(f"Unusable input in {data_dir}: {'; '.join(errors)}")


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write a table, overwriting previous output by default, and read it back."""
    df.write.mode(mode).options(**FORMAT_OPTIONS[file_format]).format(file_format).save(
        path
    )
    return scan(df.sparkSession, path, df.schema, file_format)


def materialize_with_stats(
    df: DataFrame, name: str, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` in shared storage, so Spark knows its size and broadcasts it only if it is small.

    Filters on the ``folders_by`` columns get partition pruning. The table is deleted when the application exits.
    """
    path = get_job_output_dir(df.sparkSession, None, name)
    df.write.options(**PARQUET_OPTIONS).partitionBy(*folders_by).parquet(path)
    remove_folder(df.sparkSession, path, at_exit=True)
    return scan(df.sparkSession, path, df.schema)


def write_report(df: DataFrame, path: str, description: str) -> int:
    """Write a job's skipped or rejected records. The report may be large, so only its row count is logged."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    count = observation.get["rows"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "%s: %d, listed in %s",
        description,
        count,
        path,
    )
    return count
