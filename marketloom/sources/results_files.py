"""Locate and read the latest results file in a tree of run directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_replace

from marketloom.errors import MissingInputError
from marketloom.operators.runs import METRIC_NAMES, find_latest_results_file
from marketloom.sources.csv_records import read_records, make_header_resolver
from marketloom.sources.listing import list_files


def find_metrics(
    spark: SparkSession, root: str, name_contains: str = "metrics"
) -> DataFrame:
    """Read the last CSV by path order under ``root`` whose name contains ``name_contains``, as ``run_metrics``.

    A directory of part files, as written by the backtests, counts as one file. Selection uses paths only. Columns
    are matched by name, ignoring case and order; missing or non-numeric metrics are null.
    """
    listing = list_files(spark, root)
    logical_path = regexp_replace("file_path", "/part-[^/]*$", "")
    latest_path = find_latest_results_file(
        listing.files.select(logical_path.alias("file_path")), name_contains
    )
    if latest_path is None:
        raise MissingInputError(
            f"No results file with '{name_contains}' in its name below {root}"
        )
    columns = ("ticker", *METRIC_NAMES)
    records = read_records(
        listing.filter(logical_path == latest_path),
        columns,
        make_header_resolver(columns),
    )
    metrics = (col(name).try_cast("double") for name in METRIC_NAMES)
    return records.filter(isnotnull("ticker")).select(
        lit(latest_path).alias("file_path"), "ticker", *metrics
    )
