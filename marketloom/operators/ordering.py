"""Union, deduplicate and number rows without moving a whole table or a hot key into a single partition."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from marketloom.cluster import materialize
from marketloom.functions.numeric import ColumnOrName
from marketloom.functions.windows import ordered_asset_window, expanding_frame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda rows, batch: rows.unionByName(batch, allowMissingColumns=True), batches
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the greatest ``version_col`` for each key, preserving its null values.

    Rows with the same key and version must be exact duplicates. Partial aggregation reduces each input
    split before the shuffle, so hot keys do not cause skew.
    """
    latest_values = [
        max_by(name, version_col).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values)


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order_by``, which must have no ties. The result is in that order.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of the preceding
    partitions. Only those counts, one row per partition, are gathered in a single task.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_stretch": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(expanding_frame(Window.orderBy("_stretch")))
    partition_offsets = (
        sorted_rows.groupBy("_stretch")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select("_stretch", (cumulative_count - col("_last_serial")).alias("_shift"))
    )
    return sorted_rows.join(broadcast(partition_offsets), "_stretch").select(
        *rows.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def last_rows(rows: DataFrame, count: int, day: str = "trade_date") -> DataFrame:
    """Return each asset's latest ``count`` rows, with ``rows_back`` starting at 0 for the most recent."""
    row_number = F.row_number().over(ordered_asset_window(desc(day)))
    return (
        rows.withColumn("rows_back", row_number)
        .filter(col("rows_back") <= count)
        .withColumn("rows_back", col("rows_back") - 1)
    )
