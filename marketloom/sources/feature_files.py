"""I/O for per-asset feature files and the accompanying daily sentiment file.

A feature file contains exactly the columns of its source price file, followed by the fifteen features. This lets
readers distinguish a value that is missing on one day from a column that the asset never had.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from marketloom.cluster import materialize
from marketloom.functions.dates import local_trade_date
from marketloom.functions.numeric import finite
from marketloom.operators.indicators import FEATURES
from marketloom.operators.sentiment import SENTIMENT_SCHEMA
from marketloom.sources import price_files
from marketloom.sources.filesystem import exists
from marketloom.sources.listing import Listing
from marketloom.sources.price_files import RAW_HEADERS, Columns, has_column
from marketloom.sources.tables import empty_table

FEATURE_COLUMNS = Columns(
    RAW_HEADERS | {name: name for name in FEATURES}, needed=("Close",), any_case=True
)
# These features apply only to some asset types, so they are excluded from the completeness check.
SECTOR_FEATURES = ("sma_20", "yield_curve_proxy")


def write_feature_files(features_df: DataFrame, directory: str) -> None:
    """Write traded bars from price files, enriched by ``with_indicators``, as one date-sorted CSV file per asset.

    Warm-up rows are dropped, so a short history produces a header-only file. Other assets' partitions are preserved.
    """

    def build_csv_line(date_col: Column, fields: dict[str, Column]) -> Column:
        present_cols = (
            when(has_column(name), col) if name in RAW_HEADERS else col
            for name, col in fields.items()
        )
        return concat_ws(",", date_col, *present_cols)

    header_line = build_csv_line(
        lit("Date"),
        {name: lit(header) for name, header in FEATURE_COLUMNS.titles.items()},
    )
    string_cols = {
        name: coalesce(F.col(name).cast("string"), lit(""))
        for name in FEATURE_COLUMNS.titles
    }
    data_line = build_csv_line(F.col("trade_date").cast("string"), string_cols)
    # The first row is always in the warm-up period, so it can be replaced with the header.
    line = when(F.col("bar_no") == 1, header_line).otherwise(data_line)
    output_df = features_df.filter(
        (F.col("bar_no") == 1) | isnotnull("sma_50")
    ).sortWithinPartitions("ticker", "trade_date")
    writer = (
        output_df.select("ticker", line)
        .write.partitionBy("ticker")
        .option("partitionOverwriteMode", "dynamic")
    )
    # Headers vary by asset, so each line is a single preformatted value that must not be quoted.
    writer.mode("overwrite").csv(directory, quote="", sep="\t")


def list_feature_files(
    spark: SparkSession, directory: str, tickers_df: DataFrame | None = None
) -> Listing:
    """List the feature files under ``directory`` with their column layouts, optionally filtered to ``tickers_df``.

    Header matching is case-insensitive, so ``SMA_50`` matches ``sma_50``.
    """
    listing = price_files.list_price_files(spark, directory, FEATURE_COLUMNS)
    if tickers_df is None:
        return listing
    return listing._replace(
        files=materialize(listing.files.join(tickers_df, "ticker", "left_semi"))
    )


def read_feature_files(listing: Listing) -> DataFrame:
    """Read rows with a valid date from the usable feature files in ``listing``. Dates are not deduplicated."""
    features_df = price_files.read_price_lines(price_files.usable(listing)).filter(
        isnotnull("trade_date")
    )
    return features_df.withColumn("above_sma_50", F.col("above_sma_50").try_cast("int"))


def is_complete_row() -> Column:
    """Return a predicate that checks that all columns in a row's source file, except sector features, are non-null."""
    required_cols = (
        name for name in FEATURE_COLUMNS.titles if name not in SECTOR_FEATURES
    )
    return reduce(and_, (isnotnull(name) | ~has_column(name) for name in required_cols))


def scan_daily_sentiment(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``news_date`` and the available sentiment features from a CSV file, with one row per date.

    Header matching is case-insensitive, and the date column may be named ``Date``. Rows with invalid dates are dropped,
    and dates are deduplicated by keeping the maximum feature struct. A missing file yields an empty DataFrame.
    """
    raw_df = (
        spark.read.csv(path, header=True, escape='"')
        if path and exists(spark, path)
        else None
    )
    source_cols = (
        {name.lower(): f"`{name}`" for name in raw_df.columns} if raw_df else {}
    )
    date_col = source_cols.get("news_date") or source_cols.get("date")
    date_field, *feature_fields = StructType.fromDDL(SENTIMENT_SCHEMA)
    feature_cols = [
        finite(F.col(source_cols[field.name]).try_cast("double"))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in feature_fields
        if field.name in source_cols
    ]
    if not (date_col and feature_cols):
        return empty_table(spark, SENTIMENT_SCHEMA)
    daily_df = raw_df.groupBy(local_trade_date(date_col).alias(date_field.name)).agg(
        F.max(struct(*feature_cols)).alias("line")
    )
    return daily_df.filter(isnotnull(date_field.name)).select(date_field.name, "line.*")
