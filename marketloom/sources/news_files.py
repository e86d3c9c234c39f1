"""Reader for news CSV batches whose column names and order vary between files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    explode,
    least,
    lit,
    month,
    nullif,
    sequence,
    struct,
    timestamp_seconds,
    to_json,
    xxhash64,
    year,
)

from marketloom.errors import MissingInputError
from marketloom.functions.dates import parse_compact_date, utc_midnight
from marketloom.sources.csv_records import RANGE_BYTES, read_records
from marketloom.sources.filesystem import exists
from marketloom.sources.listing import list_files

_DUPLICATE_CHUNK_SIZE = 100_000


def scan_headlines(
    spark: SparkSession, directory: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read ``file_path``, ``news_date``, category and ``title`` for each CSV record under ``directory``."""
    listing = list_files(spark, directory) if exists(spark, directory) else None
    if listing is None or listing.files.isEmpty():
        raise MissingInputError(f"No news file (*.csv) in {directory}")
    records_df = read_records(
        listing,
        ("news_date", "headline_category", "title"),
        _resolve_headers,
        range_bytes,
    )
    text_cols = (
        nullif(col(name), lit("")).alias(name)
        for name in ("headline_category", "title")
    )
    return records_df.select(
        "file_path", parse_compact_date("news_date").alias("news_date"), *text_cols
    )


def to_headlines(records_df: DataFrame) -> DataFrame:
    """Convert scanned records to the ``headlines`` schema.

    Each ID is a hash of the file path, the record and its index among duplicates in that file. Re-importing a file,
    even after an append, therefore assigns exactly the same IDs to its existing records.
    ``received_at`` is midnight UTC on the headline's date, or the Unix epoch if the date is null.
    """
    news_date = col("news_date")
    max_index = col("count") - 1
    chunk_end = least(col("copy_no") + _DUPLICATE_CHUNK_SIZE - 1, max_index)
    indexed_df = (
        records_df.groupBy(*records_df.columns)
        .count()
        .withColumn(
            "copy_no", explode(sequence(lit(0), max_index, lit(_DUPLICATE_CHUNK_SIZE)))
        )
        .withColumn("copy_no", explode(sequence("copy_no", chunk_end)))
    )
    return indexed_df.select(
        xxhash64(to_json(struct(*records_df.columns, "copy_no"))).alias("headline_id"),
        (year(news_date) * 10_000 + month(news_date) * 100 + day(news_date)).alias(
            "publish_date"
        ),
        "headline_category",
        col("title").alias("headline_text"),
        coalesce(utc_midnight(news_date), timestamp_seconds(lit(0))).alias(
            "received_at"
        ),
    )


def _resolve_headers(header: list[str]) -> tuple[str, str, str]:
    date_col, title_col = (
        ("publish_date", "headline_text")
        if "publish_date" in header
        else ("Date", "Title")
    )
    return date_col, "headline_category", title_col
