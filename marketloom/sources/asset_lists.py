"""Reader for the manually maintained stock and ETF lists: text files with one ticker per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit

from marketloom.sources.filesystem import exists
from marketloom.sources.tables import empty_table

LIST_FILES = {"stock": "stocks.txt", "etf": "etfs.txt"}


def read_asset_list(spark: SparkSession, directory: str, asset_class: str) -> DataFrame:
    """Read one ``ticker`` per line from the stock or ETF list, or return an empty DataFrame if it is missing.

    Trims spaces and tabs, and skips blank lines and lines starting with '#'. A list may be a directory of part files.
    """
    path = f"{directory}/{LIST_FILES[asset_class]}"
    if not exists(spark, path):
        return empty_table(spark, "ticker string")
    tickers_df = spark.read.text(path).select(
        btrim("value", lit(" \t")).alias("ticker")
    )
    return tickers_df.filter((col("ticker") != "") & ~col("ticker").startswith("#"))
