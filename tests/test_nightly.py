"""Tests for the nightly pipeline and its failure recovery."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marketloom.errors import MissingInputError
from marketloom.operators.headlines import clean_headlines
from marketloom.plans.news_sql import CLEAN_HEADLINES, SENTIMENT_FEATURES
from marketloom.plans.nightly import nightly_run
from marketloom.plans.prices_sql import INGESTED_BARS, build_indicators_query
from tests.builders import day, make_input_folder, values
from tests.compare import run_sql

EXPECTED = {
    "bars": INGESTED_BARS,
    "features": f"FROM ({build_indicators_query(f'FROM ({INGESTED_BARS}) WHERE volume > 0')}) WHERE sma_50 IS NOT NULL",
    "headlines": CLEAN_HEADLINES,
    "sentiment": SENTIMENT_FEATURES,
}


def test_reports_all_missing_inputs_before_writing_output(spark, market, tmp_path, out):
    data_dir = make_input_folder(tmp_path / "in", assets=[])
    pq.write_table(
        run_sql("SELECT * EXCLUDE (volume) FROM price_bars", market),
        f"{data_dir}/price_bars.parquet",
    )
    with pytest.raises(
        MissingInputError,
        match="price_bars lacks column volume; table headlines is missing",
    ):
        nightly_run(spark, data_dir, out, date(2026, 1, 5))
    assert not Path(out).exists()


def test_clean_headlines_scans_input_once_and_leaves_cache_empty(spark):
    n_rows = 30_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The headlines are synthetic test data.
    synthetic_columns = {
        "publish_date": lit(20200101),
        "headline_category": lit("news"),
        "headline_text": lit("Gold up"),
    }
    headlines_df = (
        spark.range(n_rows, numPartitions=3)
        .toDF("headline_id")
        .withColumns(synthetic_columns)
    )
    spark.catalog.clearCache()
    cleaned_df = clean_headlines(
        headlines_df.mapInArrow(count_rows_read, headlines_df.schema)
    )
    assert values(cleaned_df, "sort_pos", "headline_id") == list(range(1, n_rows + 1))
    # Looking for the first match may add a partial scan of the input.
    assert n_rows <= rows_read.value < 2 * n_rows
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
