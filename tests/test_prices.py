"""Tests for the output tables and reports of the price jobs."""

from datetime import date

import pytest

from marketloom.errors import MissingInputError
from marketloom.operators.assets import (
    build_asset_universe,
    list_tickers,
    deduplicate_assets,
    create_tickers_df,
)
from marketloom.operators.bars import adjust_prices
from marketloom.plans import prices
from marketloom.plans.prices_sql import CURRENT_BARS
from marketloom.sources.sharded import read_sharded
from tests.builders import (
    make_bars_from_closes,
    day,
    make_bar_row,
    make_df,
    make_input_folder,
    values,
)
from tests.compare import assert_same_rows, run_sql


def test_ingest_overwrites_loaded_assets_and_preserves_failed_assets(
    spark, tmp_path, out
):
    asset_rows = [("A", "stock", None), ("B", "stock", None)]
    first_batch = [
        make_bar_row("A", 0, 1.0),
        make_bar_row("A", 1, 2.0),
        make_bar_row("B", 0, 3.0),
    ]
    prices.ingest_bars(
        spark,
        make_input_folder(
            tmp_path / "first", assets=asset_rows, price_bars=first_batch
        ),
        out,
    )

    second_batch = [
        make_bar_row("A", 1, 4.0),
        make_bar_row("B", 2, 5.0),
        make_bar_row("C", 0, 6.0),
    ]
    data_dir = make_input_folder(
        tmp_path / "second", assets=asset_rows, price_bars=second_batch
    )
    for _ in range(2):
        assert values(
            prices.ingest_bars(spark, data_dir, out, run_date=date(2020, 1, 3)),
            "close_price",
        ) == [3, 4]
    assert values(spark.read.parquet(f"{out}/failed_assets"), "ticker") == ["B"]


def test_ingest_loads_all_bars_before_today_by_default(spark, tmp_path, out):
    today_offset = (date.today() - day(0)).days
    bar_rows = [
        make_bar_row("A", today_offset - 1, 1.0),
        make_bar_row("A", today_offset + 1, 2.0),
    ]
    prices.ingest_bars(
        spark,
        make_input_folder(tmp_path, assets=[("A", "stock", None)], price_bars=bar_rows),
        out,
    )
    assert values(read_sharded(spark, f"{out}/price_history"), "close_price") == [1]


def test_price_features_preserves_rows_on_rerun_and_reports_insufficient_history(
    spark, tmp_path, out
):
    bar_rows = [
        make_bar_row("LONG", day_offset, 1.0 + day_offset) for day_offset in range(60)
    ] + [make_bar_row("SHORT", 0, 1.0)]
    data_dir = make_input_folder(tmp_path, price_bars=bar_rows)
    assert [prices.price_features(spark, data_dir, out).count() for _ in range(2)] == [
        11,
        11,
    ]
    assert spark.read.parquet(f"{out}/price_features").count() == 11
    assert values(spark.read.parquet(f"{out}/assets_without_features"), "ticker") == [
        "SHORT"
    ]


def test_each_current_bar_is_either_valid_or_quarantined(spark, market, out):
    prices.validate_bars(spark, market, out)
    combined_df = spark.read.parquet(
        f"{out}/sound_bars", f"{out}/quarantined_bars"
    ).select("ticker", "trade_date")
    assert_same_rows(
        combined_df, run_sql(CURRENT_BARS, market).select(combined_df.columns)
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="price_bars"):
        prices.macd(spark, str(tmp_path))


def test_bars_without_adjusted_close_are_unchanged(spark):
    assert_same_rows(
        adjust_prices(make_bars_from_closes([1, 2])), make_bars_from_closes([1, 2])
    )


def test_ticker_listed_as_stock_and_etf_resolves_to_etf(spark):
    assets_df = deduplicate_assets(
        build_asset_universe(
            stocks=create_tickers_df(spark, ["A", "B"]),
            etfs=create_tickers_df(spark, ["B"]),
        )
    )
    assert dict(assets_df.collect()) == {"A": "stock", "B": "etf"}


def test_tickers_are_listed_in_byte_order(spark):
    tickers_df = list_tickers(
        make_df("ticker string", zip(["b", "B", "A&B", "b", "A B"]))
    )
    assert dict(tickers_df.collect()) == {"A B": 1, "A&B": 2, "B": 3, "b": 4}
