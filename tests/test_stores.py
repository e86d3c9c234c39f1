"""Tests for how stored tables handle replays, interrupted writes and incremental updates."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from marketloom.errors import MissingInputError
from marketloom.operators.bars import traded_bars
from marketloom.operators.indicators import compute_price_features
from marketloom.plans import backfills, runs
from marketloom.sources import sharded
from marketloom.sources.filesystem import read_record, write_record
from marketloom.sources.sharded import ShardedTable
from marketloom.stores.models import LossHistory
from marketloom.stores.prices import (
    BarHistory,
    BarLog,
    FeatureStore,
    TradedMonths,
    get_earliest_change_dates,
)
from tests.builders import (
    day,
    make_bar_row,
    evening,
    make_df,
    make_input_folder,
    count_rows_on_disk,
    values,
)
from tests.compare import assert_same_rows


def make_price_bars_df(*rows):
    return make_df("price_bars", rows)


def test_merge_rewrites_only_affected_period(spark, out):
    history = BarHistory(spark, out)
    history.merge(
        make_price_bars_df(
            make_bar_row("A", 0, 1.0), make_bar_row("A", 600, 2.0, days_late=5)
        )
    )
    files_before = set(history.table.read().inputFiles())
    history.merge(
        make_price_bars_df(make_bar_row("A", 600, 3.0), make_bar_row("B", 600, 4.0))
    )
    assert values(history.table.read(), "close_price") == [1, 2, 4]
    assert len(files_before & set(history.table.read().inputFiles())) == 1


def test_interrupted_merge_preserves_previous_table_version(spark, out, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    correction_df = make_price_bars_df(make_bar_row("A", 0, 2.0, days_late=1))
    BarHistory(spark, out).merge(make_price_bars_df(make_bar_row("A", 0, 1.0)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sharded, "write_record", raise_interrupt)
        BarHistory(spark, out).merge(correction_df)

    history = BarHistory(spark, out)
    assert values(history.table.read(), "close_price") == [1]
    history.merge(correction_df)
    assert values(history.table.read(), "close_price") == [2]
    assert [Path(folder).exists() for folder in history.table.superseded_folders()] == [
        True,
        True,
    ]


def test_second_writer_cannot_overwrite_record(spark, out):
    write_record(spark, f"{out}/1.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        write_record(spark, f"{out}/1.json", {"writer": 2})
    assert read_record(spark, f"{out}/1.json") == {"writer": 1}


def test_compacting_appended_batches_preserves_query_results(spark, out, monkeypatch):
    monkeypatch.setattr(sharded, "MAX_APPENDS", 2)
    bar_log, snapshots = BarLog(spark, out), []
    for days_late in (1, 3, 2):
        bar_log.add(
            make_price_bars_df(
                make_bar_row("A", 0, float(days_late), days_late=days_late)
            )
        )
        snapshots.append(
            (
                bar_log.table.read().count(),
                values(traded_bars(bar_log.table.read()), "close_price"),
            )
        )
    assert snapshots == [(1, [1]), (2, [3]), (1, [3])]


def test_refresh_deletes_corrected_asset_rows_without_rewriting_other_shards(
    spark, out
):
    store = FeatureStore(spark, out)
    store.refresh(
        make_price_bars_df(
            *(
                make_bar_row(ticker, day_offset, 1.0 + day_offset)
                for ticker in "ABCDEF"
                for day_offset in range(50)
            )
        )
    )
    store.table.refine(4)
    files_before = set(store.table.read().inputFiles())
    for _ in range(2):
        store.refresh(
            make_price_bars_df(make_bar_row("A", 7, 8.0, volume=0, days_late=99))
        )
        assert values(store.table.read(), "ticker") == list("BCDEF")
    assert (
        len(files_before)
        > len(files_before - set(store.table.read().inputFiles()))
        == 1
    )


def make_oscillating_bar(ticker, day_offset):
    return make_bar_row(ticker, day_offset, 100.0 + day_offset * 7 % 23)


def test_incremental_features_match_full_rebuild_with_new_late_and_corrected_bars(
    spark, out
):
    # FLAT's RSI depends on price changes older than any lookback window.
    history_rows = [
        make_oscillating_bar(ticker, day_offset)
        for ticker in "AB"
        for day_offset in range(700)
        if day_offset != 420
    ]
    history_rows += [
        (
            make_oscillating_bar("FLAT", day_offset)
            if day_offset < 30
            else make_bar_row("FLAT", day_offset, 90.0)
        )
        for day_offset in range(700)
    ]
    batches = [
        history_rows,
        [
            make_oscillating_bar("A", 700),
            make_oscillating_bar("A", 701),
            make_bar_row("FLAT", 700, 90.0),
            make_oscillating_bar("B", 420),
        ],
        [
            make_bar_row("A", 649, 1.0, volume=0, days_late=99),
            make_bar_row("B", 3, None, days_late=900),
            make_oscillating_bar("NEW", 0),
        ],
    ]
    store = FeatureStore(spark, out)
    for batch in batches:
        store.refresh(make_price_bars_df(*batch))
    all_bars_df = make_price_bars_df(*(row for batch in batches for row in batch))
    assert_same_rows(
        store.table.read().drop("is_new"),
        compute_price_features(traded_bars(all_bars_df)),
    )


def test_initial_build_writes_features_once_without_shuffle(
    spark, out, monkeypatch, capsys
):
    def explain_and_write(writer, path, **options):
        if path.startswith(f"{out}/features/"):
            writer._df.explain()
        original_write(writer, path, **options)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(sharded, "MAX_SHARD_BYTES", 20_000)
    history_df = make_price_bars_df(
        *(
            make_oscillating_bar(ticker, day_offset)
            for ticker in "ABC"
            for day_offset in range(300)
        )
    )
    store = FeatureStore(spark, out)
    store.refresh(history_df)
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 1 and "Exchange" not in plans
    assert len(list(Path(out).glob("features/*/shard=*"))) > 2
    assert_same_rows(
        store.table.read().drop("is_new"),
        compute_price_features(traded_bars(history_df)),
    )


def test_daily_refresh_io_is_independent_of_history_length(spark, out, monkeypatch):
    original_read, io_counts = ShardedTable.read, []

    def spy_read(table, shards=None):
        io_counts[-1]["read"] += original_read(table, shards).count()
        return original_read(table, shards)

    for first_day in (0, -3000):
        store_dir = f"{out}/{first_day}"
        FeatureStore(spark, store_dir).refresh(
            make_price_bars_df(
                *(
                    make_oscillating_bar("A", day_offset)
                    for day_offset in range(first_day, 1000)
                )
            )
        )
        io_counts.append({"read": 0, "written": -count_rows_on_disk(store_dir)})
        with monkeypatch.context() as patch:
            patch.setattr(ShardedTable, "read", spy_read)
            FeatureStore(spark, store_dir).refresh(
                make_price_bars_df(make_oscillating_bar("A", 1000))
            )
        io_counts[-1]["written"] += count_rows_on_disk(store_dir)
    assert io_counts[0] == io_counts[1] and io_counts[0]["written"] < 600


def test_shards_are_split_as_table_grows(spark, out, monkeypatch):
    monkeypatch.setattr(sharded, "MAX_SHARD_BYTES", 20_000)
    table = ShardedTable(spark, out, "ticker string")
    table.append(spark.range(6000).selectExpr("md5(string(id)) AS ticker"))
    assert (
        len(table.read().inputFiles()) >= 16
        and sharded.read_sharded(spark, out).distinct().count() == 6000
    )


def test_writer_deletes_only_its_own_expired_folders(spark, out, monkeypatch):
    monkeypatch.setattr(sharded, "RETAINED_VERSIONS", 1)
    BarHistory(spark, out).merge(make_price_bars_df(make_bar_row("A", 0, 1.0)))
    (other_writer_dir,), history = Path(out).glob("rows-*"), BarHistory(spark, out)
    for days_late in range(1, 6):
        history.merge(
            make_price_bars_df(
                make_bar_row("A", 0, float(days_late), days_late=days_late)
            )
        )
    assert other_writer_dir.exists() and len(history.table.superseded_folders()) == 2
    assert values(history.table.read(), "close_price") == [5]


def test_headlines_are_scored_and_counted_once_across_input_folders(
    spark, tmp_path, out
):
    scored_ids = []

    def score_by_id(titles_df):
        scored_ids.extend(values(titles_df, "headline_id"))
        score_columns = {
            "sentiment_label": lit("positive"),
            "confidence": col("headline_id").cast("double"),
        }
        return titles_df.drop("title").withColumns(score_columns)

    for folder, headline_ids in (
        ("feed", [1]),
        ("feed", [1, 2, 3, 3]),
        ("elsewhere", [1, 2, 3]),
    ):
        # The headline is synthetic test data.
        headline_rows = [
            (headline_id, 20200101, None, "Gold up", evening(day(headline_id)))
            for headline_id in headline_ids
        ]
        data_dir = make_input_folder(tmp_path / folder, headlines=headline_rows)
        sentiment_df = backfills.upsert_daily_sentiment(
            spark, data_dir, out, scorer=score_by_id
        )
    assert scored_ids == [1, 2, 3] and sentiment_df.collect() == [
        (day(0), 2, 1, 3, 3, 0, 2)
    ]


def test_new_losses_overwrite_only_matching_ensemble_member(spark, out):
    history = LossHistory(spark, out)
    history.record(
        make_df(
            "training_logs",
            [("A", 0, [1, 2], None), ("A", 1, [3], None), ("A", 2, [4], None)],
        )
    )
    history.record(make_df("training_logs", [("A", 0, [5], None), ("A", 2, None, [])]))
    assert values(history.table.read(), "loss") == [3, 5]


def test_missing_results_return_nulls_in_lookup_and_raise_in_report(spark, tmp_path):
    data_dir = make_input_folder(tmp_path, price_bars=[make_bar_row("A", 0, 1.0)])
    assert runs.lookup_asset_metrics(spark, data_dir).collect() == [
        ("A", None, False, None, None, None, None)
    ]
    with pytest.raises(MissingInputError, match="metrics"):
        runs.loss_curve_report(
            spark,
            make_input_folder(
                tmp_path, run_metrics=[("metrics/scores.csv", "A", 1, 1, 1, 1)]
            ),
        )


def test_months_reopen_from_last_unchanged_bar_regardless_of_gap(spark, out):
    bar_log = BarLog(spark, f"{out}/bars")
    months = TradedMonths(spark, f"{out}/months", bar_log)

    def append_and_reopen(*rows):
        bar_log.add(make_price_bars_df(*rows))
        return values(
            months.reopen(get_earliest_change_dates(make_price_bars_df(*rows)))[0],
            "trade_date",
        )

    assert (
        len(
            append_and_reopen(
                *(make_bar_row("A", day_offset, 1.0) for day_offset in range(62))
            )
        )
        == 62
    )
    post_suspension_bar = make_bar_row("A", 400, 1.0)
    zero_volume_correction = make_bar_row("A", 400, 1.0, volume=0, days_late=1)
    assert (
        append_and_reopen(post_suspension_bar)
        == append_and_reopen(post_suspension_bar)
        == [day(60), day(61), day(400)]
    )
    assert append_and_reopen(make_bar_row("A", 500, 1.0)) == [day(400), day(500)]
    assert append_and_reopen(zero_volume_correction) == [day(60), day(61), day(500)]
    assert append_and_reopen(make_bar_row("A", 450, 1.0)) == [
        day(60),
        day(61),
        day(450),
        day(500),
    ]
