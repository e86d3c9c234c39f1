"""Tests for reading and writing CSV files. All file contents are synthetic."""

import csv
import io
import os
import random
import re
from datetime import date
from itertools import product

import pytest

from marketloom.errors import MissingInputError
from marketloom.plans import runs
from marketloom.sources.news_files import to_headlines, scan_headlines
from marketloom.sources.results_files import find_metrics
from tests.builders import make_arrow_table, make_df, make_input_folder, values
from tests.compare import assert_same_rows, run_sql

RECORDS_SCHEMA = (
    "file_path string, news_date date, headline_category string, title string"
)


def get_landed_files(data_dir, subdir):
    rows = run_sql(
        f"FROM landed_files WHERE file_path LIKE '{subdir}/%.csv'", data_dir
    ).to_pylist()
    return {row["file_path"]: row["file_text"] or "" for row in rows}


def parse_date_or_none(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def parse_news_records(file_contents):
    for path, text in file_contents.items():
        for record in csv.DictReader(io.StringIO(text, newline="")):
            date_col, title_col = (
                ("publish_date", "headline_text")
                if "publish_date" in record
                else ("Date", "Title")
            )
            yield path, parse_date_or_none(record.get(date_col)), record.get(
                "headline_category"
            ) or None, record.get(title_col) or None


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def assert_matches_csv_module(spark, data_dir, file_contents, split_bytes):
    for name, text in file_contents.items():
        (data_dir / name).write_bytes(text.encode())
    assert_same_rows(
        scan_headlines(spark, str(data_dir), split_bytes),
        make_arrow_table(RECORDS_SCHEMA, parse_news_records(file_contents)),
    )


@pytest.mark.parametrize("split_bytes", [61, 4000, 128 << 20])
def test_special_character_combinations_round_trip(spark, tmp_path, split_bytes):
    special_chars = ["", "a", " ", "\t", ",", '"', "\\", "\n", "\r\n", "\r", "#"]
    titles = ["".join(chars) for chars in product(special_chars, repeat=3)]
    without_lone_cr = [title for title in titles if not re.search("\r(?!\n)", title)]
    dialects = [
        {"lineterminator": "\n", "quoting": csv.QUOTE_ALL},
        {"lineterminator": "\r\n"},
    ]
    file_contents = {}
    for i, (file_titles, dialect) in enumerate(
        product([titles, without_lone_cr], dialects)
    ):
        buffer = io.StringIO()
        rows = [
            ("headline_category", "publish_date", "headline_text"),
            *((title, 20240102, title) for title in file_titles),
        ]
        csv.writer(buffer, **dialect).writerows([*rows, ()])
        file_contents[f"{i}.csv"] = buffer.getvalue()
    assert_matches_csv_module(spark, tmp_path, file_contents, split_bytes)


@pytest.mark.parametrize("split_bytes", [5, 300, 128 << 20])
def test_keeps_records_with_unescaped_quotes_or_fields_spanning_splits(
    spark, tmp_path, split_bytes, caplog
):
    # These files are deliberately corrupted.
    noise = "".join(
        random.Random(1).choices(['"', '"', '""', ",", "\n", "\r\n", "a", " "], k=3000)
    )
    file_contents = {
        "stray.csv": 'Date,Title\n20240101,Gold 5" bar sells\n'
        + "20240102,plain\n" * 40
        + '20240103,"a"b"c\n',
        "long.csv": 'Title,"Date"\n"'
        + 'line, ""quoted""\n\n' * 80
        + '",20240104\nlast,20240105',
        "noise.csv": f"Date,Title\n{noise}a",
        "unclosed.csv": 'Date,Title\n20240106,whole\n20240107,"cut\noff',
    }
    assert_matches_csv_module(spark, tmp_path, file_contents, split_bytes)
    assert "end inside a quoted field" in caplog.text


def test_imported_headline_ids_are_stable_and_unique(spark):
    def get_ids(*records):
        return set(
            values(to_headlines(make_df(RECORDS_SCHEMA, records)), "headline_id")
        )

    first = [
        ("a.csv", None, None, "x"),
        ("a.csv", None, None, "x"),
        ("a.csv", None, "x", None),
    ]
    second = [("a.csv", None, None, "y"), ("b.csv", None, None, "x")]
    assert len(get_ids(*first, *second)) == 5 and get_ids(*second, *first) == get_ids(
        *first
    ) | get_ids(*second)


def test_current_results_file_is_matched_by_basename(spark, tmp_path):
    for path in (
        "a/metrics.csv",
        "b/new run/Final_METRICS.csv",
        "c/metrics/summary.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(
            f"Ticker,MAPE,RMSE,MAE,R2_Score\n{path[0]},1,2,3,4\n"
        )
    assert find_metrics(spark, str(tmp_path)).collect() == [
        ("b/new run/Final_METRICS.csv", "b", 1, 2, 3, 4)
    ]
    with pytest.raises(MissingInputError, match="No results file"):
        find_metrics(spark, str(tmp_path / "c"))


def test_loss_curve_report_reads_part_files_with_any_column_order(spark, tmp_path):
    parts_dir = tmp_path / "runs" / "[new]" / "metrics.csv"
    parts_dir.mkdir(parents=True)
    (parts_dir / "part-0.csv").write_text('mape,ticker\n1.5,"A,B"\nNaN,C\n')
    (parts_dir / "part-1.csv").write_text("Ticker,MAE,MAPE\r\nD,0,2\r\nE,0,n/a\r\n")
    data_dir = make_input_folder(
        tmp_path,
        training_logs=[(ticker, 0, [3], [4]) for ticker in ("A,B", "C", "D", "E")],
    )
    curves_df = runs.loss_curve_report(spark, data_dir, f"{tmp_path}/runs").select(
        "role_name", "ticker", "mape"
    )
    assert sorted(curves_df.collect()) == [
        ("best", "A,B", 1.5),
        ("median", "D", 2),
        ("worst", "D", 2),
    ]
