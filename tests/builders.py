"""Builders for small test tables and input folders."""

import shutil
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.sources.schemas import BARS, INPUT_SCHEMAS
from marketloom.sources.tables import input_path


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def evening(base_date: date, days_later: int = 0) -> datetime:
    return datetime.combine(base_date + timedelta(days_later), time(18), UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples; ``schema`` is a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def make_bars_from_closes(
    closes: Iterable[float | None], ticker: str = "ABC"
) -> DataFrame:
    """Build bars for consecutive days, with a volume of 1 and all OHLC prices set to the close."""
    return make_df(
        BARS,
        [
            (ticker, day(day_offset), *[close] * 4, 1)
            for day_offset, close in enumerate(closes)
        ],
    )


def make_bar_row(
    ticker: str,
    day_offset: int,
    close: float | None,
    volume: int | None = 1,
    days_late: int = 0,
) -> tuple:
    """Build a ``price_bars`` row."""
    return (
        ticker,
        day(day_offset),
        *[close] * 5,
        volume,
        evening(day(day_offset), days_late),
    )


def make_input_folder(
    folder: Path, template_dir: str | None = None, **tables: Iterable[Sequence]
) -> str:
    """Write the given input tables to ``folder`` and copy the rest from ``template_dir``, if provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        if name in tables:
            pq.write_table(
                make_arrow_table(schema, tables[name]), input_path(str(folder), name)
            )
        elif template_dir:
            shutil.copyfile(
                input_path(template_dir, name), input_path(str(folder), name)
            )
    return str(folder)


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet part files under a folder, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column as a list, sorted by ``order_by`` or, by default, by the column itself."""
    return df.toArrow().sort_by(order_by or column)[column].to_pylist()
