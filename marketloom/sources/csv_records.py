"""Read multiline CSV files with per-file headers in parallel, without shuffling their contents.

Spark's CSV reader must read a multiline file in a single task, because a newline at an arbitrary offset may be inside
a quoted field. This reader divides files into fixed-size byte ranges and assigns each line to the range it starts in.

1. Scan each range for both initial quote states: outside and inside a quoted field. Each scan returns the final
   quote state and the start offsets of the first and last records.
2. Shuffle only this metadata to resolve each range's actual quote state and derive a record-aligned split.
3. Read each split again and parse it into columns using its file's header.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.cluster import materialize
from marketloom.errors import MalformedInputError
from marketloom.functions.windows import expanding_frame
from marketloom.kernels.csv_bytes import Records, record_starts
from marketloom.sources.byte_ranges import (
    FIRST_READ_BYTES,
    RANGE_BYTES,
    file_ranges,
    line_start,
    opened,
    reading_tasks,
    text_start,
)
from marketloom.sources.listing import Listing

log = logging.getLogger(__name__)

MAX_RECORD_BYTES = 64 << 20

# Takes a file's header and returns the source column name for each requested column.
HeaderResolver = Callable[[list[str]], Sequence[str | None]]

_SCAN_RESULT_TYPE = pa.struct(
    {"ends_inside": pa.bool_(), "first": pa.int64(), "last": pa.int64()}
)
_RANGE_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "file_path": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "if_outside": _SCAN_RESULT_TYPE,
        "if_inside": _SCAN_RESULT_TYPE,
    }
)


def make_header_resolver(columns: Sequence[str]) -> HeaderResolver:
    """Return a resolver that matches columns by name, ignoring the header's case."""
    return lambda header: [
        next((field for field in header if field.lower() == name), None)
        for name in columns
    ]


def read_records(
    listing: Listing,
    columns: Sequence[str],
    titles: HeaderResolver,
    range_bytes: int = RANGE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read ``file_path`` and the requested ``columns`` as strings for each record, skipping headers and blank lines.

    Missing columns and missing trailing fields are null. An unterminated quoted field extends to the end of the file
    and logs a warning. A record that crosses its range boundary and exceeds ``max_record_bytes`` raises an error, so
    an unterminated field cannot load a whole file into one task. Each file is read only up to its listed size.
    """
    num_partitions = reading_tasks(listing.files)
    ranges_df = file_ranges(listing.files, lit(0), range_bytes).repartition(
        num_partitions
    )
    scan_fn = partial(
        _scan_ranges,
        root=listing.root,
        range_bytes=range_bytes,
        max_record_bytes=max_record_bytes,
    )
    scanned_df = ranges_df.mapInArrow(scan_fn, from_arrow_schema(_RANGE_SCHEMA))
    splits_df = materialize(
        _align_splits_to_records(scanned_df).repartition(num_partitions)
    )
    _check_last_records(splits_df, max_record_bytes)

    read_fn = partial(_read_splits, root=listing.root, columns=columns, titles=titles)
    schema = ", ".join(["file_path string", *(f"{name} binary" for name in columns)])
    return splits_df.mapInArrow(read_fn, schema).select(
        "file_path", *(col(name).cast("string") for name in columns)
    )


def _scan_ranges(
    ranges: Iterator[pa.RecordBatch], root: str, range_bytes: int, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for row, file in opened(ranges, root):
        end = min(row["start"] + range_bytes, row["size"])
        scan_start = (
            line_start(file, row["start"], end) if row["start"] else text_start(file)
        )
        scan_end = (
            line_start(file, end, min(end + max_record_bytes, row["size"]))
            if scan_start < end
            else scan_start
        )
        data = file.read_at(scan_end - scan_start, scan_start)
        for result_key, starts_in_quotes in (
            ("if_outside", False),
            ("if_inside", True),
        ):
            offsets, ends_in_quotes = record_starts(data, starts_in_quotes)
            bounds = (
                {"first": scan_start + offsets[0], "last": scan_start + offsets[-1]}
                if len(offsets)
                else {}
            )
            row[result_key] = {"ends_inside": ends_in_quotes} | bounds
        yield pa.RecordBatch.from_pylist([row], _RANGE_SCHEMA)


def _align_splits_to_records(scanned_df: DataFrame) -> DataFrame:
    """Return a split (``start``, ``end`` and ``last`` record offset) for each range that contains a record start.

    A range either preserves the quote state, toggles it, or resets it regardless of the initial state. Its final
    state is therefore the most recent reset with all later toggles applied. The windows hold one row per file range.
    """
    file_window = Window.partitionBy("name").orderBy("start")
    if_outside = col("if_outside.ends_inside")
    if_inside = col("if_inside.ends_inside")
    base_state = last(
        when(if_outside == if_inside, if_inside != col("swapped")), ignorenulls=True
    ).over(expanding_frame(file_window))
    scan_result = when(
        lag("ends_inside", 1, False).over(file_window), col("if_inside")
    ).otherwise(col("if_outside"))
    reverse_window = expanding_frame(Window.partitionBy("name").orderBy(desc("start")))
    return (
        scanned_df.withColumn(
            "swapped",
            count_if(if_outside & ~if_inside).over(expanding_frame(file_window)) % 2
            == 1,
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != col("swapped"))
        .withColumns(
            {
                "outcome": scan_result,
                "is_unclosed": first("ends_inside").over(reverse_window),
            }
        )
        .where(isnotnull("outcome.first"))
        .withColumn("end", coalesce(lead("outcome.first").over(file_window), "size"))
        .selectExpr(
            "name",
            "file_path",
            "size",
            "is_unclosed",
            "outcome.first AS start",
            "outcome.last",
            "end",
        )
    )


def _check_last_records(stretches: DataFrame, max_record_bytes: int) -> None:
    record_length = col("end") - col("last")
    unclosed_path = when(col("is_unclosed"), col("file_path"))
    max_length, max_length_path, n_unclosed, example_path = stretches.agg(
        F.max(record_length),
        max_by("file_path", record_length),
        count_distinct(unclosed_path),
        F.min(unclosed_path),
    ).first()
    if max_length and max_length > max_record_bytes:
        raise MalformedInputError(
            f"A record in {max_length_path} runs on for {max_length} bytes; is a closing quote missing?"
        )
    if n_unclosed:
        log.warning(
            "Files that end inside a quoted field: %d, such as %s",
            n_unclosed,
            example_path,
        )


def _read_splits(
    stretches: Iterator[pa.RecordBatch],
    root: str,
    columns: Sequence[str],
    titles: HeaderResolver,
) -> Iterator[pa.RecordBatch]:
    for row, file in opened(stretches, root):
        header, header_end = _read_header(file, row["size"])
        start = min(max(row["start"], header_end), row["end"])
        records = Records(file.read_at(row["end"] - start, start))
        arrays = [
            records.column(header.index(name) if name in header else None)
            for name in titles(header)
        ]
        yield pa.record_batch(
            [pa.repeat(row["file_path"], len(records)), *arrays],
            ["file_path", *columns],
        )


def _read_header(file: pa.NativeFile, file_size: int) -> tuple[list[str], int]:
    """Return the fields of the first non-blank record and the byte offset of the next record."""
    start = text_start(file)
    read_size = FIRST_READ_BYTES
    while start < file_size:
        data = file.read_at(min(read_size, file_size - start), start)
        offsets, _ = record_starts(data, begins_inside=False)
        if len(offsets) < 2 and start + read_size < file_size:
            read_size *= 2
            continue
        record_length = int(offsets[1]) if len(offsets) > 1 else file_size - start
        start += record_length
        if first_record := Records(data[:record_length]):
            return [
                name.decode(errors="replace") for name in first_record.fields(0)
            ], start
    return [], file_size
