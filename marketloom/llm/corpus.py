"""Shared corpus utilities: table access, word tokenization and document keys.

Operators read the columns ``doc_id`` and ``text`` and ignore all others, regardless of name.

Operators that compare documents identify them by ``KEY``: the id and a hash of the text. Rows that match on both
are the same document. Rows that share only the id are different documents, ordered by that hash. A null id sorts
before all other ids, and null text is treated as an empty string.

Duplicate rows are handled consistently: per-document results have one row per input row, and group and source
sizes count every row. When one document is kept from a group, only one of its rows is kept.

Text is never truncated. A task needs memory up to 50 times the size of its longest text, e.g. 3 GB for 60 MB.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from marketloom.sources.tables import input_path

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

KEY = ["doc_key", "text_key"]
_NULL_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster, but is only correct here for all-ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the ``KEY`` columns for every row, followed by ``columns``."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return docs.select(
        doc_key.alias("doc_key"), xxhash64(text_or_empty()).alias("text_key"), *columns
    )


def doc_id_from_key(doc_key: str = "doc_key") -> Column:
    """Recover the original ``doc_id`` from a key column."""
    return nullif(col(doc_key), lit(_NULL_ID))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and the ``row_struct``."""
    return select_with_key(docs, row_struct())


def packed_text() -> Column:
    """Return the text of a packed row with nulls replaced by an empty string."""
    return coalesce(col("row.text").cast("string"), lit(""))


def unpack_with_text(packed: DataFrame, is_changed: Column, text: Column) -> DataFrame:
    """Unpack rows into documents, updating ``text`` and ``n_chars`` (if present) where ``is_changed`` is true."""
    updated_row = col("row").withField("text", text)
    if "n_chars" in packed.schema["row"].dataType.names:
        updated_row = updated_row.withField("n_chars", length(text))
    return packed.select(
        inline(array(when(is_changed, updated_row).otherwise(col("row"))))
    )


def draw(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Sample up to ``sample_size`` rows, taking those whose distinct ``keys`` have the smallest hashes.

    Rows are prefiltered by hash; otherwise every task would send ``sample_size`` rows to the final top-k task.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def projection_barrier(**columns: Column) -> Column:
    """Wrap named columns in a generator so the optimizer cannot inline them into a lambda that reads them."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def consecutive_runs(positions: Column) -> Column:
    """Collapse sorted distinct integers into an array of (start, end) runs, end exclusive."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_ranges(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )


def zip_ranges(starts: Column, ends: Column) -> Column:
    """Zip two equal-length arrays into an array of (start, end) structs."""
    return arrays_zip(starts, ends).cast("array<struct<start: int, end: int>>")
