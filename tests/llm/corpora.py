"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = "row doc_key text_key lane leader size copies origin keep lines leaks found score fingerprint kept".split()

_SYLLABLES = "ka lo mi nu pe ra si tu vé wö xa yo zi be da fu".split()


def make_words(n_words: int, seed: int) -> list[str]:
    """Generate synthetic words; different seeds give non-overlapping word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(make_words(n_words, seed))


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a ``documents`` Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, record)) for record in records],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition ``documents`` DataFrame with an extra column for each name in ``COLLIDING_COLUMNS``."""
    df = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def count_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows grouped by ``columns``, or by all columns if none are given."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the input schema and the ``COLLIDING_COLUMNS`` values are preserved, and return the result rows."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows
