"""Removing lines that many documents share, such as menus and licence notes, with built-in functions only.

Only hashes of lines are sorted. The decision comes back as a compressed bitmap per document, which can be
stored and applied to the text later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    first,
    flatten,
    lag,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.corpus import KEY

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# 128 bits: among 10^12 different lines, the chance that any two collide is below 10^-14.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Every row of ``docs``, with all its columns, without the lines that ``keep_bitmaps`` drops."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The ``KEY``, ``n_dropped`` and ``keep`` bitmap of each document that loses lines.

    Lines end at line feeds and are compared without surrounding ASCII white space and with A to Z lower-cased.
    One of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents stays, as often
    as it occurs there, only in the document with the largest id. The bitmap is run-length encoded: an array of
    the (start, end) ranges of line numbers that stay.

    A null or empty text is one empty line. Repeated rows count as one document, and a null id is the smallest.
    Texts and lines of any length are read whole, and no rows give no bitmaps.
    """
    repeated = materialize(
        _find_frequent_line_candidates(
            materialize(_hashed_lines(docs, min_chars)), min_documents
        )
    )
    hot_lines = (
        repeated.filter((col("lane") > 0) & col("leads_lane"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("keeper").alias("hot_keeper"),
            F.sum("n_documents").alias("hot_documents"),
        )
    )
    dropped = (
        repeated.join(broadcast(hot_lines), _HASH_COLUMNS, "left")
        .filter(coalesce("hot_documents", "n_documents") >= min_documents)
        .filter(coalesce("hot_keeper", "keeper") != struct(*KEY))
        .groupBy(*KEY)
        .agg(
            F.max("n_lines").alias("n_lines"),
            sort_array(collect_set("line_no")).alias("dropped"),
        )
        .withColumn("gaps", corpus.consecutive_runs(col("dropped")))
    )
    between_gaps = corpus.zip_ranges(
        array_prepend("gaps.end", 0), array_append("gaps.start", col("n_lines"))
    )
    keep = F.filter(between_gaps, lambda run: run["start"] < run["end"])
    return dropped.select(
        *KEY, size("dropped").cast("long").alias("n_dropped"), keep.alias("keep")
    )


def with_kept_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """For every row of ``docs``: the packed ``row``, ``n_lines``, ``n_dropped`` and its ``kept_text``."""
    kept = transform(
        "keep",
        lambda run: F.slice("lines", run["start"] + 1, run["end"] - run["start"]),
    )
    rows = sieve.join_decisions(docs, bitmaps)
    return rows.select(
        "*", corpus.projection_barrier(lines=_split_lines(corpus.packed_text()))
    ).select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        coalesce(array_join(flatten(kept), "\n"), corpus.packed_text()).alias(
            "kept_text"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its bitmap applied. A row without one is unchanged; one may become empty."""
    return corpus.unpack_with_text(
        with_kept_text(docs, bitmaps), col("n_dropped") > 0, col("kept_text")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hash and place of every line that is long enough to be dropped."""
    split = corpus.select_with_key(
        docs, _split_lines(corpus.text_or_empty()).alias("lines")
    ).withColumn("n_lines", size("lines"))
    lines = split.select(*KEY, "n_lines", posexplode("lines").alias("line_no", "line"))
    stripped = btrim("line", lit(corpus.WHITESPACE))
    return (
        lines.filter(
            (octet_length("line") >= min_chars) & (length(stripped) >= min_chars)
        )
        .withColumn("line", stripped)
        .withColumn("line", corpus.ascii_lower(col("line")))
        .withColumns(
            {
                name: xxhash64(lit(seed), "line")
                for seed, name in enumerate(_HASH_COLUMNS)
            }
        )
        .drop("line")
    )


def _find_frequent_line_candidates(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines that may be too frequent, with the ``keeper`` and ``n_documents`` of their lane.

    Sorted by descending document, a line's first occurrence names its keeper. The windows reuse the range
    partitioning and its order. Only a hot line has several lanes, and no document is in two of them.
    """
    lane = [*_HASH_COLUMNS, "lane"]
    order = [*(desc(name) for name in KEY), "line_no"]
    stream = Window.partitionBy(*lane).orderBy(*order)
    whole_lane = stream.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    document = struct(*KEY)
    return (
        skew.with_salt(
            lines, skew.salt_bucket_count(skew.sample(lines), _HASH_COLUMNS), KEY
        )
        .repartitionByRange(*lane)
        .sortWithinPartitions(*lane, *order)
        .withColumn("previous", lag(document).over(stream))
        .withColumns(
            {
                "leads_lane": col("previous").isNull(),
                "keeper": first(document).over(whole_lane),
                "n_documents": count_if(~col("previous").eqNullSafe(document)).over(
                    whole_lane
                ),
            }
        )
        .filter((col("lane") > 0) | (col("n_documents") >= min_documents))
        .drop("previous")
    )
