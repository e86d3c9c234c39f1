"""Applying decisions about some documents without shuffling the text of all the others.

The ids that a decision concerns set bits in a Bloom filter of bounded size, made of built-in functions and
broadcast. A row whose bits are not set has no decision and stays where it was read. Only the rest enter the join,
which is exact, so a false positive costs time and changes no result.

Where one filter cannot hold the ids, the input files are dealt into groups, and each is sifted in turn by a filter
of its own. Sifted rows then pass through the shared folder, but still not through a shuffle.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus
from marketloom.llm.corpus import KEY
from marketloom.sources.tables import materialize_with_stats

# With four ids in a word of 64 bits, and two bits for each, about 2% of the other rows pass.
IDS_PER_WORD = 4
# Bounds the broadcast: so many rows of two longs.
MAX_WORDS = 1 << 21
# A filter fuller than this lets so many rows pass that it does not repay a second scan.
MAX_IDS_PER_WORD = 48


def split_by_bloom_filter(
    rows: DataFrame, ids: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``doc_key`` may be among ``ids``, and those whose key is not.

    ``ids`` are read twice, so they should be stored. If they are too many for the filter, all rows may be among them.
    """
    n_ids = ids.count()
    if n_ids > max_words * MAX_IDS_PER_WORD:
        return rows, rows.limit(0)
    word = pmod(xxhash64("doc_key"), lit(min(n_ids // IDS_PER_WORD + 1, max_words)))
    places = (pmod(F.hash(lit(seed), "doc_key"), lit(64)) for seed in (0, 1))
    first, second = (
        call_function("shiftleft", lit(1).cast("long"), place) for place in places
    )
    bits = first.bitwiseOR(second)
    words = broadcast(
        ids.groupBy(word.alias("sieve_word")).agg(bit_or(bits).alias("sieve_bits"))
    )
    passes = (word == col("sieve_word")) & (col("sieve_bits").bitwiseAND(bits) == bits)
    return rows.join(words, passes, "semi"), rows.join(words, passes, "anti")


def prefilter_in_batches(
    docs: DataFrame, ids: DataFrame, *columns: Column, max_words: int = MAX_WORDS
) -> DataFrame:
    """The ``KEY`` and ``columns`` of the rows that may be among the stored ``ids``, however many those are."""
    return _materialize_and_union(
        [
            concerned
            for concerned, _ in _split_per_file_group(docs, ids, columns, max_words)
        ]
    )


def split_in_batches(
    docs: DataFrame, ids: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The packed rows that may be among the stored ``ids``, however many those are, and the rows that are not."""
    concerned, others = zip(
        *_split_per_file_group(docs, ids, [corpus.row_struct()], max_words)
    )
    return _materialize_and_union(concerned), _materialize_and_union(others)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Every row of ``docs``, packed, with the columns of its ``KEY``'s row in ``decisions``; nulls if it has none."""
    decisions = materialize(decisions)
    concerned, others = split_in_batches(docs, decisions, max_words)
    return concerned.join(decisions, KEY, "left").unionByName(
        others, allowMissingColumns=True
    )


def drop_documents(
    docs: DataFrame, unwanted: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """One row, with all its columns, of each document whose ``KEY`` is not in ``unwanted``."""
    unwanted = materialize(unwanted.select(*KEY).distinct())
    repeated = (
        corpus.select_with_key(docs).groupBy("doc_key").count().filter(col("count") > 1)
    )
    ids = materialize(unwanted.select("doc_key").union(repeated.select("doc_key")))
    concerned, others = split_in_batches(docs, ids, max_words)
    return (
        concerned.join(unwanted, KEY, "anti")
        .dropDuplicates(KEY)
        .unionByName(others)
        .select("row.*")
    )


def _split_per_file_group(
    docs: DataFrame, ids: DataFrame, columns: Sequence[Column], max_words: int
) -> list[tuple[DataFrame, DataFrame]]:
    """The result of ``sift`` for each group of input files, by the ids that the group holds.

    There is one group while one filter can hold all ids. Rows that do not come from files are grouped by id.
    """
    n_filters = math.ceil(ids.count() / (max_words * IDS_PER_WORD))
    if n_filters <= 1:
        return [
            split_by_bloom_filter(
                corpus.select_with_key(docs, *columns), ids, max_words
            )
        ]
    # Groups of files come out uneven, so each is planned to half fill its filter.
    n_groups = 2 * n_filters
    rows = corpus.select_with_key(
        docs,
        *columns,
        pmod(F.hash(_input_file(docs)), lit(n_groups)).alias("sieve_group")
    )
    held = (
        rows.select("doc_key", "sieve_group")
        .distinct()
        .join(ids.select("doc_key").distinct(), "doc_key")
    )
    held = materialize_with_stats(
        held.hint("rebalance", "sieve_group"), "sifted-ids", folders_by=["sieve_group"]
    )
    groups = (col("sieve_group") == number for number in range(n_groups))
    return [
        split_by_bloom_filter(
            rows.filter(group).drop("sieve_group"), held.filter(group), max_words
        )
        for group in groups
    ]


def _materialize_and_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Several parts are stored one after the other, so that no job needs more than one filter."""
    return (
        parts[0]
        if len(parts) == 1
        else reduce(DataFrame.union, map(materialize, parts))
    )


def _input_file(docs: DataFrame) -> Column:
    """A filter on a row's file spares the scan all other files."""
    try:
        return docs.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return col("doc_id")
