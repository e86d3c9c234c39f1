"""Benchmark decontamination: find documents that contain an exact or lightly edited copy of a benchmark item.

An item of any length counts as leaked if some span of a document matches it within the allowed fraction of word edits.

The benchmark is indexed and broadcast, and every task searches its own documents, so the corpus is never
shuffled. Item-sized windows are embedded with CGK walks and looked up by LSH; each collision is then verified by
exact edit distance to the whole item. There are therefore no false positives, and exact copies are always found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve
from marketloom.llm.corpus import KEY
from marketloom.llm.leak_index import LEAKS_TYPE, UNSPACED, LeakIndex
from marketloom.llm.text_arrays import SLICE_BYTES, map_texts


@dataclass(frozen=True)
class LeakRules:
    """Configuration for leak detection.

    Words are runs of letters and digits, compared in lower case. In scripts without spaces each character is a word.
    """

    # Fraction of a passage's words that may be inserted, deleted or replaced. The edit count is rounded down.
    edit_share: float = 0.2
    # Target recall for passages with the maximum allowed edits. Recall is higher for closer matches.
    target_recall: float = 0.97
    # Lines unique to one item with at least this many words are also searched separately and reported as partial leaks.
    min_line_words: int = 8
    # Partial leaks contaminate a document if they add up to this fraction of one item. None disables this check.
    partial_share: float | None = None
    # Limits how much is collected and broadcast at once. Larger benchmarks are searched block by block.
    block_bytes: int = 16 << 20
    seed: int = 42


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return doc_id, ``contaminated``, ``leaks`` and ``partial_leaks`` for every row of ``docs``.

    ``benchmark`` must have item_id and text. Leaks match whole items; partial leaks match single lines of other items.
    Each has the item_id, the ``edits`` of the closest match, the ``item_words`` of the item or line, the ``end_word``
    of the match in the text, and its ``share`` of the item's characters. Ties go to the earliest match.

    Null, empty and wordless texts never match, in either input, and texts are searched in full. Rows are evaluated
    independently, so null and duplicate ids pass through. Empty ``docs`` gives no rows; an empty benchmark, no leaks.
    """
    matched = _with_matches(docs.select("doc_id", "text"), benchmark, rules)
    matched = matched.withColumn(
        "leaks", F.filter("matches", lambda match: match["share"] == 1)
    )
    partial_leaks = F.filter(
        "matches", lambda match: ~exists("leaks", lambda leak: _same_item(leak, match))
    )
    contaminated = _is_contaminated(rules).alias("contaminated")
    return matched.select(
        "row.doc_id", contaminated, "leaks", partial_leaks.alias("partial_leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    return (
        _with_matches(docs, benchmark, rules)
        .filter(~_is_contaminated(rules))
        .select("row.*")
    )


def _is_contaminated(rules: LeakRules) -> Column:
    def meets_threshold(match: Column) -> Column:
        if rules.partial_share is None:
            return match["share"] == 1
        item_matches = F.filter("matches", lambda other: _same_item(other, match))
        return (
            aggregate(item_matches, lit(0.0), lambda acc, x: acc + x["share"])
            >= rules.partial_share
        )

    return exists("matches", meets_threshold)


def _same_item(left: Column, right: Column) -> Column:
    return left["item_id"].eqNullSafe(right["item_id"])


def _with_matches(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each packed ``row`` with all its ``matches``.

    The last block is searched lazily as rows are read. Earlier blocks are searched one at a time and only their hits
    are materialized, so no task holds two indexes and no text is written.
    """
    hits, index = [], None
    for next_index in _broadcast_indexes(benchmark, rules):
        if index:
            block_matches = corpus.select_with_key(
                docs, _search(col("text"), index).alias("earlier")
            )
            hits.append(
                materialize(block_matches.filter(size("earlier") > 0).distinct())
            )
            index.destroy()
        index = next_index
    packed = corpus.pack_rows(docs)
    empty_array = array().cast(LEAKS_TYPE)
    matches = _search(col("row.text"), index) if index else empty_array
    if hits:
        earlier = (
            reduce(DataFrame.union, hits)
            .groupBy(*KEY)
            .agg(flatten(collect_list("earlier")).alias("earlier"))
        )
        packed = sieve.join_decisions(docs, earlier)
        matches = concat(coalesce("earlier", empty_array), matches)
    return packed.select("row", corpus.projection_barrier(matches=sort_array(matches)))


def _passages(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return distinct (item_id, text, share) rows for all items and for the lines that are searched separately."""
    text = make_valid_utf8(corpus.text_or_empty()).alias("text")
    items = benchmark.select(col("item_id").cast("long"), text).distinct()
    n_words = regexp_count(
        "line", lit(rf"[{UNSPACED}]|[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED}]]+")
    )
    share = length("line") / length("text")
    is_unique_to_item = F.min(xxhash64("text")) == F.max(xxhash64("text"))
    lines = (
        items.withColumn("line", explode(split("text", "\n")))
        .filter(
            (col("line") != col("text")) & (n_words >= max(1, rules.min_line_words))
        )
        .groupBy("line")
        .agg(
            F.min("item_id").alias("item_id"),
            F.min(share).alias("share"),
            is_unique_to_item.alias("is_own"),
        )
        .filter("is_own")
    )
    return items.withColumn("share", lit(1.0)).union(
        lines.select("item_id", "line", "share")
    )


def _broadcast_indexes(benchmark: DataFrame, rules: LeakRules) -> Iterator[Broadcast]:
    """Yield a broadcast index per block, pickled with its code because executors may not have this package."""
    if not 0 <= rules.edit_share < 1:
        raise ValueError("edit_share must be at least 0 and below 1")
    passages = materialize(_passages(benchmark, rules))
    n_blocks = math.ceil(
        (passages.agg(F.sum(octet_length("text"))).first()[0] or 0) / rules.block_bytes
    )
    for block_id in range(n_blocks):
        block = passages.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        if len(block):
            item_ids, texts, shares = block.sort_by(
                [("item_id", "ascending"), ("text", "ascending")]
            ).columns
            index_params = rules.edit_share, rules.target_recall, rules.seed
            index = LeakIndex(
                item_ids.to_pylist(),
                texts.combine_chunks(),
                *index_params,
                shares.to_pylist(),
            )
            yield benchmark.sparkSession.sparkContext.broadcast(
                cloudpickle.dumps(index)
            )


def _search(text: Column, index: Broadcast) -> Column:
    return map_texts(
        text, lambda: cloudpickle.loads(index.value).search, LEAKS_TYPE, 4 * SLICE_BYTES
    )
