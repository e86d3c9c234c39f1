"""Mix sources to target weights by systematic sampling.

A source's documents are assigned consecutive intervals whose length is their expected copy count. The intervals
are shifted by one random offset, and each document is emitted once per integer in its interval, which rounds its
expected count up or down. Because documents are sorted by size, the rounding errors cancel: a source deviates
from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.corpus import KEY
from marketloom.operators.ordering import number_rows

MAX_REPEATS = 3

# A mapping from source name to weight, an expression over one row per source (source, source_size), or a
# function that adds a weight column to those rows.
Weights = Mapping[str | None, float] | Column | Callable[[DataFrame], DataFrame]

# Decimal sums are order-independent, which keeps the targets deterministic.
_WEIGHT_TYPE = "decimal(38, 18)"
_DOCUMENT_KEY = [*KEY, "origin"]


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Return weights that repeat ``cycle`` over the sources in code point order, nulls last."""

    def assign_weights(source_sizes: DataFrame) -> DataFrame:
        numbered = number_rows(source_sizes, [asc_nulls_last("source")], "place")
        return numbered.withColumn(
            "weight", lit(list(cycle))[(col("place") - 1) % len(cycle)]
        ).drop("place")

    return assign_weights


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``plan_mix``.

    Copies are split evenly among duplicate rows, and large duplicate groups are spread across tasks to avoid skew.
    """
    plan = _with_source_join_key(_plan(docs, weights, fraction, max_repeats, seed))
    totals = plan.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("copies").alias("copies"), count("*").alias("n_rows")
    )
    totals = materialize(totals)
    copy_counts = totals.filter(col("copies") > 0)
    duplicates = totals.filter(col("n_rows") > 1)
    source_key = {"origin": array(col("row.source").cast("string"))}
    if duplicates.isEmpty():
        sampled = (
            corpus.pack_rows(docs)
            .withColumns(source_key)
            .join(copy_counts, _DOCUMENT_KEY)
        )
    else:
        duplicate_candidates, unique_docs = (
            df.withColumns(source_key)
            for df in sieve.split_in_batches(docs, duplicates)
        )
        sampled = unique_docs.join(copy_counts, _DOCUMENT_KEY).unionByName(
            _distribute_copies(duplicate_candidates, copy_counts)
        )
    return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """Return each row's doc_id, source, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    A ``fraction`` of the total word count is allocated to sources by ``weights``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight. The plan
    is deterministic for the same rows and ``seed``.

    Null is treated as its own source. A source with no positive weight or no words gets no copies. Null text has
    size 0, duplicate rows are counted and planned individually, and empty input gives an empty plan. Texts are
    never truncated, and ties in size are broken by hash.
    """
    plan = _plan(docs, weights, fraction, max_repeats, seed)
    return plan.select(
        corpus.doc_id_from_key().alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def with_source_targets(
    source_sizes: DataFrame, weights: Weights, fraction: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per source (source, source_size).

    Each target is the source's weight times a common scale factor, up to its cap. Each iteration redistributes the
    excess of capped sources by raising the scale, until it converges. This is Newton's method, so a few
    aggregations suffice for any number of sources.
    """
    weight = greatest(col("weight").try_cast(_WEIGHT_TYPE), lit(0))
    cap = max_repeats * col("source_size")
    sources = materialize(
        _with_weights(source_sizes, weights).withColumn("weight", weight)
    )
    scale = 0.0
    while True:
        allocation = col("weight").cast("double") * scale
        words_if_capped = when(cap <= allocation, cap).otherwise(0)
        weight_if_uncapped = when(cap > allocation, col("weight"))
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"), F.sum(words_if_capped), F.sum(weight_if_uncapped)
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (fraction * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= scale
        ):
            return sources.select(
                *source_sizes.columns, least(cap, allocation).alias("target")
            )
        scale = next_scale


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        weights = when(isnull("source"), weights.get(None, 0.0)).otherwise(
            try_element_at(weight_map, "source")
        )
    return (
        source_sizes.withColumn("weight", weights)
        if isinstance(weights, Column)
        else weights(source_sizes)
    )


def _plan(
    docs: DataFrame, weights: Weights, fraction: float, max_repeats: int, seed: int
) -> DataFrame:
    """Compute copy counts with a two-level prefix sum (across and within blocks), so no task holds a whole source."""
    sorted_docs = _order_documents(docs, seed)
    blocks = materialize(
        sorted_docs.groupBy("block", "source").agg(
            F.min("row_no").alias("first_row"),
            count("*").alias("n_rows"),
            F.sum("size").alias("words"),
        )
    )
    source_sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = with_source_targets(source_sizes, weights, fraction, max_repeats)
    rows_before = F.sum("n_rows").over(
        Window.partitionBy("source").orderBy("block")
    ) - col("n_rows")
    block_offsets = blocks.select(
        "block", "source", (rows_before - col("first_row")).alias("shift")
    )

    position = col("row_no") + col("shift")
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(expected_copies)
    remainder = expected_copies - floor(expected_copies)
    offset = pmod(xxhash64(lit(seed), "source"), lit(2**32)) / 2**32
    copies = (
        base_copies
        + floor((position + 1) * remainder + offset)
        - floor(position * remainder + offset)
    )
    lookup = (
        _with_source_join_key(block_offsets)
        .join(_with_source_join_key(targets), "origin")
        .drop("source")
    )
    joined = skew.salted_join(
        _with_source_join_key(sorted_docs), lookup, ["origin", "block"]
    )
    return joined.select(
        *KEY,
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def _order_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Sort documents by source, size and seeded hash, adding partition IDs and consecutive row numbers within each."""
    size = regexp_count(corpus.text_or_empty(), lit(corpus.WORD)).cast("long")
    doc_sizes = corpus.select_with_key(
        docs, col("source").cast("string").alias("source"), size.alias("size")
    )
    materialized = materialize(
        doc_sizes.hint("rebalance").withColumn("row_no", monotonically_increasing_id())
    )
    ordered = materialized.orderBy(
        "source", "size", xxhash64(lit(seed), *KEY), *KEY, "row_no"
    )
    id_columns = {
        "block": spark_partition_id(),
        "row_no": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(id_columns))


def _distribute_copies(packed_rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join packed rows to their document's ``copies`` and split that count evenly among them.

    A range sort gives a document's n rows consecutive positions, even when they span several tasks. Those positions
    are distinct modulo n, so the remainders index the rows within the document.
    """
    materialized = materialize(
        packed_rows.withColumn("row_no", monotonically_increasing_id())
    )
    numbered = number_rows(materialized, [*_DOCUMENT_KEY, "row_no"], "place")
    row_copies = call_function(
        "div", col("copies") + col("place") % col("n_rows"), col("n_rows")
    )
    joined = skew.salted_join(numbered, copy_counts, _DOCUMENT_KEY, deal_by=["place"])
    return joined.withColumn("copies", row_copies).drop("row_no", "place")


def _with_source_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping the source in an array, where nulls compare equal."""
    return df.withColumn("origin", array("source"))
