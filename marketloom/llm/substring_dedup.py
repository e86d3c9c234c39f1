"""Exact substring deduplication using a De Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1. The steps:

1. Prefilter: only text around a repeated minimizer can contain a repeated window, so only that enters the graph.
2. Build edges: tag each occurrence of an edge with its origin, the global position of its first occurrence.
3. Compact: merge repeated edges into paths at non-branching nodes.
4. Verify: compare each later occurrence of a path, word for word, with the text at the path's origin.

Candidate text is split into segments (the ``piece`` column) of at most ``WINDOWS_PER_SEGMENT`` windows, numbered in
corpus order. A global position is the segment id times ``WINDOWS_PER_SEGMENT`` plus the window's offset in the segment.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    split,
    struct,
    substring,
    when,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.corpus import KEY
from marketloom.llm.minimizers import WINDOWS_PER_SEGMENT, find_candidate_segments
from marketloom.llm.text_arrays import (
    RangeHasher,
    expand_ranges,
    hash_words,
    sizes_to_offsets,
    split_words,
    slice_texts,
    window_starts,
)

WINDOW_WORDS = 20

_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")


def dedup_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, preserving all rows and columns."""
    deduplicated = remove_spans(docs, find_repeated_spans(docs, window))
    return corpus.unpack_with_text(deduplicated, col("n_removed") > 0, col("kept_text"))


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return word ranges (``KEY``, start, end) that cover exactly the windows with an earlier occurrence.

    A window is ``window`` consecutive words of one document, compared verbatim. Earlier means in a document with a
    smaller id, or at a smaller offset in the same one. Ranges may overlap. The result is exact for any ``hash_bits``.

    Null, empty and short texts have no windows. Duplicate rows count as one document, and null ids sort first.
    Texts are never truncated, and empty input yields no ranges.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    segments = find_candidate_segments(docs, window)
    repeated_edges = materialize(_find_repeated_edges(segments, window, hash_bits))
    is_origin = col("at") == col("origin")
    continuations = materialize(
        _find_path_continuations(repeated_edges.filter(is_origin))
    )
    walks = materialize(_walks(repeated_edges.filter(~is_origin), segments, window))
    spans = materialize(_verify_paths(walks, continuations, segments, window))
    verified = spans.filter(col("refuted").isNull())
    mismatched = spans.filter(col("refuted").isNotNull())
    duplicates = verified.select(*KEY, "start", "end")
    return (
        duplicates.unionByName(_resolve_hash_collisions(mismatched, window))
        if mismatched.count()
        else duplicates
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` and return the packed ``row``, ``n_words``, ``n_removed`` and ``kept_text`` for each row.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. Documents without
    spans are not shuffled.
    """

    @arrow_udf("struct<n_words: long, n_removed: long, kept_text: binary>")
    def remove_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for chunk in slice_texts(texts):
                yield pa.array(
                    list(
                        map(
                            _remove_word_ranges,
                            texts[chunk].to_pylist(),
                            ranges[chunk].to_pylist(),
                        )
                    )
                )

    ranges_by_doc = spans.groupBy(*KEY).agg(
        flatten(collect_list(array("start", "end"))).alias("ranges")
    )
    rows = sieve.join_decisions(docs, ranges_by_doc)
    rows = rows.select(
        "row", remove_ranges(corpus.packed_text().cast("binary"), "ranges").alias("cut")
    )
    return rows.select(
        "row",
        "cut.n_words",
        "cut.n_removed",
        col("cut.kept_text").cast("string").alias("kept_text"),
    )


def _remove_word_ranges(text: bytes, starts_and_ends: list[int] | None) -> dict:
    if starts_and_ends is None:
        return {"n_words": len(text.split()), "n_removed": 0, "kept_text": text}
    words = _WORD_WITH_WHITESPACE.findall(text)
    start_counts, end_counts = (
        np.bincount(starts_and_ends[i::2], minlength=len(words) + 1) for i in (0, 1)
    )
    kept_words = list(
        compress(words, (np.cumsum(start_counts - end_counts) == 0).tolist())
    )
    indent = text[: len(text) - len(text.lstrip())]
    return {
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "kept_text": indent + b"".join(kept_words),
    }


def _chunk_id(position_col: str) -> Column:
    return call_function("div", col(position_col), lit(WINDOWS_PER_SEGMENT))


def _place(position_col: str) -> Column:
    return (col(position_col) % WINDOWS_PER_SEGMENT).cast("int")


def _find_repeated_edges(segments: DataFrame, window: int, hash_bits: int) -> DataFrame:
    """Return ``at`` and ``origin`` for each occurrence of a repeated edge; only origin rows carry node hashes."""

    def build_edges(df: DataFrame) -> DataFrame:
        kernel = partial(_extract_edges, window=window, hash_bits=hash_bits)
        return df.select("piece", "words").mapInArrow(
            kernel, "tail long, head long, at long"
        )

    edges = skew.with_group_representatives(
        build_edges(segments),
        ["tail", "head"],
        "at",
        sampled=build_edges(skew.sample(segments)),
    )
    nodes = [
        when(col("at") == col("leader"), col(node)).alias(node)
        for node in ("tail", "head")
    ]
    return edges.filter(col("group_size") > 1).select(
        "at", col("leader").alias("origin"), *nodes
    )


def _extract_edges(
    batches: Iterator[pa.RecordBatch], window: int, hash_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["words"]):
            words, bounds = split_words(batch["words"][chunk])
            row_indices, starts = window_starts(bounds, window)
            hasher = RangeHasher(hash_words(words))
            tail, head = (
                hasher(start, start + window - 1) >> (64 - hash_bits)
                for start in (starts, starts + 1)
            )
            positions = (
                batch["piece"][chunk].to_numpy()[row_indices] * WINDOWS_PER_SEGMENT
                + starts
                - bounds[row_indices]
            )
            yield pa.record_batch(
                {
                    "tail": tail.view(np.int64),
                    "head": head.view(np.int64),
                    "at": positions,
                }
            )


def _find_path_continuations(edges: DataFrame) -> DataFrame:
    """Return ``joints`` for each ``source`` segment with origins: offsets whose edge extends the previous edge's path.

    Two edges are merged if they are a node's only incoming and outgoing edges and their origins are adjacent.
    The second condition excludes paths that occur in no text and lets global positions order the edges of a path,
    so a single join compacts paths of any length.
    """

    def find_degree_one_nodes(node_col: str, alias: str) -> DataFrame:
        degrees = edges.groupBy(col(node_col).alias("node")).agg(
            count("*").alias("degree"), F.min("at").alias(alias)
        )
        return degrees.filter(col("degree") == 1).drop("degree")

    non_branching = find_degree_one_nodes("head", "entering").join(
        find_degree_one_nodes("tail", "leaving"), "node"
    )
    adjacent = non_branching.filter(col("leaving") == col("entering") + 1)
    offsets = adjacent.select(
        _chunk_id("leaving").alias("source"), _place("leaving").alias("place")
    )
    continuations = (
        offsets.repartition("source")
        .groupBy("source")
        .agg(collect_list("place").alias("joints"))
    )
    sources = (
        edges.select(_chunk_id("at").alias("source"))
        .distinct()
        .join(continuations, "source", "left")
    )
    return sources.withColumn("joints", coalesce("joints", array()))


def _walks(duplicate_edges: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """Group edges with consecutive origins into walks, each with its document position, source position and words."""
    sorted_edges = (
        duplicate_edges.select("at", "origin")
        .repartition(_chunk_id("at"))
        .sortWithinPartitions("at")
    )
    walks = sorted_edges.mapInArrow(
        _merge_consecutive_edges, "at long, origin long, n_edges int"
    ).withColumn("piece", _chunk_id("at"))
    return walks.join(_with_offsets(segments), "piece").select(
        *KEY,
        (col("first_word") + _place("at")).alias("first_word"),
        _chunk_id("origin").alias("source"),
        _place("origin").alias("source_start"),
        "n_edges",
        _slice_words(_place("at"), col("n_edges") + window - 1).alias("own"),
    )


def _merge_consecutive_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive edges into walks. Batch and segment boundaries split walks without changing edge coverage."""
    for batch in batches:
        positions = np.stack([batch["at"].to_numpy(), batch["origin"].to_numpy()])
        walk_starts = np.flatnonzero(
            (
                (np.diff(positions, prepend=-2) != 1)
                | (positions % WINDOWS_PER_SEGMENT == 0)
            ).any(axis=0)
        )
        n_edges = np.diff(walk_starts, append=len(batch)).astype(np.int32)
        yield pa.record_batch(
            {
                "at": positions[0, walk_starts],
                "origin": positions[1, walk_starts],
                "n_edges": n_edges,
            }
        )


def _with_offsets(segments: DataFrame) -> DataFrame:
    """Add ``offsets``: the starting byte of each word in the segment, plus a sentinel where the next would start."""

    @arrow_udf("array<int>")
    def compute_word_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                words, bounds = split_words(texts[chunk])
                starts = sizes_to_offsets(
                    pc.binary_length(words).to_numpy() + 1
                ).astype(np.int32)
                row_indices, word_indices = expand_ranges(
                    bounds[:-1], np.diff(bounds) + 1
                )
                yield pa.ListArray.from_arrays(
                    sizes_to_offsets(np.diff(bounds) + 1),
                    starts[word_indices] - starts[bounds[row_indices]],
                )

    return segments.withColumn("offsets", compute_word_offsets("words"))


def _slice_words(first_word: Column, n_words: Column) -> Column:
    """Extract consecutive words from a segment using its byte ``offsets``, without splitting the text."""
    start = get("offsets", first_word)
    end = get("offsets", first_word + n_words)
    return substring(col("words").cast("binary"), start + 1, end - start - 1).cast(
        "string"
    )


def _verify_paths(
    walks: DataFrame, continuations: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return one span (``KEY``, start, end) per walk and path. On a mismatch, ``refuted`` holds both word lists."""
    sources = _with_offsets(
        segments.select(col("piece").alias("source"), "words").join(
            continuations, "source"
        )
    )
    edge_offsets = sequence("source_start", col("source_start") + col("n_edges") - 1)
    paired = skew.salted_join(walks, sources, ["source"]).select(
        *(*KEY, "first_word", "source_start", "own"),
        _slice_words(col("source_start"), col("n_edges") + window - 1).alias("theirs"),
        F.filter(
            edge_offsets, lambda offset, i: (i == 0) | ~array_contains("joints", offset)
        ).alias("path_starts"),
        (col("source_start") + col("n_edges")).alias("source_end"),
    )
    path_ends = array_append(
        F.slice("path_starts", 2, WINDOWS_PER_SEGMENT), col("source_end")
    )
    path_offset = col("start") - col("source_start")
    n_words = col("end") - col("start") + window - 1
    doc_words, source_words = (
        F.slice(split(side, " "), path_offset + 1, n_words)
        for side in ("own", "theirs")
    )
    is_mismatch = (col("own") != col("theirs")) & (doc_words != source_words)
    return paired.select(
        "*", inline(corpus.zip_ranges(col("path_starts"), path_ends))
    ).select(
        *KEY,
        (col("first_word") + path_offset).alias("start"),
        (col("first_word") + path_offset + n_words).alias("end"),
        when(
            is_mismatch, struct(doc_words.alias("own"), source_words.alias("theirs"))
        ).alias("refuted"),
    )


def _resolve_hash_collisions(mismatched: DataFrame, window: int) -> DataFrame:
    """Find the true duplicate windows in mismatched spans by comparing their words.

    A window that equals the one at its origin is a duplicate. For any other window, all occurrences share that
    origin and also failed verification, so its first occurrence can be found within ``mismatched``.
    """
    exploded = mismatched.withColumn(
        "skip", explode(sequence(lit(0), col("end") - col("start") - window))
    )
    doc_words, source_words = (
        F.slice(f"refuted.{side}", col("skip") + 1, window).alias(side)
        for side in ("own", "theirs")
    )
    windows = exploded.select(
        struct(*KEY, (col("start") + col("skip")).alias("start")).alias("place"),
        doc_words,
        source_words,
    )
    collisions = skew.with_group_representatives(
        windows.filter(col("own") != col("theirs")), ["own"], "place"
    )
    later_occurrences = collisions.filter(col("place") != col("leader")).select(
        "place.*"
    )
    duplicates = (
        windows.filter(col("own") == col("theirs"))
        .select("place.*")
        .unionByName(later_occurrences)
    )
    return duplicates.withColumn("end", col("start") + window)
