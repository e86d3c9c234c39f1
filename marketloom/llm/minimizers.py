"""Find text that may contain duplicate word windows, without shuffling one row per window.

A window's minimizer is its shorter word n-gram with the smallest hash (Schleimer, Wilkerson and Aiken, 2003).
Equal windows have equal minimizers and adjacent windows usually share one, so counting minimizers filters out
most of a corpus using a fraction of the rows, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, monotonically_increasing_id

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.corpus import KEY
from marketloom.llm.text_arrays import (
    RangeHasher,
    hash_words,
    split_words,
    slice_texts,
    window_starts,
)

WINDOWS_PER_SEGMENT = 512

_MINIMIZERS_SCHEMA = "doc_key long, text_key long, at int, hash long"
_SEGMENTS_SCHEMA = "doc_key long, text_key long, first_word int, words binary"


def find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return materialized text segments that cover each occurrence of a duplicate window exactly once.

    Each segment has its document's ``KEY``, its ``first_word`` offset, its space-joined ``words``, and a ``piece``
    ID that increases in corpus order. The text of a document without a duplicate minimizer is not shuffled.
    """
    text = corpus.text_or_empty().alias("text")
    texts = corpus.select_with_key(docs, text)

    def compute_minimizers(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_list_minimizers, window=window), _MINIMIZERS_SCHEMA
        )

    salt_buckets = skew.salt_bucket_count(
        compute_minimizers(skew.sample(texts)), ["hash"]
    )
    counted = skew.with_salt(
        compute_minimizers(texts), salt_buckets, [*KEY, "at"]
    ).withColumn("n_in_lane", count("*").over(Window.partitionBy("hash", "lane")))
    duplicates = counted.filter((col("lane") > 0) | (col("n_in_lane") > 1))
    offsets_by_doc = materialize(
        duplicates.repartition(*KEY).groupBy(*KEY).agg(collect_set("at").alias("marks"))
    )
    candidate_docs = (
        sieve.prefilter_in_batches(docs, offsets_by_doc, text)
        .join(offsets_by_doc, KEY)
        .dropDuplicates(KEY)
    )
    segments = candidate_docs.mapInArrow(
        partial(_extract_segments, window=window), _SEGMENTS_SCHEMA
    )
    ordered = materialize(
        segments.withColumn("words", col("words").cast("string"))
    ).orderBy(*KEY, "first_word")
    return materialize(ordered.withColumn("piece", monotonically_increasing_id()))


def _minimizer_words(window: int) -> int:
    """Return the minimizer length in words. Longer minimizers match less often by chance but produce more rows."""
    return max(1, 2 * window // 5)


def _list_minimizers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = _minimizer_words(window)
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            words, bounds = split_words(batch["text"][row_slice])
            doc_indices, starts = window_starts(bounds, window)
            if not len(starts):
                continue
            positions = np.arange(len(words) - ngram_size + 1)
            hashes = RangeHasher(hash_words(words))(positions, positions + ngram_size)
            # Pack the position into the low 32 bits so the minimum also locates the leftmost smallest hash.
            minima = _sliding_minimum(
                hashes >> 32 << 32 | positions.astype(np.uint64),
                window - ngram_size + 1,
            )
            min_positions = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
            is_new = np.diff(min_positions, prepend=-1) > 0
            min_positions, doc_indices = min_positions[is_new], doc_indices[is_new]
            keys = {name: batch[name][row_slice].take(doc_indices) for name in KEY}
            offsets = (min_positions - bounds[doc_indices]).astype(np.int32)
            yield pa.record_batch(
                keys | {"at": offsets, "hash": hashes[min_positions].view(np.int64)}
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            rows, doc_indices, first_words, segments = batch[row_slice], [], [], []
            for doc_index, (text, offsets) in enumerate(
                zip(rows["text"].cast(pa.large_binary()).to_pylist(), rows["marks"])
            ):
                words = text.split()
                for start, end in _windows_around(
                    np.sort(offsets.values.to_numpy()), len(words), window
                ):
                    doc_indices.append(doc_index)
                    first_words.append(start)
                    segments.append(b" ".join(words[start : end + window - 1]))
            keys = {name: rows[name].take(doc_indices) for name in KEY}
            yield pa.record_batch(
                keys
                | {"first_word": pa.array(first_words, pa.int32()), "words": segments}
            )


def _windows_around(
    offsets: np.ndarray, n_words: int, window: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges, each at most one segment long, of the windows containing a minimizer at ``offsets``."""
    starts = np.maximum(offsets - (window - _minimizer_words(window)), 0)
    ends = np.minimum(offsets, n_words - window) + 1
    has_gap = starts[1:] > ends[:-1]
    for start, end in zip(
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    ):
        for segment_start in range(start, end, WINDOWS_PER_SEGMENT):
            yield segment_start, min(segment_start + WINDOWS_PER_SEGMENT, end)
