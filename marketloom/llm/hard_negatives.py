"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchors are scored against all rows in a blocked cross join. Each scored pair is packed into a composite key of
(anchor, descending score, id), and a secondary sort sends an anchor's keys to one task in that order. The task then
scans the scores: each positive opens a score window, and subsequent negatives are emitted for every window that is
still open. Only the open windows are held in memory, never all of an anchor's pairs.

To limit the shuffle, each block emits only its local top-k candidates per window. A first pass with the same
secondary sort determines the window bounds. Every pair is scored, so the result is exact.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from marketloom.cluster import materialize, task_count
from marketloom.llm.text_arrays import expand_ranges

TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# Positives sort first on equal scores, so the window is already open when a tied negative arrives.
POSITIVE, NEGATIVE = 0, 1
KEYS_PER_TASK = 2_000_000

# Key layout: anchor, negated score, kind, id. The bias makes byte order match signed numeric order.
_KEY_FORMAT, _KEY_BYTES, _BIAS = ">4Q", 32, 2**63
_PAIRS_PER_BATCH = 1 << 19

# (anchor, score, kind, id)
Pair = tuple[int, int, int, int]


@dataclass(frozen=True)
class MiningRules:
    """Per-anchor mining settings and block sizes. Block sizes limit task size and do not affect results."""

    positives: int = 5
    # Maximum number of negatives per positive.
    negatives: int = 5
    # A negative must score between this percentage and 100% of its positive's score.
    floor_percent: int = 80
    # Each component x is quantized to floor(scale * x), so scores are exact integers.
    scale: int = 256
    anchor_block: int = 8_192
    row_block: int = 32_768

    def lowest_score(self, positive_score: int | np.ndarray) -> int | np.ndarray:
        """Return the inclusive lower bound of a positive's score window, avoiding integer overflow."""
        hundreds, remainder = divmod(positive_score, 100)
        return (
            hundreds * self.floor_percent + (remainder * self.floor_percent + 99) // 100
        )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Mine ``TRIPLETS_SCHEMA`` triplets from ``rows`` (vec_id, label, embedding) for each row matching ``is_anchor``.

    Rows are ranked by descending inner product with the anchor, with ties broken by smaller id. An anchor's positives
    are the top other rows with the same label. Each positive is paired with the top rows in its score window that
    have a different label, ranked from 1. A positive that scores below zero has no window.

    A row is excluded if its id, label, vector or any component is null or not finite, or if its norm is so large that
    a score could overflow 64 bits. Shorter vectors, including empty ones, are zero-padded. Duplicate ids are resolved
    by keeping the minimum (label, vector). Other columns are ignored, and empty input returns no triplets.
    """
    embeddings_df = materialize(_valid_embeddings(rows, is_anchor, rules.scale))
    anchors = embeddings_df.filter("is_anchor")
    grid = _BlockGrid(embeddings_df, rules)
    positives = grid.sorted_pairs(anchors, _top_positives, rules.positives)
    top_scores = positives.mapPartitions(partial(_top_scores, rules=rules))
    windows_df = materialize(
        rows.sparkSession.createDataFrame(
            top_scores, "vec_id long, windows array<long>"
        )
    )
    pairs = grid.sorted_pairs(
        anchors.join(windows_df, "vec_id"),
        _select_candidates,
        rules.positives * (1 + rules.negatives),
    )
    return rows.sparkSession.createDataFrame(
        pairs.mapPartitions(partial(walk_windows, rules=rules)), TRIPLETS_SCHEMA
    )


def walk_windows(pairs: Iterable[Pair], rules: MiningRules) -> Iterator[tuple]:
    """Yield triplets from a stream of pairs sorted by anchor, descending score, kind and id."""
    for anchor, anchor_pairs in groupby(pairs, itemgetter(0)):
        # Number of negatives emitted per open window, keyed by (positive id, positive score).
        open_windows: dict[tuple[int, int], int] = {}
        n_opened = 0
        for _, score, kind, row_id in anchor_pairs:
            if kind == POSITIVE:
                if n_opened < rules.positives:
                    open_windows[row_id, score], n_opened = 0, n_opened + 1
                continue
            open_windows = {
                positive: count + 1
                for positive, count in open_windows.items()
                if count < rules.negatives and score >= rules.lowest_score(positive[1])
            }
            for (positive_id, positive_score), rank in open_windows.items():
                yield anchor, positive_id, rank, row_id, positive_score, score


def _valid_embeddings(rows: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Filter out invalid embeddings and deduplicate by id.

    An inner product is bounded by the larger squared norm, so the norm check prevents overflow. It also rejects
    vectors with null or NaN components, whose norm is null or NaN.
    """
    vector = col("embedding").cast("array<double>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x) * scale**2
    valid_df = rows.filter(
        isnotnull("vec_id") & isnotnull("label") & (squared_norm < 2.0**62)
    )
    point = F.struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(point).alias("point")).select("vec_id", "point.*")


def _top_scores(
    pairs: Iterable[Pair], rules: MiningRules
) -> Iterator[tuple[int, list[int]]]:
    for anchor, anchor_pairs in groupby(pairs, itemgetter(0)):
        yield anchor, [
            score for _, score, _, _ in islice(anchor_pairs, rules.positives)
        ]


class _ScoreTile:
    """Score matrix for a batch of anchors against a block of rows sorted by id."""

    def __init__(
        self,
        anchors: pa.Table,
        row_ids: np.ndarray,
        scores: np.ndarray,
        same_label: np.ndarray,
    ):
        self.anchors = anchors
        self.scores = scores
        self.same_label = same_label
        self.anchor_ids = anchors["vec_id"].to_numpy()
        self.row_ids = row_ids

    def first(self, eligible: np.ndarray, k: int) -> np.ndarray:
        """Restrict the ``eligible`` mask in place to each anchor's top ``k`` pairs and return it."""
        over_limit = np.flatnonzero(np.count_nonzero(eligible, axis=1) > k)
        if len(over_limit):
            scores = np.where(eligible[over_limit], self.scores[over_limit], -_BIAS)
            cutoffs = np.partition(scores, -k, axis=1)[:, -k, None]
            above, tied = scores > cutoffs, scores == cutoffs
            remaining_slots = k - np.count_nonzero(above, axis=1, keepdims=True)
            eligible[over_limit] = above | (
                tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
            )
        return eligible

    def keys(self, selected: np.ndarray) -> np.ndarray:
        """Return the packed sort keys of the ``selected`` pairs, one per row."""
        anchor, row = np.nonzero(selected)
        kinds = np.where(self.same_label[anchor, row], POSITIVE, NEGATIVE)
        fields = np.column_stack(
            [
                self.anchor_ids[anchor],
                -self.scores[anchor, row],
                kinds,
                self.row_ids[row],
            ]
        )
        return (fields.view(np.uint64) + np.uint64(_BIAS)).astype(">u8")


def _top_positives(
    slab: _ScoreTile, rules: MiningRules, lowest: np.ndarray | int = -_BIAS
) -> np.ndarray:
    not_self = slab.anchor_ids[:, None] != slab.row_ids
    return slab.first(
        slab.same_label & not_self & (slab.scores >= lowest), rules.positives
    )


def _select_candidates(slab: _ScoreTile, rules: MiningRules) -> np.ndarray:
    """Return a mask of the positives that may open one of their anchor's ``windows`` and the top negatives in each."""
    upper_bounds, n_windows = _pad_lists(slab.anchors["windows"], rules.positives)
    selected = _top_positives(
        slab, rules, np.take_along_axis(upper_bounds, n_windows[:, None] - 1, axis=1)
    )
    for window_idx in range(n_windows.max()):
        upper_bound = np.where(window_idx < n_windows, upper_bounds[:, window_idx], -1)[
            :, None
        ]
        in_window = (
            ~slab.same_label
            & (slab.scores <= upper_bound)
            & (slab.scores >= rules.lowest_score(upper_bound))
        )
        selected |= slab.first(in_window, rules.negatives)
    return selected


class _BlockGrid:
    """Blocked cross join of anchors and rows, both hash-partitioned by id to avoid label or vector skew."""

    def __init__(self, embeddings_df: DataFrame, rules: MiningRules):
        n_rows, self._n_anchors = embeddings_df.agg(
            F.count("*"), count_if("is_anchor")
        ).first()
        parallelism = embeddings_df.sparkSession.sparkContext.defaultParallelism
        n_anchor_blocks = max(1, math.ceil(self._n_anchors / rules.anchor_block))
        n_row_blocks = max(
            1, math.ceil(n_rows / rules.row_block), parallelism // n_anchor_blocks
        )
        self._blocks = {"anchor_block": n_anchor_blocks, "row_block": n_row_blocks}
        self._points, self._rules = embeddings_df, rules

    def sorted_pairs(
        self,
        anchors: DataFrame,
        choose: Callable[[_ScoreTile, MiningRules], np.ndarray],
        max_pairs: int,
    ) -> RDD:
        """Return the selected pairs (up to ``max_pairs`` per anchor and block), partitioned by anchor and sorted."""
        keys_df = (
            self._dealt(anchors, "anchor_block", "row_block")
            .cogroup(self._dealt(self._points, "row_block", "anchor_block"))
            .applyInArrow(partial(_score_block, choose, self._rules), "key binary")
        )
        n_keys = self._n_anchors * self._blocks["row_block"] * max_pairs
        n_partitions = max(task_count(anchors.sparkSession), n_keys // KEYS_PER_TASK)
        sorted_rdd = keys_df.rdd.map(
            lambda row: (bytes(row.key), None)
        ).repartitionAndSortWithinPartitions(n_partitions, _partition_by_anchor)
        return sorted_rdd.map(lambda entry: _unpack_key(entry[0]))

    def _dealt(self, df: DataFrame, hash_col: str, replicate_col: str) -> GroupedData:
        # Both sides share the same lineage; re-alias the columns to avoid ambiguous references in the cogroup.
        replicated_df = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(F.hash(lit(hash_col), "vec_id"), lit(self._blocks[hash_col])).alias(
                hash_col
            ),
            explode(sequence(lit(0), lit(self._blocks[replicate_col] - 1))).alias(
                replicate_col
            ),
        )
        return replicated_df.repartition(
            math.prod(self._blocks.values()), *self._blocks
        ).groupBy(*self._blocks)


def _score_block(
    choose: Callable[[_ScoreTile, MiningRules], np.ndarray],
    rules: MiningRules,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    keys = b"".join(
        tile.keys(choose(tile, rules)).tobytes()
        for tile in _iter_score_tiles(anchors, rows, rules.scale)
    )
    packed = pa.Array.from_buffers(
        pa.binary(_KEY_BYTES), len(keys) // _KEY_BYTES, [None, pa.py_buffer(keys)]
    )
    return pa.table({"key": packed.cast(pa.binary())})


def _iter_score_tiles(
    anchors: pa.Table, rows: pa.Table, scale: int
) -> Iterator[_ScoreTile]:
    """Yield a score tile for each batch of anchors.

    Uses doubles when no sum can exceed 2^53: they are exact in that range and multiply much faster than integers.
    """
    if not (len(anchors) and len(rows)):
        return
    rows, labels = rows.sort_by("vec_id"), anchors["label"].unique()
    n_dims = min(
        pc.max(pc.list_value_length(side["vector"])).as_py() for side in (anchors, rows)
    )
    anchor_vectors, row_vectors = (
        np.floor(scale * _pad_lists(side["vector"], n_dims)[0])
        for side in (anchors, rows)
    )
    if (
        max(np.vecdot(side, side).max() for side in (anchor_vectors, row_vectors))
        >= 2.0**52
    ):
        anchor_vectors, row_vectors = anchor_vectors.astype(
            np.int64
        ), row_vectors.astype(np.int64)
    anchor_labels, row_labels = (
        pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    row_ids = rows["vec_id"].to_numpy()
    batch_size = max(1, _PAIRS_PER_BATCH // len(rows))
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        scores = (anchor_vectors[batch] @ row_vectors.T).astype(np.int64)
        yield _ScoreTile(
            anchors[batch], row_ids, scores, anchor_labels[batch, None] == row_labels
        )


def _pad_lists(lists: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as matrix rows, truncated or zero-padded to ``width``, along with their original lengths."""
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width), sizes
    row_indices, col_indices = expand_ranges(np.zeros(len(sizes), np.int64), sizes)
    matrix = np.zeros((len(sizes), width), values.dtype)
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix, sizes


def _partition_by_anchor(key: bytes) -> int:
    return zlib.crc32(key[:8])


def _unpack_key(key: bytes) -> Pair:
    anchor, negated_score, kind, row_id = struct.unpack(_KEY_FORMAT, key)
    return anchor - _BIAS, _BIAS - negated_score, kind - _BIAS, row_id - _BIAS
