"""Near-duplicate detection using SimHash (Charikar, 2002) and a positional byte index.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index from
(position, byte) to fingerprints counts those matches; pairs that reach the threshold get an exact distance check.

With a single global index, every posting list would hold 1/256 of all fingerprints. The index is therefore sharded
by several different byte masks, so that every near-duplicate pair shares at least one shard. Oversized shards are
split recursively in the same way.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.components import connected_components, local_components
from marketloom.llm.corpus import KEY
from marketloom.llm.text_arrays import expand_ranges, map_texts, slice_by_size

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SHARD = 2048
HASH_SEED = 42

_SHINGLES_PER_BATCH = 60_000
_PAIRS_PER_BATCH = 1_000_000


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` group, preserving all columns."""
    is_duplicate = struct(*KEY) != col("leader").dropFields("row_no")
    return sieve.drop_documents(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance).filter(is_duplicate),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and a ``kept`` flag for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each connected component
    is identified by its smallest id, and that document is kept. Null texts and texts with no words have fingerprint 0,
    null ids sort first, and repeated rows count as ordinary duplicates. Texts are never truncated, tied fingerprint
    bits are set to 0, and empty input produces empty output.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        corpus.doc_id_from_key().alias("doc_id"),
        "fingerprint",
        corpus.doc_id_from_key("leader.doc_key").alias("component_id"),
        "group_size",
        (col("document") == col("leader")).alias("kept"),
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(data, shingle_words)
            for data in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return map_texts(text, lambda: fingerprint_batch, "long")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD,
) -> DataFrame:
    """Build a reduced edge list (left, right) with the same connectivity as all pairs within ``max_distance`` bits.

    Shards with more than ``max_shard_size`` fingerprints are split with ``refine_mask`` before any task collects them.
    A shard that cannot be split has so few unmasked bits that its size is already bounded.
    """
    shard_keys, edges = ["mask", "shared"], []
    entries = materialize(fingerprints.select("fingerprint").distinct())
    entries = entries.withColumn(
        "mask", explode(_mask_literals(shard_masks(max_distance)))
    )
    while True:
        entries = entries.withColumn(
            "shared", col("fingerprint").bitwiseAND(col("mask"))
        )
        entries = materialize(
            skew.with_group_representatives(entries, shard_keys, "fingerprint").filter(
                col("group_size") > 1
            )
        )
        is_oversized = col("group_size") > max_shard_size
        # Safe to collect: the number of possible masks depends only on max_distance.
        masks = (
            mask % 2**64
            for (mask,) in entries.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        )
        refinements = {
            mask: refined_masks
            for mask in masks
            if (refined_masks := refine_mask(mask, max_distance))
        }
        final_entries = entries.filter(
            ~(is_oversized & array_contains(_mask_literals(refinements), col("mask")))
        )
        shards = final_entries.groupBy(*shard_keys).agg(
            collect_list("fingerprint").alias("members")
        )
        edges.append(
            shards.mapInArrow(
                partial(_search_shards, max_distance=max_distance),
                "left long, right long",
            )
        )
        if not refinements:
            return reduce(DataFrame.unionByName, edges)
        entries = _explode_by_mask(entries.filter(is_oversized), refinements)


def shard_masks(max_distance: int) -> list[int]:
    """Return byte-aligned masks such that any pair within ``max_distance`` matches under at least one.

    The bytes form d + 2 groups, so d differing bits leave at least two unchanged. For d = 2 there are six 32-bit masks.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be 0 to 5")
    # A pair is counted only if it shares an unmasked byte, so larger distances need more unmasked bytes.
    groups = np.array_split(
        np.arange(8), max(max_distance + 2, 4) if max_distance < 4 else 8
    )
    masks = [sum(0xFF << 8 * int(position) for position in group) for group in groups]
    return [
        first | second for first, second in combinations(masks[: max_distance + 2], 2)
    ]


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return wider masks that split the shards of ``mask``, or an empty list if too few free bits remain.

    Any near-duplicate pair that matches under ``mask`` also matches under at least one wider mask. Each adds one of
    d + 1 disjoint groups of free bits. A pair must still share a posting list, so d + 1 bytes always keep free bits.
    The groups are single bytes while more than d + 1 are free, and after that take bits from each remaining byte.
    """
    free_bytes = [
        [bit for bit in range(start, start + 8) if not mask >> bit & 1]
        for start in range(0, 64, 8)
    ]
    free_bytes, n_groups = [bits for bits in free_bytes if bits], max_distance + 1
    if len(free_bytes) > n_groups:
        groups = free_bytes[:n_groups]
    elif min(map(len, free_bytes)) > 1 and 2 ** sum(map(len, free_bytes)) > MAX_SHARD:
        groups = [sum(free_bytes, [])[offset::n_groups] for offset in range(n_groups)]
    else:
        groups = []
    return [mask | sum(1 << bit for bit in group) for group in groups]


def _explode_by_mask(
    entries: DataFrame, refinements: dict[int, list[int]]
) -> DataFrame:
    """Replicate each entry once per refinement of its mask."""
    pairs = np.array(
        [
            (mask, refined)
            for mask, refined_masks in refinements.items()
            for refined in refined_masks
        ],
        np.uint64,
    ).view(np.int64)
    mask_lookup = entries.sparkSession.createDataFrame(
        pa.table({"mask": pairs[:, 0], "wider": pairs[:, 1]})
    )
    exploded = entries.join(broadcast(mask_lookup), "mask").select(
        "fingerprint", col("wider").alias("mask")
    )
    # Deduplicate, since two masks can produce the same refined mask.
    return exploded.distinct()


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its component's ``leader`` and ``group_size``."""
    fingerprints = corpus.select_with_key(
        docs, fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.hint("rebalance").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    labels = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = skew.salted_join(
        fingerprints, labels, ["fingerprint"], "left"
    ).withColumns(
        {
            "component": coalesce("component", "fingerprint"),
            "document": struct(*KEY, "row_no"),
        }
    )
    return skew.with_group_representatives(
        materialize(members), ["component"], "document"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter each shard's pairs by shared byte count, verify their Hamming distance and yield a spanning forest."""
    for batch in batches:
        for shard_slice in slice_by_size(
            batch["members"].value_lengths().to_numpy(), _PAIRS_PER_BATCH // 8
        ):
            shards = batch[shard_slice]
            fingerprints = shards["members"].flatten().to_numpy()
            shard_ids = np.repeat(
                np.arange(len(shards)), shards["members"].value_lengths().to_numpy()
            )
            nodes = roots = fingerprints[:0]
            for left, right, n_shared in _count_shared_bytes(
                fingerprints, shard_ids, shards["mask"].to_numpy()[shard_ids]
            ):
                left = fingerprints[left[n_shared >= 8 - max_distance]]
                right = fingerprints[right[n_shared >= 8 - max_distance]]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                nodes, roots = local_components(
                    np.append(nodes, left[is_match]), np.append(roots, right[is_match])
                )
            yield pa.record_batch(
                {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
            )


def _count_shared_bytes(
    fingerprints: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share a posting list (shard, position, byte), with their shared byte counts."""
    is_indexed = masks.view(np.uint8).reshape(-1, 8) != 0xFF
    fingerprint_idx, positions = np.nonzero(is_indexed)
    posting_keys = (
        shard_ids[fingerprint_idx] << 11
        | positions << 8
        | fingerprints.view(np.uint8).reshape(-1, 8)[is_indexed]
    )
    order = np.argsort(posting_keys, kind="stable")
    match_starts = np.argsort(order) + 1
    match_counts = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - match_starts
    )
    n_masked_bytes = 8 - is_indexed.sum(axis=1)
    for batch in slice_by_size(
        np.bincount(fingerprint_idx, match_counts).astype(np.int64), _PAIRS_PER_BATCH
    ):
        probes = slice(*np.searchsorted(fingerprint_idx, [batch.start, batch.stop]))
        probe_idx, match_idx = expand_ranges(match_starts[probes], match_counts[probes])
        pairs, pair_counts = np.unique(
            fingerprint_idx[probes][probe_idx] * len(fingerprints)
            + fingerprint_idx[order[match_idx]],
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(fingerprints))
        yield left, right, pair_counts + n_masked_bytes[left]


def _mask_literals(masks: Iterable[int]) -> Column:
    """Convert masks to an array literal of signed longs."""
    return expr(
        f"array({', '.join(f'{mask - (mask >> 63 << 64)}L' for mask in masks)})"
    ).cast("array<long>")
