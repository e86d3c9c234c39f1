"""Exact deduplication for documents of any length.

A text's fingerprint is a polynomial hash of its bytes modulo a prime. Chunks are hashed independently, on any
task; each hash is multiplied by the base raised to the chunk's byte offset, and the results sum to the fingerprint.
Documents with equal fingerprints are then compared chunk by chunk, so a hash collision never merges different
texts. Only the text of those candidates is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    zeroifnull,
)

from marketloom.cluster import materialize, task_count
from marketloom.llm import corpus, sieve, skew
from marketloom.llm.corpus import KEY
from marketloom.llm.text_arrays import raw_bytes

CHUNK_BYTES = 1 << 16
MERSENNE_61 = 2**61 - 1
BASE = 1_000_000_000_000_000_003
REPEATS_PER_BLOCK = 1 << 16


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate by text, returning the rows that ``find_exact_duplicates`` keeps with all their columns."""
    groups = _resolve_duplicate_groups(
        docs, compute_fingerprints(docs, chunk_bytes), chunk_bytes
    )
    return sieve.drop_documents(docs, groups.filter(col("document") != col("leader")))


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MERSENNE_61,
    described_by: Sequence[Column] = (),
) -> DataFrame:
    """Return ``KEY``, doc_id, ``keep_id`` (the id retained for the text), ``group_size`` and a ``kept`` flag per row.

    Among byte-identical texts, the largest id is kept. Null and empty texts are equal, a null id sorts first, repeated
    rows count as duplicates, and empty input returns no rows. ``chunk_bytes`` and ``modulus`` affect only
    performance. ``described_by`` adds columns derived solely from the text, without an extra scan.
    """
    fingerprints = compute_fingerprints(docs, chunk_bytes, modulus, described_by)
    return _expand_to_rows(
        _resolve_duplicate_groups(docs, fingerprints, chunk_bytes)
    ).select(
        *KEY,
        corpus.doc_id_from_key().alias("doc_id"),
        corpus.doc_id_from_key("leader.doc_key").alias("keep_id"),
        "group_size",
        ((col("document") == col("leader")) & (col("repeat_no") == 0)).alias("kept"),
        *docs.select(*described_by).columns,
    )


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MERSENNE_61,
    described_by: Sequence[Column] = (),
) -> DataFrame:
    """Return ``KEY``, ``n_bytes``, ``n_rows`` and ``fingerprint`` (sum of byte[i] * BASE^i mod modulus) per document."""
    if not (0 < chunk_bytes <= 2**24 and 0 < modulus < 2**63):
        raise ValueError(
            "chunk_bytes must be 1 to 2^24 and modulus 1 to 2^63 - 1, or the sums would overflow"
        )

    @arrow_udf("long")
    def shifted_hash(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        power_halves = _power_halves(chunk_bytes, modulus)
        for chunks, positions in batches:
            data, offsets = raw_bytes(chunks)
            hashes = []
            for start, end, position in zip(
                offsets[:-1], offsets[1:], positions.to_pylist()
            ):
                high, low = (power_halves[:, : end - start] @ data[start:end]).tolist()
                hashes.append(
                    ((high << 32) + low) * pow(BASE, position, modulus) % modulus
                )
            yield pa.array(hashes, pa.int64())

    chunks = _split_into_chunks(
        corpus.select_with_key(docs, _text_bytes(), *described_by), chunk_bytes
    )
    is_multi_chunk = col("n_bytes") > chunk_bytes
    doc_cols = chunks.drop("place", "chunk").columns
    repartitioned = chunks.filter(~is_multi_chunk).unionByName(
        chunks.filter(is_multi_chunk).repartition(*KEY, "place")
    )
    terms = repartitioned.select(
        *doc_cols, "place", shifted_hash("chunk", "place").alias("term")
    )
    total = F.sum(col("term").cast("decimal(20, 0)")) % lit(modulus)
    term_counts = terms.groupBy(*terms.columns).count()
    return term_counts.groupBy(*doc_cols).agg(
        total.cast("long").alias("fingerprint"), F.max("count").alias("n_rows")
    )


def _power_halves(n_powers: int, modulus: int) -> np.ndarray:
    """Split the base's first powers into high and low 32 bits, so their dot products with bytes fit in 64 bits."""
    powers = [1 % modulus]
    for _ in range(n_powers - 1):
        powers.append(powers[-1] * BASE % modulus)
    return np.stack(np.divmod(np.array(powers, np.uint64), np.uint64(2**32)))


def _text_bytes() -> Column:
    return corpus.text_or_empty().cast("binary").alias("data")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into one row per ``chunk``, with its byte offset in ``place``. Empty data gives one empty chunk."""
    texts = texts.withColumn("n_bytes", length("data"))
    offsets = sequence(lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(chunk_bytes))

    def split_bytes(data: Column) -> Column:
        return transform(
            offsets, lambda offset: substring(data, offset + 1, chunk_bytes)
        )

    # Pass the bytes as a lambda argument so they are read once; a column reference would copy them all for every chunk.
    chunks = texts.select(
        "*",
        posexplode(transform(array("data"), split_bytes)[0]).alias("place", "chunk"),
    )
    return chunks.withColumn("place", col("place") * chunk_bytes).drop("data")


def _resolve_duplicate_groups(
    docs: DataFrame, fingerprints: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return every ``document`` with the representative (``leader``) and ``group_size`` of its duplicate group.

    Documents whose text differs from their fingerprint's representative are regrouped until no collisions remain.
    """
    pending = materialize(fingerprints.withColumn("document", struct(*KEY)))
    resolved = []
    while True:
        groups = materialize(
            skew.with_group_representatives(
                pending, ["fingerprint", "n_bytes"], "document", F.max, weight="n_rows"
            )
        )
        collisions = materialize(_find_hash_collisions(groups, docs, chunk_bytes))
        if not collisions.count():
            return reduce(DataFrame.unionByName, resolved, groups)
        collision_counts = collisions.groupBy("leader").agg(
            F.sum("n_rows").alias("n_lost")
        )
        verified = skew.salted_join(
            groups.join(collisions, KEY, "anti"), collision_counts, ["leader"], "left"
        )
        resolved.append(
            verified.withColumn(
                "group_size", col("group_size") - zeroifnull("n_lost")
            ).drop("n_lost")
        )
        pending = materialize(pending.join(collisions, KEY, "semi"))


def _find_hash_collisions(
    groups: DataFrame, docs: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return documents that differ from their representative in any chunk, streaming chunks through a merge join."""
    candidates = groups.filter(col("group_size") > col("n_rows")).select(
        *KEY, "leader", "n_rows"
    )
    chunks = _split_into_chunks(
        sieve.prefilter_in_batches(docs, candidates, _text_bytes()), chunk_bytes
    )
    is_leader = struct(*KEY) == col("leader")
    group_chunks = materialize(
        chunks.join(candidates, KEY).select(*KEY, "leader", "n_rows", "place", "chunk")
    )
    leader_chunks = (
        group_chunks.filter(is_leader)
        .select("leader", "place", col("chunk").alias("original"))
        .distinct()
    )
    chunk_pairs = skew.salted_join(
        group_chunks.filter(~is_leader), leader_chunks, ["leader", "place"]
    )
    return (
        chunk_pairs.filter(col("chunk") != col("original"))
        .select(*KEY, "leader", "n_rows")
        .distinct()
    )


def _expand_to_rows(documents: DataFrame) -> DataFrame:
    """Repeat each document ``n_rows`` times with a zero-based ``repeat_no``, exploding in blocks across tasks."""
    n_rows = col("n_rows")
    start = col("repeat_no")
    starts = explode(sequence(lit(1), n_rows - 1, lit(REPEATS_PER_BLOCK)))
    blocks = documents.filter(n_rows > 1).withColumn("repeat_no", starts)
    repartitioned = blocks.repartition(
        task_count(documents.sparkSession), *KEY, "repeat_no"
    )
    repeat_no = explode(sequence(start, least(start + REPEATS_PER_BLOCK, n_rows) - 1))
    return documents.withColumn("repeat_no", lit(0)).unionByName(
        repartitioned.withColumn("repeat_no", repeat_no)
    )
