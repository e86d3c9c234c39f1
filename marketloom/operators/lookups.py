"""Skew-resistant semi-joins on a string key against a lookup table of any size.

A small lookup table is broadcast. A large one would require shuffling every row by key, and hot keys would skew the
partitions. Instead, a Bloom filter of bounded size discards most non-matching rows before the shuffle. The remaining
rows are salted, and each distinct (key, salt) pair is looked up only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from marketloom.cluster import materialize, task_count

BROADCAST_BYTES = 32 << 20
# Maximum size of the Bloom filter bitmap. Each word is stored as a row of two longs.
MAX_BITMAP_WORDS = 1 << 20

# Per-row broadcast overhead, excluding the key itself.
_ROW_BYTES = 48


def semi_join_by_key(
    df: DataFrame, lookup: DataFrame, key: str, deal_by: str
) -> DataFrame:
    """Return the rows of ``df`` whose string ``key`` is in ``lookup``. The salt is hashed from column ``deal_by``."""
    keys = materialize(lookup.select(key).distinct())
    n_keys, n_bytes = keys.agg(count("*"), zeroifnull(F.sum(octet_length(key)))).first()
    if n_bytes + n_keys * _ROW_BYTES <= BROADCAST_BYTES:
        return df.join(broadcast(keys), key, "left_semi")
    salt = pmod(xxhash64(deal_by), lit(task_count(df.sparkSession)))
    candidates = materialize(
        _apply_bloom_filter(df, keys, key, min(n_keys, MAX_BITMAP_WORDS)).withColumn(
            "_lane", salt
        )
    )
    # Materialize so that the optimizer cannot push the join below the deduplication.
    salted_keys = materialize(candidates.select(key, "_lane").distinct())
    return candidates.join(
        salted_keys.join(keys, key, "left_semi"), [key, "_lane"], "left_semi"
    ).drop("_lane")


def _apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, n_words: int
) -> DataFrame:
    """Keep all rows that may match ``keys``. With one word per key, the false positive rate is about 1 in 64."""
    word_index = pmod(xxhash64(key), lit(n_words))
    mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash(key), lit(64)))
    bitmap = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0),
        "left_semi",
    )
