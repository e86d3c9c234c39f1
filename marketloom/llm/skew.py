"""Aggregations and joins on skewed keys.

Hot keys are detected from a sample, and their rows are spread across several salt buckets. The sample only affects
partitioning: every row is still processed, and results never depend on it.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from marketloom.cluster import task_count

SAMPLE_FRACTION = 0.01
HOT_KEYS_PER_TASK = 2


def sample(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return df.sample(SAMPLE_FRACTION, seed=42)


def salt_bucket_count(sampled: DataFrame, keys: list[str]) -> Column:
    """Return the number of salt buckets for a row's key, or null unless the key would fill more than half a task.

    There are at most two hot keys per task, so their hashes are safe to collect to the driver.
    """
    n_tasks = task_count(sampled.sparkSession)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = sampled.groupBy(expr(hash_expr)).count()
    threshold = greatest(
        counts.agg(F.sum("count")).scalar() / (HOT_KEYS_PER_TASK * n_tasks), lit(2)
    )
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in sorted(counts.filter(col("count") > threshold).collect()):
        hashes_by_bucket_count[min(n_tasks, 1 << count.bit_length())].append(
            f"{key_hash}L"
        )
    cases = [
        when(expr(f"{hash_expr} IN ({', '.join(hashes)})"), n_buckets)
        for n_buckets, hashes in hashes_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(None).cast("int"))


def with_salt(df: DataFrame, n_buckets: Column, deal_by: list[str]) -> DataFrame:
    """Add the salt column ``lane``: 0 for regular keys, or a 1-based bucket hashed from ``deal_by`` for hot keys."""
    return df.withColumn(
        "lane", coalesce(pmod(F.hash(*deal_by), n_buckets) + 1, lit(0))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    deal_by: list[str] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` with one row per key, replicating hot keys across their salt buckets.

    ``df`` is read twice, so it should be materialized or cheap to compute. By default the salt hashes all its columns.
    """
    n_buckets = salt_bucket_count(sample(df), keys)
    salted_lookup = lookup.withColumn(
        "lane", explode(coalesce(sequence(lit(1), n_buckets), array(lit(0))))
    )
    return (
        with_salt(df, n_buckets, deal_by or df.columns)
        .join(salted_lookup, [*keys, "lane"], how)
        .drop("lane")
    )


def with_group_representatives(
    df: DataFrame,
    keys: list[str],
    rank_col: str,
    agg_func: Callable[[str], Column] = F.min,
    sampled: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add each key's ``group_size`` and ``leader`` (``agg_func`` of ``rank_col``, by default the minimum) to its rows.

    Regular keys use a window function. Hot keys use map-side partial aggregation, and the result is broadcast.
    For pre-aggregated input, ``weight`` names the column holding the number of rows that each row represents.
    """
    n_buckets = salt_bucket_count(sample(df) if sampled is None else sampled, keys)
    group_size = F.sum(weight) if weight else F.count("*")
    hot_key_stats = (
        df.filter(n_buckets > 0)
        .groupBy(*keys)
        .agg(agg_func(rank_col).alias("hot_leader"), group_size.alias("hot_size"))
    )
    window = Window.partitionBy(*keys, "lane")
    return (
        with_salt(df, n_buckets, [rank_col])
        .select(
            *df.columns,
            agg_func(rank_col).over(window).alias("leader"),
            group_size.over(window).alias("group_size"),
        )
        .join(broadcast(hot_key_stats), keys, "left")
        .select(
            *df.columns,
            coalesce("hot_leader", "leader").alias("leader"),
            coalesce("hot_size", "group_size").alias("group_size"),
        )
    )
