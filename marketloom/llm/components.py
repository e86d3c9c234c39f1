"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into a neighbour, shrinking any graph by a constant factor. Each task first
computes the components of its local edges, so distant nodes already count as neighbours and few iterations are
needed. No step relies on how the edges are partitioned, and a task holds a bounded number of them at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from marketloom.llm.skew import salted_join
from marketloom.llm.text_arrays import mix_bits
from marketloom.sources.tables import materialize_with_stats

EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the (left, right) edges, given as longs, with a representative node as its ``component``.

    Iterates until no edges remain between contracted nodes. ``links_at_once`` bounds per-task memory and affects
    only performance. Duplicate edges and self-loops are allowed, and empty input returns no rows.
    """
    edges, parent_maps = _materialize(edges), []
    while not parent_maps or not edges.isEmpty():
        parent_maps.append(
            _materialize(_assign_parents(edges, len(parent_maps), links_at_once))
        )
        edges = _materialize(_contract_edges(edges, parent_maps[-1]))
    labels = parent_maps.pop().toDF("node", "component")
    for parents in reversed(parent_maps):
        labelled = salted_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        labels = _materialize(
            labelled.select("node", coalesce("component", "parent").alias("component"))
        )
    return labels


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, roots = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return nodes, nodes[roots]


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize as a table. A checkpoint would keep the planner's size estimates, which compound every iteration."""
    return materialize_with_stats(df, "components")


def _assign_parents(edges: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    """Assign each node a ``parent``: the lowest-ranked of itself and its neighbours, in a seeded random order.

    The partition count scales with the remaining edges: small partitions contract less and need more iterations.
    """
    n_partitions = max(1, math.ceil(edges.count() / links_at_once))
    kernel = partial(_candidate_parents, seed=seed, links_at_once=links_at_once)
    candidates = edges.coalesce(n_partitions).mapInArrow(
        kernel, "node long, parent long, rank long"
    )
    return candidates.groupBy("node").agg(min_by("parent", "rank").alias("parent"))


def _candidate_parents(
    batches: Iterator[pa.RecordBatch], seed: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """For each block of edges, yield every node with the lowest-ranked node in its local component. Ranks never tie."""
    for block in _blocks(batches, links_at_once):
        nodes, roots = local_components(
            block["left"].to_numpy(), block["right"].to_numpy()
        )
        ranks = mix_bits(mix_bits(nodes) + np.uint64(seed)).view(np.int64)
        order = np.lexsort((ranks, roots))
        parent_indices = order[np.searchsorted(roots[order], roots)]
        yield pa.record_batch(
            {
                "node": nodes,
                "parent": nodes[parent_indices],
                "rank": ranks[parent_indices],
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of ``block_size`` rows. The last table may be smaller."""
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= block_size:
            yield buffer[:block_size]
            buffer = buffer[block_size:]
    if buffer:
        yield buffer


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    left_mapped = _materialize(
        salted_join(edges, parents.toDF("left", "near"), ["left"])
        .select("near", "right")
        .distinct()
    )
    mapped = salted_join(left_mapped, parents.toDF("right", "far"), ["right"]).filter(
        col("near") != col("far")
    )
    return mapped.select(
        least("near", "far").alias("left"), greatest("near", "far").alias("right")
    ).distinct()
