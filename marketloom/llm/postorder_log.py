"""Merkle trees stored as append-only logs in post-order.

An internal node is the SHA-256 of its children's hexadecimal digests. Each level is split into sibling groups of
``arity`` nodes with one parent each, even if the last group has a single node, until only the root remains. In a
single-leaf tree, the leaf is the root.

A log stores only (tree, position, digest). A node is complete once its last leaf is written, and all subtrees before
that leaf are full, so its position can be computed from subtree sizes alone. Builders that start at aligned leaves
can therefore write their log ranges without coordination, and proofs can locate siblings without pointers.
"""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.cluster import materialize, task_count
from marketloom.llm import skew

# One entry per level from the leaf upwards: the left and right sibling digests of the node on the path.
PROOF_TYPE = "array<struct<left: string, right: string>>"
DIGEST_LENGTH = 64

_NODE_ADDRESS_FIELDS = dict.fromkeys(
    ("tree", "n_leaves", "level", "index", "position"), pa.int64()
)
_NODE_SCHEMA = pa.schema(_NODE_ADDRESS_FIELDS | {"digest": pa.string()})


def tree_height(n_leaves: int, arity: int) -> int:
    """Return the number of levels above the leaves."""
    return next(level for level in range(64) if arity**level >= n_leaves)


def postorder_position(
    level: Column, last_leaf: Column, arity: int, height: int
) -> Column:
    """Return the log position of the node at ``level`` whose subtree ends at ``last_leaf``.

    The leaf is preceded by all full subtrees to its left, and directly followed by the ancestors it completes.
    """
    return sum(
        (
            _quotient(last_leaf, arity**subtree_height)
            for subtree_height in range(height + 1)
        ),
        level,
    )


def build_logs(
    leaves: DataFrame, arity: int, height: int, builder_levels: int
) -> tuple[DataFrame, DataFrame]:
    """Build the post-order logs and return them with each tree's ``root``. ``height`` is the maximum tree height.

    Each leaf has a ``tree``, that tree's ``n_leaves``, a zero-based ``index`` and a ``digest``. Each builder handles
    one aligned subtree of ``builder_levels`` levels, and the subtree roots feed the next tier of builders.
    """
    level, nodes = col("level"), None
    subtree_roots = leaves.withColumn(
        "position", postorder_position(lit(0), col("index"), arity, height)
    )
    for base_level in range(0, max(height, 1), builder_levels):
        tier_nodes = materialize(
            _run_builders(subtree_roots, arity, base_level, builder_levels)
        )
        subtree_roots = tier_nodes.where(
            (level == base_level + builder_levels)
            & (col("n_leaves") > _leaves_per_node(level, arity, height))
        )
        nodes = nodes.unionByName(tier_nodes) if nodes else tier_nodes
    roots = nodes.where(col("n_leaves") <= _leaves_per_node(level, arity, height))
    return nodes.select("tree", "position", "digest"), roots.select(
        "tree", col("digest").alias("root")
    )


def extract_proofs(
    requests: DataFrame, log: DataFrame, roots: DataFrame, arity: int, height: int
) -> DataFrame:
    """Add the leaf's ``proof`` and the other columns of ``roots`` to materialized requests (tree, n_leaves, index).

    ``roots`` has one row per tree with its ``n_leaves`` and the ``proof`` that continues above its root. Each sibling
    group is read from the log once. Proofs are then built top-down, one level at a time, which limits each node's
    join fan-out to its children. Leaf proofs are assembled after the last shuffle.
    """
    sibling_groups = materialize(_sibling_runs(requests, log, arity, height))
    extra_columns = [
        name for name in roots.columns if name not in ("tree", "n_leaves", "proof")
    ]
    n_leaves = col("n_leaves")

    def get_roots_at(level: int) -> DataFrame:
        """Return the roots at ``level``. Single-leaf trees are included at level 1 and match no sibling group."""
        level_roots = roots.where(
            (n_leaves <= arity**level)
            & (n_leaves > (arity ** (level - 1) if level > 1 else 0))
        )
        return level_roots.select(
            "tree", lit(0).cast("long").alias("run"), "proof", *extra_columns
        )

    def get_siblings_at(level: int) -> DataFrame:
        return sibling_groups.where(col("level") == level).drop("level")

    parents = get_roots_at(max(height, 1))
    for level in range(height - 1, 0, -1):
        child_offsets = sequence(
            lit(0), _quotient(length("members"), DIGEST_LENGTH) - 1
        )
        children = parents.join(get_siblings_at(level), ["tree", "run"]).withColumn(
            "place", explode(child_offsets)
        )
        index = col("run") * arity + col("place")
        proof = _extended(col("place"))
        parents = children.select(
            "tree", index.alias("run"), proof.alias("proof"), *extra_columns
        )
        parents = parents.unionByName(get_roots_at(level))

    leaf_groups = parents.join(get_siblings_at(0), ["tree", "run"], "left")
    joined = skew.salted_join(
        requests.withColumn("run", _quotient(col("index"), arity)),
        leaf_groups,
        ["tree", "run"],
    )
    proof = when(isnull("members"), col("proof")).otherwise(
        _extended(col("index") % arity)
    )
    return joined.select(*requests.columns, *extra_columns, proof.alias("proof"))


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's digests from the leaf upwards, left to right within each level."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


def _run_builders(
    nodes: DataFrame, arity: int, base_level: int, n_levels: int
) -> DataFrame:
    return (
        nodes.withColumn("builder", _quotient(col("index"), arity**n_levels))
        .repartition(task_count(nodes.sparkSession), "tree", "builder")
        .groupBy("tree", "builder")
        .applyInArrow(
            lambda group: _append_nodes(
                group, arity, base_level, base_level + n_levels
            ),
            from_arrow_schema(_NODE_SCHEMA),
        )
    )


def _append_nodes(
    nodes: pa.Table, arity: int, base_level: int, top_level: int
) -> pa.Table:
    """Process an aligned subtree's ``base_level`` nodes in order, appending each parent once it is complete."""
    nodes, tree, n_leaves = (
        nodes.sort_by("index"),
        nodes["tree"][0].as_py(),
        nodes["n_leaves"][0].as_py(),
    )
    top_level = min(top_level, tree_height(n_leaves, arity))
    pending = defaultdict(list)
    log_rows = []
    for index, position, digest in zip(
        *(nodes[name].to_pylist() for name in ("index", "position", "digest"))
    ):
        if base_level == 0:
            log_rows.append((tree, n_leaves, 0, index, position, digest))
        is_last = (index + 1) * arity**base_level >= n_leaves
        for level in range(base_level + 1, top_level + 1):
            pending[level].append(digest)
            if len(pending[level]) < arity and not is_last:
                break
            index, position = index // arity, position + 1
            digest = sha256("".join(pending.pop(level)).encode()).hexdigest()
            log_rows.append((tree, n_leaves, level, index, position, digest))
    return pa.Table.from_arrays(list(zip(*log_rows)), schema=_NODE_SCHEMA)


def _sibling_runs(
    requests: DataFrame, log: DataFrame, arity: int, height: int
) -> DataFrame:
    """Return each sibling group (tree, level, run) on a requested path, with its digests joined in ``members``."""
    level = col("level")
    child = col("child")
    n_leaves = col("n_leaves")
    subtree_leaves = _leaves_per_node(level, arity, height)
    first_child = col("run") * arity
    last_leaf = least((child + 1) * subtree_leaves, n_leaves) - 1
    return (
        requests.select("tree", "n_leaves", _quotient(col("index"), arity).alias("run"))
        .distinct()
        .withColumn("level", explode(sequence(lit(0), lit(height))))
        .where(subtree_leaves < n_leaves)
        .withColumn("run", _quotient(col("run"), subtree_leaves))
        .distinct()
        .withColumn("child", explode(sequence(first_child, first_child + arity - 1)))
        .where(child * subtree_leaves < n_leaves)
        .withColumn("position", postorder_position(level, last_leaf, arity, height))
        .join(log, ["tree", "position"])
        .groupBy("tree", "level", "run")
        .agg(
            array_join(
                sort_array(collect_list(struct("position", "digest"))).digest, ""
            ).alias("members")
        )
    )


def _extended(child_offset: Column) -> Column:
    """Build a child's proof by prepending its sibling digests from ``members`` to its parent's ``proof``."""
    start = (child_offset * DIGEST_LENGTH).cast("int")
    left = F.left("members", start)
    right = substr("members", start + DIGEST_LENGTH + 1)
    return concat(array(struct(left.alias("left"), right.alias("right"))), "proof")


def _leaves_per_node(level: Column, arity: int, height: int) -> Column:
    """Return the number of leaves in a full subtree rooted at ``level``."""
    return lit([arity**subtree_height for subtree_height in range(height + 1)]).cast(
        "array<long>"
    )[level.cast("int")]


def _quotient(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
