"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each group, such as a language, has its own tree of rows ordered by id. The group subroots, ordered by group, are the
leaves of a top-level tree whose root is the dataset root. All trees are stored in ``postorder_log`` format.
Texts are hashed map-side, so only digests are shuffled.
"""

from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    zeroifnull,
)

from marketloom.cluster import materialize
from marketloom.llm import postorder_log, skew
from marketloom.llm.postorder_log import PROOF_TYPE, tree_height
from marketloom.operators.ordering import number_rows
from marketloom.sources.filesystem import read_record, write_record
from marketloom.sources.tables import materialize_with_stats, write_table

TOP_TREE_ID = -1

_TABLES = ("leaves", "trees", "log")
_COPIES_PER_BATCH = 100_000


@dataclass(frozen=True)
class ManifestLayout:
    """Leaf fields and tree shape for a manifest. ``builder_levels`` limits task size and does not affect digests."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    arity: int = 8
    builder_levels: int = 4

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's fields, each encoded as '<byte length>:<value>', or '-' if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` and the tables used to generate inclusion proofs.

    ``leaves`` has each row's doc_id, leaf, tree, n_leaves and index. ``trees`` has each group's tree, n_leaves and
    subroot.
    """

    root: str
    layout: ManifestLayout
    n_trees: int
    most_leaves: int
    leaves: DataFrame
    trees: DataFrame
    log: DataFrame

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Return the given ``leaves`` (all by default) with their ``subroot`` and inclusion ``proof`` for the root."""
        spark = self.log.sparkSession
        arity = self.layout.arity
        top_cols = lit(TOP_TREE_ID).alias("tree"), lit(self.n_trees).alias("n_leaves")
        top_tree_df = spark.range(1).select(
            *top_cols, array().cast(PROOF_TYPE).alias("proof")
        )
        subroots_df = self.trees.select(
            *top_cols,
            col("tree").alias("index"),
            struct(*self.trees.columns).alias("own"),
        )
        # Materialize both, or the optimizer would constant-fold the join keys and leave joins with no key.
        top_tree_df = materialize(top_tree_df)
        subroots_df = materialize_with_stats(subroots_df, "manifest-subroots")
        top_proofs_df = postorder_log.extract_proofs(
            subroots_df, self.log, top_tree_df, arity, tree_height(self.n_trees, arity)
        )
        top_proofs_df = materialize(
            top_proofs_df.select("own.tree", "own.n_leaves", "own.subroot", "proof")
        )
        requests_df = self.leaves if leaves is None else materialize(leaves)
        return postorder_log.extract_proofs(
            requests_df,
            self.log,
            top_proofs_df,
            arity,
            tree_height(self.most_leaves, arity),
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs`` against the manifest entry for its id.

        Returns doc_id, the entry's ``leaf``, ``subroot`` and ``proof``, the ``folded_root`` recomputed from the input
        row, and ``verified``, which is true if that matches the manifest root. If entries share an id (including
        null), the first one matching the row is used, falling back to the first for that id. Rows with an unknown id
        get nulls and fail verification.
        """
        # Wrap the id in an array to make the join key null-safe.
        key = array(col("doc_id").cast("long")).alias("key")
        entry = struct("tree", "index", "n_leaves", "leaf")
        actual_df = docs.groupBy(key, self.layout.leaf().alias("shown")).agg(
            count("*").alias("copies")
        )
        expected_df = self.leaves.groupBy(key, col("leaf").alias("shown")).agg(
            F.min(entry).alias("entry")
        )
        joined_df = materialize(actual_df.join(expected_df, ["key", "shown"], "left"))
        first_entries_df = self.leaves.groupBy(key).agg(F.min(entry).alias("entry"))
        unmatched_df = joined_df.filter(isnull("entry")).drop("entry")
        fallback_df = materialize(
            skew.salted_join(unmatched_df, first_entries_df, ["key"], "left")
        )

        resolved_df = (
            joined_df.unionByName(fallback_df)
            .filter(isnotnull("entry"))
            .select("key", "shown", "copies", "entry.*")
        )
        proofs_df = self.proofs(resolved_df).unionByName(
            fallback_df.filter(isnull("entry")), allowMissingColumns=True
        )
        return _replicate_rows(
            proofs_df.withColumn(
                "folded_root", postorder_log.root_from_proof(col("shown"), col("proof"))
            )
        ).select(
            col("key")[0].alias("doc_id"),
            *("leaf", "subroot", "proof", "folded_root"),
            col("folded_root").eqNullSafe(self.root).alias("verified"),
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. ``manifest.json`` is written last and serves as the commit marker."""
        for name in _TABLES:
            df = getattr(self, name)
            write_table(
                df.orderBy("tree", "position") if name == "log" else df,
                f"{folder}/{name}",
                mode="error",
            )
        sizes = {"n_trees": self.n_trees, "most_leaves": self.most_leaves}
        record = {"root": self.root, "layout": asdict(self.layout)} | sizes
        write_record(self.log.sparkSession, f"{folder}/manifest.json", record)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a saved manifest from ``folder``."""
        record = read_record(spark, f"{folder}/manifest.json")
        layout = ManifestLayout(
            **record["layout"] | {"fields": tuple(record["layout"]["fields"])}
        )
        return cls(
            **record | {"layout": layout},
            **{name: spark.read.parquet(f"{folder}/{name}") for name in _TABLES},
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build the manifest for ``docs``. The result depends only on row values, not on row order or partitioning.

    Groups are sorted bytewise and rows by id, both nulls first, with ties on id broken by leaf hash.
    Duplicate rows get separate leaves, and null is distinct from the empty string. Texts are always hashed in full.
    Columns outside the layout are ignored. The root of an empty dataset is the SHA-256 of the empty string.
    """
    group_key = array(col(layout.group_by).cast("string")).alias("group")
    hashed_df = materialize(
        docs.select(group_key, col("doc_id").cast("long"), layout.leaf().alias("leaf"))
    )
    # The last sort key is only a tiebreaker, so a long run of identical rows can be split across partitions.
    sort_cols = ["group", "doc_id", "leaf", "copy"]
    ranked_df = number_rows(
        hashed_df.withColumn("copy", monotonically_increasing_id()), sort_cols, "place"
    )
    group_sizes_df = ranked_df.groupBy("group").agg(
        F.min("place").alias("first"), count("*").alias("n_leaves")
    )
    groups_df = number_rows(materialize(group_sizes_df), ["group"], "tree").withColumn(
        "tree", col("tree") - 1
    )
    groups_df = materialize_with_stats(groups_df, "manifest-groups")
    n_trees, max_leaves = groups_df.agg(
        count("*"), zeroifnull(F.max("n_leaves"))
    ).first()
    leaf_index = (col("place") - col("first")).alias("index")
    joined_df = skew.salted_join(ranked_df, groups_df, ["group"])
    leaves_df = materialize(
        joined_df.select("doc_id", "leaf", "tree", "n_leaves", leaf_index)
    )

    def build_trees(nodes_df: DataFrame, n_leaves: int) -> tuple[DataFrame, DataFrame]:
        nodes_df = nodes_df.toDF("tree", "n_leaves", "index", "digest")
        return postorder_log.build_logs(
            nodes_df,
            layout.arity,
            tree_height(n_leaves, layout.arity),
            layout.builder_levels,
        )

    log_df, subroots_df = build_trees(
        leaves_df.select("tree", "n_leaves", "index", "leaf"), max_leaves
    )
    tree_cols = (
        col("group")[0].alias("group"),
        "tree",
        "n_leaves",
        col("root").alias("subroot"),
    )
    trees_df = materialize(groups_df.join(subroots_df, "tree").select(*tree_cols))
    top_log_df, roots_df = build_trees(
        trees_df.select(lit(TOP_TREE_ID), lit(n_trees), "tree", "subroot"), n_trees
    )
    root = roots_df.first().root if n_trees else sha256().hexdigest()
    return Manifest(
        root,
        layout,
        n_trees,
        max_leaves,
        leaves_df,
        trees_df,
        log_df.unionByName(top_log_df),
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to avoid building large arrays."""
    batch_start = col("copy")
    batch_end = least(col("copy") + _COPIES_PER_BATCH - 1, "copies")
    batches_df = df.withColumn(
        "copy", explode(sequence(lit(1), "copies", lit(_COPIES_PER_BATCH)))
    )
    return batches_df.withColumn("copy", explode(sequence(batch_start, batch_end)))
