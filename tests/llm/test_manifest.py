"""Test Merkle manifests against in-memory reference trees. Some texts are deliberately tampered with."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from marketloom.cluster import materialize
from marketloom.llm import manifest, postorder_log, queries
from marketloom.llm.manifest import Manifest, ManifestLayout, build_manifest
from tests.builders import make_df
from tests.llm.corpora import make_text, count_by
from tests.llm.plain_trees import (
    FIELDS,
    digest,
    leaf_of,
    build_merkle_levels,
    reference_audit,
)

COLLIDING_COLUMNS = "group leaf copy place tree index n_leaves first key shown copies entry proof root".split()


def table(rows):
    docs = make_df(
        "doc_id bigint, source string, lang string, n_chars bigint, text string", rows
    ).repartition(3)
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def test_audit_matches_in_memory_reference(spark, many_partitions):
    # Cover single-leaf trees, full trees, trees one leaf past full, and enough languages for a two-level top tree.
    sizes = {
        None: 9,
        "": 1,
        "en": 600,
        "de": 64,
        "fr": 65,
        "É": 8,
        "Z": 2,
        "\U0001f600": 1,
        "Ａ": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (37 * i % 757 - 300, "web", lang, i, f"Text {i % 5}")
        for i, lang in enumerate(langs)
    ]
    rows += [
        (900, None, "en", None, None),
        (901, "", "en", -1, ""),
        (903, "-", "en", 0, make_text(200_000, 1)),
    ]
    expected = reference_audit(
        [dict(zip(FIELDS, row)) for row in rows], lambda row: row | {"text": "Text 0"}
    )
    with many_partitions():
        audit = count_by(
            queries.audit_report(
                table(rows), table(rows).withColumn("text", lit("Text 0"))
            )
        )
    assert audit == Counter(expected) and {row[-1] for row in audit} == {True, False}


def test_multi_tier_build_writes_contiguous_postorder_log(spark):
    def traverse_postorder(levels, level, index):
        children = (
            range(3 * index, min(3 * index + 3, len(levels[level - 1])))
            if level
            else ()
        )
        return [
            node
            for child in children
            for node in traverse_postorder(levels, level - 1, child)
        ] + [levels[level][index]]

    trees = {
        size: build_merkle_levels([digest([f"{size} {i}"]) for i in range(size)], 3)
        for size in (1, 2, 9, 10, 81, 82, 200)
    }
    leaves = [
        (size, size, index, leaf)
        for size, levels in trees.items()
        for index, leaf in enumerate(levels[0])
    ]
    leaves_df = make_df(
        "tree bigint, n_leaves bigint, index bigint, digest string", leaves
    )
    log, roots = postorder_log.build_logs(
        leaves_df, arity=3, height=5, builder_levels=2
    )
    expected = {
        size: traverse_postorder(levels, len(levels) - 1, 0)
        for size, levels in trees.items()
    }
    assert count_by(log) == Counter(
        (size, *entry) for size, nodes in expected.items() for entry in enumerate(nodes)
    )
    assert sorted(roots.collect()) == [
        (size, nodes[-1]) for size, nodes in expected.items()
    ]


def test_saved_manifest_verifies_duplicate_null_and_unknown_ids_and_builds_proofs(
    spark, out
):
    rows = [(1, "web", "en", 1, "a")] * 3
    rows += [
        (1, "web", "de", 1, "b"),
        (None, "web", "en", 1, "c"),
        (2, None, None, 0, ""),
    ]
    built = build_manifest(table(rows), ManifestLayout(arity=2, builder_levels=1))
    built.save(out)
    with pytest.raises(Exception, match="already exists"):
        built.save(out)
    loaded = Manifest.load(spark, out)
    assert (loaded.root, loaded.layout, loaded.leaves.count()) == (
        built.root,
        built.layout,
        6,
    )

    unmatched_rows = [
        (1, "web", "en", 1, "x"),
        (2, None, None, 0, None),
        (3, "web", "en", 1, "a"),
    ]
    verification_df = loaded.verify(table(rows + unmatched_rows)).select(
        "doc_id", isnotnull("proof"), "verified"
    )
    expected = {(1, True, True): 4, (None, True, True): 1, (2, True, True): 1}
    assert count_by(verification_df) == expected | {
        (1, True, False): 1,
        (2, True, False): 1,
        (3, False, False): 1,
    }
    proofs_df = loaded.proofs(loaded.leaves.filter("doc_id IS NULL"))
    assert proofs_df.select(
        postorder_log.root_from_proof(col("leaf"), col("proof"))
    ).collect() == [(built.root,)]


def test_plans_have_no_cartesian_or_nested_loop_joins(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(manifest, "materialize", explain_and_materialize)
    build_manifest(
        table([(1, "web", "en", 1, "a"), (2, "web", "de", 1, "b")])
    ).proofs().explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_single_row_root_equals_leaf_hash(spark):
    row = (5, "web", "en", 1, "é")
    leaf = leaf_of(dict(zip(FIELDS, row)))
    assert leaf == digest(["1:5", "3:web", "2:en", "1:1", "2:é"])
    assert queries.audit_report(table([row]), table([row])).collect() == [
        (5, leaf, leaf, leaf, digest([]), leaf, True)
    ]


def test_empty_input_root_equals_empty_digest(spark):
    built = build_manifest(table([]))
    assert built.root == digest([]) and built.verify(table([])).collect() == []
