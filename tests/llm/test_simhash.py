"""Test SimHash grouping against a brute-force all-pairs reference, plus the underlying graph and skew helpers."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketloom.llm import queries, simhash, skew
from marketloom.llm.components import connected_components
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    make_text,
    count_by,
    make_words,
)


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def test_report_matches_brute_force_reference(spark, tmp_path, many_partitions):
    rng = random.Random(1)
    base_words = make_words(400, 1)
    texts = {
        i: " ".join("edit" if rng.random() < 0.004 else word for word in base_words)
        for i in range(100, 400)
    }
    texts |= {
        i: "one hot text" if i % 3 else make_text(30, i) for i in range(400, 1300)
    }
    texts |= {
        1: None,
        2: "",
        3: " \n",
        4: "One",
        5: "oNE",
        6: "É b",
        7: "é\x0bb",
        8: "a b c d",
        9: make_text(70_000, 2),
    }
    make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = reference_connected_components(fingerprints, close_pairs)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in expected.items()
    )
    with many_partitions():
        report = count_by(
            queries.near_duplicate_report(spark, str(tmp_path)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
    assert report == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in expected.items()
    )


@pytest.mark.parametrize(
    "max_distance, max_shard", [(1, 2048), (2, 2048), (2, 3), (3, 2048), (3, 2)]
)
def test_edges_yield_same_components_as_brute_force(spark, max_distance, max_shard):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_values = {value - (value >> 63 << 64) for value in values}
    close_pairs = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, max_distance, max_shard
    ).collect()
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(signed_values, close_pairs)


def test_oversized_shard_is_split_without_losing_connectivity(spark, monkeypatch):
    def search_shards_with_size_check(batches, max_distance):
        for batch in batches:
            assert max(batch["members"].value_lengths().to_pylist()) <= 2048
            yield from original_search_shards([batch], max_distance)

    original_search_shards = simhash._search_shards
    monkeypatch.setattr(simhash, "_search_shards", search_shards_with_size_check)
    values = np.random.default_rng(1).choice(1 << 21, 7000, replace=False) - 2**62
    close_pairs = values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 2)
    ].tolist()
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(values, ["fingerprint"])
    ).collect()
    expected = reference_connected_components(values.tolist(), close_pairs)
    assert (
        3000 < len(set(expected.values())) < 6000
        and reference_connected_components(values.tolist(), edges) == expected
    )


@pytest.mark.parametrize("max_distance", range(6))
def test_close_pair_shares_a_shard_after_every_mask_refinement(max_distance):
    rng = random.Random(max_distance)
    for _ in range(300):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        masks = simhash.shard_masks(max_distance)
        while masks:
            mask = rng.choice([mask for mask in masks if not mask & differing_bits])
            assert sum(byte != 0xFF for byte in mask.to_bytes(8)) > max_distance
            masks = simhash.refine_mask(mask, max_distance)
        assert 64 - mask.bit_count() <= (11 if max_distance < 4 else 21)


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (5, make_text(50, 1)),
        (3, make_text(50, 1).replace(" ", "\n")),
        (7, "x"),
        (7, "x"),
        (None, "y"),
        (1, "Y"),
    ]
    docs = make_documents_df(spark, [*rows, (8, None), (9, "")])
    retained_rows = assert_columns_untouched(simhash.drop_near_duplicates(docs), docs)
    assert Counter(row.doc_id for row in retained_rows) == {3: 1, 7: 1, None: 1, 8: 1}


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_over_multiple_passes(spark):
    edges = (
        [(i, i + 1) for i in range(120)]
        + [(-1, i) for i in range(1000, 2500)]
        + [(500, 501), (501, 500)]
    )
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long"), 25
        ).collect()
    )
    actual = reference_connected_components(labels, labels.items())
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(330)]
    edges += [(2**63 - 1, -(2**63)), (-(2**63), 0), (900, 900), *edges[:20]]
    with many_partitions():
        labels = connected_components(
            spark.createDataFrame(edges, "left long, right long"), 100
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert Counter(node for node, _ in labels) == Counter(nodes)
    assert reference_connected_components(
        nodes, labels
    ) == reference_connected_components(nodes, edges)


def test_salting_spreads_hot_key_across_tasks(spark, many_partitions):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with many_partitions():
        salted_df = skew.with_salt(
            df, skew.salt_bucket_count(skew.sample(df), ["key"]), ["id"]
        )
        assert (
            salted_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0]
            < 2000
        )
        representatives_df = skew.with_group_representatives(df, ["key"], "id", F.max)
        assert count_by(
            representatives_df.filter("key < 2"), "leader", "group_size"
        ) == {(29_997, 10_000): 10_000, (1, 1): 1}


def test_reports_all_duplicate_rows_and_keeps_one(spark):
    result_df = simhash.find_near_duplicates(
        make_documents_df(
            spark, [(1, "a b c"), (1, "a b c"), (2, "A b c"), (2, "A b c")]
        )
    )
    expected = {(1, 1, 4, True): 1, (1, 1, 4, False): 1, (2, 1, 4, False): 2}
    assert (
        count_by(result_df, "doc_id", "component_id", "group_size", "kept") == expected
    )
