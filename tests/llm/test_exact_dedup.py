"""Test exact deduplication against a reference that groups by the full text."""

from collections import Counter

import pytest

from marketloom.llm import exact_dedup
from marketloom.llm.exact_dedup import BASE, MERSENNE_61
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    make_text,
    count_by,
)


def expected_duplicate_groups(rows: list[tuple]) -> Counter:
    ids_by_text: dict = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return Counter(
        (member_id, group[0], len(group), rank == 0)
        for group in ids_by_text.values()
        for rank, member_id in enumerate(group)
    )


def actual_duplicate_groups(spark, rows: list[tuple], **options) -> Counter:
    return count_by(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, rows), **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    data = make_text(80, 1).encode()
    expected = (
        sum(
            byte * pow(BASE, position, MERSENNE_61)
            for position, byte in enumerate(data)
        )
        % MERSENNE_61
    )
    fingerprints = exact_dedup.compute_fingerprints(
        make_documents_df(spark, [(1, data.decode())] * 2), chunk_bytes
    )
    assert count_by(fingerprints, "n_bytes", "fingerprint") == {
        (len(data), expected): 1
    }


def test_handles_skew_large_texts_and_edge_cases(spark, many_partitions):
    large_text = make_text(200_000, 1)
    rows = [
        (i, "the same" if i % 2 else make_text(5, i // 4)) for i in range(100, 3000)
    ]
    rows += [
        (1, large_text),
        (2, large_text),
        (3, large_text[:-1] + "!"),
        (4, None),
        (5, ""),
        (6, "The same"),
        (7, "the same "),
    ]
    rows += [
        (None, "lone"),
        (None, "pair"),
        (8, "pair"),
        (9, "twice"),
        (9, "twice"),
        (9, "other"),
        (10, "\0"),
    ]
    with many_partitions():
        assert actual_duplicate_groups(spark, rows) == expected_duplicate_groups(rows)


def test_resolves_fingerprint_collisions(spark):
    rows = list(enumerate(["abcde", "abcdX", "Xbcde", "abcde", "abcdX", "abcde", "x"]))
    assert actual_duplicate_groups(
        spark, rows, chunk_bytes=2, modulus=1
    ) == expected_duplicate_groups(rows)


def test_reports_and_counts_every_duplicate_row_despite_fingerprint_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "REPEATS_PER_BLOCK", 4)
    rows = [(1, "abc")] * 2 + [(2, "abc")] * 9 + [(0, "abX")] * 10 + [(None, None)] * 3
    assert actual_duplicate_groups(
        spark, rows, chunk_bytes=2, modulus=1
    ) == expected_duplicate_groups(rows)


def test_keeps_one_row_per_distinct_text(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (None, "b")]
    )
    deduplicated_rows = assert_columns_untouched(
        exact_dedup.drop_exact_duplicates(docs), docs
    )
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == {
        (2, "a"): 1,
        (3, None): 1,
        (None, "b"): 1,
    }


def test_handles_empty_input(spark):
    assert not actual_duplicate_groups(spark, [])
