"""Test that Bloom filter prefiltering matches regular joins and limits the number of shuffled rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from marketloom.llm import corpus, sieve
from tests.llm.corpora import assert_columns_untouched, make_documents_df, count_by


def keys(rows) -> list[int]:
    return [row.doc_key for row in rows.collect()]


@pytest.mark.parametrize(
    "max_words, most_passing", [(sieve.MAX_WORDS, 1300), (50, 4000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, max_words, most_passing
):
    df, ids = (spark.range(-5000, 5000, step).toDF("doc_key") for step in (1, 10))
    candidate_keys, unmatched_keys = map(
        keys, sieve.split_by_bloom_filter(df, ids, max_words)
    )
    assert sorted(candidate_keys + unmatched_keys) == keys(df)
    assert set(keys(ids)) <= set(candidate_keys)
    assert len(candidate_keys) <= most_passing


@pytest.mark.parametrize("from_files", [True, False])
def test_prefilters_in_batches_when_ids_exceed_filter_capacity(spark, out, from_files):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'' AS text")
    ids = spark.range(0, 10_000, 10).toDF("doc_key")
    if from_files:
        docs.repartition(20).write.parquet(out)
        docs = spark.read.parquet(out)
    candidate_keys = keys(sieve.prefilter_in_batches(docs, ids, max_words=63))
    assert (
        set(keys(ids)) <= set(candidate_keys)
        and len(set(candidate_keys)) == len(candidate_keys) <= 1400
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    df = spark.range(50).toDF("doc_key")
    assert [
        split_df.count() for split_df in sieve.split_by_bloom_filter(df, df.limit(0))
    ] == [0, 50]


def test_decisions_join_only_to_matching_documents(spark, many_partitions):
    rows = [
        (1, "yes"),
        (1, "yes"),
        (1, "no"),
        (None, "yes"),
        (None, None),
        *((i, "no") for i in range(2, 40)),
    ]
    docs = make_documents_df(spark, rows).withColumn("sieve_word", lit(0))
    decisions = corpus.select_with_key(
        docs.filter("text = 'yes'"), lit(True).alias("marked")
    ).distinct()
    with many_partitions():
        actual = count_by(
            sieve.join_decisions(docs, decisions), "row.doc_id", "row.text", "marked"
        )
    assert actual == Counter(
        (doc_id, text, text == "yes" or None) for doc_id, text in rows
    )


def test_drop_documents_deduplicates_remaining_rows(spark):
    docs = make_documents_df(
        spark,
        [(1, "go"), (1, "stay"), (2, "go"), (4, ""), *[(3, "x"), (None, None)] * 2],
    )
    retained_rows = assert_columns_untouched(
        sieve.drop_documents(docs, corpus.select_with_key(docs.filter("text = 'go'"))),
        docs,
    )
    assert Counter((row.doc_id, row.text) for row in retained_rows) == Counter(
        [(1, "stay"), (3, "x"), (None, None), (4, "")]
    )


def test_unmatched_rows_skip_shuffle_when_decisions_exceed_filter_capacity(spark, out):
    make_documents_df(
        spark, [(i, str(i)) for i in range(3000)] + [(7, "7")]
    ).repartition(12).write.parquet(out)
    docs = spark.read.parquet(out)
    decisions = corpus.select_with_key(
        docs.filter("doc_id % 10 = 0"), lit(True).alias("marked")
    )
    candidates_df, unmatched_df = sieve.split_in_batches(docs, decisions, max_words=40)
    assert (
        300 <= candidates_df.count() <= 450
        and candidates_df.count() + unmatched_df.count() == 3001
    )
    actual = count_by(
        sieve.join_decisions(docs, decisions, max_words=40), "row.doc_id", "marked"
    )
    assert actual == Counter((i, i % 10 == 0 or None) for i in [*range(3000), 7])
    retained_rows = assert_columns_untouched(
        sieve.drop_documents(docs, decisions, max_words=40), docs
    )
    assert sorted(row.doc_id for row in retained_rows) == [
        i for i in range(3000) if i % 10
    ]
