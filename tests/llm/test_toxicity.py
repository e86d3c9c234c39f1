"""Test the toxicity model on held-out documents. The toxic terms are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from marketloom.llm import corpus, queries, toxicity
from tests.compare import sample_data
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    make_text,
    count_by,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", lit("clash")
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = ("you grumblewart", "utter snarfhead", "", "", "", "")
    rows = [
        (i, f"{make_text(20, i)} {insults[i % 6]} {make_text(20, 1000 + i)}")
        for i in range(360)
    ]
    label_rows = [(i, int(i % 6 < 2)) for i in range(360)] + [
        (None, 1),
        (2, None),
        (3, 7),
        (0, 1),
        (999, 1),
        (400, 0),
    ]
    return toxicity.train_toxicity_model(
        make_documents_df(spark, rows + rows[:9] + [(400, None)]),
        labels(spark, label_rows),
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = sample_data("sf0.01")
    report = {
        row.doc_id: row for row in queries.toxicity_report(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in report.values()
    )
    ground_truth = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if report[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        is_correct = [
            report[row["doc_id"]].predicted == label
            for row in ground_truth
            if row["toxic"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    corpus.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in queries.toxicity_report(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(report[row.doc_id].score, abs=1e-4)


def test_handles_unseen_misspellings_and_edge_case_rows(spark, model):
    toxic_rows = [
        (1, f"{make_text(9, 7)} GRUMBLEWAART!"),
        (None, f"snarfheadz {make_text(9, 8)}"),
        (2, "ka snarfhead " * 200_000),
    ]
    clean_rows = [
        (3, None),
        (4, ""),
        (5, "?"),
        (6, make_text(50, 9000)),
        (6, make_text(50, 9000)),
        (7, make_text(200_000, 1)),
    ]
    docs = make_documents_df(spark, toxic_rows + clean_rows)
    retained_rows = assert_columns_untouched(toxicity.drop_toxic(docs, model), docs)
    assert sorted(row.doc_id for row in retained_rows) == [
        doc_id for doc_id, _ in clean_rows
    ]
    scores = dict(toxicity.score_toxicity(docs, model).collect())
    assert 0 < scores[3] == scores[4] == scores[5] < 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, make_text(100_000, 1)),
            (2, make_text(100_000, 1) + " snarfhead" * 20_000),
        ],
    )
    assert count_by(toxicity.drop_toxic(docs, model), "doc_id") == {(1,): 1}


def test_training_sample_respects_per_class_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit_classifier",
        lambda texts, targets: (texts.to_pylist(), targets.sum()),
    )
    docs = make_documents_df(
        spark, [(i, "x" * (10 if i % 10 else 500)) for i in range(1000)]
    )
    labels_df = labels(spark, [(i, int(i < 30)) for i in range(1000)])
    texts, n_toxic = toxicity.train_toxicity_model(
        docs, labels_df, max_examples_per_class=100
    )
    assert (len(texts), n_toxic) == (130, 30)
    assert (
        toxicity.train_toxicity_model(docs, labels_df, max_sample_bytes=800)[0]
        == ["x" * 10] * 80
    )


@pytest.mark.parametrize("verdicts, n_kept", [([], 2), ([(1, 0)], 2), ([(1, 1)], 0)])
def test_too_few_labels_yield_constant_model(spark, verdicts, n_kept):
    docs = make_documents_df(spark, [(1, "ka"), (2, "lo")])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train_toxicity_model(docs, labels(spark, verdicts))
        ).count()
        == n_kept
    )


def test_handles_empty_input_and_empty_texts(spark):
    docs = make_documents_df(spark, [(1, ""), (2, None), (3, "")])
    labels_df = labels(spark, [(1, 0), (2, 1), (3, 0)])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train_toxicity_model(docs, labels_df)
        ).count()
        == 3
    )
    empty_df = make_documents_df(spark, [])
    assert (
        toxicity.score_toxicity(
            empty_df, toxicity.train_toxicity_model(empty_df, labels_df)
        ).collect()
        == []
    )
