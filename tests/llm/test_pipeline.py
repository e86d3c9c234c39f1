"""Test the pipeline on a corpus that exercises all five stages. The toxic term is synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.corpora import assert_columns_untouched, make_documents_df, make_text

FOOTER = "All rights to this invented notice stay reserved"
BENCHMARK_ITEM = make_text(30, 5000)
TOXIC_DOC_IDS = set(range(0, 200, 4))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (
            i,
            make_text(30, i) + " snarfhead" * 2 * (i in TOXIC_DOC_IDS),
            "web" if i % 3 else "books",
        )
        for i in range(200)
    ]
    rows += [(i, f"{make_text(30, i)}\n{FOOTER}", None) for i in range(300, 306)]
    rows += [
        (400, make_text(30, 300), "web"),
        (401, f"{make_text(9, 401)} {BENCHMARK_ITEM}", "web"),
        (402, None, "web"),
        (403, "", None),
    ]
    rows += [
        (None, make_text(30, 404), "web"),
        (405, make_text(50_000, 405), "books"),
        rows[1],
    ]
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    label_rows = [(i, int(i in TOXIC_DOC_IDS)) for i in range(160)]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder, out):
    mix = corpus_pipeline.run(spark, folder, out)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = [
        assert_columns_untouched(spark.read.parquet(f"{out}/{name}"), docs)
        for name, _ in corpus_pipeline.STAGES
    ]
    id_counts = [
        Counter(row.doc_id for row in rows) for rows in (docs.collect(), *stage_outputs)
    ]
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:5])
    ] == [TOXIC_DOC_IDS, set(), {1, 400, 403}, {401}]
    assert [row.doc_id for row in stage_outputs[1] if FOOTER in (row.text or "")] == [
        305
    ]
    assert (
        id_counts[5].keys() <= id_counts[4].keys()
        and [id_counts[5][i] for i in range(300, 306)] == [3] * 6
    )
    assert mix.count() == id_counts[5].total()
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, folder, out)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, folder, name, stage):
    docs = make_documents_df(spark, [])
    assert assert_columns_untouched(stage(spark, docs, folder), docs) == []
