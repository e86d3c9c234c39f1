"""Build a training mix from raw documents in five stages, each reading the previous stage's output.

A stage takes the session, the documents, and the data directory containing ``labels`` and ``benchmark``, and preserves
the input columns. Empty input produces empty output; null text is treated as empty and stays null; rows with null or
duplicate ids are processed like any other. Each text is loaded in full regardless of length, which requires about
50 times its size in task memory. See each operator for its tie-breaking rules.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom.cluster import build_session, get_job_output_dir
from marketloom.llm import (
    corpus,
    decontamination,
    line_dedup,
    mixing,
    queries,
    simhash,
    toxicity,
)
from marketloom.sources.tables import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. All rows are kept, even if their text becomes empty."""
    return line_dedup.dedup_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all empty texts."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or lines that make up 25% of one.

    Partial matches count because line deduplication may have removed the rest of a widely quoted item.
    """
    rules = decontamination.LeakRules(partial_share=0.25)
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark"), rules
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights while preserving the total word count."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage writes a Parquet table named after it under ``out_dir``, which defaults to a new subdirectory of the
    shared directory. The run fails rather than overwriting an existing table.
    """
    out_dir = get_job_output_dir(spark, out_dir, "corpus_pipeline")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), f"{out_dir}/{name}", mode="errorifexists"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for each stage's table")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.data_dir, arguments.out_dir).count()} documents in the mix"
    )
