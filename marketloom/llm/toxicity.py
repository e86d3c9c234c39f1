"""Toxicity scoring with a subword classifier trained on a bounded sample of labelled documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import corpus
from marketloom.llm.subwords import SubwordClassifier, fit_classifier
from marketloom.llm.text_arrays import SLICE_BYTES, map_texts

THRESHOLD = 0.5
MAX_EXAMPLES_PER_CLASS = 2500
MAX_SAMPLE_BYTES = 24 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> SubwordClassifier:
    """Train the classifier on full texts whose ``labels`` (doc_id, toxic) are 0 or 1.

    The hash-based sample is capped by both ``max_examples_per_class`` and ``max_sample_bytes`` of text. Examples
    larger than 1/16 of the byte budget are skipped. Null ids and labels are ignored. Labels are deduplicated by id,
    and an id is toxic if any of its labels is 1. With no examples, the model flags nothing as toxic.
    """
    doc_labels = materialize(
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    class_dfs = (doc_labels.filter(col("label") == label) for label in (0, 1))
    non_toxic, toxic = (
        corpus.draw(df, max_examples_per_class, "doc_id") for df in class_dfs
    )
    texts = docs.select("doc_id", make_valid_utf8(corpus.text_or_empty()).alias("text"))
    sampled = texts.join(broadcast(non_toxic.unionByName(toxic)), "doc_id")
    sampled = materialize(
        sampled.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )

    sizes = sampled.select("draw", octet_length("text").alias("size")).filter(
        col("size") <= max_sample_bytes // 16
    )
    running_totals = sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("draw"))
    )
    within_budget = sampled.join(
        broadcast(running_totals.filter(col("so_far") <= max_sample_bytes)),
        "draw",
        "semi",
    )
    model = _fit(within_budget.toArrow().sort_by("draw"))
    # Arrow's allocator would otherwise keep the sample's memory for as long as the application runs.
    pa.default_memory_pool().release_unused()
    return model


def toxicity(text: Column, model: SubwordClassifier) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored by the bias term alone."""
    return map_texts(text, model.scorer, "double", slice_bytes=4 * SLICE_BYTES)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, without a shuffle.

    The model averages over the full text, so a short toxic passage is diluted in a very long document. Null and
    duplicate ids are preserved, and empty input yields an empty result.
    """
    return docs.select("doc_id", toxicity(col("text"), model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(toxicity(col("text"), model) < threshold)


def _fit(sample: pa.Table) -> SubwordClassifier:
    return fit_classifier(sample["text"].combine_chunks(), sample["label"].to_numpy())
