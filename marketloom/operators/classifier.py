"""Evaluate and train sentiment scorers on manually labelled headlines."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    rint,
    transform,
    trim,
    try_divide,
    when,
)

from marketloom.cluster import materialize
from marketloom.functions.text import words
from marketloom.operators.scoring import LABELS, WordScorer, word_bucket

TEST_FROM = datetime(2025, 4, 1, tzinfo=UTC)
# Number of feature hashing buckets. Bounds the model size regardless of the feed's vocabulary size.
WORD_BUCKETS = 1 << 20
# Sentinel token for the model row that stores the class priors. No word hashes to this bucket.
PRIOR_TOKEN = -1
# Weights are quantized to multiples of 1 / WEIGHT_GRID so that sums are exact and independent of summation order.
WEIGHT_GRID = 2**20


def clean_labels(labels: DataFrame) -> DataFrame:
    """Trim and lowercase reviewer labels, keeping only those that match one of the three classes."""
    label = lower(trim("sentiment_label"))
    return labels.select("headline_id", "reviewer", label.alias("verdict")).filter(
        col("verdict").isin(*LABELS)
    )


def build_confusion_matrix(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the full 3x3 confusion matrix of deduplicated reviewer labels against the scorer's labels."""
    label_cols = ["reviewer_label", "scorer_label"]
    counts = (
        clean_labels(labels)
        .distinct()
        .groupBy("headline_id", "verdict")
        .count()
        .join(scores, "headline_id")
        .groupBy(
            col("verdict").alias(label_cols[0]),
            col("sentiment_label").alias(label_cols[1]),
        )
        .agg(
            F.sum("count").alias("n_verdicts"),
            (F.sum(col("count") * col("confidence")) / F.sum("count")).alias(
                "mean_confidence"
            ),
        )
    )
    classes = lit(list(LABELS))
    label_pairs = (
        labels.sparkSession.tvf.explode(classes)
        .toDF(label_cols[0])
        .withColumn(label_cols[1], explode(classes))
    )
    label_share = try_divide(
        "n_verdicts", F.sum("n_verdicts").over(Window.partitionBy(label_cols[0]))
    )
    return (
        label_pairs.join(broadcast(counts), label_cols, "left")
        .fillna({"n_verdicts": 0})
        .select(
            *label_cols,
            "n_verdicts",
            label_share.alias("label_share"),
            "mean_confidence",
        )
    )


def label_headlines(
    headlines: DataFrame, labels: DataFrame, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return headlines with a non-null title, adding the reviewers' unanimous ``true_label`` and a ``split``.

    Labelled headlines are 'train' before ``test_from`` and 'test' from then on; the rest are 'unlabelled'.
    """
    unanimous_labels = (
        clean_labels(labels)
        .groupBy("headline_id")
        .agg(
            F.min("verdict").alias("true_label"), F.max("verdict").alias("other_label")
        )
        .filter(col("true_label") == col("other_label"))
    )
    split = when(isnull("true_label"), "unlabelled").when(
        col("received_at") >= test_from, "test"
    )
    return (
        headlines.filter(isnotnull("title"))
        .join(unanimous_labels, "headline_id", "left")
        .select(
            "headline_id",
            split.otherwise("train").alias("split"),
            "true_label",
            "title",
        )
    )


def fit_word_model(examples: DataFrame) -> DataFrame:
    """Fit Naive Bayes with Laplace smoothing on full titles and return the weights per word bucket.

    Training is a single counting pass. Tokens are deduplicated within each title, so that one very long title
    cannot outweigh many short ones.
    """
    buckets = transform(words("title"), lambda word: word_bucket(word, WORD_BUCKETS))
    tokens = array_append(array_distinct(buckets), PRIOR_TOKEN)
    counts = materialize(
        examples.select("true_label", explode(tokens).alias("token"))
        .groupBy("token")
        .agg(
            *(
                (count_if(col("true_label") == label) + 1).alias(label)
                for label in LABELS
            )
        )
    )
    is_word = col("token") != PRIOR_TOKEN
    totals = (
        counts.filter(is_word)
        .agg(*(F.sum(label).alias(label) for label in LABELS))
        .first()
    )

    def compute_weight(label: str) -> Column:
        log_weight = log(col(label) / when(is_word, totals[label]).otherwise(1))
        return (rint(log_weight * WEIGHT_GRID) / WEIGHT_GRID).alias(f"w_{label}")

    return counts.select("token", *map(compute_weight, LABELS))


def build_word_scorer(model: DataFrame) -> WordScorer:
    """Build a scorer from the output of ``fit_word_model``. The scorer does not truncate titles."""
    priors = (
        model.filter(col("token") == PRIOR_TOKEN)
        .select([f"w_{label}" for label in LABELS])
        .first()
    )
    return WordScorer(
        model,
        max_tokens=None,
        priors=tuple(priors or (0.0, 0.0, 0.0)),
        buckets=WORD_BUCKETS,
    )
