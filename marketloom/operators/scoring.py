"""Classification of headlines as positive, negative or neutral with a pluggable model."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode_outer,
    greatest,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.numeric import finite
from marketloom.functions.text import signed_sentiment, words

LABELS = ("positive", "negative", "neutral")
MAX_TOKENS = 64


class Scorer(Protocol):
    """Interface for sentiment models."""

    def __call__(self, headlines: DataFrame) -> DataFrame:
        """Replace each row's ``title`` with ``sentiment_label`` and its probability, ``confidence``."""


def word_bucket(word: Column, num_buckets: int) -> Column:
    """Hash a word, case-insensitively, to a bucket index in ``[0, num_buckets)``."""
    return pmod(xxhash64(lower(word)), lit(num_buckets))


@dataclass(frozen=True)
class WordScorer:
    """Bag-of-words classifier that sums a title's token weights per class and applies softmax.

    ``weights`` has one row per lowercase ``token`` with ``w_positive``, ``w_negative`` and ``w_neutral``.
    It is joined without a hint, so Spark broadcasts it only if it is small enough. ``max_tokens`` is the
    model's maximum input length in words, or None for no limit. ``priors`` are the per-class bias terms.
    Input rows must have a unique ``headline_id``.

    If ``buckets`` is set, tokens are ``word_bucket`` hashes. This bounds the table size, so it is always broadcast.
    """

    weights: DataFrame
    max_tokens: int | None = MAX_TOKENS
    priors: tuple[float, float, float] = (0.0, 0.0, 0.0)
    buckets: int | None = None

    def __call__(self, headlines: DataFrame) -> DataFrame:
        passthrough_columns = [name for name in headlines.columns if name != "title"]
        tokens = (
            words("title")
            if self.max_tokens is None
            else F.slice(words("title"), 1, self.max_tokens)
        )
        weights = self.weights.select(
            "token", *(finite(f"w_{label}").alias(label) for label in LABELS)
        )
        token = (
            word_bucket(col("_word"), self.buckets) if self.buckets else lower("_word")
        )
        logits = [
            (zeroifnull(F.sum(label)) + prior).alias(label)
            for label, prior in zip(LABELS, self.priors)
        ]
        max_logit = greatest(*LABELS)
        label = when(col("neutral") == max_logit, "neutral").when(
            col("positive") == max_logit, "positive"
        )
        confidence = 1 / sum(exp(col(name) - max_logit) for name in LABELS)
        return (
            headlines.select(*passthrough_columns, explode_outer(tokens).alias("_word"))
            .join(
                broadcast(weights) if self.buckets else weights,
                token == col("token"),
                "left",
            )
            .groupBy(*passthrough_columns)
            .agg(*logits)
            .select(
                *passthrough_columns,
                label.otherwise("negative").alias("sentiment_label"),
                confidence.alias("confidence"),
            )
        )


def score_headlines(headlines: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace each headline's title with its label, confidence and signed ``sentiment_score``."""
    return scorer(headlines).withColumn(
        "sentiment_score", signed_sentiment("sentiment_label", "confidence")
    )
