"""Extract the main text of web pages using minimum-cut labelling.

Each page is split into text blocks, and a logistic classifier scores each block as content or boilerplate. The
log-odds set the capacity of the block's edge to the source or sink. Adjacent blocks, and blocks close in the DOM tree,
are connected by edges that penalize differing labels. Solving for maximum flow gives the minimum-cost labelling of
the whole page, so a short line inside an article is kept while a sentence surrounded by links is dropped.

Pages are processed independently, so extraction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, xxhash64

from marketloom.llm.block_features import PRIOR_WEIGHTS, block_features, pairwise_costs
from marketloom.llm.html_blocks import read_blocks
from marketloom.llm.min_cut import source_side
from marketloom.llm.text_arrays import map_texts, sigmoid

# Limits on collected training data: the approximate page count, and the maximum evenly spaced blocks per page.
MAX_TRAINING_PAGES = 1_000
MAX_BLOCKS_PER_PAGE = 50
# Strength of the L2 regularization toward the prior weights, relative to the mean training loss.
PRIOR_STRENGTH = 0.1

# Scale factor that converts log-odds to integer edge capacities.
_CAPACITY_UNITS = 32
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic classifier with one weight per feature in ``PRIOR_WEIGHTS``. Defaults to the prior weights."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def main_text(self, page: str) -> str:
        """Return the text of the blocks that the minimum cut labels as content, one block per line."""
        blocks, elements = read_blocks(page)
        capacities = (
            np.rint(_CAPACITY_UNITS * block_features(blocks, elements) @ self.weights)
            .astype(int)
            .tolist()
        )
        edges = (
            (u, v, round(_CAPACITY_UNITS * cost))
            for u, v, cost in pairwise_costs(blocks)
        )
        return "\n".join(
            block.text
            for block, is_content in zip(blocks, source_side(capacities, edges))
            if is_content
        )


def main_text(html: Column, classifier: BlockClassifier = BlockClassifier()) -> Column:
    """Extract article text, removing menus, headers, footers, sidebars, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null, empty and textless pages return an empty string. Malformed markup is parsed best-effort.
    Pages are never truncated, and memory use is linear in page length. Ties between labellings keep the least text.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(classifier.main_text, pages.to_pylist()), pa.string())

    return map_texts(html, lambda: extract_batch, "string")


def extract_pages(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return page_id, url, ``text`` (the ``main_text`` of the html) and its length ``n_chars`` for each page.

    Rows are processed independently, so null and duplicate ids pass through. Empty input returns no rows, and other
    columns are ignored.
    """
    extracted_df = pages.select(
        "page_id", "url", main_text(col("html"), classifier).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def train_block_classifier(
    pages: DataFrame,
    true_text: Column | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    prior_strength: float = PRIOR_STRENGTH,
) -> BlockClassifier:
    """Fit the classifier on about ``max_pages`` pages, sampled by a hash of page_id.

    A block is labelled as content if it matches a line of the page's ``true_text``. Pages without ground truth are
    weakly labelled from their markup if it identifies an article. These are also included with markup features
    disabled, so the model generalizes to pages without such markup. Returns the untrained classifier if there are
    no training examples.
    """
    uniform_hash = xxhash64("page_id") / 2.0**64 + 0.5
    sample_fraction = max_pages / max(pages.count(), 1)
    text_cols = coalesce(col("html").cast("string"), lit("")), lit(true_text).cast(
        "string"
    )
    sample_df = pages.filter(uniform_hash <= sample_fraction).select(
        *map(make_valid_utf8, text_cols)
    )
    train_df = sample_df.mapInArrow(
        _build_training_examples, "features array<double>, is_content boolean"
    )
    # Many pages may share an id, so sampling by id alone does not bound the row count.
    max_rows = 4 * max_pages * MAX_BLOCKS_PER_PAGE
    examples = (
        train_df.groupBy(*train_df.columns)
        .count()
        .orderBy(xxhash64(*train_df.columns))
        .limit(max_rows)
        .toArrow()
    )
    if not len(examples):
        return BlockClassifier()
    features, labels, counts = (
        np.array(column.to_pylist(), float) for column in examples.columns
    )
    return BlockClassifier(
        tuple(_fit(features, labels, counts / counts.sum(), prior_strength).tolist())
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, true_text in zip(*(column.to_pylist() for column in batch.columns)):
            blocks, elements = read_blocks(page)
            feature_matrices = [block_features(blocks, elements)]
            feature_map = dict(zip(PRIOR_WEIGHTS, feature_matrices[0].T))
            if true_text is not None and blocks:
                true_lines = set(true_text.split("\n"))
                labels = np.array([block.text in true_lines for block in blocks])
            elif feature_map["in_article"].any():
                labels = (feature_map["in_article"] > feature_map["in_furniture"]) & (
                    feature_map["link_share"] < 0.5
                )
                feature_matrices.append(
                    block_features(blocks, elements, read_markup=False)
                )
            else:
                continue
            indices = np.unique(
                np.linspace(0, len(blocks) - 1, MAX_BLOCKS_PER_PAGE).round().astype(int)
            )
            for features in feature_matrices:
                yield pa.record_batch(
                    {
                        "features": features[indices].tolist(),
                        "is_content": labels[indices],
                    }
                )


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit logistic regression with a Gaussian prior, using Newton steps damped to at most 1 per weight."""
    weights = prior = np.array(BlockClassifier().weights)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + prior_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return weights
