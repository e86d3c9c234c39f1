"""Detect and redact email addresses, IP addresses, payment cards, phone numbers and secret keys.

Strict patterns detect unambiguous PII. For the rest, high-recall generators produce overlapping candidates,
boosted trees score them on format and context, and a calibrated threshold per kind filters the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    posexplode,
    size,
    struct,
    xxhash64,
)

from marketloom.cluster import materialize
from marketloom.llm import boosting, corpus
from marketloom.llm.pii_spans import (
    KINDS,
    Span,
    candidate_spans,
    span_features,
    strict_spans,
)
from marketloom.llm.text_arrays import map_texts, sigmoid, slice_texts

MAX_EXAMPLES = 40_000
TARGET_PRECISION = 0.98

_CANDIDATES_PER_BATCH = 20_000
_FINDINGS_TYPE = "struct<spans: array<struct<kind: string, start: int, end: int, probability: double>>, redacted: string>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_ARROW_FINDINGS_TYPE = pa.struct(
    {"spans": pa.list_(_ARROW_SPAN_TYPE), "redacted": pa.string()}
)
_ARROW_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "features": pa.list_(pa.int8()), "label": pa.bool_()}
    )
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with logistic calibration parameters and a probability threshold for each PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate exactly matches a PII span."""
        return sigmoid(
            self.slope * boosting.log_odds(self.trees, features) + self.intercept
        )


STRICT_ONLY = PiiModel([], 0.0, 0.0, dict.fromkeys(KINDS, math.inf))


def train_pii_model(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Fit the model to texts fully annotated with ``spans``, an array of (kind, start, end).

    All candidates are labelled on the cluster, and at most ``max_examples`` are sampled by hash. Candidates from a
    quarter of the texts are held out to calibrate the trees and choose each kind's threshold: the lowest value of
    at least 0.5 that reaches ``target_precision``. Falls back to ``STRICT_ONLY`` if either split is empty.
    """
    texts = annotated.select(
        make_valid_utf8(corpus.text_or_empty()).alias("text"), "spans"
    ).distinct()
    label_udf = arrow_udf(
        _label_candidates,
        "array<struct<kind: string, features: array<tinyint>, label: boolean>>",
    )
    candidates = texts.select(
        xxhash64("text").alias("text_key"), posexplode(label_udf("text", "spans"))
    )
    sampled = corpus.draw(materialize(candidates), max_examples, "text_key", "pos")
    examples = sampled.select("text_key", "col.*").toArrow()
    held_out = examples["text_key"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        return STRICT_ONLY
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    labels, kinds = examples["label"].to_numpy(), examples["kind"].to_numpy()[held_out]
    trees = boosting.fit_trees(features[~held_out], labels[~held_out])
    margins, labels = boosting.log_odds(trees, features[held_out]), labels[held_out]
    slope, intercept = boosting.fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def pii_findings(text: Column, model: PiiModel) -> Column:
    """Return a struct of PII ``spans`` and the ``redacted`` text, with each span replaced by a tag such as [EMAIL].

    Spans are (kind, start, end, probability) with code point offsets, sorted by kind and start. Strict matches are
    always kept and have a null probability. Non-overlapping model predictions are added by descending probability,
    with ties broken by longest span, then earliest start. Null text is treated as empty, and text is never truncated.
    """
    return map_texts(text, lambda: partial(_find_pii_in_batch, model), _FINDINGS_TYPE)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return doc_id, ``spans`` and ``redacted`` for every row, without a shuffle.

    Null and duplicate IDs pass through, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", pii_findings(col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact PII from each row's text, preserving all columns. Rows without PII are unchanged."""
    rows = docs.select(
        struct("*").alias("row"), pii_findings(col("text"), model).alias("found")
    )
    return corpus.unpack_with_text(rows, size("found.spans") > 0, col("found.redacted"))


def _label_candidates(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    def build_examples(text: str, spans: list[dict] | None) -> list[tuple]:
        ground_truth = {
            (span["kind"], span["start"], span["end"]) for span in spans or [] if span
        }
        return [
            (span.kind, span_features(text, span), span in ground_truth)
            for span in candidate_spans(text)
        ]

    for texts, spans in batches:
        for row_slice in slice_texts(texts):
            yield pa.array(
                map(
                    build_examples,
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                ),
                _ARROW_EXAMPLES_TYPE,
            )


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        accepted = labels[probs >= threshold]
        if len(accepted) and accepted.mean() >= target_precision:
            return float(threshold)
    return math.inf


def _find_pii_in_batch(model: PiiModel, batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
    candidates = (
        (text_index, span)
        for text_index, text in enumerate(texts)
        for span in candidate_spans(text)
    )
    while chunk := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        probs = model.probabilities(
            np.array(
                [span_features(texts[text_index], span) for text_index, span in chunk]
            )
        )
        for (text_index, span), prob in zip(chunk, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted[text_index].append((prob, span))
    return pa.array(map(_select_and_redact, texts, accepted), _ARROW_FINDINGS_TYPE)


def _select_and_redact(
    text: str, accepted: list[tuple[float, Span]]
) -> tuple[list[tuple], str]:
    strict = [(None, span) for span in strict_spans(text)]
    covered, spans = bytearray(len(text)), []
    ranked = sorted(
        accepted,
        key=lambda entry: (-entry[0], entry[1].start - entry[1].end, entry[1].start),
    )
    for prob, (kind, start, end) in strict + ranked:
        if prob is None or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end, prob))
    fragments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > cursor:
            fragments += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1])), "".join(
        [*fragments, text[cursor:]]
    )
