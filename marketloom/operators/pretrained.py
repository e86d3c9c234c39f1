"""Sentiment scoring with a pretrained language model that the user has exported to ONNX.

The model files are read once and broadcast. Each Python worker lazily initializes its tokenizer and inference
session, then caches them for all later tasks, jobs and micro-batches that use the same scorer.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from marketloom.errors import MalformedInputError, MissingInputError
from marketloom.operators.scoring import MAX_TOKENS
from marketloom.sources.filesystem import list_child_names, read_bytes, size_in_bytes

# Required files of an exported model. Each tuple lists alternatives, at least one of which must exist.
MODEL_FILES = (("model.onnx",), ("tokenizer.json", "vocab.txt"), ("config.json",))
# Filename prefixes of ONNX external data files, which store weights separately from the graph.
WEIGHT_FILES = ("model.onnx_data", "model.onnx.data")
MAX_MODEL_BYTES = 1 << 30
BATCH_SIZE = 128
# Number of batches across which titles are sorted by length to minimize padding.
SORT_BUFFER_BATCHES = 64

# Maps each supported model input to the tokenizer encoding attribute that supplies it.
_ENCODING_PARTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
_INPUT_TYPES = {
    "tensor(int64)": np.int64,
    "tensor(int32)": np.int32,
    "tensor(float)": np.float32,
}
# Default WordPiece special tokens, which the tokenizer config can override.
_SPECIAL_TOKENS = {
    f"{role}_token": f"[{role.upper()}]"
    for role in ("unk", "sep", "cls", "pad", "mask")
}


class ExportedModel(NamedTuple):
    """The model artifacts that a worker needs to run a classifier."""

    graph: bytes
    tokenizer: bytes
    labels: tuple[str, ...]
    pad_id: int
    weight_files: dict[str, bytes]


@dataclass(frozen=True)
class PretrainedScorer:
    """A sequence classifier, run by ONNX Runtime on batches of ``batch_size`` titles truncated to ``max_tokens``.

    ``model_dir`` must contain ``model.onnx``, ``tokenizer.json`` and ``config.json``, as written by standard transformer
    exporters. Weights may be stored externally in ``model.onnx_data`` or ``model.onnx.data``. A WordPiece
    ``vocab.txt``, with an optional ``tokenizer_config.json``, can replace ``tokenizer.json``.

    The directory can be on any file system that Spark supports. A ``file://`` path need only exist on the submitting host.
    The model takes ``input_ids``, optionally ``attention_mask`` and ``token_type_ids``, and returns one logit per label.
    Pass ``labels`` in logit order if the model's ``id2label`` does not name them. Null titles are scored as empty strings.
    """

    model_dir: str
    batch_size: int = BATCH_SIZE
    max_tokens: int = MAX_TOKENS
    labels: Sequence[str] | None = None
    _by_application: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __call__(self, headlines: DataFrame) -> DataFrame:
        spark = headlines.sparkSession
        app_id = spark.sparkContext.applicationId
        # Workers cache the model per UDF, so recreating the UDF would force them to reload it.
        if app_id not in self._by_application:
            model = read_model(spark, self.model_dir, self.labels)
            self._by_application[app_id] = _make_classifier_udf(
                spark, model, self.batch_size, self.max_tokens
            )
        prediction = self._by_application[app_id](
            make_valid_utf8(coalesce("title", lit("")))
        )
        passthrough_cols = [name for name in headlines.columns if name != "title"]
        return headlines.select(*passthrough_cols, prediction.alias("_verdict")).select(
            *passthrough_cols, "_verdict.*"
        )


def read_model(
    spark: SparkSession, model_dir: str, labels: Sequence[str] | None = None
) -> ExportedModel:
    """Read a model, validating that its files exist, it is small enough to broadcast and it has sentiment labels."""
    files = _read_files(spark, model_dir)
    config = json.loads(files["config.json"])
    id2label = config.get("id2label", {})
    labels = tuple(
        label.lower()
        for label in labels or map(id2label.get, sorted(id2label, key=int))
    )
    if not {"positive", "negative"} <= set(labels):
        raise MalformedInputError(
            f"The labels of {model_dir} are {labels}; name a positive and a negative one"
        )
    tokenizer = (
        files["tokenizer.json"]
        if "tokenizer.json" in files
        else _build_wordpiece_tokenizer(files)
    )
    weight_files = {
        name: content
        for name, content in files.items()
        if name.startswith(WEIGHT_FILES)
    }
    return ExportedModel(
        files["model.onnx"],
        tokenizer,
        labels,
        config.get("pad_token_id") or 0,
        weight_files,
    )


def _read_files(spark: SparkSession, model_dir: str) -> dict[str, bytes]:
    """Read only the files needed for scoring. Others, such as training checkpoints, don't count toward the size limit."""
    filenames = set(list_child_names(spark, model_dir))
    if missing := [
        " or ".join(alternatives)
        for alternatives in MODEL_FILES
        if filenames.isdisjoint(alternatives)
    ]:
        raise MissingInputError(f"The model in {model_dir} lacks {', '.join(missing)}")
    supported = {"tokenizer_config.json"}.union(*MODEL_FILES)
    paths = {
        name: f"{model_dir}/{name}"
        for name in filenames
        if name in supported or name.startswith(WEIGHT_FILES)
    }
    if sum(size_in_bytes(spark, path) for path in paths.values()) > MAX_MODEL_BYTES:
        raise MalformedInputError(
            f"The model in {model_dir} is larger than {MAX_MODEL_BYTES} bytes"
        )
    return {name: read_bytes(spark, path) for name, path in paths.items()}


def _build_wordpiece_tokenizer(files: dict[str, bytes]) -> bytes:
    """What ``tokenizer.json`` would hold for a vocabulary of one piece to a line."""
    from tokenizers import BertWordPieceTokenizer

    config = json.loads(files.get("tokenizer_config.json", b"{}"))
    vocab = {
        token.decode(): token_id
        for token_id, token in enumerate(files["vocab.txt"].splitlines())
    }
    token_specs = {
        role: config.get(role) or default for role, default in _SPECIAL_TOKENS.items()
    }
    special_tokens = {
        role: spec["content"] if isinstance(spec, dict) else spec
        for role, spec in token_specs.items()
    }
    if missing := [
        special_tokens[role]
        for role in ("unk_token", "cls_token", "sep_token")
        if special_tokens[role] not in vocab
    ]:
        raise MalformedInputError(f"vocab.txt lacks {', '.join(missing)}")
    tokenizer = BertWordPieceTokenizer(
        vocab,
        lowercase=config.get("do_lower_case", True),
        strip_accents=config.get("strip_accents"),
        handle_chinese_chars=config.get("tokenize_chinese_chars", True),
        **special_tokens,
    )
    return tokenizer.to_str().encode()


def _make_classifier_udf(
    spark: SparkSession, model: ExportedModel, batch_size: int, max_tokens: int
) -> Callable[..., Column]:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    return predict_batch_udf(
        lambda: LoadedModel(
            ExportedModel(*broadcast_model.value), batch_size, max_tokens
        ).classify,
        return_type=StructType.fromDDL("sentiment_label string, confidence double"),
        batch_size=batch_size * SORT_BUFFER_BATCHES,
    )


class LoadedModel:
    """The tokenizer and inference session of one Python worker."""

    def __init__(self, model: ExportedModel, batch_size: int, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        # Run single-threaded, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        if files := model.weight_files:
            contents = list(files.values())
            options.add_external_initializers_from_files_in_memory(
                list(files), contents, list(map(len, contents))
            )
        self._session = onnxruntime.InferenceSession(model.graph, options)
        self._inputs = {
            spec.name: _INPUT_TYPES.get(spec.type)
            for spec in self._session.get_inputs()
        }
        if unsupported := [
            name
            for name, dtype in self._inputs.items()
            if name not in _ENCODING_PARTS or dtype is None
        ]:
            raise MalformedInputError(
                f"A tokenizer cannot feed the model's inputs {', '.join(unsupported)}"
            )
        self._tokenizer = Tokenizer.from_buffer(model.tokenizer)
        self._tokenizer.enable_truncation(max_tokens)
        self._tokenizer.no_padding()
        self._labels = np.array(model.labels, object)
        self._pad_id = model.pad_id
        self._batch_size = batch_size

    def classify(self, titles: np.ndarray) -> dict[str, np.ndarray]:
        """Return each title's predicted label and its probability. Titles are deduplicated before inference."""
        codes, unique_titles = pd.factorize(titles)
        encodings = self._tokenizer.encode_batch(unique_titles.tolist())
        logits = np.empty((len(encodings), len(self._labels)))
        for batch_indices in self._batches([len(encoding) for encoding in encodings]):
            logits[batch_indices] = self._logits([encodings[i] for i in batch_indices])
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return {
            "sentiment_label": self._labels[logits.argmax(axis=1)][codes],
            "confidence": confidence[codes],
        }

    def _batches(self, lengths: list[int]) -> Iterator[list[int]]:
        """Batch title indices by similar length, or by equal length if the model has no attention mask to hide padding."""
        can_pad = "attention_mask" in self._inputs
        sorted_indices = sorted(range(len(lengths)), key=lengths.__getitem__)
        for _, bucket in groupby(sorted_indices, lambda i: can_pad or lengths[i]):
            bucket = list(bucket)
            yield from (
                bucket[start : start + self._batch_size]
                for start in range(0, len(bucket), self._batch_size)
            )

    def _logits(self, encodings: list) -> np.ndarray:
        padded_length = max(1, *map(len, encodings))
        for encoding in encodings:
            encoding.pad(padded_length, pad_id=self._pad_id)
        inputs = {
            name: np.array(
                [getattr(encoding, _ENCODING_PARTS[name]) for encoding in encodings],
                dtype,
            )
            for name, dtype in self._inputs.items()
        }
        logits = self._session.run(None, inputs)[0]
        if logits.shape != (len(encodings), len(self._labels)):
            raise MalformedInputError(
                f"The model gives {logits.shape[1:]} numbers per title, not one for each label"
            )
        return logits
