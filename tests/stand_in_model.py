"""A synthetic, untrained stub of an exported language model for use in tests.

It has the parts that make input preparation tricky for a real model: a WordPiece tokenizer with special tokens,
position embeddings, and masked self-attention. The first three dimensions of a token embedding are its label scores
and the fourth drives its attention score, so predictions follow the word weights that the model is built from.
"""

import json
import string
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from marketloom.operators.scoring import LABELS, MAX_TOKENS

WIDTH = 16
SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]", "[PAD]")
# ONNX TensorProto.DataType enum values.
_ELEMENT_TYPES = {"float32": 1, "int32": 6, "int64": 7}


class StubModel:
    """A single-layer attention classifier. Words not in ``word_weights`` are tokenized character by character."""

    def __init__(self, word_weights: Mapping[str, Sequence[float]]):
        chars = string.ascii_lowercase + string.digits
        tokens = dict.fromkeys(
            [*SPECIAL_TOKENS, *word_weights, *chars, *(f"##{char}" for char in chars)]
        )
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        self.tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
        self.tokenizer.normalizer = normalizers.BertNormalizer()
        self.tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        self.tokenizer.post_processor = processors.BertProcessing(
            ("[SEP]", vocab["[SEP]"]), ("[CLS]", vocab["[CLS]"])
        )

        rng = np.random.default_rng(0)
        row_counts = {
            "tokens": len(vocab),
            "places": MAX_TOKENS,
            "types": 2,
            "query": WIDTH,
            "key": WIDTH,
            "value": WIDTH,
        }
        weights = {
            name: rng.normal(0, 0.02, (n_rows, WIDTH))
            for name, n_rows in row_counts.items()
        }
        # [PAD] scores high on the negative label, so unmasked padding makes any title classify as negative.
        for token, label_scores in {
            **word_weights,
            "[PAD]": (0, 9, 0),
            "[CLS]": (0, 0, 0.2),
        }.items():
            weights["tokens"][vocab[token], :4] += (*label_scores, np.ptp(label_scores))
        weights["tokens"][:, 4] += 1
        weights["query"][4, 3] += 3
        weights["key"] += np.eye(WIDTH)
        weights["value"] += np.eye(WIDTH)
        weights["head"] = np.eye(WIDTH, len(LABELS))
        self._weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def verdict(self, title: str | None) -> tuple[str, float]:
        """Return the label and confidence for one title, computed in NumPy without batching, padding or masking."""
        ids = self.tokenizer.encode(title or "").ids
        weights = self._weights
        ids = ids[:-1][: MAX_TOKENS - 1] + ids[-1:]
        states = (
            weights["tokens"][ids] + weights["places"][: len(ids)] + weights["types"][0]
        )
        attention = _softmax(states @ weights["key"] @ (states[0] @ weights["query"]))
        probs = _softmax(
            (states[0] + attention @ states @ weights["value"]) @ weights["head"]
        )
        return LABELS[probs.argmax()], float(probs.max())

    def export(
        self,
        model_dir: Path,
        masked: bool = True,
        id_type: str = "int64",
        labels: Sequence[str] = LABELS,
        weight_file: str | None = None,
    ) -> str:
        """Export the model and return its directory URI. Token embeddings are stored in ``weight_file`` if given."""
        model_dir.mkdir(parents=True, exist_ok=True)
        config = {
            "id2label": dict(enumerate(labels)),
            "pad_token_id": self.tokenizer.token_to_id("[PAD]"),
        }
        (model_dir / "config.json").write_text(json.dumps(config))
        (model_dir / "tokenizer.json").write_text(self.tokenizer.to_str())
        (model_dir / "model.onnx").write_bytes(
            self._graph(masked, id_type, weight_file)
        )
        if weight_file:
            (model_dir / weight_file).write_bytes(self._weights["tokens"].tobytes())
        return f"file://{model_dir}"

    def _graph(self, masked: bool, id_type: str, weight_file: str | None) -> bytes:
        mask_nodes = [
            _encode_node(
                "Cast", "attention_mask", "shown", to=_ELEMENT_TYPES["float32"]
            ),
            _encode_node("Log", "shown", "penalty"),
            _encode_node("Unsqueeze", "penalty ones", "penalties"),
            _encode_node("Add", "affinity penalties", "scores"),
        ]
        nodes = [
            _encode_node("Shape", "input_ids", "length", start=1),
            _encode_node("Slice", "places zeros length", "by_place"),
            _encode_node("Gather", "tokens input_ids", "by_token"),
            _encode_node("Gather", "types token_type_ids", "by_type"),
            _encode_node("Sum", "by_token by_place by_type", "states"),
            *(
                _encode_node("MatMul", f"states {proj}", f"as_{proj}")
                for proj in ("query", "key", "value")
            ),
            _encode_node("Transpose", "as_key", "keys", perm=[0, 2, 1]),
            _encode_node("MatMul", "as_query keys", "affinity" if masked else "scores"),
            *(mask_nodes if masked else ()),
            _encode_node("Softmax", "scores", "attention"),
            _encode_node("MatMul", "attention as_value", "heard"),
            _encode_node("Add", "states heard", "mixed"),
            _encode_node("Gather", "mixed first", "pooled", axis=1),
            _encode_node("MatMul", "pooled head", "logits"),
        ]
        initializers = self._weights | {
            "zeros": np.array([0]),
            "ones": np.array([1]),
            "first": np.array(0),
        }
        external_files = {"tokens": weight_file}
        inputs = [
            "input_ids",
            "token_type_ids",
            *(["attention_mask"] if masked else []),
        ]
        graph = _encode_message(
            *((1, node) for node in nodes),
            (2, "classifier"),
            *(
                (5, _encode_tensor(name, values, external_files.get(name)))
                for name, values in initializers.items()
            ),
            *(
                (11, _encode_value_info(name, id_type, "titles", "length"))
                for name in inputs
            ),
            (12, _encode_value_info("logits", "float32", "titles", "labels")),
        )
        return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max())
    return exp_scores / exp_scores.sum()


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message. Field numbers here follow the ONNX schema."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_node(
    op_type: str, inputs: str, output: str, **attrs: int | list[int]
) -> bytes:
    def encode_attribute(name: str, value: int | list[int]) -> bytes:
        fields = (
            [(3, value), (20, 2)]
            if isinstance(value, int)
            else [*((8, entry) for entry in value), (20, 7)]
        )
        return _encode_message((1, name), *fields)

    attr_fields = ((5, encode_attribute(*attr)) for attr in attrs.items())
    return _encode_message(
        *((1, name) for name in inputs.split()), (2, output), (4, op_type), *attr_fields
    )


def _encode_tensor(name: str, values: np.ndarray, data_file: str | None) -> bytes:
    dims = ((1, size) for size in values.shape)
    data = (
        [(13, _encode_message((1, "location"), (2, data_file))), (14, 1)]
        if data_file
        else [(9, values.tobytes())]
    )
    return _encode_message(
        *dims, (2, _ELEMENT_TYPES[values.dtype.name]), (8, name), *data
    )


def _encode_value_info(name: str, element_type: str, *axes: str) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, _ELEMENT_TYPES[element_type]), (2, shape)))
            ),
        ),
    )
