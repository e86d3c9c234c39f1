"""Tests for pretrained model inference, using a stub model and synthetic titles."""

import json
import os
import random
import shutil
from collections import Counter

import numpy as np
import onnxruntime
import pytest

from marketloom.errors import MalformedInputError, MissingInputError
from marketloom.operators import pretrained
from marketloom.operators.pretrained import LoadedModel, PretrainedScorer, read_model
from tests.builders import day, make_df, values
from tests.stand_in_model import StubModel

WEIGHTS = {
    "surge": (2, 0, 0),
    "profit": (1, 0, 0),
    "crash": (0, 2, 0),
    "gold": (0, 0, 0),
    "##es": (0, 0, 0),
}
MODEL = StubModel(WEIGHTS)
EDGE_CASE_TITLES = [
    "",
    " ",
    "Gold crashes",
    "gold " * 500 + "surge",
    "Gold surges",
    "金価格",
    "Gold surges",
    "Café profit",
]


def titles(count):
    rng = random.Random(1)
    words = ["Gold", "surges", "crashes", "profitable", "weather", "10%", "up,"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 20))) for _ in range(count)]


def assert_matches_unbatched_scores(labels, confidences, scored_titles):
    expected_labels, expected_confidences = zip(*map(MODEL.verdict, scored_titles))
    assert tuple(labels) == expected_labels
    assert tuple(confidences) == pytest.approx(expected_confidences, abs=1e-5)


@pytest.mark.parametrize(
    "masked, id_type", [(True, "int64"), (True, "int32"), (False, "int64")]
)
@pytest.mark.parametrize("batch_size", [1, 128])
def test_padded_batch_scores_match_unbatched_scores(
    spark, tmp_path, masked, id_type, batch_size
):
    model = LoadedModel(
        read_model(spark, MODEL.export(tmp_path, masked, id_type)), batch_size, 64
    )
    input_titles = EDGE_CASE_TITLES + titles(300)
    assert_matches_unbatched_scores(
        *model.classify(np.array(input_titles, object)).values(), input_titles
    )


def test_titles_are_deduplicated_and_batched_by_length(spark, tmp_path, monkeypatch):
    batch_shapes = []
    original_run = onnxruntime.InferenceSession.run

    def spy_run(session, outputs, inputs):
        batch_shapes.append(inputs["input_ids"].shape)
        return original_run(session, outputs, inputs)

    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    input_titles = np.array(["gold " * 500, "gold", "gold gold", "gold"], object)
    LoadedModel(read_model(spark, MODEL.export(tmp_path)), 2, 64).classify(input_titles)
    assert batch_shapes == [(2, 4), (1, 64)]


def test_model_loads_once_per_worker_across_tasks_and_jobs(
    spark, tmp_path, monkeypatch
):
    load_log_path = str(tmp_path / "loads")

    def load_and_record(*args):
        with open(load_log_path, "a") as file:
            print(os.getpid(), file=file)
        return LoadedModel(*args)

    monkeypatch.setattr(pretrained, "LoadedModel", load_and_record)
    input_titles = [None, *EDGE_CASE_TITLES, *titles(100)]
    scorer = PretrainedScorer(MODEL.export(tmp_path))
    for _ in range(2):
        scores_df = scorer(
            make_df(
                "headline_id bigint, title string", enumerate(input_titles)
            ).repartition(12)
        )
        _, labels, confidences = zip(*sorted(scores_df.collect()))
        assert_matches_unbatched_scores(labels, confidences, input_titles)
    loads_by_pid = Counter((tmp_path / "loads").read_text().split())
    assert set(loads_by_pid.values()) == {1} and len(loads_by_pid) < 24


@pytest.mark.parametrize("weight_file", pretrained.WEIGHT_FILES)
def test_external_weight_files_are_distributed_to_workers(spark, tmp_path, weight_file):
    scorer = PretrainedScorer(MODEL.export(tmp_path, weight_file=weight_file))
    scores_df = scorer(
        make_df("headline_id bigint, title string", enumerate(EDGE_CASE_TITLES))
    )
    _, labels, confidences = zip(*sorted(scores_df.collect()))
    assert_matches_unbatched_scores(labels, confidences, EDGE_CASE_TITLES)


def test_size_limit_includes_weights_and_ignores_unused_files(
    spark, tmp_path, monkeypatch
):
    model_dir = MODEL.export(tmp_path, weight_file="model.onnx_data")
    required_bytes = sum(file.stat().st_size for file in tmp_path.iterdir())
    (tmp_path / "model.safetensors").write_bytes(bytes(required_bytes))
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", required_bytes)
    assert list(read_model(spark, model_dir).weight_files) == ["model.onnx_data"]
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", required_bytes - 1)
    with pytest.raises(MalformedInputError, match="larger than"):
        read_model(spark, model_dir)


def test_falls_back_to_vocab_file_when_tokenizer_is_missing(spark, tmp_path):
    MODEL.export(tmp_path / "full")
    model_dir = shutil.copytree(
        tmp_path / "full",
        tmp_path / "plain",
        ignore=shutil.ignore_patterns("tokenizer.json"),
    )

    def classify(input_titles):
        return (
            LoadedModel(read_model(spark, str(model_dir)), 8, 64)
            .classify(np.array(input_titles, object))
            .values()
        )

    with pytest.raises(MissingInputError, match="lacks tokenizer.json or vocab.txt"):
        classify(EDGE_CASE_TITLES)
    vocab = MODEL.tokenizer.get_vocab()
    (model_dir / "vocab.txt").write_text(
        "".join(f"{token}\r\n" for token in sorted(vocab, key=vocab.get))
    )
    assert_matches_unbatched_scores(
        *classify(EDGE_CASE_TITLES + titles(50)), EDGE_CASE_TITLES + titles(50)
    )

    config_path = model_dir / "tokenizer_config.json"
    config_path.write_text(
        json.dumps({"do_lower_case": False, "unk_token": {"content": "[UNK]"}})
    )
    assert_matches_unbatched_scores(
        *classify(["gold surges", "gold SURGES"]), ["gold surges", "gold 金"]
    )
    config_path.write_text(json.dumps({"cls_token": "<s>"}))
    with pytest.raises(MalformedInputError, match="vocab.txt lacks <s>"):
        classify(EDGE_CASE_TITLES)


def test_invalid_model_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="lacks model.onnx"):
        read_model(spark, str(tmp_path))
    model_dir = MODEL.export(tmp_path, labels=["LABEL_0", "LABEL_1", "LABEL_2"])
    with pytest.raises(MalformedInputError, match="name a positive and a negative"):
        read_model(spark, model_dir)
    assert read_model(spark, model_dir, ["Positive", "Negative", "Neutral"]).labels == (
        "positive",
        "negative",
        "neutral",
    )
    with pytest.raises(MalformedInputError, match="not one for each label"):
        LoadedModel(
            read_model(spark, model_dir, ["positive", "negative"]), 8, 64
        ).classify(np.array(["gold"], object))
