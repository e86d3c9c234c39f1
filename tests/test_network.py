"""Tests for the GRU forward pass and backpropagation."""

import tracemalloc

import numpy as np
import pytest
from marketloom.kernels.gru import BatchPass, Shape, Workspace, predict, unpack_weights
from tests.plain_models import network_output

SMALL_SHAPE = Shape(inputs=3, units_1=4, units_2=2)


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.mark.parametrize(
    "shape, length", [(SMALL_SHAPE, 5), (Shape(1, 1, 1), 1), (Shape(7, 64, 32), 10)]
)
def test_predict_matches_reference_implementation(random, shape, length):
    weights = random.normal(0, 0.3, shape.n_weights)
    sequences = random.standard_normal((70, length, shape.inputs))
    expected = [
        network_output(weights, sequence, shape.units_1, shape.units_2)
        for sequence in sequences
    ]
    np.testing.assert_allclose(predict(shape, weights, sequences), expected, atol=1e-12)


def test_large_inputs_do_not_overflow(random):
    with np.errstate(over="raise", invalid="raise"):
        outputs = predict(
            SMALL_SHAPE,
            random.standard_normal(SMALL_SHAPE.n_weights),
            random.normal(0, 1e9, (4, 5, 3)),
        )
    assert np.isfinite(outputs).all()


def test_gradient_matches_finite_differences_with_dropout(random):
    weights = random.normal(0, 0.5, SMALL_SHAPE.n_weights)
    sequences = random.standard_normal((6, 5, 3))
    masks = (random.integers(0, 2, (5, 8, 6)), random.integers(0, 2, (2, 6)))
    d_output = random.standard_normal(6)

    def objective(perturbed_weights):
        return (
            BatchPass(SMALL_SHAPE, perturbed_weights, sequences, masks).output
            @ d_output
        )

    expected = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        BatchPass(SMALL_SHAPE, weights, sequences, masks).gradient(d_output),
        expected,
        atol=1e-7,
    )


def test_shared_workspace_does_not_leak_state_between_passes(random):
    workspace = Workspace(SMALL_SHAPE, np.float64)
    for batch_size, length in [(6, 5), (2, 5), (6, 5), (9, 7), (1, 1), (2, 5), (9, 7)]:
        weights = random.normal(0, 0.5, SMALL_SHAPE.n_weights)
        sequences = random.standard_normal((batch_size, length, 3))
        shared_pass = BatchPass(SMALL_SHAPE, weights, sequences, space=workspace)
        isolated_pass = BatchPass(SMALL_SHAPE, weights, sequences)
        d_output = random.standard_normal(batch_size)
        np.testing.assert_allclose(
            shared_pass.gradient(d_output),
            isolated_pass.gradient(d_output),
            rtol=0,
            atol=1e-14,
        )
        np.testing.assert_allclose(
            predict(SMALL_SHAPE, weights, sequences, workspace),
            isolated_pass.output,
            rtol=0,
            atol=1e-14,
        )
        BatchPass(SMALL_SHAPE, weights * np.nan, sequences, space=workspace).gradient(
            d_output
        )
