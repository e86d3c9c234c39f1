"""The forecasting network: a bidirectional GRU layer, a GRU layer on top, and one linear output.

Weights are stored in one flat vector: the forward, backward and top layers, the output weights, and the output
bias. A layer with i inputs and u units is a matrix of 3u columns (update gate, reset gate, candidate)
whose rows are the input kernel (i), the recurrent kernel (u), the input bias and the recurrent bias.
The reset gate is applied after the recurrent matmul (Cho et al., 2014, first version).

Activations are shaped (step, unit, direction, sequence), so each gate at each time step is contiguous
in memory. Inputs and states have a trailing unit fixed at 1, which folds the bias into the matmul.

An operation on one such block takes about a microsecond, no more than the cost of slicing it or loading it
after a cache miss. Views are therefore precomputed once per batch size, and training loops over time steps
only where there is a sequential dependency.
"""

from typing import NamedTuple

import numpy as np

from marketloom.kernels.arrays import BufferPool, retain_freed_memory

# Batch size times lower-layer units per pass: large enough to amortize NumPy overhead, small enough to fit in cache.
STATES_PER_PASS = 4096
# Weight gradients are summed in row blocks whose intermediate products, about this many elements, fit in cache.
PRODUCTS_PER_BAND = 100_000
# Row blocks are a multiple of this size so they align with the matmul tiles.
BAND_UNIT = 24


class Shape(NamedTuple):
    """Network dimensions: the input size and the hidden size of each layer."""

    inputs: int
    units_1: int
    units_2: int

    @property
    def n_weights(self) -> int:
        inputs, n_lower, n_top = self
        return (
            6 * n_lower * (inputs + n_lower + 2)
            + 3 * n_top * (2 * n_lower + n_top + 2)
            + n_top
            + 1
        )


def unpack_weights(
    shape: Shape, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the lower and top layer weights, shaped (direction, row, column), and of the output weights."""
    inputs, n_lower, n_top = shape
    top_start = 6 * n_lower * (inputs + n_lower + 2)
    output_start = len(weights) - n_top - 1
    return (
        weights[:top_start].reshape(2, -1, 3 * n_lower),
        weights[top_start:output_start].reshape(1, -1, 3 * n_top),
        weights[output_start:],
    )


def layer_parts(
    layer: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return views of a layer's input kernel, recurrent kernel, input bias and recurrent bias."""
    inputs = layer.shape[1] - layer.shape[2] // 3 - 2
    return layer[:, :inputs], layer[:, inputs:-2], layer[:, -2:-1], layer[:, -1:]


class Workspace:
    """Reusable buffers for passes through networks of the same shape. Each pass overwrites the previous one."""

    def __init__(self, shape: Shape, dtype: np.dtype):
        retain_freed_memory()
        self._shape = shape
        self._buffers = (BufferPool(dtype), BufferPool(dtype), BufferPool(dtype))
        self._layers: dict[tuple, tuple[_Layer, _Layer]] = {}

    def layers(
        self, length: int, batch_size: int, learning: bool
    ) -> tuple["_Layer", "_Layer"]:
        """Return the lower and top layers, cached by sequence length, batch size and training mode."""
        config = length, batch_size, learning
        if config not in self._layers:
            (inputs, n_lower, n_top), (lower_pool, top_pool, shared_pool) = (
                self._shape,
                self._buffers,
            )
            self._layers[config] = (
                _Layer(lower_pool, shared_pool, 2, inputs, n_lower, *config),
                _Layer(top_pool, shared_pool, 1, 2 * n_lower, n_top, *config),
            )
        return self._layers[config]


def predict(
    shape: Shape,
    weights: np.ndarray,
    sequences: np.ndarray,
    space: Workspace | None = None,
) -> np.ndarray:
    """Predict one value per sequence from an array shaped (sequence, step, feature), in the dtype of the weights."""
    space = space or Workspace(shape, weights.dtype)
    outputs = np.empty(len(sequences), weights.dtype)
    batch_size = max(1, STATES_PER_PASS // shape.units_1)
    for start in range(0, len(sequences), batch_size):
        batch = sequences[start : start + batch_size]
        outputs[start : start + batch_size] = BatchPass(
            shape, weights, batch, space=space, learning=False
        ).output
    return outputs


class BatchPass:
    """A forward pass over one batch.

    ``masks`` are the dropout masks for the two layers' outputs, shaped (step, unit, sequence) and (unit, sequence).
    If ``learning`` is False, gate activations are not stored, so gradients cannot be computed.
    """

    def __init__(
        self,
        shape: Shape,
        weights: np.ndarray,
        sequences: np.ndarray,
        masks: tuple = (1, 1),
        space: Workspace | None = None,
        learning: bool = True,
    ):
        self._shape = shape
        self._weights = weights
        self._masks = masks
        w_lower, w_top, w_output = unpack_weights(shape, weights)
        batch_size, length, _ = sequences.shape
        self._lower, self._top = (space or Workspace(shape, weights.dtype)).layers(
            length, batch_size, learning
        )

        lower_inputs = self._lower.inputs
        lower_inputs[:, :, 0] = sequences.transpose(1, 2, 0)
        lower_inputs[:, :, 1] = lower_inputs[::-1, :, 0]
        states = self._lower.run(w_lower)
        top_inputs = self._top.inputs[:, :, 0]
        np.concatenate([states[:, :, 0], states[::-1, :, 1]], axis=1, out=top_inputs)
        top_inputs *= masks[0]
        self._summary = self._top.run(w_top)[-1, :, 0] * masks[1]
        self.output = w_output[:-1] @ self._summary + w_output[-1]

    def gradient(
        self, d_output: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Backpropagate ``d_output`` and return the flat weight gradient. Overwrites activations, so call only once."""
        gradient = np.empty_like(self._weights) if out is None else out
        w_lower, w_top, w_output = unpack_weights(self._shape, self._weights)
        dw_lower, dw_top, dw_output = unpack_weights(self._shape, gradient)
        dw_output[:-1], dw_output[-1] = self._summary @ d_output, d_output.sum()

        self._top.d_states[:-1] = 0
        self._top.d_states[-1, :, 0] = (
            np.outer(w_output[:-1], d_output) * self._masks[1]
        )
        d_gates = self._top.unwind(w_top, dw_top)
        d_top_inputs = self._top.inputs[:, :, 0]
        np.matmul(layer_parts(w_top)[0], d_gates[:, :, 0], out=d_top_inputs)
        d_top_inputs *= self._masks[0]
        units = self._shape.units_1
        d_states = self._lower.d_states
        d_states[:, :, 0], d_states[:, :, 1] = (
            d_top_inputs[:, :units],
            d_top_inputs[::-1, units:],
        )
        self._lower.unwind(w_lower, dw_lower)
        return gradient


class _Layer:
    """Activation buffers of one GRU layer for a fixed batch shape.

    Fill ``inputs`` and call ``run`` for the forward pass. If ``learning`` is True, you can then fill ``d_states``
    and call ``unwind`` for the backward pass.
    """

    def __init__(
        self,
        pool: BufferPool,
        shared_pool: BufferPool,
        directions: int,
        inputs: int,
        units: int,
        length: int,
        batch_size: int,
        learning: bool,
    ):
        def get_buffer(name: str, *dims: int) -> np.ndarray:
            return pool.array(name, *dims, directions, batch_size)

        self._units = units
        self._learning = learning
        columns = 3 * units
        saved_steps = length if learning else 1
        self._inputs = get_buffer("inputs", length, inputs + 1)
        self._states = get_buffer("states", length + 1, units + 1)
        self._gates = get_buffer("gates", saved_steps, columns)
        gated_proj = get_buffer("recalled", saved_steps, units)
        self._scratch = get_buffer("scratch", columns)
        self._kernel = pool.array("kernel", directions, columns, inputs + 1)
        self._recurrent = pool.array("recurrent", directions, columns, units + 1)
        self.inputs, states = self._inputs[:, :-1], self._states[:, :-1]

        gates = list(
            zip(
                _matrices(self._gates),
                self._gates[:, : 2 * units],
                *np.split(self._gates, 3, 1),
                gated_proj,
            )
        )
        io_views = zip(
            _matrices(self._inputs), _matrices(self._states), states, states[1:]
        )
        self._steps = list(zip(io_views, gates if learning else gates * length))
        if learning:
            self.d_states = get_buffer("d_states", length, units)
            self._steps_back = list(
                zip(range(length), states[1:], self.d_states, gates)
            )[::-1]
            self._d_kernel = _WeightGradient(shared_pool, self._gates, self._inputs)
            self._d_recurrent = _WeightGradient(
                shared_pool, self._gates, self._states[:-1]
            )

    def run(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the hidden state after each time step."""
        kernel, recurrent, input_bias, recurrent_bias = layer_parts(weights)
        self._load(self._kernel, kernel, input_bias)
        self._load(self._recurrent, recurrent, recurrent_bias)
        self._states[0] = 0
        self._inputs[:, -1] = self._states[:, -1] = 1
        recurrent_proj = _matrices(self._scratch)
        gates_proj = self._scratch[: 2 * self._units]
        candidate_proj = self._scratch[2 * self._units :]
        one = np.array(1, weights.dtype)
        half = np.array(0.5, weights.dtype)
        if self._learning:
            np.matmul(self._kernel, _matrices(self._inputs), _matrices(self._gates))
        for (step_input, recurrent_input, prev_state, state), gate_views in self._steps:
            gates, sigmoid_gates, update, reset, candidate, gated_proj = gate_views
            np.matmul(self._recurrent, recurrent_input, recurrent_proj)
            if not self._learning:
                np.matmul(self._kernel, step_input, gates)
            sigmoid_gates += gates_proj
            np.tanh(sigmoid_gates, sigmoid_gates)
            sigmoid_gates += one
            sigmoid_gates *= half
            candidate += np.multiply(reset, candidate_proj, gated_proj)
            np.tanh(candidate, candidate)
            np.subtract(prev_state, candidate, state)
            state *= update
            state += candidate
        return self._states[1:, :-1]

    def unwind(self, weights: np.ndarray, d_weights: np.ndarray) -> np.ndarray:
        """Backpropagate through time into ``d_weights``; return the gradient with respect to the projected inputs.

        Each gate is overwritten in place by its gradient, which halves the memory accessed per batch. Likewise,
        ``d_states`` is overwritten by the gradient with respect to each step's candidate.
        """
        d_state, d_carry, _ = self._scratch.reshape(3, *self.d_states.shape[1:])
        recurrent = layer_parts(weights)[1]
        d_state_matrices = _matrices(d_state)
        d_state[:] = 0
        for step, state, d_output, gate_views in self._steps_back:
            gates, _, update, reset, candidate, gated_proj = gate_views
            d_state += d_output
            d_state -= np.multiply(d_state, update, d_carry)
            np.subtract(state, candidate, update)
            update *= d_state
            candidate *= candidate
            candidate *= d_state
            d_candidate = np.subtract(d_state, candidate, d_output)
            np.multiply(d_candidate, reset, candidate)
            np.subtract(d_candidate, candidate, reset)
            reset *= gated_proj
            if step:
                np.matmul(recurrent, gates, d_state_matrices)
                d_state += d_carry

        d_kernel, d_recurrent, d_input_bias, d_recurrent_bias = layer_parts(d_weights)
        self._d_recurrent.sum_into(d_recurrent, d_recurrent_bias)
        # The reset gate scales only the candidate's recurrent projection, not its input projection.
        self._gates[:, 2 * self._units :] = self.d_states
        self._d_kernel.sum_into(d_kernel, d_input_bias)
        return self._gates

    def _load(
        self, projection: np.ndarray, kernel: np.ndarray, bias: np.ndarray
    ) -> None:
        """Pack the kernel and bias into ``projection``.

        The update and reset gate rows are halved to compute sigmoid(x) as (tanh(x / 2) + 1) / 2, which cannot overflow.
        """
        projection[:, :, :-1], projection[:, :, -1:] = kernel.mT, bias.mT
        projection[:, : 2 * self._units] *= 0.5


class _WeightGradient:
    """Gradient of the kernel and bias that project ``activations`` onto the gates, with one matmul per time step.

    For each row block, one batched matmul covers all time steps and one reduction sums them in order.
    """

    def __init__(self, pool: BufferPool, d_gates: np.ndarray, activations: np.ndarray):
        (length, columns, directions, _), width = d_gates.shape, activations.shape[1]
        self._fed = activations.transpose(2, 0, 3, 1)
        self._packed = pool.array("fed", *self._fed.shape)
        self._total = pool.array("total", directions, columns, width)
        self._bands = []
        rows = BAND_UNIT * max(1, PRODUCTS_PER_BAND // (BAND_UNIT * length * width))
        for direction in range(directions):
            for start in range(0, columns, rows):
                block = d_gates[:, start : start + rows, direction]
                total = self._total[direction, start : start + rows]
                products = pool.array("products", length, *total.shape)
                self._bands.append((block, self._packed[direction], products, total))

    def sum_into(self, d_kernel: np.ndarray, d_bias: np.ndarray) -> None:
        """Sum the per-step gradients into ``d_kernel`` and ``d_bias``, using the current buffer contents."""
        self._packed[...] = self._fed
        for block, activations, products, total in self._bands:
            np.add.reduce(
                np.matmul(block, activations, products), out=total, initial=None
            )
        d_kernel[:], d_bias[:] = self._total.mT[:, :-1], self._total.mT[:, -1:]


def _matrices(activations: np.ndarray) -> np.ndarray:
    """Return a view with one (unit, sequence) matrix per direction."""
    return activations.swapaxes(-3, -2)
