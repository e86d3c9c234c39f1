"""Reference model implementations that process one sequence at a time, used to validate the optimized versions."""

import numpy as np
import pandas as pd


def network_output(weights, sequence, units_1: int, units_2: int) -> float:
    sequence = np.asarray(sequence, float)
    weight_iter = iter(np.asarray(weights, float))

    def take_weights(*shape):
        return np.fromiter(weight_iter, float, np.prod(shape)).reshape(shape)

    def run_gru_layer(inputs, units):
        kernel = take_weights(inputs.shape[1], 3 * units)
        recurrent_kernel = take_weights(units, 3 * units)
        input_bias, recurrent_bias = take_weights(2, 3 * units)
        states = [np.zeros(units)]
        for step in inputs:
            input_proj = (step @ kernel + input_bias).reshape(3, units)
            recurrent_proj = (states[-1] @ recurrent_kernel + recurrent_bias).reshape(
                3, units
            )
            update_gate, reset_gate = 1 / (
                1 + np.exp(-input_proj[:2] - recurrent_proj[:2])
            )
            states.append(
                update_gate * states[-1]
                + (1 - update_gate)
                * np.tanh(input_proj[2] + reset_gate * recurrent_proj[2])
            )
        return np.array(states[1:])

    bidirectional_states = np.hstack(
        [run_gru_layer(sequence, units_1), run_gru_layer(sequence[::-1], units_1)[::-1]]
    )
    return (
        run_gru_layer(bidirectional_states, units_2)[-1] @ take_weights(units_2)
        + take_weights(1)[0]
    )


def directional_errors(y_true, y_pred) -> np.ndarray:
    return (
        abs(y_true - y_pred)
        * (1 + 5 * (np.sign(y_true) != np.sign(y_pred)))
        * (1 + (abs(y_true) > 0.01))
    )


def cosine_distances(query, candidates) -> np.ndarray:
    candidates = np.asarray(candidates)
    return 1 - candidates @ query / np.maximum(
        np.linalg.norm(candidates, axis=1) * np.linalg.norm(query), 1e-300
    )


def robust_scale(df: pd.DataFrame, fit_df: pd.DataFrame) -> np.ndarray:
    return (
        (df - fit_df.median())
        / (fit_df.quantile(0.75) - fit_df.quantile(0.25)).replace(0, 1)
    ).to_numpy()


def get_lookback(ticker: str, returns: pd.Series) -> int:
    if returns.std() > 0.025:
        return 10
    return 20 if "ETF" in ticker or "BEES" in ticker else 15


def ridge_predictions(train_x, train_y, test_x) -> np.ndarray:
    """Predict with ridge regression, solved as least squares with one extra L2 penalty row per coefficient."""
    n_samples, n_features = train_x.shape
    penalty = np.hstack(
        [np.zeros((n_features, 1)), np.sqrt(0.001 * n_samples) * np.eye(n_features)]
    )
    design_matrix = np.vstack([np.hstack([np.ones((n_samples, 1)), train_x]), penalty])
    coefficients = np.linalg.lstsq(
        design_matrix, np.concatenate([train_y, np.zeros(n_features)])
    )[0]
    return coefficients[0] + test_x @ coefficients[1:]
