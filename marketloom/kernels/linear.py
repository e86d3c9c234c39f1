"""Small per-asset linear models: ridge regression and ensemble weight fitting."""

import numpy as np

INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
ENSEMBLE_TOLERANCE = 1e-12


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise mean squared error plus an L2 penalty on the coefficients."""
    x_mean, y_mean = x.mean(axis=0), y.mean()
    centred = x - x_mean
    covariance = centred.T @ centred / len(y) + penalty * np.eye(x.shape[1])
    coefficients = np.linalg.solve(covariance, centred.T @ (y - y_mean) / len(y))
    return float(y_mean - x_mean @ coefficients), coefficients


def ensemble_mae(
    forecasts: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> float:
    """Return the mean absolute error of a weighted sum of forecasts."""
    return float(np.abs(y_true - forecasts @ weights).mean())


def best_mix(forecasts: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Return three non-negative ensemble weights that sum to 1 and minimise ``ensemble_mae``.

    For a fixed first weight, the optimal second weight is a weighted median. The resulting error is convex
    in the first weight, so a golden-section search finds its minimum.
    """
    first, second, third = forecasts.T
    differs = second != third
    delta = (second - third)[differs]
    intercepts = (y_true - third)[differs] / delta
    slopes = (first - third)[differs] / delta

    def solve_weights(w1: float) -> np.ndarray:
        w2 = 0.0
        if len(delta):
            breakpoints = intercepts - w1 * slopes
            order = np.argsort(breakpoints)
            cum_weights = np.cumsum(np.abs(delta[order]))
            w2 = min(
                max(
                    breakpoints[
                        order[np.searchsorted(cum_weights, cum_weights[-1] / 2)]
                    ],
                    0.0,
                ),
                1 - w1,
            )
        return np.array([w1, w2, 1 - w1 - w2])

    def error_at(w1: float) -> float:
        return ensemble_mae(forecasts, y_true, solve_weights(w1))

    # Invariant: the best `w1` so far lies between the bounds, at the golden-section point closer to `near`.
    far, w1, near = 0.0, INVERSE_GOLDEN_RATIO, 1.0
    error = error_at(w1)
    while abs(near - far) > ENSEMBLE_TOLERANCE:
        probe = far + INVERSE_GOLDEN_RATIO * (w1 - far)
        if (probe_error := error_at(probe)) < error:
            near, w1, error = w1, probe, probe_error
        else:
            far, near = near, probe
    return min(
        np.full(3, 1 / 3),
        solve_weights(w1),
        key=lambda weights: ensemble_mae(forecasts, y_true, weights),
    )
