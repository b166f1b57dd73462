"""Single-series estimators used by forecasting tasks: ARMA by conditional least squares, and ridge regression."""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 50
RELATIVE_TOLERANCE = 1e-7
# Bounding the partial autocorrelations keeps the model stationary and invertible.
PACF_BOUND = 0.98
RIDGE_STRENGTHS = np.logspace(-3, 3, 13)


class Arma(NamedTuple):
    """The ARMA model `x[t] = ar . x[t-1..] + e[t] + ma . e[t-1..]`, with pre-sample values set to zero."""

    ar: np.ndarray
    ma: np.ndarray

    def shocks(self, values: np.ndarray) -> np.ndarray:
        return _apply_lag_filter(values, np.append(1, -self.ar), np.append(1, self.ma))

    def values(self, shocks: np.ndarray) -> np.ndarray:
        return _apply_lag_filter(shocks, np.append(1, self.ma), np.append(1, -self.ar))


def _apply_lag_filter(
    values: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Apply a ratio of lag polynomials without looping over time steps.

    Multiplying both polynomials by denominator(-B) leaves only even lags in the denominator. Each iteration doubles
    the smallest remaining lag until it reaches the length of the series.
    """
    result = np.convolve(values, numerator)[: len(values)]
    stride = 1
    signs = (-1.0) ** np.arange(len(denominator))
    while stride < len(values):
        reflected = denominator * signs
        previous = result.copy()
        for power, coefficient in enumerate(reflected[1:], 1):
            result[power * stride :] += coefficient * previous[: -power * stride]
        denominator = np.convolve(denominator, reflected)[::2]
        stride = 2 * stride
    return result


def _stable_coefficients(unconstrained_params: np.ndarray) -> np.ndarray:
    coefficients = np.empty(0)
    for pacf in PACF_BOUND * np.tanh(unconstrained_params):
        coefficients = np.append(coefficients - pacf * coefficients[::-1], pacf)
    return coefficients


def fit_arma(values: np.ndarray, ar_order: int, ma_order: int) -> Arma:
    """Fit an ARMA model with Levenberg-Marquardt, starting from a white noise model.

    Only steps that reduce the squared error are accepted, so the fit is never worse than white noise.
    """

    def build_model(params: np.ndarray) -> Arma:
        return Arma(
            _stable_coefficients(params[:ar_order]),
            -_stable_coefficients(params[ar_order:]),
        )

    params, norm = np.zeros(ar_order + ma_order), np.linalg.norm(values)
    if norm == 0 or len(params) == 0:
        return build_model(params)
    scaled = values / norm
    identity = np.eye(len(params))
    damping = 0.1
    epsilon = 1e-6
    residuals = scaled
    for _ in range(MAX_ITERATIONS):
        jacobian = (
            np.array(
                [
                    build_model(params + epsilon * axis).shocks(scaled) - residuals
                    for axis in identity
                ]
            )
            / epsilon
        )
        trial_params = params - np.linalg.solve(
            jacobian @ jacobian.T + damping * identity, jacobian @ residuals
        )
        trial_residuals = build_model(trial_params).shocks(scaled)
        improvement = 1 - (trial_residuals @ trial_residuals) / (residuals @ residuals)
        if improvement > 0:
            params, residuals = trial_params, trial_residuals
        if abs(improvement) < RELATIVE_TOLERANCE:
            break
        damping = max(damping / 4, 1e-9) if improvement > 0 else damping * 8
    return build_model(params)


def fit_ridge(features: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge regression and return its intercept and coefficients.

    The penalty is chosen by generalised cross-validation (Golub, Heath and Wahba 1979). Features may be collinear or
    outnumber the rows, since fits that use more than half the degrees of freedom are excluded.
    """
    num_rows = len(target)
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    scale = np.where(std > 0, std, np.inf)
    centred_target = target - target.mean()
    u, singular_values, vt = np.linalg.svd(
        (features - mean) / scale, full_matrices=False
    )
    projected = u.T @ centred_target
    ridge_factors = singular_values / (
        singular_values**2 + num_rows * RIDGE_STRENGTHS[:, None]
    )
    residual_dof = num_rows - 1 - ridge_factors @ singular_values
    rss = (
        (centred_target - (ridge_factors * singular_values * projected) @ u.T) ** 2
    ).sum(axis=1)
    best_index = np.argmin(
        np.where(residual_dof >= num_rows / 2, rss / residual_dof**2, np.inf)
    )
    coefficients = vt.T @ (ridge_factors[best_index] * projected) / scale
    return target.mean() - mean @ coefficients, coefficients
