"""Numerical fitting of the seasonal ARMA model, one Arrow batch of series at a time.

The model is ``y[t] = c + a*y[t-1] + s*y[t-4] - a*s*y[t-5] + e[t] + m*e[t-1]``. It is fitted by
conditional least squares (Box and Jenkins, Time Series Analysis, 1970) with Levenberg-Marquardt
steps. Arrays have shape (time, series), so each step is vectorised over all series in a batch.
"""

import numpy as np
import pyarrow as pa

PERIOD = 4
WARM_UP = PERIOD + 1
MAX_MA = 0.99
MAX_STEPS = 1000
_MIN_GAIN = 1e-8
_MAX_DAMPING = 1e8
_SERIES_AT_ONCE = 1024
_RESULTS = ("c", "a", "s", "m", "sse", "is_settled")


def _error_terms(
    y: np.ndarray, valid: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the error's derivatives w.r.t. c, a, s and m, then the error, per time and series."""
    c, a, s, m = coefficients.T
    current = y[WARM_UP:]
    lag1 = y[PERIOD:-1]
    seasonal = y[1:-PERIOD]
    seasonal_lag1 = y[:-WARM_UP]
    terms = np.zeros((*current.shape, 5))
    terms[..., 0] = -1
    terms[..., 1] = s * seasonal_lag1 - lag1
    terms[..., 2] = a * seasonal_lag1 - seasonal
    terms[..., 4] = current - c - a * lag1 - s * seasonal + a * s * seasonal_lag1
    for t in range(1, len(terms)):
        terms[t, :, 3] = -terms[t - 1, :, 4]
        terms[t] -= m[:, None] * terms[t - 1]
    terms[~valid[WARM_UP:]] = 0
    return terms


def _error_cross_products(
    y: np.ndarray, valid: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the 5 x 5 Gram matrix of the error terms per series. The last entry is the SSE."""
    terms = _error_terms(y, valid, coefficients)
    return terms.transpose(1, 2, 0) @ terms.transpose(1, 0, 2)


def _initial_ar1_fit(y: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Return the closed-form AR(1) fit (s = m = 0). Later steps can only improve on it."""
    coefficients = np.zeros((y.shape[1], 4))
    gram = _error_cross_products(y, valid, coefficients)
    solution = np.linalg.pinv(gram[:, :2, :2], rcond=1e-14) @ gram[:, :2, 4:]
    coefficients[:, :2] = -solution[..., 0]
    return coefficients


def _damped_step(
    gram: np.ndarray, coefficients: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Return the next trial coefficients, holding m fixed where its bound constraint is active."""
    hessian = gram[:, :4, :4].copy()
    gradient = gram[:, :4, 4].copy()
    at_bound = (np.abs(coefficients[:, 3]) >= MAX_MA) & (
        gradient[:, 3] * coefficients[:, 3] < 0
    )
    hessian[at_bound, 3, :] = hessian[at_bound, :, 3] = gradient[at_bound, 3] = 0
    hessian += (damping[:, None, None] * hessian + 1e-12) * np.eye(4)
    trial = coefficients - np.linalg.solve(hessian, gradient[..., None])[..., 0]
    trial[:, 3] = trial[:, 3].clip(-MAX_MA, MAX_MA)
    return trial


def _minimise(
    y: np.ndarray, valid: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' fitted coefficients and whether they converged within ``max_steps``."""
    coefficients = _initial_ar1_fit(y, valid)
    gram = _error_cross_products(y, valid, coefficients)
    damping = np.full(len(coefficients), 1e-2)
    active = np.arange(len(coefficients))
    for _ in range(max_steps):
        if not active.size:
            break
        trial = _damped_step(gram[active], coefficients[active], damping[active])
        trial_gram = _error_cross_products(y[:, active], valid[:, active], trial)
        gain = 1 - trial_gram[:, 4, 4] / gram[active, 4, 4]
        improved = (gain > 0) & np.isfinite(trial_gram).all(axis=(1, 2))
        coefficients[active[improved]], gram[active[improved]] = (
            trial[improved],
            trial_gram[improved],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.3, 5), 1 / _MAX_DAMPING
        )
        active = active[
            np.where(improved, gain > _MIN_GAIN, damping[active] < _MAX_DAMPING)
        ]
    return coefficients, ~np.isin(np.arange(len(coefficients)), active)


def _compute_forecasts(
    recent: np.ndarray, last_error: np.ndarray, coefficients: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast recursively from the last observations, with future errors set to 0."""
    c, a, s, m = coefficients.T
    path, ma_term = list(recent), m * last_error
    for _ in range(horizon):
        path.append(
            c + a * path[-1] + s * path[-PERIOD] - a * s * path[-WARM_UP] + ma_term
        )
        ma_term = 0
    return np.stack(path, axis=1)[:, WARM_UP:]


def _fit_and_forecast(
    y: np.ndarray, valid: np.ndarray, horizon: int, max_steps: int
) -> np.ndarray:
    """Return one row per series: c, a, s, m, the SSE, a convergence flag, then the forecasts."""
    # Standardise so the same tolerances apply to every series; only c has to be converted back.
    mean = y.mean(axis=0, where=valid)
    std = y.std(axis=0, where=valid)
    standardized = np.nan_to_num((y - mean) / std, posinf=0, neginf=0) * valid
    coefficients, converged = _minimise(standardized, valid, max_steps)
    c, a, s, _ = coefficients.T
    coefficients[:, 0] = c * std + mean * (1 - a) * (1 - s)

    errors = _error_terms(y, valid, coefficients)[..., 4]
    lengths = valid.sum(axis=0)
    series = np.arange(y.shape[1])
    recent = y[lengths + np.arange(-WARM_UP, 0)[:, None], series]
    forecasts = _compute_forecasts(
        recent, errors[lengths - WARM_UP - 1, series], coefficients, horizon
    )
    return np.column_stack(
        [coefficients, (errors**2).sum(axis=0), converged, forecasts]
    )


def fit_batch(
    histories: pa.Array, horizon: int, max_steps: int = MAX_STEPS
) -> pa.StructArray:
    """Fit each series and return its ``c``, ``a``, ``s``, ``m``, ``sse`` and ``forecasts``.

    ``is_settled`` is false where the fit did not converge within ``max_steps``.
    A series that is null, too short or overflows gets non-finite results without affecting others.
    """
    lengths = histories.value_lengths().fill_null(0).to_numpy()
    results = np.full((len(lengths), len(_RESULTS) + horizon), np.nan)
    # Batch series by length so that one very long series doesn't inflate the padding of the rest.
    by_length = np.argsort(lengths)[np.sort(lengths) > WARM_UP]
    for start in range(0, len(by_length), _SERIES_AT_ONCE):
        indices = by_length[start : start + _SERIES_AT_ONCE]
        valid = np.arange(lengths[indices[-1]])[:, None] < lengths[indices]
        y = np.zeros(valid.shape)
        y.T[valid.T] = histories.take(indices).flatten().to_numpy(zero_copy_only=False)
        with np.errstate(all="ignore"):
            results[indices] = _fit_and_forecast(y, valid, horizon, max_steps)

    scalars, forecasts = np.hsplit(results, [len(_RESULTS)])
    offsets = pa.array(np.arange(len(lengths) + 1) * horizon, pa.int32())
    *numeric_cols, converged = scalars.T
    columns = [
        *numeric_cols,
        converged == 1,
        pa.ListArray.from_arrays(offsets, forecasts.ravel()),
    ]
    return pa.StructArray.from_arrays(columns, [*_RESULTS, "forecasts"])
