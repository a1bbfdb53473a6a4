"""Test the per-landmark seasonal ARMA model against a reference implementation of its recurrence."""

import numpy as np
import pyarrow as pa
import pytest

from footcast.columns import VISIT_COUNT, SERIES_KEY, SERIES_WEEK_KEY, TARGET
from footcast.models.arma_fit import fit_batch
from footcast.models.errors import ConvergenceError
from footcast.models.seasonal_arma import fit_coefficients, forecast_holdout
from footcast.operators.holdout import split_by_time
from footcast.plans import backtests
from footcast.plans.features_sql import LABELLED_WEEKS
from tests.support import assert_same_rows, monday, run_sql


def expected_next(y, prev_error, intercept, ar, seasonal_ar, ma):
    return (
        intercept
        + ar * y[-1]
        + seasonal_ar * y[-4]
        - ar * seasonal_ar * y[-5]
        + ma * prev_error
    )


def residuals(y, coefficients):
    errors = [0.0]
    for t in range(5, len(y)):
        errors.append(y[t] - expected_next(y[:t], errors[-1], *coefficients))
    return np.array(errors[1:])


def squared_error(y, coefficients):
    return (residuals(y, coefficients) ** 2).sum()


def fit(histories, horizon=3):
    return fit_batch(pa.array(histories, pa.list_(pa.float64())), horizon).to_pylist()


def simulate(coefficients, length):
    y, prev_error = [20.0] * 5, 0.0
    for shock in np.random.default_rng(5).normal(size=length):
        y.append(expected_next(y, prev_error, *coefficients) + shock)
        prev_error = shock
    return y


def training_targets(data_dir):
    train = run_sql(
        data_dir, f"FROM ({LABELLED_WEEKS}) WHERE age > 12 ORDER BY week_start"
    )
    return {
        key: y.to_numpy(float)
        for key, y in train.to_pandas().groupby(list(SERIES_KEY))[TARGET]
    }


def test_recovers_true_coefficients_and_forecasts_recursively():
    true_coefficients = [7.0, 0.5, 0.3, 0.4]
    y = simulate(true_coefficients, 5000)
    (result,) = fit([y], horizon=7)
    fitted_coefficients = [result[name] for name in "casm"]
    assert fitted_coefficients == pytest.approx(true_coefficients, rel=0.1)

    last_residual = residuals(y, fitted_coefficients)[-1]
    for step in range(7):
        y.append(expected_next(y, 0 if step else last_residual, *fitted_coefficients))
    assert result["forecasts"] == pytest.approx(y[-7:])


def test_degenerate_series_do_not_affect_others_in_batch():
    typical_series = simulate([7.0, 0.5, 0.3, 0.4], 40)
    linear = list(map(float, range(200)))
    alternating = [1.0, 2.0] * 8
    unfittable = [None, [], [1.0] * 5, [1e300, -1e300, 3e299] * 5, [np.nan] * 12]
    results = fit([typical_series, [4.0] * 12, linear, alternating, *unfittable])

    assert results[0]["forecasts"] == pytest.approx(
        fit([typical_series])[0]["forecasts"]
    )
    for result, expected in zip(results[1:], [[4, 4, 4], [200, 201, 202], [1, 2, 1]]):
        assert result["forecasts"] == pytest.approx(expected)
    assert not any(np.isfinite(result["sse"]) for result in results[4:])


def test_coefficients_are_local_minima_no_worse_than_ar1(spark, data_dir):
    series = {key: y for key, y in training_targets(data_dir).items() if len(y) >= 12}
    rows = backtests.seasonal_arma_coefficients(spark, data_dir).collect()
    assert len(rows) == len(series)
    for city, landmark_id, train_rows, *coefficients, sse in rows:
        y = series[city, landmark_id]
        assert train_rows == len(y)
        assert abs(coefficients[3]) <= 0.99
        assert sse == pytest.approx(squared_error(y, coefficients), rel=1e-6)

        design_matrix = np.column_stack([np.ones(len(y) - 5), y[4:-1]])
        ar1_coefficients = [*np.linalg.lstsq(design_matrix, y[5:])[0], 0, 0]
        perturbed = [
            params
            for params in coefficients + np.vstack([np.eye(4), -np.eye(4)]) / 1000
        ]
        candidates = [
            ar1_coefficients,
            *[params for params in perturbed if abs(params[3]) <= 0.99],
        ]
        assert (
            sse
            <= min(squared_error(y, candidate) for candidate in candidates) * 1.001
            + 1e-6
        )


def test_long_series_are_fitted_and_beat_last_target_baseline(spark, sample_dir):
    series = training_targets(sample_dir)
    forecasts = backtests.seasonal_arma_forecast(spark, sample_dir)
    holdout_sql = f"""
        SELECT city, landmark_id, week_start, {TARGET}::DOUBLE AS {TARGET},
               count(*) FILTER (age > 12) OVER site AS train_rows,
               row_number() OVER (site ORDER BY week_start) - train_rows AS step
        FROM ({LABELLED_WEEKS}) WINDOW site AS (PARTITION BY city, landmark_id) QUALIFY age <= 12
    """
    assert_same_rows(
        forecasts.drop("method", "forecast"), run_sql(sample_dir, holdout_sql)
    )

    pdf = forecasts.where("train_rows >= 52").toPandas()
    last_targets = [series[key][-1] for key in zip(pdf.city, pdf.landmark_id)]
    assert (pdf.method == "sarimax").mean() >= 0.9
    assert (pdf[TARGET] - pdf.forecast).abs().mean() < (
        pdf[TARGET] - last_targets
    ).abs().mean()


def test_fallbacks_are_labelled_and_holdout_targets_do_not_leak(spark):
    histories = {
        "new": [],
        "short": [3.0] * 10 + [9.0],
        "steady": [4.0] * 12,
        "explosive": [2.0**power for power in range(14)],
    }
    rows = [
        ("Avon", name, monday(week), 6.0, target)
        for name, history in histories.items()
        for week, target in enumerate([*history, 1e6, 1e6], -len(history))
    ]
    split = split_by_time(
        spark.createDataFrame(rows, [*SERIES_WEEK_KEY, VISIT_COUNT, TARGET]), 2
    )
    expected = [
        ("new", "persistence", 6.0),
        ("short", "last_target", 9.0),
        ("steady", "sarimax", 4.0),
        ("explosive", "last_target", 8192.0),
    ]
    forecasts = forecast_holdout(split).select("landmark_id", "method", "forecast")
    assert_same_rows(forecasts, expected * 2)


def test_unconverged_fit_is_flagged_and_not_used_for_forecasts(spark, sample_dir):
    targets = enumerate(simulate([7.0, 0.5, 0.3, 0.4], 60))
    rows = [
        ("Avon", "mill", monday(week), 6.0, float(target)) for week, target in targets
    ]
    split = split_by_time(
        spark.createDataFrame(rows, [*SERIES_WEEK_KEY, VISIT_COUNT, TARGET]), 2
    )
    assert fit_coefficients(split.train).first().is_settled
    assert not fit_coefficients(split.train, max_steps=1).first().is_settled
    assert forecast_holdout(split, max_steps=1).first().method == "last_target"
    with pytest.raises(ConvergenceError):
        backtests.seasonal_arma_coefficients(spark, sample_dir, max_steps=1)
