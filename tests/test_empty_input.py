"""Test that jobs without an exact result return no rows or a training error on empty input."""

import pytest

from footcast.plans import backtests, estimates, forecasts, full_run, samples
from tests.support import write_data_dir


def list_jobs(*modules):
    return [getattr(module, name) for module in modules for name in module.__all__]


@pytest.mark.parametrize(
    "job",
    [
        *list_jobs(estimates, samples),
        backtests.seasonal_arma_coefficients,
        backtests.seasonal_arma_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [*list_jobs(forecasts, full_run), backtests.linear_demand_model]
)
def test_training_raises_on_empty_input(spark, tmp_path, job):
    with pytest.raises(ValueError, match="train"):
        job(spark, write_data_dir(tmp_path))
