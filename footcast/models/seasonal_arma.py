"""Per-landmark seasonal ARMA models, with labeled fallback forecasts when fitting fails.

Each landmark's training targets are collected into one array, with at most one value per calendar
week. Spark distributes the landmarks across the cluster, and each task fits them in batches.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    isnull,
    row_number,
    sort_array,
    struct,
    when,
)

from footcast.columns import VISIT_COUNT, SERIES_KEY, TARGET, WEEK
from footcast.functions.nulls import null_to_zero
from footcast.models import arma_fit
from footcast.operators.holdout import TimeSplit
from footcast.operators.weekly import series_window

# Pickle the fitting code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(arma_fit)

MIN_TRAIN_ROWS = 12
# Reject a fit as unstable if deviations grow by more than this factor per time step.
MAX_GROWTH = 1.05
_FIT_TYPE = (
    "c double, a double, s double, m double, sse double, is_settled boolean,"
    " forecasts array<double>"
)


def _collect_histories(train: DataFrame) -> DataFrame:
    observations = collect_list(struct(WEEK, col(TARGET).cast("double").alias("value")))
    return train.groupBy(*SERIES_KEY).agg(
        count("*").alias("train_rows"),
        sort_array(observations)["value"].alias("history"),
    )


def _fit_history(history: Column, horizon: int, max_steps: int) -> Column:
    @arrow_udf(_FIT_TYPE)
    def fit_seasonal_arma(histories: pa.Array) -> pa.Array:
        return arma_fit.fit_batch(histories, horizon, max_steps)

    return fit_seasonal_arma(history)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def fit_coefficients(
    train: DataFrame, max_steps: int = arma_fit.MAX_STEPS
) -> DataFrame:
    """Return the fitted coefficients and SSE for each landmark with enough training rows.

    ``is_settled`` is false if the fit did not converge within ``max_steps``.
    """
    return (
        _collect_histories(train)
        .filter(col("train_rows") >= MIN_TRAIN_ROWS)
        .withColumn("fit", _fit_history(col("history"), 0, max_steps))
        .select(*SERIES_KEY, "train_rows", "fit.*")
        .drop("forecasts")
    )


def forecast_holdout(
    split: TimeSplit, max_steps: int = arma_fit.MAX_STEPS
) -> DataFrame:
    """Forecast each landmark's entire holdout period from the end of its training data.

    Adds ``train_rows``, the forecast ``step``, the ``forecast`` and the ``method`` used:

    * ``sarimax``: the fitted model;
    * ``last_target``: the last training target, given too few rows or a failed or unconverged fit;
    * ``persistence``: the row's visit count, given no training rows or no finite forecast.
    """
    history = when(col("train_rows") >= MIN_TRAIN_ROWS, col("history"))
    fit = col("fit")
    is_valid_fit = (
        fit["is_settled"]
        & _is_finite(fit["sse"])
        & (F.abs(fit["a"]) <= MAX_GROWTH)
        & (F.abs(fit["s"]) <= MAX_GROWTH**arma_fit.PERIOD)
    )
    forecasts_df = (
        _collect_histories(split.train)
        .withColumn("fit", _fit_history(history, split.holdout_weeks, max_steps))
        .select(
            *SERIES_KEY,
            "train_rows",
            element_at("history", -1).alias("_last_target"),
            when(is_valid_fit, fit["forecasts"]).alias("_path"),
        )
    )
    model_forecast = element_at("_path", col("step"))
    method = (
        when(_is_finite(model_forecast), "sarimax")
        .when(isnull("_path") & _is_finite(col("_last_target")), "last_target")
        .otherwise("persistence")
    )
    forecast = (
        when(method == "sarimax", model_forecast)
        .when(method == "last_target", col("_last_target"))
        .otherwise(col(VISIT_COUNT))
    )
    return (
        split.test.withColumn("step", row_number().over(series_window()))
        .join(forecasts_df, list(SERIES_KEY), "left")
        .select(
            *split.rows.columns,
            null_to_zero("train_rows").alias("train_rows"),
            "step",
            method.alias("method"),
            forecast.alias("forecast"),
        )
    )
