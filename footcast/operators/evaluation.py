"""Forecast evaluation: error breakdowns, backtests, prediction intervals and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    isnull,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    try_divide,
    try_element_at,
    when,
)

from footcast.columns import (
    VISIT_COUNT,
    NUMERIC_INPUTS,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    TARGET,
    WEEK,
)
from footcast.functions.arithmetic import has_multiple_values
from footcast.functions.errors import error_metric_aggregates
from footcast.operators.holdout import HOLDOUT_WEEKS, TimeSplit, get_latest_weeks
from footcast.operators.levels import LOCATION_LEVELS, aggregate_by_level
from footcast.operators.ordering import compute_order_statistics

# Maps each model name to its forecast column.
ForecastColumns = dict[str, str]
BASELINE_FORECASTS = {"baseline": VISIT_COUNT, "rolling_mean": "rolling_mean_4w"}


def _unpivot_forecasts(
    df: DataFrame, forecasts: ForecastColumns, keys: Sequence[str]
) -> DataFrame:
    columns = [
        col(column).cast("double").alias(model) for model, column in forecasts.items()
    ]
    return df.unpivot([*keys, TARGET], columns, "model", "forecast")


def _metric_aggregates() -> list[Column]:
    return [count("*").alias("test_rows"), *error_metric_aggregates(TARGET, "forecast")]


def compute_error_metrics(
    df: DataFrame, forecasts: ForecastColumns, *keys: str
) -> DataFrame:
    """Compute the row count and error metrics per model and key."""
    return (
        _unpivot_forecasts(df, forecasts, keys)
        .groupBy("model", *keys)
        .agg(*_metric_aggregates())
    )


def compute_error_breakdown(df: DataFrame, forecasts: ForecastColumns) -> DataFrame:
    """Compute each model's error metrics at each ``level``: overall, city and landmark."""
    levels = {level: ("model", *keys) for level, keys in LOCATION_LEVELS.items()}
    metrics = aggregate_by_level(
        _unpivot_forecasts(df, forecasts, SERIES_KEY), levels, *_metric_aggregates()
    )
    return metrics.select("model", *metrics.drop("model").columns)


def best_model_per_series(df: DataFrame, forecasts: ForecastColumns) -> DataFrame:
    """Compute metrics per landmark and flag the best model by MAE, then RMSE, then input order."""
    metrics = compute_error_metrics(df, forecasts, *SERIES_KEY)
    model_order = array_position(lit(list(forecasts)), col("model"))
    rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("mae", "rmse", model_order)
    )
    return metrics.select(
        *SERIES_KEY, *metrics.drop(*SERIES_KEY).columns, (rank == 1).alias("is_best")
    )


def get_top_landmark_forecasts(
    df: DataFrame, forecasts: ForecastColumns, top_n: int = 5
) -> DataFrame:
    """Return actuals and forecasts for the ``top_n`` landmark ids by total visits across cities."""
    order_by = [desc("holdout_total"), "landmark_id"]
    top_landmarks = (
        df.groupBy("landmark_id")
        .agg(F.sum(TARGET).alias("holdout_total"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("landmark_rank", row_number().over(Window.orderBy(*order_by)))
    )
    return df.join(broadcast(top_landmarks), "landmark_id").select(
        *SERIES_WEEK_KEY, "landmark_rank", "holdout_total", TARGET, *forecasts.values()
    )


def rolling_origin_backtest(
    df: DataFrame, num_folds: int = 4, fold_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Compute baseline error metrics per city on successive holdouts; fold 1 is the latest.

    A third model, ``history_mean``, forecasts the landmark's mean target before the fold. All
    folds are computed with a single window.
    """
    weeks = get_latest_weeks(df, num_folds * fold_weeks)
    cutoffs = [
        min(weeks[start : start + fold_weeks])
        for start in range(0, len(weeks), fold_weeks)
    ]
    fold = sum(((col(WEEK) < cutoff).cast("int") for cutoff in cutoffs), lit(1))
    history_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(desc("fold"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    test_df = (
        df.withColumn("fold", fold)
        .withColumn(
            "history_mean", coalesce(avg(TARGET).over(history_window), VISIT_COUNT)
        )
        .filter(col("fold") <= len(cutoffs))
    )
    metrics = compute_error_metrics(
        test_df, {**BASELINE_FORECASTS, "history_mean": "history_mean"}, "fold", "city"
    )
    cutoff = try_element_at(lit(cutoffs).cast("array<date>"), col("fold"))
    keys = ("fold", "model", "city")
    return metrics.select(*keys, cutoff.alias("cutoff"), *metrics.drop(*keys).columns)


def compute_persistence_intervals(
    split: TimeSplit, tail_percent: int = 10, min_series_rows: int = 20
) -> DataFrame:
    """Compute prediction intervals for the holdout persistence forecasts.

    Bounds use exact percentiles of the training residuals, excluding ``tail_percent`` in each tail.
    A landmark with fewer than ``min_series_rows`` training rows falls back to the pooled residuals
    of all landmarks.
    """
    rank_fns = {
        "lower": lambda size: ceil(size * tail_percent / 100),
        "upper": lambda size: ceil(size * (100 - tail_percent) / 100),
    }
    residuals = split.marked.withColumn(
        "error", (col(TARGET) - col(VISIT_COUNT)).cast("long")
    )
    pooled_quantiles = compute_order_statistics(
        residuals.filter("is_train"), "error", rank_fns
    ).first()
    if pooled_quantiles["lower"] is None:
        raise ValueError("prediction intervals need at least one training row")

    series_quantiles = (
        residuals.filter("is_train")
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list("error")).alias("errors"))
        .filter(F.size("errors") >= min_series_rows)
        .select(
            *SERIES_KEY,
            *[
                element_at("errors", rank_fn(F.size("errors")).cast("int")).alias(side)
                for side, rank_fn in rank_fns.items()
            ],
        )
    )
    forecast = col(VISIT_COUNT).cast("double")
    offsets = {
        f"{side}_bound": coalesce(side, lit(pooled_quantiles[side]))
        for side in rank_fns
    }
    bounds = [
        greatest(forecast + offset, lit(0)).alias(name)
        for name, offset in offsets.items()
    ]
    return (
        split.test.join(series_quantiles, list(SERIES_KEY), "left")
        .select(
            *SERIES_WEEK_KEY,
            col(TARGET).cast("double"),
            forecast.alias("forecast"),
            *bounds,
            when(isnull("lower"), "pooled").otherwise("series").alias("basis"),
        )
        .withColumn(
            "covered", col(TARGET).between(col("lower_bound"), col("upper_bound"))
        )
    )


def compute_feature_drift(
    split: TimeSplit, features: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Compute each feature's train-to-holdout mean shift, in training standard deviations."""
    feature_values = split.marked.unpivot(
        "is_train", list(features), "feature", "value"
    )
    is_train = col("is_train")
    value = col("value")
    train_value = when(is_train, value)
    test_value = when(~is_train, value)
    shift = try_divide(avg(test_value) - avg(train_value), stddev_samp(train_value))
    return feature_values.groupBy("feature").agg(
        count_if(is_train & value.isNull()).alias("train_nulls"),
        count_if(~is_train & value.isNull()).alias("test_nulls"),
        avg(train_value).alias("train_mean"),
        avg(test_value).alias("test_mean"),
        stddev_samp(train_value).alias("train_std"),
        when(has_multiple_values(train_value), shift).alias("standardized_shift"),
    )
