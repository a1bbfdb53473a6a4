"""Baseline, linear and per-landmark forecasts, and evaluations that need no random forest."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from footcast.columns import PREDICTION, SERIES_WEEK_KEY, TARGET
from footcast.models import seasonal_arma
from footcast.models.arma_fit import MAX_STEPS
from footcast.models.errors import ConvergenceError
from footcast.models.linear import RidgeModel
from footcast.models.smoothing import smoothing_forecast
from footcast.operators import evaluation
from footcast.operators.holdout import TimeSplit, split_by_time
from footcast.operators.weekly import count_weekly_visits
from footcast.plans.features import materialize_features, materialize_labelled_weeks
from footcast.schemas import DOUBLE, STRING, build_schema
from footcast.sources.storage import materialize
from footcast.sources.tables import read_table, create_small_dataframe

__all__ = [
    "baseline_metric_breakdowns",
    "exponential_smoothing_forecast",
    "feature_drift",
    "forecast_intervals",
    "linear_demand_model",
    "linear_model_weights",
    "rolling_origin_backtest",
    "seasonal_arma_coefficients",
    "seasonal_arma_forecast",
]


def _split_labelled_weeks(spark: SparkSession, data_dir: str) -> TimeSplit:
    return split_by_time(
        materialize_labelled_weeks(spark, data_dir), need_training=False
    )


def baseline_metric_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute persistence and rolling-mean baseline errors by landmark, city and overall."""
    holdout = _split_labelled_weeks(spark, data_dir).test
    return evaluation.compute_error_breakdown(holdout, evaluation.BASELINE_FORECASTS)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baselines on four rolling-origin folds to check if their ranking is stable."""
    return evaluation.rolling_origin_backtest(
        materialize_labelled_weeks(spark, data_dir)
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval and coverage flag per holdout persistence forecast."""
    return evaluation.compute_persistence_intervals(
        _split_labelled_weeks(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and holdout sets."""
    features = materialize_features(spark, data_dir)
    return evaluation.compute_feature_drift(
        split_by_time(features, need_training=False)
    )


def seasonal_arma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with per-landmark seasonal ARMA, or a fallback named in ``method``."""
    return seasonal_arma.forecast_holdout(
        _split_labelled_weeks(spark, data_dir)
    ).select(
        *SERIES_WEEK_KEY,
        col(TARGET).cast("double"),
        "train_rows",
        "step",
        "method",
        "forecast",
    )


def seasonal_arma_coefficients(
    spark: SparkSession,
    data_dir: str,
    max_steps: int = MAX_STEPS,
    max_unsettled: float = 0.05,
) -> DataFrame:
    """Return the coefficients and squared error of each landmark's seasonal ARMA model.

    Raises ``ConvergenceError`` if the fraction of fits that have not converged after ``max_steps``
    exceeds ``max_unsettled``. Use ``seasonal_arma.fit_coefficients`` to identify those fits.
    """
    train = _split_labelled_weeks(spark, data_dir).train
    fits = materialize(seasonal_arma.fit_coefficients(train, max_steps))
    total, unconverged = fits.agg(count("*"), count_if(~col("is_settled"))).first()
    if unconverged > max_unsettled * total:
        raise ConvergenceError(
            f"{unconverged} of {total} fits need more than {max_steps} steps"
        )
    return fits.drop("is_settled")


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each landmark's next-week visits with simple exponential smoothing."""
    return smoothing_forecast(
        count_weekly_visits(read_table(spark, data_dir, "visits"))
    )


def linear_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a single ridge regression trained on all landmarks."""
    split = split_by_time(materialize_features(spark, data_dir))
    return (
        RidgeModel.fit(split.train)
        .predict(split.test)
        .select(*SERIES_WEEK_KEY, TARGET, PREDICTION)
    )


def linear_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge weights, in visits per standard deviation of each feature."""
    model = RidgeModel.fit(split_by_time(materialize_features(spark, data_dir)).train)
    rows = [
        (*astuple(feature_stats), weight)
        for feature_stats, weight in model.weights.items()
    ]
    schema = build_schema(
        feature=STRING, train_mean=DOUBLE, train_std=DOUBLE, weight=DOUBLE
    )
    return create_small_dataframe(
        spark, [("intercept", None, None, model.intercept), *rows], schema
    )
