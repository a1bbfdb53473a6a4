"""End-to-end random forest jobs that build features and train from the raw tables.

To apply a model that is already saved, use :mod:`footcast.plans.modelling` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, isnull

from footcast.columns import SERIES_KEY, SERIES_WEEK_KEY, TARGET, WEEK
from footcast.functions.nulls import present
from footcast.models import what_if
from footcast.models.comparison import FORECAST_COLUMN_BY_MODEL, build_holdout_forecasts
from footcast.models.forest import COMPACT_FOREST, DemandForest
from footcast.models.tuning import tune_forest
from footcast.operators import evaluation
from footcast.operators.holdout import split_by_time
from footcast.operators.weekly import build_weekly_inputs
from footcast.plans import modelling
from footcast.plans.features import read_context, materialize_features, weekly_features
from footcast.plans.workspace import Workspace
from footcast.schemas import DATE, DOUBLE, STRING, build_schema
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import materialize
from footcast.sources.tables import read_table, table_path

__all__ = [
    "batch_scoring",
    "best_model_per_series",
    "demand_scenarios",
    "evaluate_models",
    "forest_feature_importance",
    "forest_tuning",
    "next_week_forecast",
    "request_scoring",
    "top_landmark_forecasts",
    "train_demand_forest",
]


def prepare_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Workspace:
    """Store the feature table and a compact forest, and return where they are."""
    workspace = Workspace.at(spark, output_dir)
    weekly_features(spark, data_dir, workspace.root)
    modelling.train_model(
        spark, workspace.features, workspace.model, settings=COMPACT_FOREST
    )
    return workspace


def train_demand_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the full 400-tree forest, and return its holdout predictions."""
    workspace = Workspace.at(spark, output_dir)
    weekly_features(spark, data_dir, workspace.root)
    return modelling.train_model(spark, workspace.features, workspace.model)


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate persistence, forest and seasonal models on the same holdout and write reports."""
    workspace = prepare_model(spark, data_dir, output_dir)
    forecasts = modelling.evaluate_saved_model(
        spark, workspace.features, workspace.model, workspace.reports
    )
    return forecasts.select(
        *SERIES_WEEK_KEY, TARGET, *FORECAST_COLUMN_BY_MODEL.values()
    )


def batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved model's prediction for every row of the feature table as CSV."""
    workspace = prepare_model(spark, data_dir, output_dir)
    return modelling.score_features(
        spark, workspace.features, workspace.model, workspace.predictions
    )


def request_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and return a prediction or failure reason for each logged forecast request."""
    workspace = prepare_model(spark, data_dir, output_dir)
    request_path = table_path(data_dir, "score_requests")
    return modelling.score_requests(
        spark, workspace.features, workspace.model, request_path
    )


def _build_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_by_time(materialize_features(spark, data_dir))
    forecasts = build_holdout_forecasts(
        split, DemandForest.fit(split.train, COMPACT_FOREST)
    )
    return forecasts.select(
        *SERIES_WEEK_KEY, TARGET, *FORECAST_COLUMN_BY_MODEL.values()
    )


def top_landmark_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and all three forecasts for the five busiest landmark IDs, for plotting."""
    forecasts = materialize(_build_model_forecasts(spark, data_dir))
    return evaluation.get_top_landmark_forecasts(forecasts, FORECAST_COLUMN_BY_MODEL)


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate of the three models for each landmark."""
    return evaluation.best_model_per_series(
        _build_model_forecasts(spark, data_dir), FORECAST_COLUMN_BY_MODEL
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two depths and two leaf sizes on pre-holdout weeks and flag the best pair."""
    return tune_forest(materialize_features(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forest's 26 features by permutation importance on the holdout set."""
    split = split_by_time(materialize_features(spark, data_dir))
    return what_if.permutation_importance(
        DemandForest.fit(split.train, COMPACT_FOREST), split.test
    )


def _fit_on_all_weeks(
    spark: SparkSession, data_dir: str
) -> tuple[DemandForest, DataFrame]:
    """Fit a forest without a holdout; return it with all scorable rows, labelled or not."""
    visits = read_table(spark, data_dir, "visits")
    features = materialize(build_weekly_inputs(visits, read_context(spark, data_dir)))
    return DemandForest.fit(features.filter(present(TARGET)), COMPACT_FOREST), features


def demand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how a higher ticket price, rain or an extra event changes the next week's forecast.

    Observed visits are held fixed, so this does not measure the effect on the modified week.
    """
    return what_if.compute_scenario_effects(*_fit_on_all_weeks(spark, data_dir))


def forecast_table(spark: SparkSession, output_dir: str | None) -> UpsertTable:
    """Return the upsert table for :func:`next_week_forecast`, keyed by landmark and target week."""
    schema = build_schema(
        city=STRING,
        landmark_id=STRING,
        week_start=DATE,
        forecast_week=DATE,
        current_week_visit_count=DOUBLE,
        rolling_mean_4w=DOUBLE,
        predicted_next_week_visit_count=DOUBLE,
    )
    path = Workspace.at(spark, output_dir).forecasts
    return UpsertTable(spark, path, schema, keys=[*SERIES_KEY, "forecast_week"])


def next_week_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast one week ahead of each landmark's latest week and upsert into ``forecasts``.

    A rerun overwrites a landmark's forecast for the same week and preserves other weeks.
    """
    forest, features = _fit_on_all_weeks(spark, data_dir)
    latest_features = features.filter(isnull(TARGET)).withColumn(
        "forecast_week", date_add(WEEK, 7)
    )
    return forecast_table(spark, output_dir).upsert(forest.predict(latest_features))
