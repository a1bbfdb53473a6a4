"""Training, evaluating and applying the forest, from a stored feature table to stored outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_date

from footcast.columns import PREDICTION, SERIES_KEY, SERIES_WEEK_KEY, TARGET, WEEK
from footcast.functions.errors import ERROR_METRICS, error_metric_aggregates
from footcast.models.comparison import FORECAST_COLUMN_BY_MODEL, build_holdout_forecasts
from footcast.models.forest import DemandForest, ForestSettings
from footcast.models.store import TrainedModel, load_model, model_metadata, save_model
from footcast.operators.evaluation import (
    get_top_landmark_forecasts,
    compute_error_metrics,
)
from footcast.operators.holdout import HOLDOUT_WEEKS, split_by_time
from footcast.operators.requests import build_responses, filter_requested_rows
from footcast.schemas import DOUBLE, LONG, STRING, TABLES, build_schema
from footcast.session import run_concurrently
from footcast.sources.csv_files import read_csv, write_csv
from footcast.sources.feature_store import read_features
from footcast.sources.storage import (
    join_path,
    materialize,
    read_json,
    require_no_path_overlap,
    write_json,
)
from footcast.sources.tables import create_small_dataframe

__all__ = [
    "evaluate_saved_model",
    "latest_metrics",
    "score_features",
    "score_requests",
    "train_model",
]

logger = logging.getLogger(__name__)

SUMMARY_FILE = "metrics_summary.json"
_METRICS = build_schema(
    model=STRING,
    cutoff=STRING,
    train_rows=LONG,
    test_rows=LONG,
    **dict.fromkeys(ERROR_METRICS, DOUBLE),
)


def train_model(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    holdout_weeks: int = HOLDOUT_WEEKS,
    seed: int = 42,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the forest on the weeks before the holdout and save it with its holdout metrics.

    The evaluated model is saved without refitting. Returns its holdout predictions.
    """
    split = split_by_time(read_features(spark, feature_path), holdout_weeks)
    forest = DemandForest.fit(split.train, settings, seed)
    predictions = materialize(
        forest.predict(split.test).select(*SERIES_WEEK_KEY, TARGET, PREDICTION)
    )
    test_rows, *metric_values = predictions.agg(
        count("*"), *error_metric_aggregates(TARGET, PREDICTION)
    ).first()
    model = TrainedModel(
        forest, split.cutoff, test_rows, dict(zip(ERROR_METRICS, metric_values))
    )
    save_model(spark, model, model_path)
    logger.info(
        "Saved the model at %s with holdout errors %s",
        model_path,
        model.holdout_metrics,
    )
    return predictions.select(
        *SERIES_WEEK_KEY,
        lit(split.cutoff).alias("split_cutoff"),
        lit(forest.encoder.train_rows).cast("long").alias("train_rows"),
        TARGET,
        PREDICTION,
    )


def evaluate_saved_model(
    spark: SparkSession,
    feature_path: str,
    model_path: str,
    report_dir: str,
    holdout_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Compare the saved forest with the persistence and seasonal models, and write the reports.

    The JSON summary is cleared first and written last, so it acts as a completion marker for the
    CSV reports. Returns the holdout rows with their three forecasts.
    """
    split = split_by_time(read_features(spark, feature_path), holdout_weeks)
    model = load_model(spark, model_path)
    if split.cutoff < model.cutoff:
        raise ValueError(
            f"a holdout from {split.cutoff} overlaps the training weeks before {model.cutoff}"
        )
    forecasts = materialize(build_holdout_forecasts(split, model.forest))
    reports = {
        "predictions_test.csv": forecasts,
        "metrics_by_city.csv": compute_error_metrics(
            forecasts, FORECAST_COLUMN_BY_MODEL, "city"
        ),
        "metrics_by_landmark.csv": compute_error_metrics(
            forecasts, FORECAST_COLUMN_BY_MODEL, *SERIES_KEY
        ),
        "top_landmark_forecasts.csv": get_top_landmark_forecasts(
            forecasts, FORECAST_COLUMN_BY_MODEL
        ),
    }
    write_json(spark, join_path(report_dir, SUMMARY_FILE), {})
    write_tasks = [
        partial(write_csv, df, join_path(report_dir, name))
        for name, df in reports.items()
    ]
    overall_metrics, train_rows, *_ = run_concurrently(
        spark,
        [
            compute_error_metrics(forecasts, FORECAST_COLUMN_BY_MODEL).collect,
            split.train.count,
            *write_tasks,
        ],
    )
    summary = {
        "cutoff": split.cutoff.isoformat(),
        "train_rows": train_rows,
        "test_rows": overall_metrics[0]["test_rows"],
        **{
            row["model"]: {name: row[name] for name in ERROR_METRICS}
            for row in sorted(overall_metrics)
        },
    }
    write_json(spark, join_path(report_dir, SUMMARY_FILE), summary)
    logger.info("Wrote the reports to %s: %s", report_dir, summary)
    return forecasts


def read_summary(spark: SparkSession, report_dir: str) -> dict:
    """Read the latest evaluation summary, or return an empty dict if none has completed."""
    return read_json(spark, join_path(report_dir, SUMMARY_FILE))


def latest_metrics(spark: SparkSession, report_dir: str, model_path: str) -> DataFrame:
    """Return one row of error metrics per model from the saved evaluation summary.

    Falls back to the saved model's holdout metrics, or an empty DataFrame if neither exists.
    """
    metadata = read_summary(spark, report_dir)
    if metadata:
        metrics_by_model = {
            model: metadata[model] for model in FORECAST_COLUMN_BY_MODEL
        }
    elif metadata := model_metadata(spark, model_path):
        metrics_by_model = {"random_forest": metadata["holdout_metrics"]}
    else:
        logger.warning(
            "Metrics are unavailable: nothing at %s or %s", report_dir, model_path
        )
        metrics_by_model = {}
    split_info = [metadata.get(name) for name in ("cutoff", "train_rows", "test_rows")]
    rows = [
        (model, *split_info, *map(metrics.get, ERROR_METRICS))
        for model, metrics in metrics_by_model.items()
    ]
    return create_small_dataframe(spark, rows, _METRICS).withColumn(
        "cutoff", to_date("cutoff")
    )


def score_features(
    spark: SparkSession, feature_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score every feature row, overwrite the CSV at ``output_path`` and return its contents."""
    require_no_path_overlap(spark, output_path, feature_path, model_path)
    scored = load_model(spark, model_path).forest.predict(
        read_features(spark, feature_path)
    )
    predictions = scored.select(WEEK, *SERIES_KEY, TARGET, PREDICTION)
    write_csv(predictions, output_path)
    # Empty strings read back from CSV as null. Feature keys are never null, so restore them to "".
    return read_csv(spark, output_path, predictions.schema).fillna("", SERIES_KEY)


def score_requests(
    spark: SparkSession, feature_path: str, model_path: str, request_path: str
) -> DataFrame:
    """Build responses for a table of requests, scoring each requested feature row only once."""
    forest = load_model(spark, model_path).forest
    requests = spark.read.schema(TABLES["score_requests"]).parquet(request_path)
    requested_features = materialize(
        filter_requested_rows(read_features(spark, feature_path), requests)
    )
    return build_responses(requests, forest.predict(requested_features), "request_id")
