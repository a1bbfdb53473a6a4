"""The weekly feature table and the views it is made of."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, raise_error, when

from footcast.columns import SERIES_WEEK_KEY, TARGET
from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.models.encoding import one_hot_encode
from footcast.operators import weekly
from footcast.operators.calendars import build_daily_calendar
from footcast.operators.changes import flag_readings
from footcast.operators.holdout import HOLDOUT_WEEKS, split_by_time
from footcast.operators.requests import look_up_history
from footcast.plans.ingest import load_raw_csv_tables
from footcast.sources.defaults import read_holidays
from footcast.sources.storage import is_complete, materialize, create_scratch_folder
from footcast.sources.tables import (
    read_catalogue,
    read_table,
    read_tables,
    table_path,
    write_table,
)

__all__ = [
    "calendar_features",
    "csv_to_weekly_features",
    "encoded_features",
    "gap_filled_lag_features",
    "lag_rolling_features",
    "request_lookup",
    "time_split",
    "weather_flags",
    "weekly_city_context",
    "weekly_features",
    "weekly_visits",
]

logger = logging.getLogger(__name__)

FEATURE_TABLE = "weekly_features"


def read_context(
    spark: SparkSession, data_dir: str, holiday_dir: str | None = None
) -> weekly.FeatureContext:
    """Read the catalogue, weather, event and holiday tables used to enrich visits with features."""
    holidays = read_holidays(spark, holiday_dir or data_dir)
    weather, events = read_tables(spark, data_dir, "weather_daily", "city_events")
    return weekly.FeatureContext(
        read_catalogue(spark, data_dir), weather, events, holidays
    )


def with_feature_checks(features: DataFrame) -> DataFrame:
    """Add checks that fail the write on a null target or first lag, or a negative rolling std."""
    is_valid = (
        isnotnull(TARGET) & isnotnull("visits_last_week") & (col("rolling_std_4w") >= 0)
    )
    error_message = concat_ws(" ", lit("unsound feature row:"), *SERIES_WEEK_KEY)
    target = when(is_valid, col(TARGET)).otherwise(raise_error(error_message))
    return features.withColumn(TARGET, target)


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "visits")
    return weekly.feature_table(visits, read_context(spark, data_dir))


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table in scratch space, for a job that reads it several times."""
    return materialize(_build_features(spark, data_dir))


def materialize_labelled_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table's counts and targets in scratch space; needs no table but the visits."""
    return materialize(
        weekly.build_labelled_weeks(read_table(spark, data_dir, "visits"))
    )


def _write_features(features: DataFrame, output_dir: str) -> DataFrame:
    path = table_path(output_dir, FEATURE_TABLE)
    validated_df = with_feature_checks(features)
    if is_complete(features.sparkSession, path):
        # Build and validate the new table before overwriting, so a failure keeps the old one.
        validated_df = materialize(validated_df)
    written_df = write_table(validated_df, path)
    logger.info("Stored %d feature rows at %s", written_df.count(), path)
    return written_df


def weekly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table, one row per landmark and week, and log its row count."""
    return _write_features(
        _build_features(spark, data_dir), output_dir or create_scratch_folder(spark)
    )


def csv_to_weekly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``raw_csv_lines`` into stored tables, then store the feature table built from those."""
    output_dir = output_dir or create_scratch_folder(spark)
    load_raw_csv_tables(spark, data_dir, output_dir)
    context = read_context(spark, output_dir, holiday_dir=data_dir)
    features = weekly.feature_table(read_table(spark, output_dir, "visits"), context)
    return _write_features(features, output_dir)


def weekly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by landmark and week, including weeks dropped from the feature table."""
    return weekly.summarise_weekly_visits(read_table(spark, data_dir, "visits"))


def weekly_city_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather and events by city and week, including weeks with no visits."""
    return weekly.build_weekly_context(
        *read_tables(spark, data_dir, "weather_daily", "city_events")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension spanning the visit log, with week, season and holiday attributes."""
    return build_daily_calendar(
        read_table(spark, data_dir, "visits"), read_holidays(spark, data_dir)
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features and the target per landmark-week, skipping weeks with no visits."""
    return weekly.with_lags(
        weekly.count_weekly_visits(read_table(spark, data_dir, "visits"))
    )


def gap_filled_lag_features(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compute lag features and the target per landmark-week, zero-filling weeks with no visits."""
    visits = read_table(spark, data_dir, "visits").filter(span.holds("visit_timestamp"))
    return weekly.with_lags(weekly.fill_empty_weeks(weekly.count_weekly_visits(visits)))


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather feed and add rainy, hot and cold flags to each reading."""
    return flag_readings(
        read_table(spark, data_dir, "weather_feed").drop("received_at").distinct()
    )


def time_split(
    spark: SparkSession, data_dir: str, holdout_weeks: int = HOLDOUT_WEEKS
) -> DataFrame:
    """Assign each labelled landmark-week to the train or test set using a global cutoff date."""
    split = split_by_time(materialize_labelled_weeks(spark, data_dir), holdout_weeks)
    return split.marked.select(
        *SERIES_WEEK_KEY,
        col(TARGET).cast("double"),
        lit(split.cutoff).alias("cutoff"),
        when(col("is_train"), "train").otherwise("test").alias("split"),
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's one-hot and numeric features, fitting the encoding on training weeks."""
    return one_hot_encode(
        split_by_time(materialize_features(spark, data_dir), need_training=False)
    )


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each forecast request's history, or the reason it has none; no model is required."""
    requests, visits = read_tables(spark, data_dir, "score_requests", "visits")
    return look_up_history(requests, materialize(weekly.count_weekly_visits(visits)))
