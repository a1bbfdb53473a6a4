"""Weekly demand time series per landmark, with context and lag features.

Visits are aggregated to landmark-weeks before any other transformation. Each series then has at
most one row per calendar week regardless of visit volume, which keeps window partitions small and
balanced.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    month,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    weekofyear,
    when,
)

from footcast.columns import (
    CITY_DAY_KEY,
    CITY_WEEK_KEY,
    VISIT_COUNT,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    TARGET,
    WEEK,
)
from footcast.functions.dates import date_sequence, is_weekend, season, week_start
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.calendars import with_holiday_flag
from footcast.operators.joins import skew_aware_join, prevent_column_pruning
from footcast.schemas import WEEKLY_FEATURES

ROLLING_ROWS = 4
MIN_HISTORY_ROWS = 2
# Visit columns required by the weekly summary.
SUMMARISED = (
    *SERIES_KEY,
    "visit_timestamp",
    "is_returning_user",
    "session_duration_sec",
    "party_size",
)


class FeatureContext(NamedTuple):
    """Lookup tables used with the visits to build features. Catalogue keys must be unique."""

    catalogue: DataFrame
    weather: DataFrame
    events: DataFrame
    holidays: DataFrame


def series_window() -> WindowSpec:
    """Return a window partitioned by landmark and ordered by week."""
    return Window.partitionBy(*SERIES_KEY).orderBy(WEEK)


def _group_by_landmark_week(visits: DataFrame) -> GroupedData:
    valid_visits = visits.filter(present(*SERIES_KEY, "visit_timestamp"))
    return valid_visits.groupBy(*SERIES_KEY, week_start("visit_timestamp").alias(WEEK))


def count_weekly_visits(visits: DataFrame) -> DataFrame:
    """Count visit rows per landmark and week (starting Monday). Weeks with no visits are omitted."""
    return _group_by_landmark_week(visits).agg(count("*").alias(VISIT_COUNT))


def _columns_to_average() -> dict[str, Column]:
    return {
        "is_weekend_ratio": is_weekend("visit_timestamp").cast("int"),
        "returning_user_ratio": col("is_returning_user").cast("int"),
        "avg_session_duration_sec": col("session_duration_sec"),
        "avg_party_size": col("party_size"),
    }


def summarise_weekly_visits(visits: DataFrame) -> DataFrame:
    """Compute weekly visit counts, weekend and returning ratios, mean duration and mean party size.

    Supports both batch and streaming DataFrames.
    """
    means = [avg(expr).alias(name) for name, expr in _columns_to_average().items()]
    return _group_by_landmark_week(visits).agg(count("*").alias(VISIT_COUNT), *means)


def weekly_totals(visits: DataFrame, weight: int = 1) -> DataFrame:
    """Compute the sums and counts for the weekly summary. Unlike means, these are additive.

    A ``weight`` of -1 negates the totals, so merging them retracts the visits.
    """
    totals = [(weight * count("*")).alias(VISIT_COUNT)]
    for name, expr in _columns_to_average().items():
        totals.append((weight * null_to_zero(F.sum(expr))).alias(f"{name}_sum"))
        totals.append((weight * count(expr)).alias(f"{name}_count"))
    return _group_by_landmark_week(visits).agg(*totals)


def merge_weekly_totals(totals: DataFrame) -> DataFrame:
    """Sum :func:`weekly_totals` per landmark and week, dropping weeks with no remaining visits."""
    sums = [F.sum(name).alias(name) for name in totals.drop(*SERIES_WEEK_KEY).columns]
    return totals.groupBy(*SERIES_WEEK_KEY).agg(*sums).filter(col(VISIT_COUNT) > 0)


def summarise_totals(totals: DataFrame) -> DataFrame:
    """Derive the :func:`summarise_weekly_visits` output from one row of totals per landmark-week."""
    means = [
        try_divide(f"{name}_sum", f"{name}_count").alias(name)
        for name in _columns_to_average()
    ]
    return totals.select(*SERIES_WEEK_KEY, VISIT_COUNT, *means)


def _group_by_city_week(days: DataFrame) -> GroupedData:
    return days.filter(present(*CITY_DAY_KEY)).groupBy(
        "city", week_start("date").alias(WEEK)
    )


def weekly_weather(weather: DataFrame) -> DataFrame:
    """Compute mean temperature, total precipitation and rainy and hot day counts per city-week."""
    return _group_by_city_week(weather).agg(
        count("*").alias("weather_days"),
        avg("temp_c").alias("avg_temp"),
        count_if("is_rainy").alias("rainy_days_count"),
        null_to_zero(F.sum("precipitation_mm")).alias("precipitation_sum"),
        count_if("is_hot_day").alias("hot_days_count"),
    )


def aggregate_weekly_events(events: DataFrame) -> DataFrame:
    """Compute the event count and maximum intensity per city-week."""
    return _group_by_city_week(events).agg(
        count("*").alias("events_count_week"),
        null_to_zero(F.max("event_intensity")).alias("max_event_intensity"),
    )


def build_weekly_context(weather: DataFrame, events: DataFrame) -> DataFrame:
    """Combine weekly weather and event aggregates with a full outer join on city and week."""
    joined = weekly_weather(weather).join(
        aggregate_weekly_events(events), list(CITY_WEEK_KEY), "full"
    )
    return joined.fillna(
        0, ["weather_days", "events_count_week", "max_event_intensity"]
    )


def with_lags(weeks: DataFrame) -> DataFrame:
    """Add two lagged counts, the rolling mean and standard deviation, and the next count as target.

    Offsets are row-based, so missing weeks are skipped; see :func:`fill_empty_weeks`.
    Only the target uses future data.
    """
    window = series_window()
    rolling_window = window.rowsBetween(-ROLLING_ROWS, -1)
    has_min_history = count(VISIT_COUNT).over(rolling_window) >= MIN_HISTORY_ROWS
    return weeks.withColumns(
        {
            "visits_last_week": lag(VISIT_COUNT, 1).over(window),
            "visits_last_2_weeks": lag(VISIT_COUNT, 2).over(window),
            "rolling_mean_4w": when(
                has_min_history, avg(VISIT_COUNT).over(rolling_window)
            ),
            "rolling_std_4w": null_to_zero(
                stddev_samp(VISIT_COUNT).over(rolling_window)
            ),
            TARGET: lead(VISIT_COUNT).over(window),
        }
    )


def has_history() -> Column:
    """Return whether a :func:`with_lags` row has all its lag features."""
    return col("visits_last_2_weeks").isNotNull()


def is_labelled() -> Column:
    """Return whether a :func:`with_lags` row has the lag features and target needed for training."""
    return has_history() & col(TARGET).isNotNull()


def build_labelled_weeks(visits: DataFrame) -> DataFrame:
    """The rows of the feature table with only their count, trailing mean and target."""
    lagged = with_lags(count_weekly_visits(visits))
    return lagged.filter(is_labelled()).select(
        *SERIES_WEEK_KEY, VISIT_COUNT, "rolling_mean_4w", TARGET
    )


def fill_empty_weeks(counts: DataFrame) -> DataFrame:
    """Zero-fill missing weeks from each landmark's first week to the latest week in the dataset."""
    # Referencing the count lets the subquery reuse the aggregation's shuffle instead of rescanning.
    latest_week = counts.filter(col(VISIT_COUNT) >= 0).agg(F.max(WEEK)).scalar()
    fill_end = coalesce(date_sub(lead(WEEK).over(series_window()), 7), "_latest")
    return (
        counts.withColumn("_latest", latest_week)
        .withColumn("_until", fill_end)
        .withColumn("_week", explode(date_sequence(col(WEEK), col("_until"), step=7)))
        .select(
            *SERIES_KEY,
            col("_week").alias(WEEK),
            when(col("_week") == col(WEEK), col(VISIT_COUNT))
            .otherwise(0)
            .alias(VISIT_COUNT),
        )
    )


def build_weekly_inputs(visits: DataFrame, context: FeatureContext) -> DataFrame:
    """Build the model inputs for every landmark-week with enough history to be scored.

    The target is null in each landmark's latest week. Missing catalogue entries and weather yield
    nulls and missing events yield zeros; neither case drops the row.
    """
    return build_inputs_from_summary(summarise_weekly_visits(visits), context)


def build_inputs_from_summary(summary: DataFrame, context: FeatureContext) -> DataFrame:
    """Build the same inputs as :func:`build_weekly_inputs` from an existing weekly summary."""
    catalogue, weather, events, holidays = context
    features = with_lags(summary).filter(has_history())
    # The catalogue join reuses the lag window's partitioning by landmark.
    features = features.join(catalogue, list(SERIES_KEY), "left")
    city_weeks = build_weekly_context(weather, events)
    features = skew_aware_join(
        features,
        city_weeks,
        CITY_WEEK_KEY,
        SERIES_KEY,
        skew_like=prevent_column_pruning(summary),
    )
    features = with_holiday_flag(features, holidays).withColumns(
        {
            "events_count_week": null_to_zero("events_count_week"),
            "max_event_intensity": null_to_zero("max_event_intensity"),
            "week_of_year": weekofyear(WEEK),
            "month": month(WEEK),
            "season": season(WEEK),
        }
    )
    return features.to(WEEKLY_FEATURES)


def feature_table(visits: DataFrame, context: FeatureContext) -> DataFrame:
    """Build the training table from the :func:`build_weekly_inputs` rows with a non-null target."""
    return build_weekly_inputs(visits, context).filter(present(TARGET))


def detect_anomalous_weeks(counts: DataFrame, threshold: float = 3.000001) -> DataFrame:
    """Return landmark-weeks more than ``threshold`` standard deviations from their rolling mean.

    The standard deviation is floored at the square root of the mean (Poisson noise), so four weeks
    with zero variance don't cause every subsequent change to be flagged as an anomaly.
    """
    mean = col("rolling_mean_4w")
    z_score = try_divide(
        col(VISIT_COUNT) - mean, greatest("rolling_std_4w", sqrt(mean))
    )
    return (
        with_lags(counts)
        .withColumn("_position", row_number().over(series_window()))
        .filter((col("_position") > ROLLING_ROWS) & (F.abs(z_score) > threshold))
        .select(
            *SERIES_WEEK_KEY,
            VISIT_COUNT,
            "rolling_mean_4w",
            "rolling_std_4w",
            z_score.alias("z_score"),
            when(z_score > 0, "spike").otherwise("drop").alias("direction"),
        )
    )
