"""Profiling, data quality checks and cleaning for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.operators import profiling
from footcast.operators.cleaning import VisitRules, validate_visits
from footcast.schemas import RAW_TABLES
from footcast.sources.storage import join_path, create_scratch_folder
from footcast.sources.tables import (
    read_catalogue,
    read_raw_tables,
    read_table,
    read_tables,
    require_declared_columns,
    write_partitioned_tables,
)

__all__ = [
    "clean_visits",
    "daily_volume_profile",
    "misspelt_landmark_keys",
    "raw_data_audit",
    "raw_table_profile",
    "referral_shares",
    "series_coverage_audit",
]


def daily_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of daily visit counts per city."""
    return profiling.daily_volume_profile(read_table(spark, data_dir, "visits"))


def referral_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referral source's share of visits."""
    return profiling.compute_value_shares(
        read_table(spark, data_dir, "visits"), "referral_source"
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the four raw tables."""
    return profiling.profile_columns(read_raw_tables(spark, data_dir))


def raw_data_audit(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Count raw data quality issues that would distort features; fail on a missing column."""
    require_declared_columns(spark, data_dir, RAW_TABLES)
    visits, weather, events = read_tables(
        spark, data_dir, "visits", "weather_daily", "city_events"
    )
    return profiling.audit_raw_data(
        visits, read_catalogue(spark, data_dir), weather, events, span
    )


def series_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each landmark's weekly history, weather and catalogue data."""
    visits, weather = read_tables(spark, data_dir, "visits", "weather_daily")
    return profiling.compute_series_coverage(
        visits, read_catalogue(spark, data_dir), weather
    )


def misspelt_landmark_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt keys that split a landmark's visits into separate series."""
    visits = read_table(spark, data_dir, "visits")
    return profiling.find_misspelt_keys(visits, read_catalogue(spark, data_dir))


def clean_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    span: DateSpan = REPORTING_SPAN,
) -> DataFrame:
    """Validate visits and overwrite the ``clean`` and ``quarantine`` tables in ``judged_visits``.

    Each deduplicated visit is written unchanged to one table, with its occurrence count and status.
    Returns the validation results, read back from the two tables.
    """
    visits = read_table(spark, data_dir, "visits")
    clean, quarantine = write_partitioned_tables(
        validate_visits(visits, read_catalogue(spark, data_dir), VisitRules(span)),
        join_path(output_dir or create_scratch_folder(spark), "judged_visits"),
        when(col("status") == "ok", "clean").otherwise("quarantine"),
        ["clean", "quarantine"],
    )
    return clean.union(quarantine).select("visit_id", "copies", "status")
