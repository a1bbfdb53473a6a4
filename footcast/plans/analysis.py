"""Analyses of demand drivers, visit volumes and visitor behaviour."""

from pyspark.sql import DataFrame, SparkSession

from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.models.clusters import cluster_profiles, build_seasonal_profiles
from footcast.operators import audience, impact, volumes, weekly
from footcast.sources.defaults import read_holidays
from footcast.sources.storage import materialize
from footcast.sources.tables import read_catalogue, read_table, read_tables

__all__ = [
    "daily_peak_occupancy",
    "demand_rollup",
    "event_type_uplift",
    "holiday_week_uplift",
    "price_sensitivity",
    "returning_visitor_flag",
    "seasonal_profile_clusters",
    "segment_behaviour_profile",
    "visitor_cohort_retention",
    "weather_impact",
    "weekly_demand_anomalies",
    "year_over_year_growth",
]


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indoor and outdoor landmark visits on rainy, hot and cold days to their baseline."""
    visits, weather = read_tables(spark, data_dir, "visits", "weather_daily")
    return impact.weather_impact(visits, read_catalogue(spark, data_dir), weather)


def event_type_uplift(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Estimate visit uplift by event type and intensity."""
    return impact.compute_event_uplift(
        *read_tables(spark, data_dir, "visits", "city_events"), span
    )


def holiday_week_uplift(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compute the visit uplift of holiday weeks over non-holiday weeks by city and season."""
    visits = read_table(spark, data_dir, "visits")
    return impact.compute_holiday_uplift(visits, read_holidays(spark, data_dir), span)


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of visits to ticket price for each category."""
    visits = read_table(spark, data_dir, "visits")
    return impact.price_sensitivity(visits, read_catalogue(spark, data_dir))


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly visits, users, people and ticket value by landmark, city and overall."""
    visits = read_table(spark, data_dir, "visits")
    return volumes.compute_monthly_rollup(visits, read_catalogue(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's monthly year-over-year growth, and its share and rank in its city."""
    return volumes.compute_year_over_year(read_table(spark, data_dir, "visits"))


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's daily peak occupancy and peak time for capacity planning."""
    return volumes.daily_peak_occupancy(read_table(spark, data_dir, "visits"))


def weekly_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect landmark-weeks whose visit counts are outliers relative to the previous four."""
    return weekly.detect_anomalous_weeks(
        weekly.count_weekly_visits(read_table(spark, data_dir, "visits"))
    )


def returning_visitor_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat visits using the visit history rather than the app-reported flag."""
    return audience.flag_repeat_visits(read_table(spark, data_dir, "visits"))


def visitor_cohort_retention(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compute monthly user retention by cohort month and referral source."""
    return audience.cohort_retention(read_table(spark, data_dir, "visits"), span)


def segment_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise visits, party size and session duration by user segment, device and category."""
    visits = read_table(spark, data_dir, "visits")
    return audience.segment_profile(visits, read_catalogue(spark, data_dir))


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Group landmarks into four clusters by seasonal demand profile."""
    profiles = build_seasonal_profiles(read_table(spark, data_dir, "visits"), span)
    return cluster_profiles(materialize(profiles))
