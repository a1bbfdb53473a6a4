"""Standard demand reports built from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from footcast.operators import reports
from footcast.sources.tables import read_catalogue, read_table

__all__ = [
    "event_impact",
    "monthly_seasonality",
    "price_vs_demand",
    "referral_mix",
    "returning_user_impact",
    "top_landmarks",
    "weekend_ratio",
    "weekly_trend",
]


def top_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most visited landmarks."""
    return reports.top_landmarks(read_table(spark, data_dir, "visits"))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by city and month of the year."""
    return reports.monthly_seasonality(read_table(spark, data_dir, "visits"))


def weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of weekend to weekday visits per city."""
    return reports.weekend_ratio(read_table(spark, data_dir, "visits"))


def price_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket price, popularity score and visit count of each catalogued landmark."""
    visits = read_table(spark, data_dir, "visits")
    return reports.price_vs_demand(visits, read_catalogue(spark, data_dir))


def returning_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit metrics for returning and new users per city."""
    return reports.returning_user_impact(read_table(spark, data_dir, "visits"))


def referral_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by city, month and referral source."""
    return reports.referral_mix(read_table(spark, data_dir, "visits"))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by city and week."""
    return reports.weekly_trend(read_table(spark, data_dir, "visits"))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily visits on event and non-event days per city."""
    visits = read_table(spark, data_dir, "visits")
    return reports.event_impact(visits, read_table(spark, data_dir, "city_events"))
