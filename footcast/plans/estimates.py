"""Approximate audience metrics computed with bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from footcast.operators import sketches
from footcast.sources.tables import read_table

__all__ = [
    "approx_audience_overlap",
    "approx_heavy_users",
    "approx_session_quantiles",
    "approx_unique_visitors",
]


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor counts by landmark-month, city-month, city and overall."""
    return sketches.estimate_unique_visitors(read_table(spark, data_dir, "visits"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration per landmark and city."""
    return sketches.estimate_session_quantiles(read_table(spark, data_dir, "visits"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 0.2% of all visits), who may skew demand metrics."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "visits"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise visitor overlap among the 20 most visited landmarks."""
    return sketches.estimate_audience_overlap(read_table(spark, data_dir, "visits"))
