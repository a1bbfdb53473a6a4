"""Rule-based daily demand scoring and its calibration against actual visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.models.factors import fit_demand_factors
from footcast.operators.demand_score import (
    compute_score_calibration,
    compute_daily_scores,
    estimate_visits_from_scores,
)
from footcast.sources.defaults import read_city_factors
from footcast.sources.tables import read_catalogue, read_table, read_tables

__all__ = [
    "daily_demand_score",
    "daily_visit_outlook",
    "demand_factor_fit",
    "demand_score_calibration",
]

HISTORY_SPAN = DateSpan(date(2023, 10, 1), date(2024, 9, 30))
OUTLOOK_SPAN = DateSpan(date(2024, 10, 1), date(2025, 3, 31))


def daily_demand_score(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compute the rule-based demand score for each catalogued landmark and day in ``span``."""
    weather, events = read_tables(spark, data_dir, "weather_daily", "city_events")
    factors = read_city_factors(spark, data_dir)
    return compute_daily_scores(
        read_catalogue(spark, data_dir), weather, events, factors, span
    )


def daily_visit_outlook(
    spark: SparkSession,
    data_dir: str,
    history: DateSpan = HISTORY_SPAN,
    outlook: DateSpan = OUTLOOK_SPAN,
) -> DataFrame:
    """Forecast daily visits per catalogued landmark over ``outlook`` from visits in ``history``."""
    visits, weather, events = read_tables(
        spark, data_dir, "visits", "weather_daily", "city_events"
    )
    catalogue = read_catalogue(spark, data_dir)
    factors = read_city_factors(spark, data_dir)
    return estimate_visits_from_scores(
        visits, catalogue, weather, events, factors, history, outlook
    )


def demand_score_calibration(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Calibrate each landmark's score to its actual visits and report MAE and correlation."""
    visits = read_table(spark, data_dir, "visits")
    return compute_score_calibration(daily_demand_score(spark, data_dir, span), visits)


def demand_factor_fit(
    spark: SparkSession, data_dir: str, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Fit the season, weekend, event and rain multipliers to actual visits."""
    visits, weather, events = read_tables(
        spark, data_dir, "visits", "weather_daily", "city_events"
    )
    return fit_demand_factors(
        visits, read_catalogue(spark, data_dir), weather, events, span
    )
