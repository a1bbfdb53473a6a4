"""Standard demand reports.

Reports use the raw visit log: duplicates are counted, strings are compared exactly and nulls form
their own group. Visits are always aggregated before being joined to another table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, month, to_date

from footcast.columns import CITY_DAY_KEY, SERIES_KEY, WEEK
from footcast.functions.arithmetic import divide_and_round
from footcast.functions.dates import is_weekend, month_start, week_start, year_month
from footcast.functions.nulls import null_to_zero


def _rounded_mean(integer_column: str) -> Column:
    return divide_and_round(F.sum(integer_column), count(integer_column), 2)


def count_visits_per_landmark(
    visits: DataFrame, output_column: str = "visits"
) -> DataFrame:
    """Count visit rows per city and landmark into ``output_column``."""
    return visits.groupBy(*SERIES_KEY).agg(count("*").alias(output_column))


def count_visits_per_day(visits: DataFrame, *keys: str) -> DataFrame:
    """Count ``visits`` per key and ``date``. Days with no visits are omitted."""
    visit_date = to_date("visit_timestamp").alias("date")
    return visits.groupBy(*keys, visit_date).agg(count("*").alias("visits"))


def top_landmarks(visits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most visited landmarks, breaking ties by ascending city and ID."""
    totals = count_visits_per_landmark(visits, "total_visits")
    return totals.orderBy(desc("total_visits"), *SERIES_KEY).limit(top_n)


def monthly_seasonality(visits: DataFrame) -> DataFrame:
    """Count visits per city and month of year, across all years."""
    return (
        visits.groupBy("city", month("visit_timestamp").alias("month"))
        .agg(count("*").alias("monthly_visits"))
        .orderBy("city", "month")
    )


def weekend_ratio(visits: DataFrame) -> DataFrame:
    """Return weekend and weekday visit counts and their ratio per city, highest ratio first."""
    is_weekend_visit = is_weekend("visit_timestamp")
    ratio = divide_and_round(col("weekend_visits"), col("weekday_visits"), 4)
    return (
        visits.groupBy("city")
        .agg(
            count_if(is_weekend_visit).alias("weekend_visits"),
            count_if(~is_weekend_visit).alias("weekday_visits"),
        )
        .withColumn("weekend_weekday_ratio", ratio)
        .orderBy(desc("weekend_weekday_ratio"), "city")
    )


def price_vs_demand(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue landmark's price, popularity and visit count (0 if it has no visits)."""
    return (
        catalogue.join(count_visits_per_landmark(visits), list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            "ticket_price",
            "popularity_base_score",
            null_to_zero("visits").alias("visits_count"),
        )
        .orderBy("city", desc("visits_count"), "landmark_id")
    )


def returning_user_impact(visits: DataFrame) -> DataFrame:
    """Compare returning and new visitors per city by visits, mean duration and mean party size."""
    is_returning = col("is_returning_user").cast("int").alias("is_returning_user")
    return (
        visits.groupBy("city", is_returning)
        .agg(
            count("*").alias("visits"),
            _rounded_mean("session_duration_sec").alias("avg_session_duration"),
            _rounded_mean("party_size").alias("avg_party_size"),
        )
        .orderBy("city", desc("is_returning_user"))
    )


def referral_mix(visits: DataFrame) -> DataFrame:
    """Count visits per city, calendar month and referral source."""
    return (
        visits.groupBy(
            "city", month_start("visit_timestamp").alias("ym"), "referral_source"
        )
        .agg(count("*").alias("visits"))
        .withColumn("ym", year_month("ym"))
        .orderBy("city", "ym", desc("visits"), "referral_source")
    )


def weekly_trend(visits: DataFrame) -> DataFrame:
    """Count visits per city and week (starting Monday)."""
    return (
        visits.groupBy("city", week_start("visit_timestamp").alias(WEEK))
        .agg(count("*").alias("weekly_visits"))
        .orderBy("city", WEEK)
    )


def event_impact(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Compare mean daily visits per city on event and non-event days, excluding zero-visit days."""
    event_days = events.groupBy(*CITY_DAY_KEY).agg(
        null_to_zero(F.max("event_intensity")).alias("intensity")
    )
    daily_counts = count_visits_per_day(visits, "city").join(
        event_days, list(CITY_DAY_KEY), "left"
    )
    return (
        daily_counts.select(
            "city",
            "visits",
            col("intensity").isNotNull().cast("int").alias("has_event"),
            null_to_zero("intensity").alias("intensity"),
        )
        .groupBy("city", "has_event")
        .agg(
            _rounded_mean("visits").alias("avg_daily_visits"),
            _rounded_mean("intensity").alias("avg_event_intensity"),
            count("*").alias("days_count"),
        )
        .orderBy("city", desc("has_event"))
    )
