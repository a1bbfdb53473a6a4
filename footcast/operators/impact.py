"""Impact of weather, events, holidays and price on demand.

Days and weeks without visits count as zero demand. They are included in the denominators, so no
operator has to build a dense location-by-day grid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    to_date,
    try_divide,
    when,
)

from footcast.columns import CITY_DAY_KEY, SERIES_KEY, WEEK
from footcast.functions.arithmetic import correlation, has_multiple_values
from footcast.functions.dates import (
    REPORTING_SPAN,
    SEASONS,
    DateSpan,
    season,
    week_start,
)
from footcast.functions.nulls import null_to_zero, present
from footcast.functions.weather import WEATHER_FLAGS
from footcast.operators.calendars import date_range, with_holiday_flag
from footcast.operators.joins import skew_aware_join, prevent_column_pruning
from footcast.operators.reports import count_visits_per_day, count_visits_per_landmark

CONTROL_DAY_OFFSETS = (-14, -7, 7, 14)
_EVENT_GROUP_KEYS = ("event_type", "event_intensity")


def weather_impact(
    visits: DataFrame, catalogue: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute demand at indoor and outdoor landmarks for each combination of weather flags.

    ``demand_index`` is actual visits divided by the visits expected at each landmark's daily
    average, so 1 means that the weather has no effect. Only days with a weather row are included.
    """
    daily_flags = weather.select(*CITY_DAY_KEY, struct(*WEATHER_FLAGS).alias("flags"))
    exposure = skew_aware_join(
        catalogue.select(*SERIES_KEY, "indoor_outdoor"),
        daily_flags.groupBy("city", "flags").agg(count("*").alias("days")),
        ["city"],
        SERIES_KEY,
        "inner",
    )
    daily_visits = count_visits_per_day(visits, *SERIES_KEY).filter(
        present(*SERIES_KEY, "date")
    )
    observed = (
        skew_aware_join(
            daily_visits,
            daily_flags,
            CITY_DAY_KEY,
            SERIES_KEY,
            "inner",
            skew_like=prevent_column_pruning(daily_visits),
        )
        .groupBy(*SERIES_KEY, "flags")
        .agg(F.sum("visits").alias("visits"))
    )
    landmark_window = Window.partitionBy(*SERIES_KEY)
    daily_baseline = F.sum("visits").over(landmark_window) / F.sum("days").over(
        landmark_window
    )
    return (
        exposure.join(observed, [*SERIES_KEY, "flags"], "left")
        .fillna(0, ["visits"])
        .withColumn("usual_visits", daily_baseline * col("days"))
        .groupBy("indoor_outdoor", *[f"flags.{flag}" for flag in WEATHER_FLAGS])
        .agg(
            F.sum("days").alias("landmark_days"),
            F.sum("visits").alias("visits"),
            (F.sum("visits") / F.sum("days")).alias("avg_daily_visits"),
            try_divide(F.sum("visits"), F.sum("usual_visits")).alias("demand_index"),
        )
    )


def compute_event_uplift(
    visits: DataFrame, events: DataFrame, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compare city visits on event days with event-free days on the same weekday in nearby weeks.

    Returns one row per event type and intensity. Events with no such control day are excluded.
    """
    valid_events = events.filter(isnotnull("city") & span.holds("date")).distinct()
    visit_dates = visits.select(
        "city", to_date("visit_timestamp").alias("day"), lit(False).alias("is_event")
    )
    event_dates = valid_events.select(
        "city", col("date").alias("day"), lit(True).alias("is_event")
    )
    city_days = (
        visit_dates.unionByName(event_dates)
        .groupBy("city", "day")
        .agg(
            count_if(~col("is_event")).alias("count"),
            F.max("is_event").alias("has_event"),
        )
    )
    comparison_days = (
        valid_events.withColumn("offset", explode(lit([0, *CONTROL_DAY_OFFSETS])))
        .withColumn("day", date_add("date", "offset"))
        .filter(span.holds("day"))
    )
    visit_count = null_to_zero("count")
    is_control = ~coalesce("has_event", lit(False))
    return (
        skew_aware_join(comparison_days, city_days, ["city", "day"], _EVENT_GROUP_KEYS)
        .groupBy(*CITY_DAY_KEY, *_EVENT_GROUP_KEYS)
        .agg(
            F.max(when(col("offset") == 0, visit_count)).alias("visits"),
            avg(when(is_control, visit_count)).alias("expected"),
        )
        .filter(present("expected"))
        .groupBy(*_EVENT_GROUP_KEYS)
        .agg(
            count("*").alias("event_days"),
            F.sum("visits").alias("visits"),
            F.sum("expected").alias("expected_visits"),
        )
        .withColumn("uplift_ratio", try_divide("visits", "expected_visits"))
    )


def compute_holiday_uplift(
    visits: DataFrame, holidays: DataFrame, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compare mean visits in holiday and other weeks per city and season, over whole weeks only."""
    whole_weeks = span.whole_weeks()
    is_holiday = col("is_holiday_week") == 1
    week_starts = date_range(visits.sparkSession, whole_weeks, step=7).toDF(WEEK)
    weeks_per_season = (
        with_holiday_flag(week_starts, holidays)
        .groupBy(season(WEEK).alias("season"))
        .agg(
            count_if(is_holiday).alias("holiday_weeks"),
            count_if(~is_holiday).alias("other_weeks"),
        )
    )
    city_weeks = (
        visits.filter(isnotnull("city") & whole_weeks.holds("visit_timestamp"))
        .groupBy("city", week_start("visit_timestamp").alias(WEEK))
        .count()
    )

    def sum_seasonal_visits(condition: Column) -> Column:
        return null_to_zero(
            F.sum(when(condition & (season(WEEK) == col("season")), col("count")))
        )

    return (
        with_holiday_flag(city_weeks, holidays)
        .withColumn("season", explode(lit(list(SEASONS))))
        .groupBy("city", "season")
        .agg(
            sum_seasonal_visits(is_holiday).alias("holiday"),
            sum_seasonal_visits(~is_holiday).alias("other"),
        )
        .join(broadcast(weeks_per_season), "season")
        .select(
            "city",
            "season",
            "holiday_weeks",
            "other_weeks",
            try_divide("holiday", "holiday_weeks").alias("avg_holiday_visits"),
            try_divide("other", "other_weeks").alias("avg_other_visits"),
        )
        .withColumn(
            "uplift_ratio", try_divide("avg_holiday_visits", "avg_other_visits")
        )
    )


def price_sensitivity(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of log visits on ticket price per category."""
    price = col("ticket_price")
    log_visits = log("visits")
    return (
        catalogue.filter(present("ticket_price"))
        .join(count_visits_per_landmark(visits), list(SERIES_KEY))
        .groupBy("category")
        .agg(
            count("*").alias("landmarks"),
            avg(price).alias("avg_ticket_price"),
            when(has_multiple_values(price), regr_slope(log_visits, price)).alias(
                "slope"
            ),
            when(has_multiple_values(price), regr_intercept(log_visits, price)).alias(
                "intercept"
            ),
            correlation(price, log_visits).alias("correlation"),
        )
    )
