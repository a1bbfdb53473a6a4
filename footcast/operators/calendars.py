"""Daily calendar generation and holiday week flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    month,
    to_date,
    weekday,
    weekofyear,
)

from footcast.columns import WEEK
from footcast.functions.dates import (
    DateSpan,
    date_sequence,
    is_weekend,
    season,
    week_start,
)


def date_range(spark: SparkSession, span: DateSpan, step: int = 1) -> DataFrame:
    """Return one ``date`` row for every ``step``-th day of the span."""
    return spark.tvf.explode(span.days(step)).toDF("date")


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday_week``: 1 if the row's week contains a ``holiday_date``, else 0."""
    holiday_weeks = holidays.select(
        week_start("holiday_date").alias("_holiday_week")
    ).distinct()
    # Safe to broadcast: at most 53 rows per year, regardless of the holiday table's size.
    joined = df.join(
        broadcast(holiday_weeks), col(WEEK) == col("_holiday_week"), "left"
    )
    flag = col("_holiday_week").isNotNull().cast("int")
    return joined.withColumn("is_holiday_week", flag).drop("_holiday_week")


def build_daily_calendar(visits: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a daily calendar from the first visit to the last, with day and week attributes."""
    min_ts = F.min("visit_timestamp")
    max_ts = F.max("visit_timestamp")
    days = visits.agg(date_sequence(to_date(min_ts), to_date(max_ts)).alias("days"))
    monday = week_start("date")
    calendar = days.select(explode("days").alias("date")).select(
        "date",
        month("date").alias("month"),
        weekday("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
        monday.alias(WEEK),
        weekofyear(monday).alias("week_of_year"),
        month(monday).alias("week_month"),
        season(monday).alias("season"),
    )
    return with_holiday_flag(calendar, holidays)
