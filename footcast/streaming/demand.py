"""Streaming demand metrics, updated incrementally as visits arrive.

Each job is a single streaming aggregation in update mode, so visits are pre-aggregated before the
shuffle and only changed groups are written. Late visits must always be counted, so there is no
watermark; the state is one small row per location and date, not one per visit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    unix_date,
)

from footcast.columns import CITY_DAY_KEY, SERIES_KEY, SERIES_WEEK_KEY
from footcast.functions.dates import week_start
from footcast.functions.errors import error_metric_aggregates
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.reports import count_visits_per_day
from footcast.operators.weekly import summarise_weekly_visits
from footcast.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, build_schema
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import join_path
from footcast.streaming.job import StreamJob, build_isin_filter

_WEEKLY_VISITS_SCHEMA = build_schema(
    city=STRING,
    landmark_id=STRING,
    week_start=DATE,
    current_week_visit_count=LONG,
    is_weekend_ratio=DOUBLE,
    returning_user_ratio=DOUBLE,
    avg_session_duration_sec=DOUBLE,
    avg_party_size=DOUBLE,
)
_DAILY_VISITS_SCHEMA = build_schema(city=STRING, date=DATE, visits=LONG)
_DAILY_DEMAND_SCHEMA = build_schema(
    _DAILY_VISITS_SCHEMA,
    trailing_7d_visits=LONG,
    temp_c=DOUBLE,
    is_rainy=BOOLEAN,
    max_event_intensity=INT,
)
_FORECAST_ACTUALS_SCHEMA = build_schema(
    city=STRING, landmark_id=STRING, target_week=DATE, forecast=LONG, actual=LONG
)
_ERROR_METRICS_SCHEMA = build_schema(
    city=STRING, target_week=DATE, forecasts=LONG, mae=DOUBLE, rmse=DOUBLE, mape=DOUBLE
)


class WeeklyVisits(StreamJob):
    """Maintains the weekly visit summary for each landmark."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark,
            join_path(folder, "weekly_visits"),
            _WEEKLY_VISITS_SCHEMA,
            SERIES_WEEK_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarise_weekly_visits(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DailyDemand(StreamJob):
    """Maintains daily and trailing seven-day visits per city, enriched with weather and events.

    Visits are first counted per day. Trailing totals are then recomputed for each changed day and
    the following six days, reading only the stored counts within six days of a change.

    City-day rows take a few bytes each in Parquet, so Spark's size estimate would let it broadcast
    millions of them. A sort-merge join is used instead, so each task holds only its own partition.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, weather: DataFrame, events: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark,
            join_path(folder, "daily_visits"),
            _DAILY_VISITS_SCHEMA,
            CITY_DAY_KEY,
            sort_by=["date"],
        )
        self.table = UpsertTable(
            spark, join_path(folder, "daily_demand"), _DAILY_DEMAND_SCHEMA, CITY_DAY_KEY
        )
        self._weather = weather.select(*CITY_DAY_KEY, "temp_c", "is_rainy")
        self._events = events.groupBy(*CITY_DAY_KEY).agg(
            F.max("event_intensity").alias("intensity")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_visits_per_day(
            stream.filter(present("city", "visit_timestamp")), "city"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = self.counts.upsert(batch_df, batch_id).select(
            *CITY_DAY_KEY, lit(True).alias("changed")
        )
        day_offset = explode(sequence(lit(-6), lit(6))).alias("shift")
        date_offsets = changed.select("date").distinct().select("date", day_offset)
        date_filter = build_isin_filter(
            date_offsets.select(date_add("date", "shift").alias("date")), "date"
        )
        trailing_window = (
            Window.partitionBy("city").orderBy(unix_date("date")).rangeBetween(-6, 0)
        )
        demand = (
            self.counts.read()
            .filter(date_filter)
            .join(changed.hint("merge"), list(CITY_DAY_KEY), "left")
            .select(
                *_DAILY_VISITS_SCHEMA.names,
                F.sum("visits").over(trailing_window).alias("trailing_7d_visits"),
                F.max("changed").over(trailing_window).alias("is_stale"),
            )
            .filter("is_stale")
        )
        for lookup_df in (self._weather, self._events):
            demand = demand.join(
                lookup_df.filter(date_filter).hint("merge"), list(CITY_DAY_KEY), "left"
            )
        self.table.upsert(
            demand.withColumn("max_event_intensity", null_to_zero("intensity")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ForecastErrors(StreamJob):
    """Maintains weekly error metrics per city for a naive one-week-ahead landmark forecast.

    Each visit counts towards its own week's actual and the next week's forecast. Metrics are then
    recomputed only for the city-weeks in which either value changed.
    """

    output_mode = "update"
    _CITY_WEEK = ["city", "target_week"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.outcomes = UpsertTable(
            spark,
            join_path(folder, "outcomes"),
            _FORECAST_ACTUALS_SCHEMA,
            keys=[*SERIES_KEY, "target_week"],
            sort_by=["target_week"],
        )
        self.errors = UpsertTable(
            spark, join_path(folder, "errors"), _ERROR_METRICS_SCHEMA, self._CITY_WEEK
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        days_later = col("days_later")
        return (
            stream.filter(present(*SERIES_KEY, "visit_timestamp"))
            .withColumn("days_later", explode(lit([0, 7])))
            .withColumn(
                "target_week", date_add(week_start("visit_timestamp"), days_later)
            )
            .groupBy(*SERIES_KEY, "target_week")
            .agg(
                count_if(days_later > 0).alias("forecast"),
                count_if(days_later == 0).alias("actual"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = self.outcomes.upsert(batch_df, batch_id)
        errors = (
            self.outcomes.read()
            .filter(build_isin_filter(changed, "target_week") & (col("forecast") > 0))
            .join(
                changed.select(*self._CITY_WEEK).distinct(),
                self._CITY_WEEK,
                "left_semi",
            )
            .groupBy(*self._CITY_WEEK)
            .agg(
                count("*").alias("forecasts"),
                *error_metric_aggregates("actual", "forecast"),
            )
        )
        self.errors.upsert(errors, batch_id)

    def result(self) -> DataFrame:
        """Return the error metrics, excluding the latest target week, which has no actuals yet."""
        errors = self.errors.read()
        return errors.filter(
            col("target_week") < errors.agg(F.max("target_week")).scalar()
        )
