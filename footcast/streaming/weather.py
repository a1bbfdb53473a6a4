"""Weekly weather aggregates per city from a feed of revised readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, to_date

from footcast.columns import CITY_DAY_KEY, CITY_WEEK_KEY, WEEK
from footcast.functions.dates import week_start
from footcast.functions.nulls import present
from footcast.operators.changes import READING_ORDER, flag_readings, get_latest_readings
from footcast.operators.weekly import weekly_weather
from footcast.schemas import DATE, DOUBLE, LONG, STRING, TABLES, build_schema
from footcast.session import run_concurrently
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import join_path
from footcast.streaming.job import StreamJob, build_isin_filter

_READINGS_SCHEMA = build_schema(TABLES["weather_feed"], week_start=DATE)
_WEEKLY_WEATHER_SCHEMA = build_schema(
    city=STRING,
    week_start=DATE,
    late_readings=LONG,
    days_reported=LONG,
    avg_temp=DOUBLE,
    precipitation_sum=DOUBLE,
    rainy_days_count=LONG,
    hot_days_count=LONG,
)


class WeeklyWeather(StreamJob):
    """Aggregates each day's latest on-time reading by week, and stores late readings separately.

    A reading is late if it was received more than ``grace_days`` after its date. Unlike a
    watermark, this depends only on the reading, so batching and order cannot change the result.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7) -> None:
        super().__init__(spark, folder)
        self.grace_days = grace_days
        make_readings_table = partial(
            UpsertTable, spark, schema=_READINGS_SCHEMA, sort_by=[WEEK]
        )
        self.holding = make_readings_table(
            join_path(folder, "holding_readings"),
            keys=[WEEK, *CITY_DAY_KEY],
            version=READING_ORDER,
        )
        self.late = make_readings_table(
            join_path(folder, "late_readings"), keys=[*CITY_WEEK_KEY, "reading_id"]
        )
        self.weeks = UpsertTable(
            spark,
            join_path(folder, "weekly_weather"),
            _WEEKLY_WEATHER_SCHEMA,
            CITY_WEEK_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(present(*CITY_DAY_KEY)).withColumn(
            WEEK, week_start("date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = datediff(to_date("received_at"), "date") > self.grace_days
        week_filter = build_isin_filter(batch_df, WEEK)
        on_time = get_latest_readings(batch_df.filter(~is_late))
        upsert_on_time = partial(
            self.holding.upsert, on_time, batch_id, within=week_filter
        )
        upsert_late = partial(
            self.late.upsert, batch_df.filter(is_late).distinct(), batch_id
        )
        run_concurrently(self.spark, [upsert_on_time, upsert_late])
        affected_keys = batch_df.select(*CITY_WEEK_KEY).distinct()
        current_readings, late_readings = (
            table.read()
            .filter(week_filter)
            .join(affected_keys, list(CITY_WEEK_KEY), "left_semi")
            for table in (self.holding, self.late)
        )
        late_counts = late_readings.groupBy(*CITY_WEEK_KEY).agg(
            count("*").alias("late_readings")
        )
        weekly_stats = (
            weekly_weather(flag_readings(current_readings))
            .withColumnRenamed("weather_days", "days_reported")
            .join(late_counts, list(CITY_WEEK_KEY), "full")
        )
        self.weeks.upsert(
            weekly_stats.fillna(0, weekly_stats.drop("avg_temp").columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.weeks.read()
