"""Incremental jobs that apply late-arriving corrections, writing only the affected rows.

When rerun with the same output directory, a job first reloads its base table if it has changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footcast.columns import CITY_DAY_KEY, SERIES_KEY, SERIES_WEEK_KEY, TARGET
from footcast.functions.nulls import present
from footcast.operators import changes, weekly
from footcast.operators.records import deduplicate_visits
from footcast.plans.features import FEATURE_TABLE, read_context
from footcast.schemas import (
    BOOLEAN,
    LOCAL_TIME,
    LONG,
    VISITS,
    WEATHER_DAILY,
    build_schema,
)
from footcast.sources.feature_store import refreshable_features
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import join_path, materialize, create_scratch_folder
from footcast.sources.tables import read_tables, create_small_dataframe

__all__ = ["merge_visit_changes", "refresh_weekly_features", "upsert_weather_feed"]


class VisitTable:
    """Visits table that keeps the change with the highest change ID for each visit.

    Deletes are stored as tombstones with their change ID, so an older upsert cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(VISITS, last_change_id=LONG, is_deleted=BOOLEAN)
        self.table = UpsertTable(
            spark, path, schema, ["visit_id"], version=["last_change_id"]
        )

    def create(self, visits: DataFrame) -> None:
        """Load the deduplicated base visits, unless already loaded from the same source files."""
        default_columns = {
            "last_change_id": lit(None).cast(LONG),
            "is_deleted": lit(False),
        }
        self.table.create(visits.distinct().withColumns(default_columns))

    def merge(self, visit_changes: DataFrame) -> None:
        """Merge a batch of changes idempotently. Batches may arrive out of order."""
        self.table.upsert(changes.get_latest_changes(visit_changes))

    def read(self) -> DataFrame:
        """Return the non-deleted visits, each with the ID of its latest change."""
        return self.table.read().filter(~col("is_deleted")).drop("is_deleted")


class WeatherTable:
    """Daily weather table that keeps the most recently received reading per city and date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(WEATHER_DAILY, reading_id=LONG, received_at=LOCAL_TIME)
        self.table = UpsertTable(
            spark, path, schema, CITY_DAY_KEY, version=changes.READING_ORDER
        )

    def create(self, weather: DataFrame) -> None:
        """Load the base weather data, unless already loaded from the same source files."""
        null = lit(None)
        default_columns = {
            "reading_id": null.cast(LONG),
            "received_at": null.cast(LOCAL_TIME),
        }
        self.table.create(weather.withColumns(default_columns))

    def merge(self, readings: DataFrame) -> None:
        """Derive weather flags and upsert a batch of readings. Idempotent and order-independent."""
        self.table.upsert(changes.flag_readings(changes.get_latest_readings(readings)))

    def read(self) -> DataFrame:
        """Return the daily weather with the ID of each row's source reading, if any."""
        return self.table.read().drop("received_at")


class FeatureTable:
    """A stored feature table whose rows are replaced a landmark at a time.

    Beside it lie the weekly totals of the unchanged visits, so a refresh never recounts the log.
    """

    def __init__(
        self, spark: SparkSession, path: str, context: weekly.FeatureContext
    ) -> None:
        self.table = refreshable_features(spark, path)
        schema = weekly.weekly_totals(create_small_dataframe(spark, [], VISITS)).schema
        self._totals = UpsertTable(
            spark, join_path(path, "weekly_totals"), schema, SERIES_WEEK_KEY
        )
        self._context = context

    def _features(self, totals: DataFrame) -> DataFrame:
        inputs = weekly.build_inputs_from_summary(
            weekly.summarise_totals(totals), self._context
        )
        return inputs.filter(present(TARGET))

    def create(self, visits: DataFrame) -> None:
        """Write features for the deduplicated visits, unless already built from the same files."""
        self._totals.create(
            weekly.weekly_totals(deduplicate_visits(visits, *weekly.SUMMARISED))
        )
        self.table.create(self._features(self._totals.read()))

    def refresh(self, visits: DataFrame, visit_changes: DataFrame) -> DataFrame:
        """Recompute features for the affected landmarks and return their new rows.

        ``visit_changes`` must contain all changes to ``visits`` so far. All of a landmark's rows are
        recomputed, because a week that gains or loses its only visit shifts nearby weeks' lags.
        """
        deltas = materialize(changes.compute_weekly_deltas(visits, visit_changes))
        affected_landmarks = materialize(
            changes.get_affected_landmarks(deltas, visit_changes)
        )
        totals = self._totals.read().join(
            affected_landmarks, list(SERIES_KEY), "left_semi"
        )
        updated_totals = weekly.merge_weekly_totals(totals.unionByName(deltas))
        return self.table.upsert(
            self._features(updated_totals), delete=affected_landmarks
        )

    def read(self) -> DataFrame:
        """The whole feature table."""
        return self.table.read()


def merge_visit_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge inserts, updates and deletes into the visits table in batches."""
    visits, visit_changes = read_tables(spark, data_dir, "visits", "visit_changes")
    table = VisitTable(
        spark, join_path(output_dir or create_scratch_folder(spark), "visits")
    )
    table.create(visits)
    for batch in changes.split_by_arrival_time(visit_changes, batches):
        table.merge(batch)
    return table.read()


def upsert_weather_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's revised readings into the daily weather table."""
    weather, feed = read_tables(spark, data_dir, "weather_daily", "weather_feed")
    table = WeatherTable(
        spark, join_path(output_dir or create_scratch_folder(spark), "weather_daily")
    )
    table.create(weather)
    table.merge(feed)
    return table.read()


def refresh_weekly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the feature table after visit changes, recomputing only the affected landmarks."""
    visits, visit_changes = read_tables(spark, data_dir, "visits", "visit_changes")
    path = join_path(output_dir or create_scratch_folder(spark), FEATURE_TABLE)
    table = FeatureTable(spark, path, read_context(spark, data_dir))
    table.create(visits)
    table.refresh(visits, visit_changes)
    return table.read()
