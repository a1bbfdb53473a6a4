"""Change data capture (CDC) for late-arriving visit changes and revised weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footcast.columns import CITY_DAY_KEY, SERIES_KEY
from footcast.functions.nulls import present
from footcast.functions.weather import WeatherThresholds, derive_weather_flags
from footcast.operators.joins import prefiltered_join
from footcast.operators.records import deduplicate_visits, get_latest_per_key
from footcast.operators.weekly import SUMMARISED, weekly_totals
from footcast.schemas import VISITS

READING_ORDER = ("received_at", "reading_id")


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into ``num_batches`` equal intervals of ``received_at``, earliest first."""
    if num_batches < 1:
        raise ValueError(f"a feed needs at least one batch, not {num_batches}")
    received_at = col("received_at")
    min_ts, max_ts = feed.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return []
    starts = [
        min_ts + (max_ts - min_ts) * index / num_batches for index in range(num_batches)
    ]
    start_filters = [
        received_at >= lit(start.isoformat()).cast("timestamp_ntz") for start in starts
    ]
    return [
        feed.filter(current & ~following)
        for current, following in zip(start_filters, [*start_filters[1:], lit(False)])
    ]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each visit, by ``change_id``.

    Outputs the visit columns, ``last_change_id`` and ``is_deleted``. Other operations are ignored.
    """
    valid_changes = changes.filter(col("op").isin("upsert", "delete")).select(
        *VISITS.names,
        col("change_id").alias("last_change_id"),
        (col("op") == "delete").alias("is_deleted"),
    )
    return get_latest_per_key(valid_changes, ["visit_id"], ["last_change_id"])


def compute_weekly_deltas(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the deltas that apply ``changes`` to the weekly totals of deduplicated ``visits``.

    The visit log is scanned once, and only the changed visits are shuffled.
    """
    latest_changes = get_latest_changes(changes)
    superseded = deduplicate_visits(
        prefiltered_join(visits, latest_changes, "visit_id", "left_semi"), *SUMMARISED
    )
    return weekly_totals(latest_changes.filter(~col("is_deleted"))).union(
        weekly_totals(superseded, -1)
    )


def get_affected_landmarks(corrections: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the landmarks that were corrected or targeted by an upsert, even a superseded one."""
    upserts = changes.filter((col("op") == "upsert") & present(*SERIES_KEY))
    return corrections.select(*SERIES_KEY).union(upserts.select(*SERIES_KEY)).distinct()


def flag_readings(
    feed: DataFrame, thresholds: WeatherThresholds = WeatherThresholds()
) -> DataFrame:
    """Add the rainy, hot and cold flags to weather readings."""
    return feed.withColumns(derive_weather_flags(thresholds))


def get_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the latest reading received for each city and day, breaking ties by highest id."""
    return get_latest_per_key(
        feed.filter(present(*CITY_DAY_KEY)), CITY_DAY_KEY, READING_ORDER
    )
