"""Data profiling and data quality checks for the raw tables, before any downstream processing."""

from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnull,
    lead,
    lit,
    lower,
    percentile,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    trim,
    when,
)

from footcast.columns import CITY_DAY_KEY, CITY_WEEK_KEY, SERIES_KEY, WEEK
from footcast.functions.arithmetic import divide_and_round
from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.functions.nulls import null_to_zero, present
from footcast.functions.weather import derive_weather_flags
from footcast.operators.cleaning import has_missing_key
from footcast.operators.joins import skew_aware_join, prevent_column_pruning
from footcast.operators.reports import count_visits_per_day, count_visits_per_landmark
from footcast.operators.weekly import (
    MIN_HISTORY_ROWS,
    series_window,
    count_weekly_visits,
    weekly_weather,
)
from footcast.schemas import INT, STRING, build_schema
from footcast.session import session_setting, get_shuffle_partitions
from footcast.sources.storage import scanned_bytes
from footcast.sources.tables import create_small_dataframe

# A task's hash table of distinct values is about ten times the size of its Parquet input.
_PROFILE_TASK_BYTES = 16 << 20


def daily_volume_profile(visits: DataFrame) -> DataFrame:
    """Return summary statistics of daily visit counts per city, with exact interpolated quartiles.

    Visits are pre-aggregated, so the percentile input is one row per day regardless of volume.
    """
    daily_counts = count_visits_per_day(
        visits.filter(present("city", "visit_timestamp")), "city"
    )
    quartiles = percentile("visits", [0.25, 0.5, 0.75])
    return daily_counts.groupBy("city").agg(
        count("*").alias("days_count"),
        avg("visits").alias("mean_visits"),
        stddev_samp("visits").alias("std_visits"),
        F.min("visits").alias("min_visits"),
        quartiles[0].alias("p25"),
        quartiles[1].alias("p50"),
        quartiles[2].alias("p75"),
        F.max("visits").alias("max_visits"),
    )


def compute_value_shares(
    visits: DataFrame, column: str, decimals: int = 3
) -> DataFrame:
    """Return the visit count and share for each non-null value of ``column``, largest first."""
    counts = (
        visits.filter(present(column)).groupBy(column).agg(count("*").alias("visits"))
    )
    share = divide_and_round(
        col("visits"), col("_total"), decimals, halves_to_even=True
    )
    return (
        counts.withColumn("_total", counts.agg(F.sum("visits")).scalar())
        .select(column, "visits", share.alias("share"))
        .orderBy(desc("visits"), column)
    )


def _cast_to_string(column: str, kind: str) -> Column:
    # Adding 0 normalises -0.0 to 0.0, so equal numbers cast to the same string.
    return (col(column) + 0.0 if kind == "double" else col(column)).cast("string")


def _compute_with_bounded_tasks(totals: DataFrame, input_bytes: int) -> DataFrame:
    """Materialise the small ``totals`` result, capping task size so task count scales with input."""
    spark = totals.sparkSession
    max_partition_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), _PROFILE_TASK_BYTES
    )
    num_partitions = max(
        get_shuffle_partitions(spark), input_bytes // _PROFILE_TASK_BYTES
    )
    with (
        session_setting(
            spark, "spark.sql.files.maxPartitionBytes", str(max_partition_bytes)
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
    ):
        return create_small_dataframe(spark, totals.collect(), totals.schema)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute each table's shape and exact per-column null and distinct counts in a single pass.

    Runs eagerly and returns one row per column.
    """
    column_metadata, table_value_counts = [], []
    for table_name, table in tables.items():
        offset = len(column_metadata)
        exploded = table.select(
            posexplode(array(*starmap(_cast_to_string, table.dtypes)))
        )
        table_value_counts.append(
            exploded.groupBy((col("pos") + offset).alias("number"), "col").count()
        )
        for column_index, column in enumerate(table.columns, offset):
            column_metadata.append(
                (column_index, table_name, column, len(table.columns))
            )
    value_counts = reduce(DataFrame.union, table_value_counts)
    column_stats = value_counts.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("col"), col("count"))).alias("null_count"),
        count("col").alias("distinct_count"),
    )
    column_stats = _compute_with_bounded_tasks(
        column_stats, sum(map(scanned_bytes, tables.values()))
    )
    schema = build_schema(
        number=INT, table_name=STRING, column_name=STRING, column_count=INT
    )
    profile = create_small_dataframe(
        value_counts.sparkSession, column_metadata, schema
    ).join(column_stats, "number", "left")
    return profile.fillna(0).select(
        "table_name",
        "column_name",
        "row_count",
        "column_count",
        "null_count",
        "distinct_count",
    )


def _evaluate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    metrics = df.agg(*[null_to_zero(expr).alias(name) for name, expr in checks.items()])
    return metrics.unpivot([], list(checks), "check_name", "observed")


def _sum_visits_where(condition: Column) -> Column:
    return F.sum(when(condition, col("visits")))


def audit_raw_data(
    visits: DataFrame,
    catalogue: DataFrame,
    weather: DataFrame,
    events: DataFrame,
    span: DateSpan = REPORTING_SPAN,
) -> DataFrame:
    """Check coverage, duplicate keys, date ranges and referential integrity, one row per check."""
    has_flag_conflict = reduce(
        or_, [col(name) != flag for name, flag in derive_weather_flags().items()]
    )
    weather_days = weather.groupBy(*CITY_DAY_KEY).agg(
        count("*").alias("rows"), count_if(has_flag_conflict).alias("conflicts")
    )
    catalogue_keys = catalogue.select(*SERIES_KEY, lit(True).alias("listed"))
    has_city_day_key = present(*CITY_DAY_KEY)
    max_rows_per_day = F.max(when(has_city_day_key, col("rows")))
    check_results = [
        _evaluate_checks(
            visits,
            visit_rows=count("*"),
            repeated_visits=count("*") - count_distinct("visit_id"),
            null_key_visits=count_if(has_missing_key()),
        ),
        _evaluate_checks(
            count_visits_per_landmark(visits).join(
                catalogue_keys, list(SERIES_KEY), "left"
            ),
            distinct_cities=count_distinct("city"),
            distinct_landmark_ids=count_distinct("landmark_id"),
            unlisted_landmark_visits=_sum_visits_where(
                present(*SERIES_KEY) & isnull("listed")
            ),
        ),
        _evaluate_checks(
            count_visits_per_day(visits, "city").join(
                weather_days, list(CITY_DAY_KEY), "left"
            ),
            out_of_span_visits=_sum_visits_where(~span.holds("date")),
            no_weather_visits=_sum_visits_where(has_city_day_key & isnull("rows")),
        ),
        _evaluate_checks(
            weather_days,
            max_weather_rows_per_day=max_rows_per_day,
            weather_flag_conflicts=F.sum("conflicts"),
        ),
        _evaluate_checks(
            events.groupBy(*CITY_DAY_KEY).agg(count("*").alias("rows")),
            event_rows=F.sum("rows"),
            max_events_per_day=max_rows_per_day,
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def compute_series_coverage(
    visits: DataFrame, catalogue: DataFrame, weather: DataFrame
) -> DataFrame:
    """Report each landmark's history gaps and training rows affected by gaps or missing weather."""
    window = series_window()
    counts = count_weekly_visits(visits)
    weather_weeks = weekly_weather(weather)
    weeks = skew_aware_join(
        counts,
        weather_weeks,
        CITY_WEEK_KEY,
        SERIES_KEY,
        skew_like=prevent_column_pruning(counts),
    ).select(
        *SERIES_KEY,
        WEEK,
        isnull("weather_days").alias("lacks_weather"),
        (datediff(lead(WEEK).over(window), WEEK) / 7 - 1).cast("long").alias("gap"),
        row_number().over(window).alias("position"),
    )
    is_feature_row = (col("position") > MIN_HISTORY_ROWS) & col("gap").isNotNull()
    coverage = weeks.groupBy(*SERIES_KEY).agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        count("*").alias("visited_weeks"),
        null_to_zero(F.sum("gap")).alias("missing_weeks"),
        null_to_zero(F.max("gap")).alias("longest_gap_weeks"),
        count_if(is_feature_row).alias("feature_rows"),
        count_if(is_feature_row & (col("gap") > 0)).alias("gap_target_rows"),
        count_if(is_feature_row & col("lacks_weather")).alias("no_weather_rows"),
    )
    catalogue_keys = catalogue.select(*SERIES_KEY, lit(True).alias("is_listed"))
    return coverage.join(catalogue_keys, list(SERIES_KEY), "left").fillna(
        False, ["is_listed"]
    )


def find_misspelt_keys(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find landmark keys in the visits that match the catalogue only when trimmed and lowercased.

    If several entries match, the first in code point order is returned; ``candidates`` counts them.
    """
    normalised_key = struct(
        *[lower(trim(name)).alias(name) for name in SERIES_KEY]
    ).alias("folded")
    catalogue_keys = catalogue.groupBy(normalised_key).agg(
        F.min(struct(*SERIES_KEY)).alias("listed"), count("*").alias("candidates")
    )
    unmatched = count_visits_per_landmark(visits).join(
        catalogue, list(SERIES_KEY), "left_anti"
    )
    return (
        unmatched.select("*", normalised_key)
        .join(catalogue_keys, "folded")
        .select(
            *SERIES_KEY,
            "visits",
            *[col("listed")[name].alias(f"listed_{name}") for name in SERIES_KEY],
            "candidates",
        )
    )
