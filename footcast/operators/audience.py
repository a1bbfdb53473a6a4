"""Audience analytics: repeat visits, cohort retention and segment profiles.

Shared accounts can heavily skew the visit log by user, so these operators avoid sorting a user's
visits. Each one first aggregates them down to a few rows per user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from footcast.columns import SERIES_KEY
from footcast.functions.dates import REPORTING_SPAN, DateSpan, month_index, month_start
from footcast.functions.nulls import present
from footcast.operators.joins import skew_aware_join
from footcast.operators.ordering import compute_order_statistics
from footcast.operators.records import deduplicate_visits
from footcast.sources.storage import materialize


def flag_repeat_visits(visits_df: DataFrame) -> DataFrame:
    """Flag every visit after a user's first. The flag is null when ``user_id`` is null.

    Visits are ordered by timestamp (nulls last), then by ID. First visits are joined back
    on the unique ``visit_id`` rather than the skewed ``user_id``.
    """
    sort_key = struct(isnull("visit_timestamp"), "visit_timestamp", "visit_id")
    first_visits_df = (
        visits_df.filter(present("user_id"))
        .groupBy("user_id")
        .agg(F.min(sort_key)["visit_id"].alias("visit_id"))
        .select("visit_id", lit(True).alias("_first"))
    )
    is_repeat = when(isnotnull("user_id"), isnull("_first"))
    return (
        deduplicate_visits(visits_df, "user_id", "visit_timestamp")
        .join(first_visits_df, "visit_id", "left")
        .select(
            "visit_id", "user_id", "visit_timestamp", is_repeat.alias("is_repeat_visit")
        )
    )


def cohort_retention(
    visits_df: DataFrame, span: DateSpan = REPORTING_SPAN
) -> DataFrame:
    """Compute monthly retention, with cohorts defined by first-visit month and referral source."""
    user_months_df = (
        visits_df.filter(span.holds("visit_timestamp") & isnotnull("user_id"))
        .groupBy("user_id", month_index("visit_timestamp").alias("month"))
        .agg(
            F.min(struct("visit_timestamp", "visit_id", "referral_source")).alias(
                "first"
            )
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    active_users_df = user_months_df.groupBy(
        month_start("first.visit_timestamp").alias("cohort_month"),
        "first.referral_source",
        (col("month") - month_index("first.visit_timestamp")).alias("months_since"),
    ).agg(count("*").alias("active_users"))
    # Every user is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_month", "referral_source")
    )
    return active_users_df.withColumn("cohort_users", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def segment_profile(visits_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Aggregate visits, party size and time on site by user segment, device and landmark category.

    ``avg_stay_ratio`` is the mean ratio of time on site to the catalogue's average visit time.
    The median is exact.
    """
    group_cols = ("user_segment", "device", "category")
    metric_cols = ("user_id", "party_size", "session_duration_sec")
    deduped_df = deduplicate_visits(
        visits_df, *SERIES_KEY, "user_segment", "device", *metric_cols
    )
    attributes_df = catalogue_df.select(*SERIES_KEY, "category", "avg_visit_time_min")
    # Materialize the narrow projection so the three aggregations don't each repeat deduplication.
    enriched_df = materialize(
        skew_aware_join(
            deduped_df, attributes_df, SERIES_KEY, ["visit_id"], skew_like=visits_df
        ).drop("visit_id", *SERIES_KEY)
    )

    avg_visit_sec = when(
        col("avg_visit_time_min") > 0, col("avg_visit_time_min") * 60.0
    )
    totals_df = enriched_df.groupBy(*group_cols).agg(
        count("*").alias("visits"),
        count_distinct("user_id").alias("users"),
        avg("party_size").alias("avg_party_size"),
        avg(col("session_duration_sec") / avg_visit_sec).alias("avg_stay_ratio"),
    )
    median_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    medians_df = compute_order_statistics(
        enriched_df, "session_duration_sec", median_ranks, group_cols
    ).select(
        struct(*group_cols).alias("group"),
        (col("lower") / 2 + col("upper") / 2).alias("median_duration_sec"),
    )
    segment_counts_df = enriched_df.groupBy(
        col("user_segment").alias("segment")
    ).count()
    return (
        totals_df.join(medians_df, struct(*group_cols) == col("group"), "left")
        .join(segment_counts_df, col("user_segment").eqNullSafe(col("segment")))
        .select(
            *group_cols,
            "visits",
            "users",
            (col("visits") / col("count")).alias("segment_share"),
            "avg_party_size",
            "median_duration_sec",
            "avg_stay_ratio",
        )
    )
