"""Tests for physical plan properties that affect performance at scale but not query results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    timestamp_add,
)

from footcast.operators.profiling import profile_columns
from footcast.operators.weekly import feature_table
from footcast.plans import analysis, demand_index, estimates, features, quality, reports
from footcast.session import session_setting
from footcast.sources.storage import materialize
from footcast.sources.tables import read_table
from tests.work import measured_work


def get_final_plan(df):
    """Run the query and return its final adaptive plan, omitting the "Initial Plan" sections."""
    df.collect()
    final_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and initial_plan_indent is None:
            initial_plan_indent = indent
        elif initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = None
            final_lines.append(line)
    return "\n".join(final_lines)


def find_visit_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if re.search(r"FileScan.*visits\.parquet", line)
    ]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        yield


def test_feature_table_uses_one_pruned_scan_and_one_window(
    spark, sample_dir, no_broadcast
):
    visits = read_table(spark, sample_dir, "visits")
    plan = get_final_plan(
        feature_table(visits, features.read_context(spark, sample_dir))
    )
    (scan,) = find_visit_scans(plan)
    assert "IsNotNull(visit_timestamp)" in scan
    assert not re.search("visit_id|user_id|device|referral_source|user_segment", scan)
    assert plan.count("Window [") == 1


def test_uncatalogued_landmarks_in_one_city_do_not_skew_partitions(
    spark, sample_dir, no_broadcast
):
    num_landmarks = 3000
    template_visit = read_table(spark, sample_dir, "visits").dropna().limit(1)
    # Four weeks of visits produce one feature row per landmark, all in the same city and week.
    visits = template_visit.withColumn(
        "n", explode(sequence(lit(1), lit(4 * num_landmarks)))
    )
    visits = visits.withColumns(
        {
            "city": lit("Unlisted"),
            "landmark_id": (col("n") % num_landmarks).cast("string"),
            "visit_timestamp": timestamp_add(
                "WEEK", ceil(col("n") / num_landmarks), "visit_timestamp"
            ),
        }
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        features_df = feature_table(visits, features.read_context(spark, sample_dir))
        rows = features_df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert partition_sizes.total() == num_landmarks
    assert max(partition_sizes.values()) < num_landmarks * 0.6


def test_reporting_period_filter_is_pushed_down(spark, sample_dir):
    (scan,) = find_visit_scans(
        get_final_plan(analysis.visitor_cohort_retention(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(visit_timestamp,2023-01-01" in scan


@pytest.mark.parametrize(
    "job",
    [
        reports.price_vs_demand,
        quality.series_coverage_audit,
        analysis.weather_impact,
        analysis.event_type_uplift,
        analysis.holiday_week_uplift,
        analysis.year_over_year_growth,
        analysis.daily_peak_occupancy,
        demand_index.demand_score_calibration,
        estimates.approx_unique_visitors,
    ],
    ids=lambda job: job.__name__,
)
def test_job_scans_visits_once_and_uses_only_equi_joins(
    spark, sample_dir, no_broadcast, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert len(find_visit_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_profiling_counts_distinct_values_in_small_input_splits(spark):
    digest = sha2(col("id").cast("string"), 512).alias("digest")
    digests = materialize(spark.range(360_000, numPartitions=6).select(digest))
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Simulate a large table, where splits reach the maximum size regardless of the core count.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        with measured_work(spark) as metrics:
            (profile,) = profile_columns({"digests": digests}).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tuple(profile) == ("digests", "digest", 360_000, 1, 0, 360_000)
    assert metrics["most_read"] <= 120_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
