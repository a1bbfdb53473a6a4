"""Small test cases with hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from footcast.columns import SERIES_WEEK_KEY, TARGET
from footcast.functions.dates import DateSpan
from footcast.operators import profiling, reports, volumes, weekly
from footcast.operators.demand_score import compute_daily_scores
from footcast.operators.holdout import split_by_time
from footcast.plans import features
from footcast.schemas import WEEKLY_FEATURES
from tests.support import (
    assert_same_rows,
    monday,
    table,
    to_sorted_tuples,
    make_visit,
    make_weekly_visits,
    write_data_dir,
)

COUNTS_WITH_A_GAP = [2, 4, 6, 3, 0, 5, 1, 7]


def test_lags_skip_empty_weeks(spark):
    counts_df = weekly.count_weekly_visits(
        table(spark, "visits", make_weekly_visits(COUNTS_WITH_A_GAP))
    )
    rows = (
        weekly.with_lags(counts_df)
        .orderBy("week_start")
        .drop(*SERIES_WEEK_KEY)
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (2, None, None, None, 0, 4),
        (4, 2, None, None, 0, 6),
        (6, 4, 2, 3.0, pytest.approx(1.414214), 3),
        (3, 6, 4, 4.0, 2.0, 5),
        (5, 3, 6, 3.75, pytest.approx(1.707825), 1),
        (1, 5, 3, 4.5, pytest.approx(1.290994), 7),
        (7, 1, 5, 3.75, pytest.approx(2.217356), None),
    ]


def test_missing_context_does_not_drop_feature_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, visits=make_weekly_visits(COUNTS_WITH_A_GAP))
    features_df = features.weekly_features(spark, data_dir)
    assert features_df.schema == WEEKLY_FEATURES
    assert_same_rows(
        features_df.select(
            "week_start", "category", "rainy_days_count", "events_count_week"
        ),
        [(monday(week), None, None, 0.0) for week in (2, 3, 5, 6)],
    )
    with pytest.raises(Exception, match="unsound feature row: Avon mill"):
        features.with_feature_checks(
            features_df.withColumn("rolling_std_4w", lit(-1.0))
        ).collect()


def test_features_do_not_leak_future_weeks(spark, tmp_path):
    def build_features(dir_name, counts):
        data_dir = write_data_dir(
            tmp_path / dir_name, visits=make_weekly_visits(counts)
        )
        features_df = features.weekly_features(spark, data_dir)
        return features_df.filter(col("week_start") <= monday(4)).drop(TARGET)

    assert_same_rows(
        build_features("a", [3, 1, 4, 1, 5, 9]),
        build_features("b", [3, 1, 4, 1, 5, 2, 6, 5]),
    )


def test_holdout_cutoff_counts_only_non_empty_weeks(spark):
    labelled_df = weekly.build_labelled_weeks(
        table(spark, "visits", make_weekly_visits(COUNTS_WITH_A_GAP))
    )
    split = split_by_time(labelled_df, 3)
    assert (split.cutoff, split.train.count(), split.test.count()) == (monday(3), 1, 3)
    for invalid_holdout_weeks in (0, 4):
        with pytest.raises(ValueError, match="holdout"):
            split_by_time(labelled_df, invalid_holdout_weeks)
    assert split_by_time(labelled_df, 9, need_training=False).test.count() == 4


def test_event_impact_deduplicates_event_days_and_skips_days_without_visits(spark):
    visits_df = table(
        spark, "visits", [make_visit("2023-01-01")] * 4 + [make_visit("2023-01-02")] * 2
    )
    days_and_levels = [(1, 1), (1, 3), (3, 2)]
    events = [
        ("Avon", date(2023, 1, day), "sport", level) for day, level in days_and_levels
    ]
    impact_df = reports.event_impact(visits_df, table(spark, "city_events", events))
    assert impact_df.collect() == [("Avon", 1, 4.0, 3.0, 1), ("Avon", 0, 2.0, 0.0, 1)]


def test_weekend_ratio_is_null_and_sorts_last_without_weekday_visits(spark):
    visits = [
        make_visit("2023-01-07"),
        make_visit("2023-01-08", city="B"),
        *[make_visit(city="B")] * 3,
    ]
    ratios = reports.weekend_ratio(table(spark, "visits", visits)).collect()
    assert ratios == [("B", 1, 3, 0.3333), ("Avon", 1, 0, None)]


def test_top_landmarks_breaks_ties_nulls_first_then_by_code_point(spark):
    visits = [make_visit(city=city) for city in ("a", "Z", None, "b", "b")]
    top_rows = reports.top_landmarks(table(spark, "visits", visits), 3).collect()
    assert [row.city for row in top_rows] == ["b", None, "Z"]


def test_quartiles_are_interpolated(spark):
    profile_df = profiling.daily_volume_profile(
        table(spark, "visits", make_weekly_visits([1, 2, 4, 10]))
    )
    assert profile_df.first() == (
        "Avon",
        4,
        4.25,
        pytest.approx(4.031129),
        1,
        1.75,
        3.0,
        5.5,
        10,
    )


def test_occupancy_spans_midnight_with_exclusive_end_time(spark):
    visits = [
        make_visit("2023-01-01 23:00", party_size=5, session_duration_sec=7200),
        make_visit("2023-01-02 00:30", party_size=None, session_duration_sec=60),
        make_visit("2023-01-02 01:00", party_size=6),
    ]
    peaks_df = volumes.daily_peak_occupancy(table(spark, "visits", visits))
    assert to_sorted_tuples(
        peaks_df.select("arrivals", "peak_people", "peak_time")
    ) == [
        (1, 5, datetime(2023, 1, 1, 23)),
        (2, 6, datetime(2023, 1, 2, 0, 30)),
    ]


@pytest.mark.parametrize(
    "day, setting, price, temperature, rainy, intensity, city_factor, score",
    [
        (date(2023, 7, 1), "outdoor", 30.0, 32.0, True, 2, 1.12, 113.239109),
        (date(2023, 1, 3), "indoor", 0.0, 0.0, True, None, 1.0, 93.3504),
        (date(2023, 4, 4), "outdoor", 0.0, 31.0, False, None, 1.0, 121.992),
        (date(2023, 4, 4), "outdoor", 5000.0, 31.0, False, None, 1.0, 0.2),
        (date(2023, 4, 4), "outdoor", None, 31.0, False, None, 1.0, None),
    ],
)
def test_demand_score(
    spark, day, setting, price, temperature, rainy, intensity, city_factor, score
):
    scores_df = compute_daily_scores(
        table(
            spark, "landmark_meta", [("mill", "", "Avon", "", price, setting, 60, 0.5)]
        ),
        table(
            spark, "weather_daily", [("Avon", day, temperature, 0.0, rainy, None, None)]
        ),
        table(
            spark,
            "city_events",
            [("Avon", day, "sport", intensity)] if intensity else [],
        ),
        table(spark, "city_factors", [("Avon", city_factor)]),
        DateSpan(day, day),
    )
    assert [row.demand_score for row in scores_df.collect()] == [pytest.approx(score)]
