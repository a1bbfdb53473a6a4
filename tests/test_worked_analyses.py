"""Small analysis tests with hand-computed expected values, independent of the reference SQL."""

import math
from datetime import date, timedelta

import pytest

from footcast.columns import VISIT_COUNT, SERIES_WEEK_KEY
from footcast.functions.dates import DateSpan
from footcast.plans import analysis, backtests, demand_index, features, quality, reports
from tests.support import (
    assert_same_rows,
    monday,
    make_visit,
    make_weekly_visits,
    write_data_dir,
)

MILL = {"city": "Avon", "landmark_id": "mill"}
FREE_MILL = {**MILL, "ticket_price": 0.0, "popularity_base_score": 0.0}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *job_args, **tables):
        return job(spark, write_data_dir(tmp_path, **tables), *job_args)

    return run_job


@pytest.fixture(scope="module")
def rising_dir(tmp_path_factory):
    """Write weekly counts of 1 to 17: 3 and 4 form the training set, 5 to 16 the holdout."""
    return write_data_dir(
        tmp_path_factory.mktemp("rising"), visits=make_weekly_visits(range(1, 18))
    )


@pytest.mark.parametrize(
    "job, order",
    [
        (reports.monthly_seasonality, lambda row: (row.city, row.month)),
        (reports.price_vs_demand, lambda row: (row.city, -row.visits_count)),
        (reports.returning_user_impact, lambda row: (row.city, -row.is_returning_user)),
        (reports.referral_mix, lambda row: (row.city, row.ym, -row.visits)),
        (reports.weekly_trend, lambda row: (row.city, row.week_start)),
        (quality.referral_shares, lambda row: -row.visits),
    ],
)
def test_reports_are_sorted(spark, sample_dir, job, order):
    sort_keys = [
        order(row) for row in job(spark, sample_dir).collect() if None not in tuple(row)
    ]
    assert len(sort_keys) > 4 and sort_keys == sorted(sort_keys)


def test_weather_impact_is_relative_to_mean_daily_visits(run):
    days = [monday(0) + timedelta(days=offset) for offset in range(3)]
    result_df = run(
        analysis.weather_impact,
        visits=[make_visit(days[0])] + [make_visit(days[1])] * 5,
        landmark_meta=[{**MILL, "indoor_outdoor": "outdoor"}],
        weather_daily=[
            {"city": "Avon", "date": day, "is_rainy": day == days[0]} for day in days
        ],
    )
    expected = [
        (True, None, None, 1, 1, 1.0, 0.5),
        (False, None, None, 2, 5, 2.5, 1.25),
    ]
    assert_same_rows(result_df.drop("indoor_outdoor"), expected)


def test_event_uplift_excludes_event_days_from_controls(run):
    events = [("Avon", monday(2), "festival", 2), ("Avon", monday(4), "sport", 1)]
    visits = make_weekly_visits([1, 2, 9, 3, 6])
    result_df = run(analysis.event_type_uplift, visits=visits, city_events=events)
    assert_same_rows(
        result_df, [("festival", 2, 1, 9, 2.0, 4.5), ("sport", 1, 1, 6, 1.0, 6.0)]
    )


def test_holiday_uplift_baseline_includes_empty_weeks(run):
    result_df = run(
        analysis.holiday_week_uplift,
        DateSpan(monday(0), monday(4)),
        visits=make_weekly_visits([2, 9, 0, 4]),
        holiday_dates=[(monday(1), "one"), (monday(1) + timedelta(days=6), "two")],
    )
    assert_same_rows(
        result_df.filter("season = 'winter'"), [("Avon", "winter", 1, 3, 9.0, 2.0, 4.5)]
    )


def test_price_sensitivity_fits_log_linear_demand(run):
    visits = [make_visit(landmark_id=name) for name in "aaaabbc"]
    prices = {"a": 0.0, "b": 10.0, "c": 20.0, "unvisited": 30.0}
    landmarks = [
        {**MILL, "landmark_id": name, "ticket_price": prices[name]} for name in prices
    ]
    result_df = run(analysis.price_sensitivity, visits=visits, landmark_meta=landmarks)
    assert_same_rows(result_df, [(None, 3, 10.0, -math.log(2) / 10, math.log(4), -1.0)])


def test_rollup_counts_distinct_users_per_level(run):
    visits = [make_visit(party_size=3)] * 2 + [
        make_visit(landmark_id="keep", party_size=0)
    ]
    landmarks = [{**MILL, "ticket_price": 5.0}]
    result_df = run(analysis.demand_rollup, visits=visits, landmark_meta=landmarks)
    expected = [
        ("landmark", "2023-01", "Avon", "mill", 1, 1, 3, 15.0),
        ("landmark", "2023-01", "Avon", "keep", 1, 1, 1, 0.0),
        ("city", "2023-01", "Avon", None, 2, 1, 4, 15.0),
        ("overall", "2023-01", None, None, 2, 1, 4, 15.0),
    ]
    assert_same_rows(result_df, expected)


def test_year_over_year_growth_share_and_rank(run):
    visits = (
        [make_visit()] * 2
        + [make_visit("2024-01-31")] * 3
        + [make_visit("2024-01-01", landmark_id="keep")]
    )
    expected = [
        ("Avon", "mill", date(2023, 1, 1), 2, 0, None, 1.0, 1),
        ("Avon", "mill", date(2024, 1, 1), 3, 2, 1.5, 0.75, 1),
        ("Avon", "keep", date(2024, 1, 1), 1, 0, None, 0.25, 2),
    ]
    assert_same_rows(run(analysis.year_over_year_growth, visits=visits), expected)


def test_z_score_of_exactly_three_is_not_an_anomaly(run):
    visits = make_weekly_visits([4, 4, 4, 4, 11]) + make_weekly_visits(
        [4, 4, 4, 4, 10], landmark_id="keep"
    )
    result_df = run(analysis.weekly_demand_anomalies, visits=visits)
    assert_same_rows(
        result_df, [("Avon", "mill", monday(4), 11, 4.0, 0.0, 3.5, "spike")]
    )


def test_cohort_retention_counts_distinct_users_per_month(run):
    return_visits = [
        make_visit(day, referral_source="ads") for day in ("2023-03-01", "2023-03-31")
    ]
    result_df = run(
        analysis.visitor_cohort_retention,
        visits=[make_visit(), make_visit(user_id=2), *return_visits],
    )
    cohort = (date(2023, 1, 1), "organic")
    assert_same_rows(result_df, [(*cohort, 0, 2, 2, 1.0), (*cohort, 2, 1, 2, 0.5)])


def test_segment_profile(run):
    visits = [
        make_visit(session_duration_sec=seconds) for seconds in (300, 600, 1200, 2700)
    ]
    result_df = run(
        analysis.segment_behaviour_profile,
        visits=[
            *visits,
            visits[0],
            make_visit(device="ios", landmark_id="unlisted", party_size=5),
        ],
        landmark_meta=[{**MILL, "category": "museum", "avg_visit_time_min": 10}],
    )
    expected = [
        ("budget", "web", "museum", 4, 1, 0.8, 2.0, 900.0, 2.0),
        ("budget", "ios", None, 1, 1, 0.2, 5.0, 600.0, None),
    ]
    assert_same_rows(result_df, expected)


def test_calibration_is_exact_when_visits_are_proportional_to_scores(run):
    result_df = run(
        demand_index.demand_score_calibration,
        DateSpan.parse("2025-01-03..2025-01-04"),
        visits=[make_visit("2025-01-03")] * 5 + [make_visit("2025-01-04")] * 6,
        landmark_meta=[FREE_MILL],
        city_factors=[("Avon", 1.0)],
    )
    total_score = 32 * 0.88 * (1 + 1.2)
    assert_same_rows(
        result_df, [("Avon", "mill", 11, total_score, 11 / total_score, 0.0, 1.0)]
    )


def test_outlook_history_starts_at_first_visit(run):
    result_df = run(
        demand_index.daily_visit_outlook,
        DateSpan.parse("2025-01-01..2025-01-07"),
        DateSpan.parse("2027-01-01..2027-01-02"),
        visits=[make_visit("2025-01-06")] * 10
        + [make_visit("2024-12-31"), make_visit("2025-01-08"), make_visit(None)],
        landmark_meta=[FREE_MILL, {**FREE_MILL, "landmark_id": "unvisited"}],
        city_factors=[("Avon", 1.0)],
    )
    friday = date(2027, 1, 1)
    saturday = date(2027, 1, 2)
    expected = [
        (friday, 10, 5.0),
        (saturday, 10, 6.0),
        (friday, 0, None),
        (saturday, 0, None),
    ]
    assert_same_rows(
        result_df.select("date", "history_visits", "expected_visits"), expected
    )
    with pytest.raises(ValueError, match="before it starts"):
        DateSpan.parse("2025-01-02..2025-01-01")


def test_clean_visits_validates_against_custom_date_span(run):
    result_df = run(
        quality.clean_visits,
        None,
        DateSpan.parse("2025-01-01..2025-12-31"),
        visits=[
            make_visit("2025-12-31 23:59", visit_id="in"),
            make_visit("2024-12-31", visit_id="out"),
        ],
        landmark_meta=[MILL],
    )
    assert_same_rows(result_df, [("in", 1, "ok"), ("out", 1, "out_of_span")])


def test_backtest_errors_on_linear_trend(spark, rising_dir):
    result_df = backtests.rolling_origin_backtest(spark, rising_dir)
    errors = {
        "baseline": (1.0, 1.0),
        "rolling_mean": (3.5, 2.75),
        "history_mean": (7.0, 1.0),
    }
    folds = [(1, monday(4), 12), (2, monday(2), 2)]
    expected = [
        (model, *fold, mae)
        for model in errors
        for fold, mae in zip(folds, errors[model])
    ]
    assert_same_rows(
        result_df.select("model", "fold", "cutoff", "test_rows", "mae"), expected
    )


def test_interval_bounds_equal_forecast_plus_one_on_linear_trend(spark, rising_dir):
    result_df = backtests.forecast_intervals(spark, rising_dir).drop(*SERIES_WEEK_KEY)
    expected = [
        (n + 1.0, float(n), n + 1.0, n + 1.0, "pooled", True) for n in range(5, 17)
    ]
    assert_same_rows(result_df, expected)


def test_feature_drift_on_linear_trend(spark, rising_dir):
    result_df = backtests.feature_drift(spark, rising_dir).filter(
        f"feature IN ('{VISIT_COUNT}', 'avg_temp')"
    )
    expected = [
        (VISIT_COUNT, 0, 0, 3.5, 10.5, 0.5**0.5, 7 / 0.5**0.5),
        ("avg_temp", 2, 12, *[None] * 4),
    ]
    assert_same_rows(result_df, expected)


def test_one_hot_encoding_ignores_season_unseen_in_training(spark, rising_dir):
    april_df = features.encoded_features(spark, rising_dir).filter(
        f"week_start = '{monday(15)}'"
    )
    result_df = april_df.filter("feature_index < 5").select(
        "feature_index", "feature", "feature_value"
    )
    indicators = [(0, "city=Avon", 1.0), (1, "landmark_id=mill", 1.0)]
    assert_same_rows(
        result_df, [*indicators, (3, "week_of_year", 16.0), (4, "month", 4.0)]
    )


def test_exponential_smoothing_selects_alpha_with_lowest_error(run):
    result_df = run(
        backtests.exponential_smoothing_forecast, visits=make_weekly_visits([2, 12, 7])
    )
    assert_same_rows(result_df, [("Avon", "mill", 3, monday(2), 0.5, 100.0, 7.0)])


def test_gap_filled_lags_treat_empty_weeks_as_zero(run):
    result_df = run(
        features.gap_filled_lag_features, visits=make_weekly_visits([2, 0, 4])
    )
    expected = [
        (monday(0), 2, None, None, None, 0.0, 0),
        (monday(1), 0, 2, None, None, 0.0, 4),
        (monday(2), 4, 0, 2, 1.0, 2**0.5, None),
    ]
    assert_same_rows(result_df.drop("city", "landmark_id"), expected)


def test_coverage_audit_reports_series_gap(run):
    result_df = run(
        quality.series_coverage_audit,
        visits=make_weekly_visits([1, 1, 1, 0, 0, 1, 1]),
        weather_daily=[{"city": "Avon", "date": monday(5)}],
    )
    assert_same_rows(
        result_df, [("Avon", "mill", monday(0), monday(6), 5, 2, 2, 2, 1, 1, False)]
    )


def test_misspelt_keys_include_only_case_and_whitespace_variants(run):
    visits = [make_visit(), make_visit(city="Avno")] + [make_visit(city="AVON ")] * 2
    result_df = run(quality.misspelt_landmark_keys, visits=visits, landmark_meta=[MILL])
    assert_same_rows(result_df, [("AVON ", "mill", 2, "Avon", "mill", 1)])
