"""Tests for date, rounding and error metric column expressions."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, expr

from footcast.functions import dates
from footcast.functions.arithmetic import correlation, divide_and_round
from footcast.functions.errors import error_metric_aggregates


def test_calendar_attributes_match_standard_library(spark):
    span = dates.DateSpan(date(2022, 12, 25), date(2025, 1, 6))
    end_of_day = col("day").cast("timestamp_ntz") + expr("INTERVAL 86399 SECONDS")
    days_df = spark.range(1).select(explode(span.days()).alias("day"))
    date_funcs = (dates.week_start, dates.is_weekend, dates.year_month, dates.season)
    rows = days_df.select("day", *[func(end_of_day) for func in date_funcs]).collect()

    assert len(rows) == (span.last - span.first).days + 1
    for day, week_start, is_weekend, year_month, season in rows:
        assert week_start == day - timedelta(days=day.weekday())
        assert is_weekend == (day.isoweekday() in (6, 7))
        assert year_month == f"{day:%Y-%m}"
        assert season == ["winter", "spring", "summer", "autumn"][day.month % 12 // 3]


def test_date_span_includes_entire_end_date(spark):
    times = [
        datetime(2022, 12, 31, 23, 59),
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
    ]
    df = spark.createDataFrame([(time,) for time in times], "at timestamp_ntz")
    assert [
        row.at for row in df.filter(dates.REPORTING_SPAN.holds("at")).collect()
    ] == [times[1]]


def test_whole_weeks_trims_only_partial_weeks():
    trimmed = dates.REPORTING_SPAN.whole_weeks()
    assert (trimmed.first, trimmed.last) == (date(2023, 1, 2), date(2024, 12, 29))
    assert trimmed.whole_weeks() == trimmed
    with pytest.raises(ValueError):
        dates.DateSpan(trimmed.last, trimmed.first)


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02",
        "0000-01-01",
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in ["2024-02-29", *invalid]], "text string"
    )
    parsed = [row[0] for row in df.select(dates.parse_iso_date(col("text"))).collect()]
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_divide_and_round_matches_exact_fractions(spark):
    pairs = [(n, d) for n in range(-300, 301) for d in (0, 1, 3, 8, 40, 200)]
    pairs += [(1005 * 10**15 + offset, 10**18) for offset in (-1, 0, 1)]
    n, d = col("n"), col("d")
    rounded_df = spark.createDataFrame(pairs, "n long, d long").select(
        n, d, divide_and_round(n, d, 2), divide_and_round(n, d, 2, halves_to_even=True)
    )
    for numerator, denominator, half_up, half_even in rounded_df.collect():
        if denominator == 0:
            assert half_up is None and half_even is None
            continue
        exact = Fraction(100 * numerator, denominator)
        assert (
            half_up
            == math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact) / 100
        )
        assert half_even == round(exact) / 100


def test_error_metrics_match_known_values(spark):
    df = spark.createDataFrame(
        [(0, 2), (10, 8), (20, 25), (5, 5)], "actual int, forecast int"
    )
    metrics = df.agg(*error_metric_aggregates("actual", "forecast")).first()
    assert tuple(metrics) == pytest.approx((2.25, 2.872281, 61.25))


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame(
        [(x, 0.1, -2.0 * x) for x in (1.0, 2.0, 5.0)], ["x", "flat", "y"]
    )
    constant_corr, negative_corr = df.agg(
        correlation("x", "flat"), correlation("x", "y")
    ).first()
    assert constant_corr is None
    assert negative_corr == pytest.approx(-1)
