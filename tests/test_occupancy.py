"""Test that peak occupancy is exact for any time bucket size and shuffles each visit as one row."""

import pytest
from pyspark.sql.functions import col, expr, lit

from footcast.operators.volumes import daily_peak_occupancy
from footcast.plans import analysis, analysis_sql
from footcast.session import session_setting
from footcast.sources.storage import materialize
from tests.support import assert_matches_sql, table, make_visit, write_data_dir
from tests.work import measured_work


@pytest.mark.parametrize("partitions", [8, 400], ids=["whole days", "half days"])
def test_peak_occupancy_is_exact_for_edge_case_visits(spark, tmp_path, partitions):
    # Synthetic data: duplicates, ties, visits ending on a bucket boundary, and invalid rows.
    overnight_visit = make_visit(
        "2023-01-01 23:00", party_size=5, session_duration_sec=7200
    )
    visits = [
        *[overnight_visit] * 3,
        make_visit("2023-01-01 23:00", party_size=5, session_duration_sec=7200),
        make_visit("2023-01-01 23:30", party_size=3, session_duration_sec=1800),
        make_visit("2023-01-02 00:00", party_size=None),
        make_visit("2023-01-02 11:00", party_size=11, session_duration_sec=3600),
        make_visit("2023-01-02 12:00", party_size=11, session_duration_sec=4 * 86_400),
        make_visit("2023-01-04 11:59:59.999999", party_size=0, session_duration_sec=1),
        make_visit("2023-01-04 12:00", party_size=-4),
        make_visit("2023-01-08 12:00"),
        make_visit("2023-03-12 01:30", session_duration_sec=3601),
        make_visit("2023-03-12 02:30"),
        make_visit("1969-12-31 23:59:59", session_duration_sec=2**31 - 1),
        make_visit("2023-01-02 00:30", city="AVON"),
        make_visit(None),
        make_visit(city=None),
        make_visit(landmark_id=None),
        *[make_visit(session_duration_sec=seconds) for seconds in (None, 0, -5)],
    ]
    data_dir = write_data_dir(tmp_path, visits=visits)
    with session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        peaks = analysis.daily_peak_occupancy(spark, data_dir)
        assert_matches_sql(peaks, data_dir, analysis_sql.DAILY_PEAK_OCCUPANCY)


def test_empty_input_returns_no_rows(spark):
    assert daily_peak_occupancy(table(spark, "visits")).collect() == []


def test_each_visit_is_shuffled_once_after_deduplication(spark):
    num_visits = 20_000
    overrides = {
        "visit_id": col("id").cast("string"),
        "visit_timestamp": expr("TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 7 MINUTES"),
    }
    columns = {
        name: overrides.get(name, lit(value))
        for name, value in make_visit(None).items()
    }
    visits = materialize(spark.range(num_visits).withColumns(columns))
    with measured_work(spark) as metrics:
        peaks = daily_peak_occupancy(visits).collect()
    assert sum(day.arrivals for day in peaks) == num_visits
    assert {day.peak_people for day in peaks} == {4}
    assert metrics["shuffled"] < 2.1 * num_visits
