"""Test that approximate aggregates match exact results within their error bounds."""

from itertools import combinations

import pandas as pd
import pytest

from footcast.columns import SERIES_KEY
from footcast.operators import sketches
from footcast.plans import estimates
from tests.support import assert_same_rows


def read_non_null_visits(data_dir, *columns):
    visits = pd.read_parquet(
        f"{data_dir}/visits.parquet", dtype_backend="numpy_nullable"
    )
    return visits.dropna(subset=list(columns))


def test_unique_visitors(spark, data_dir):
    visits = read_non_null_visits(data_dir, "user_id", *SERIES_KEY, "visit_timestamp")
    visits["ym"] = visits.visit_timestamp.dt.strftime("%Y-%m")
    expected = {
        key: (len(group), group.user_id.nunique())
        for level, keys in sketches.VISITOR_LEVELS.items()
        for key, group in visits.assign(level=level).groupby(["level", *keys])
    }
    rows = estimates.approx_unique_visitors(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for *key, count, estimate in rows:
        exact_count, distinct_users = expected[
            tuple(part for part in key if part is not None)
        ]
        assert count == exact_count
        assert estimate == pytest.approx(distinct_users, rel=0.05, abs=1)


def test_session_quantiles(spark, data_dir):
    visits = read_non_null_visits(data_dir, *SERIES_KEY, "session_duration_sec")
    durations = {
        key: group
        for key, group in visits.groupby(list(SERIES_KEY)).session_duration_sec
    }
    for city, group in visits.groupby("city").session_duration_sec:
        durations[city, None] = group
    rows = estimates.approx_session_quantiles(spark, data_dir).collect()
    assert len(rows) == len(durations)
    for row in rows:
        values = durations[row.city, row.landmark_id]
        assert row.sessions == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.DURATION_QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_heavy_users(spark, data_dir):
    counts = read_non_null_visits(data_dir, "user_id").user_id.value_counts()
    total = int(counts.sum())
    expected = [
        (int(user), int(n), total) for user, n in counts.items() if n * 500 >= total
    ]
    assert_same_rows(estimates.approx_heavy_users(spark, data_dir), expected)


@pytest.mark.parametrize("placement", ["id < 200", "id >= 99800", "id % 500 = 0"])
def test_finds_heavy_hitter_at_threshold_regardless_of_row_order(spark, placement):
    visits_df = spark.range(100_000).selectExpr(f"IF({placement}, -1, id) AS user_id")
    assert sketches.find_heavy_hitters(visits_df).collect() == [(-1, 200, 100_000)]


def test_audience_overlap(spark, data_dir):
    users_by_landmark = (
        read_non_null_visits(data_dir, "user_id", *SERIES_KEY)
        .groupby(list(SERIES_KEY))
        .user_id
    )
    top_landmarks = sorted(
        users_by_landmark, key=lambda item: (-len(item[1]), item[0])
    )[:20]
    rows = estimates.approx_audience_overlap(spark, data_dir).collect()
    estimated = {row[:4]: row[4:] for row in rows}
    assert len(rows) == 190
    for (key_a, users_a), (key_b, users_b) in combinations(top_landmarks, 2):
        union_size = len({*users_a} | {*users_b})
        overlap_size = len({*users_a} & {*users_b})
        assert estimated[key_a + key_b] == pytest.approx(
            (union_size, overlap_size), abs=max(union_size * 0.05, 2)
        )


def test_audience_overlap_above_sketch_capacity(spark):
    visits_df = spark.range(400_000).selectExpr(
        "'Avon' AS city",
        "string(id % 2) AS landmark_id",
        "id DIV 2 + id % 2 * 150000 AS user_id",
    )
    (pair,) = sketches.estimate_audience_overlap(visits_df).collect()
    assert pair[4:] == pytest.approx((350_000, 50_000), abs=350_000 * 0.05)
