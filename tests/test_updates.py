"""Stored tables reach the same state however their changes are batched, ordered or replayed."""

from datetime import datetime

import pytest

from footcast.operators.changes import split_by_arrival_time
from footcast.plans import updates, updates_sql
from footcast.plans.features import read_context
from footcast.sources.feature_store import read_features
from footcast.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    monday,
    make_visit,
    make_weekly_visits,
    write_data_dir,
)
from tests.work import measured_work


@pytest.mark.parametrize(
    "kind, start, feed, sql",
    [
        (
            updates.VisitTable,
            "visits",
            "visit_changes",
            updates_sql.MERGE_VISIT_CHANGES,
        ),
        (
            updates.WeatherTable,
            "weather_daily",
            "weather_feed",
            updates_sql.UPSERT_WEATHER_FEED,
        ),
    ],
    ids=["visits", "weather"],
)
def test_reversed_and_replayed_batches(
    spark, awkward_dir, tmp_path, kind, start, feed, sql
):
    target = kind(spark, str(tmp_path))
    target.create(read_table(spark, awkward_dir, start))
    first_df, second_df, third_df = split_by_arrival_time(
        read_table(spark, awkward_dir, feed), 3
    )
    target.merge(third_df)
    target.merge(second_df)
    target.table.compact()
    target.merge(first_df)
    target.merge(second_df)
    assert_matches_sql(target.read(), awkward_dir, sql)


def test_refresh_rewrites_only_affected_landmarks(spark, tmp_path):
    shrinking = make_weekly_visits([1, 1, 1, 1], landmark_id="shrinking")
    growing = make_weekly_visits([0, 2, 2, 2], landmark_id="growing")
    untouched = make_weekly_visits([1, 2, 3, 4, 5], landmark_id="untouched")
    changes = [
        {**shrinking[0], "change_id": 1, "op": "upsert", "landmark_id": "growing"},
        {**untouched[0], "change_id": 2, "op": "ping"},
    ]
    visits = shrinking + growing + untouched
    data_dir = write_data_dir(tmp_path, visits=visits, visit_changes=changes)
    visits_df, changes_df = read_tables(spark, data_dir, "visits", "visit_changes")
    feature_table = updates.FeatureTable(
        spark, str(tmp_path / "features"), read_context(spark, data_dir)
    )

    def collect_landmark_ids(df):
        return sorted(row.landmark_id for row in df.collect())

    feature_table.create(visits_df)
    assert collect_landmark_ids(feature_table.read()) == [
        "shrinking",
        "untouched",
        "untouched",
    ]
    for _ in range(2):
        assert collect_landmark_ids(feature_table.refresh(visits_df, changes_df)) == [
            "growing"
        ]
        assert collect_landmark_ids(feature_table.read()) == [
            "growing",
            "untouched",
            "untouched",
        ]
    features_df = read_features(spark, str(tmp_path / "features"))
    assert_matches_sql(features_df, data_dir, updates_sql.REFRESH_WEEKLY_FEATURES)


@pytest.mark.parametrize("name", updates.__all__)
def test_rerun_includes_new_base_table_rows(spark, tmp_path, name):
    visits = make_weekly_visits([1, 2, 3, 4, 5, 6, 7])
    metadata = {"received_at": datetime(2025, 1, 1)}
    for week_count in (4, 7):
        data_dir = write_data_dir(
            tmp_path / "data",
            visits=[
                row
                for row in visits
                if row["visit_timestamp"].date() < monday(week_count)
            ],
            visit_changes=[{**visits[4], **metadata, "change_id": 1, "op": "delete"}],
            weather_daily=[
                {"city": "Avon", "date": monday(week)} for week in range(week_count)
            ],
            weather_feed=[
                {**metadata, "reading_id": 1, "city": "Avon", "date": monday(0)}
            ],
        )
        result_df = getattr(updates, name)(spark, data_dir, str(tmp_path / "stored"))
        assert_matches_sql(result_df, data_dir, getattr(updates_sql, name.upper()))


def test_merged_changes_persist_after_base_table_is_replaced(spark, tmp_path):
    deleted, added = make_visit(), make_visit()
    changes = [
        {**deleted, "change_id": 1, "op": "delete", "received_at": datetime(2025, 1, 1)}
    ]
    for tables in (
        {"visits": [deleted], "visit_changes": changes},
        {"visits": [deleted, added]},
    ):
        data_dir = write_data_dir(tmp_path / "data", **tables)
        merged_df = updates.merge_visit_changes(
            spark, data_dir, str(tmp_path / "stored")
        )
    assert [row.visit_id for row in merged_df.collect()] == [added["visit_id"]]


def test_refresh_reverts_superseded_landmark_change(spark, tmp_path):
    visits = make_weekly_visits([2, 2, 2, 2]) + make_weekly_visits(
        [3, 3, 3, 3], landmark_id="keep"
    )
    changes = [{**visits[0], "change_id": 1, "op": "upsert", "landmark_id": "keep"}]
    changes.append({**visits[0], "change_id": 2, "op": "upsert"})
    data_dir = write_data_dir(tmp_path, visits=visits, visit_changes=changes)
    visits_df, changes_df = read_tables(spark, data_dir, "visits", "visit_changes")
    feature_table = updates.FeatureTable(
        spark, str(tmp_path / "features"), read_context(spark, data_dir)
    )
    feature_table.create(visits_df)
    feature_table.refresh(visits_df, changes_df.filter("change_id = 1"))
    feature_table.refresh(visits_df, changes_df)
    assert_matches_sql(
        feature_table.read(), data_dir, updates_sql.REFRESH_WEEKLY_FEATURES
    )


def test_refresh_shuffles_less_than_half_of_full_build(
    spark, sample_dir, tmp_path, no_broadcast
):
    visits_df, changes_df = read_tables(spark, sample_dir, "visits", "visit_changes")
    feature_table = updates.FeatureTable(
        spark, str(tmp_path), read_context(spark, sample_dir)
    )
    with measured_work(spark) as build_metrics:
        feature_table.create(visits_df)
    with measured_work(spark) as refresh_metrics:
        feature_table.create(visits_df)
        feature_table.refresh(visits_df, changes_df)
    assert 0 < refresh_metrics["shuffled"] < build_metrics["shuffled"] / 2


def test_reading_merged_visits_scans_the_snapshot_once(spark, sample_dir, no_broadcast):
    merged_df = updates.merge_visit_changes(spark, sample_dir)
    with measured_work(spark) as metrics:
        row_count = len(merged_df.collect())
    assert (
        row_count < metrics["read"] < 1.2 * row_count
        and metrics["shuffled"] < 1.2 * row_count
    )
