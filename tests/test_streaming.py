"""Streams that crash and restart produce the same tables as the equivalent batch query."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, md5

from footcast.plans import streams, streams_sql
from footcast.plans.forecasts import prepare_model
from footcast.schemas import VISITS
from footcast.sources.feature_store import read_features
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import MissingOutputError, materialize
from footcast.sources.tables import read_table, read_tables, table_path
from footcast.streaming.demand import DailyDemand, ForecastErrors, WeeklyVisits
from footcast.streaming.job import build_isin_filter, replay_table, read_parquet_stream
from footcast.streaming.scoring import RequestScoring
from footcast.streaming.visits import VisitIngest, DeduplicatedVisitTable, VisitorState
from footcast.streaming.weather import WeeklyWeather
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table,
    make_visit,
    make_weekly_visits,
    write_data_dir,
)
from tests.work import measured_work


def run_with_crash_recovery(job, data_dir, table_name, input_dir, monkeypatch):
    """Stream a table as three files, failing once between a batch write and its checkpoint."""
    source_table = pq.read_table(table_path(data_dir, table_name))
    input_dir.mkdir()

    def write_part(part):
        pq.write_table(source_table[part::3], input_dir / f"{part}.parquet")

    def store_then_fail(batch_df, batch_id, store=job.store):
        store(batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("cluster lost")

    write_part(2)
    write_part(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.catch_up(
            read_parquet_stream(job.spark, str(input_dir), table_name, batch_bytes=1)
        )
    write_part(1)
    return job.catch_up(
        read_parquet_stream(job.spark, str(input_dir), table_name, batch_bytes=1)
    )


@pytest.mark.parametrize(
    "kind, name, context, sql",
    [
        (VisitIngest, "visits", [], streams_sql.STREAM_VISIT_INGEST),
        (VisitorState, "visits", [], streams_sql.STREAM_VISITOR_STATE),
        (WeeklyVisits, "visits", [], streams_sql.STREAM_WEEKLY_VISITS),
        (ForecastErrors, "visits", [], streams_sql.STREAM_FORECAST_ERRORS),
        (WeeklyWeather, "weather_feed", [], streams_sql.STREAM_WEEKLY_WEATHER),
        (
            DailyDemand,
            "visits",
            ["weather_daily", "city_events"],
            streams_sql.STREAM_DAILY_DEMAND_CONTEXT,
        ),
    ],
    ids=["ingest", "visitors", "weekly", "errors", "weather", "daily"],
)
def test_stream_matches_batch_query_after_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch, kind, name, context, sql
):
    job = kind(spark, str(tmp_path), *read_tables(spark, awkward_dir, *context))
    for attribute, value in vars(job).items():
        if isinstance(value, UpsertTable | DeduplicatedVisitTable):
            setattr(job, attribute, replace(value, compact_after=2))
    result_df = run_with_crash_recovery(
        job, awkward_dir, name, tmp_path / "inbox", monkeypatch
    )
    assert_matches_sql(result_df, awkward_dir, sql)


def test_each_payload_has_one_response_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    paths = prepare_model(spark, awkward_dir)
    job = RequestScoring(spark, str(tmp_path), paths.features, paths.model)
    input_dir = tmp_path / "inbox"
    responses_df = run_with_crash_recovery(
        job, awkward_dir, "request_payloads", input_dir, monkeypatch
    )
    expected_sql = "SELECT payload_id FROM request_payloads"
    assert_matches_sql(responses_df.select("payload_id"), awkward_dir, expected_sql)


def test_scoring_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="model"):
        RequestScoring(
            spark, str(tmp_path), str(tmp_path / "features"), str(tmp_path / "model")
        )


def test_single_file_is_replayed_exactly_once_in_multiple_batches(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", visits=make_weekly_visits([3, 3, 3]))
    job = VisitIngest(spark, str(tmp_path / "job"))
    for _ in range(2):
        job.catch_up(replay_table(spark, data_dir, "visits", str(tmp_path / "staging")))
        assert {row.batch for row in job.accepted.read().collect()} == {0, 1, 2}
    stored_df = job.accepted.read().select(*VISITS.names)
    assert_same_rows(stored_df, read_table(spark, data_dir, "visits"))


@pytest.mark.parametrize("first_files, is_staged", [(6, False), (1, True)])
def test_new_files_are_ingested_without_double_counting(
    spark, tmp_path, first_files, is_staged
):
    data_dir = str(tmp_path / "my data")
    output_dir = tmp_path / "my output"
    for new_files, expected_total in [(first_files, first_files), (3, first_files + 3)]:
        incoming_df = table(spark, "visits", make_weekly_visits([new_files]))
        writer = incoming_df.write.mode("append").option("maxRecordsPerFile", 1)
        writer.parquet(table_path(data_dir, "visits"))
        (week,) = streams.stream_weekly_visits(
            spark, data_dir, str(output_dir)
        ).collect()
        assert week.current_week_visit_count == expected_total
    assert (output_dir / "arrivals").exists() == is_staged


@pytest.mark.parametrize("kind", [VisitIngest, VisitorState])
def test_small_late_batch_avoids_full_month_scan(spark, tmp_path, kind):
    stored_count = 600_000
    overrides = {
        "visit_id": col("id").cast("string"),
        "user_id": col("id"),
        "visit_timestamp": expr("make_timestamp_ntz(2023, 1, 1 + id % 31, 10, 0, 0)"),
    }
    january_df = spark.range(stored_count).withColumns(
        {
            name: overrides.get(name, lit(value))
            for name, value in make_visit(None).items()
        }
    )
    job = kind(spark, str(tmp_path))
    job.store(job.transform(january_df), 0)
    with measured_work(spark) as metrics:
        job.store(job.transform(table(spark, "visits", [make_visit("2023-01-09")])), 1)
    assert 0 < metrics["read"] < stored_count / 2


def test_scoring_batch_reads_only_requested_weeks(spark, sample_dir, tmp_path):
    paths = prepare_model(spark, sample_dir)
    job = RequestScoring(spark, str(tmp_path), paths.features, paths.model)
    city, landmark_id, week, *_ = read_features(spark, paths.features).first()
    body = json.dumps(
        {"city": city, "landmark_id": landmark_id, "week_start_date": str(week)}
    )
    with measured_work(spark) as metrics:
        job.store(job.transform(table(spark, "request_payloads", [(1, None, body)])), 0)
    assert job.result().first().status == "ok"
    assert metrics["read"] < read_features(spark, paths.features).count() / 20


def test_late_data_recomputes_trailing_week_without_broadcast(
    spark, awkward_dir, tmp_path
):
    context_dfs = read_tables(spark, awkward_dir, "weather_daily", "city_events")
    job = DailyDemand(spark, str(tmp_path), *context_dfs)
    with measured_work(spark) as metrics:
        for batch_id, days in enumerate([(10, 17, 18), (11,)]):
            visits_df = table(
                spark, "visits", [make_visit(f"2023-01-{day}") for day in days]
            )
            job.store(job.transform(visits_df), batch_id)
    trailing_visits = {
        row.date.day: row.trailing_7d_visits for row in job.result().collect()
    }
    assert trailing_visits == {10: 1, 11: 2, 17: 2, 18: 2}
    assert metrics["broadcasts"] == 0


def make_sequential_visits(spark, start, end, timestamp="2023-01-02"):
    """Build one visit per ID in ``[start, end)``, each with a distinct user."""
    overrides = {"visit_id": col("id").cast("string"), "user_id": col("id")}
    columns = [
        overrides.get(name, lit(value)).alias(name)
        for name, value in make_visit(timestamp).items()
    ]
    return spark.range(start, end).select(*columns)


def test_incoming_visits_are_shuffled_once(spark, tmp_path, no_broadcast):
    visit_table = DeduplicatedVisitTable(spark, str(tmp_path), VISITS)
    visit_table.append_unseen(make_sequential_visits(spark, 0, 1000), 0)
    january_df = make_sequential_visits(spark, 0, 280_000).union(
        make_sequential_visits(spark, 500, 1500)
    )
    incoming_df = january_df.union(
        make_sequential_visits(spark, 280_000, 300_000, "2023-02-01")
    )
    with measured_work(spark) as metrics:
        appended_df = visit_table.append_unseen(incoming_df, 1)
    assert (
        appended_df.count()
        == appended_df.select("visit_id").distinct().count()
        == 299_000
    )
    assert len(appended_df.inputFiles()) <= 3
    assert metrics["shuffled"] < 1.2 * 300_000


def test_heavily_duplicated_batch_is_deduplicated_before_shuffle(spark, tmp_path):
    duplicates_df = (
        make_sequential_visits(spark, 0, 1).crossJoin(spark.range(300_000)).drop("id")
    )
    with measured_work(spark) as metrics:
        appended_df = DeduplicatedVisitTable(
            spark, str(tmp_path), VISITS
        ).append_unseen(duplicates_df, 0)
    assert appended_df.count() == 1
    assert metrics["shuffled"] < 3000


def test_stored_visitors_are_shuffled_once_per_batch(spark, tmp_path, no_broadcast):
    job = VisitorState(spark, str(tmp_path))
    user_count = 150_000
    job.store(job.transform(make_sequential_visits(spark, 0, user_count)), 0)
    return_visits_df = make_sequential_visits(
        spark, user_count, user_count + 5000, "2023-02-01"
    )
    with measured_work(spark) as metrics:
        job.store(
            job.transform(
                return_visits_df.withColumn("user_id", col("user_id") - user_count)
            ),
            1,
        )
    assert dict(job.result().groupBy("visits").count().collect()) == {
        1: user_count - 5000,
        2: 5000,
    }
    assert metrics["shuffled"] < 1.5 * user_count


def test_visitor_state_scans_input_twice_and_output_once(spark, tmp_path):
    job = VisitorState(spark, str(tmp_path))
    visit_count = 200_000
    incoming_df = materialize(make_sequential_visits(spark, 0, visit_count).coalesce(2))
    with measured_work(spark) as metrics:
        job.store(job.transform(incoming_df), 0)
    assert job.result().count() == visit_count
    assert metrics["read"] < 3.5 * visit_count


def test_isin_filter_includes_value_found_only_in_last_row(spark):
    df = spark.range(1000).select(expr("IF(id = 999, 2, id % 2)").alias("bucket"))
    buckets_df = spark.range(4).toDF("bucket")
    for max_distinct in (None, 3, 4):
        filtered_df = buckets_df.filter(build_isin_filter(df, "bucket", max_distinct))
        assert_same_rows(filtered_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "kind, sql",
    [
        (VisitIngest, streams_sql.STREAM_VISIT_INGEST),
        (VisitorState, streams_sql.STREAM_VISITOR_STATE),
    ],
    ids=["ingest", "visitors"],
)
def test_edge_case_and_empty_batches_match_batch_query(spark, tmp_path, kind, sql):
    # Synthetic data: late-arriving first visits, a tie across batches, nulls and duplicates.
    duplicate = make_visit("2023-02-01", user_id=1)
    undated = make_visit(None, user_id=4)
    batches = [
        [
            duplicate,
            duplicate,
            undated,
            make_visit(user_id=2, visit_id="b"),
            make_visit(user_id=3, city=None),
        ],
        [],
        [duplicate, undated],
        [
            make_visit("2000-01-01", user_id=1, city=None, landmark_id=None),
            make_visit(user_id=2, visit_id="B", city="Bree", party_size=None),
            make_visit("2023-03-01", user_id=3),
            make_visit(user_id=4),
            make_visit(user_id=None),
        ],
    ]
    job = kind(spark, str(tmp_path / "job"))
    for batch_id, visits in enumerate(batches):
        job.store(job.transform(table(spark, "visits", visits)), batch_id)
    data_dir = write_data_dir(tmp_path / "data", visits=sum(batches, []))
    assert_matches_sql(job.result(), data_dir, sql)


def test_deduplication_shuffles_only_candidate_stored_ids(spark, tmp_path):
    def make_hashed_visits(start, end):
        return make_sequential_visits(spark, start, end).withColumn(
            "visit_id", md5("visit_id")
        )

    job = VisitIngest(spark, str(tmp_path))
    stored_count = 300_000
    job.store(make_hashed_visits(0, stored_count), 0)
    with measured_work(spark) as metrics:
        job.store(make_hashed_visits(stored_count - 500, stored_count + 500), 1)
    assert dict(job.accepted.read().groupBy("batch").count().collect()) == {
        0: stored_count,
        1: 500,
    }
    assert metrics["shuffled_bytes"] < 16 * stored_count


@pytest.mark.parametrize("slots", [1, 1 << 20], ids=["all ids collide", "usual slots"])
def test_hash_prefilter_preserves_deduplication_results(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr("footcast.streaming.visits._TASK_ROWS", 5)
    monkeypatch.setattr("footcast.streaming.visits._ID_SLOTS", slots)
    # Synthetic data: missing IDs and timestamps, and duplicates within and across batches.
    existing = [*make_weekly_visits([8]), make_visit(None), make_visit(visit_id="")]
    null_id_visit = make_visit(visit_id=None)
    new = [make_visit(), make_visit(None), make_visit("2023-02-01")]
    last = make_visit()
    batches = [
        (0, [*existing, null_id_visit], [*existing, null_id_visit]),
        (
            1,
            [*existing[5:], *new, *new, null_id_visit, null_id_visit],
            [*new, null_id_visit],
        ),
        (2, [existing[0], new[0], last], [last]),
        (2, [existing[0], new[0], last], [last]),
        (3, [null_id_visit], [null_id_visit]),
    ]
    visit_table = DeduplicatedVisitTable(
        spark, str(tmp_path), VISITS, compact_after=2, match_hashes=True
    )
    for batch_id, incoming, expected in batches:
        appended_df = visit_table.append_unseen(
            table(spark, "visits", incoming), batch_id
        )
        assert_same_rows(
            appended_df.select(*VISITS.names), table(spark, "visits", expected)
        )
