"""Tests for scratch storage, completion markers and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from footcast.plans import demand_index, features, modelling, quality
from footcast.schemas import LONG, RAW_TABLES, STRING, build_schema
from footcast.sources import storage
from footcast.sources.csv_files import write_csv
from footcast.sources.feature_store import read_features
from footcast.sources.incremental import AppendTable, UpsertTable
from footcast.sources.tables import (
    register_views,
    create_small_dataframe,
    table_path,
    write_table,
)
from tests.support import (
    table,
    to_sorted_tuples,
    make_visit,
    make_weekly_visits,
    write_data_dir,
)

ENTRIES = build_schema(key=STRING, value=LONG)


def entries(spark, **values):
    return create_small_dataframe(spark, list(values.items()), ENTRIES)


def with_injected_failure(df):
    return df.withColumn("value", raise_error("executor lost").cast("long"))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data")
    storage.require_no_path_overlap(spark, str(tmp_path / "dat"), data_dir)
    for output_path in (data_dir, f"file:{tmp_path}/"):
        with pytest.raises(ValueError, match="would replace"):
            modelling.score_features(spark, data_dir, data_dir, output_path)


def test_overwrites_only_previous_outputs(spark, tmp_path):
    (tmp_path / "part-00000.parquet").write_text("left by a run that stopped")
    assert write_table(spark.range(3), str(tmp_path)).count() == 3

    (tmp_path / "_SUCCESS").rename(tmp_path / "notes.txt")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_truncated_or_missing_json_reads_as_empty(spark, tmp_path):
    storage.write_json(spark, str(tmp_path / "whole.json"), {"a": 1})
    (tmp_path / "cut.json").write_text('{"a": ')
    assert storage.read_json(spark, str(tmp_path / "whole.json")) == {"a": 1}
    assert storage.read_json(spark, str(tmp_path / "cut.json")) == {}
    assert storage.read_json(spark, str(tmp_path / "absent.json")) == {}


def test_rejects_partially_written_feature_table(spark, tmp_path):
    with pytest.raises(storage.MissingOutputError):
        read_features(spark, write_data_dir(tmp_path))


def test_failed_validation_preserves_previous_feature_table(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_dir(tmp_path, visits=make_weekly_visits([1, 2, 3, 4, 5]))
    valid_df = storage.materialize(features.weekly_features(spark, data_dir, data_dir))
    invalid_df = valid_df.withColumn("rolling_std_4w", -1 - col("rolling_std_4w"))
    monkeypatch.setattr(features.weekly, "feature_table", lambda *_: invalid_df)
    with pytest.raises(Exception, match="unsound feature row"):
        features.weekly_features(spark, data_dir, data_dir)
    assert to_sorted_tuples(
        read_features(spark, table_path(data_dir, "weekly_features"))
    ) == to_sorted_tuples(valid_df)


def test_default_city_factors_must_match_a_catalogued_city(spark, tmp_path):
    def compute_scores(city):
        for name in RAW_TABLES:
            rows = (
                [{"city": city, "landmark_id": "mill"}]
                if name == "landmark_meta"
                else []
            )
            write_table(table(spark, name, rows), table_path(str(tmp_path), name))
        return demand_index.daily_demand_score(spark, str(tmp_path))

    assert compute_scores("Rome").count() == 731
    with pytest.raises(ValueError, match="city_factors"):
        compute_scores("Avon")


def test_scratch_space_is_deleted_on_exit(spark):
    with storage.scratch_space(spark) as scratch_dir:
        assert storage.materialize(spark.range(3), within=scratch_dir).count() == 3
    assert not storage.exists(spark, scratch_dir)


def test_audit_reports_missing_column(spark, tmp_path):
    data_dir = write_data_dir(tmp_path)
    write_table(table(spark, "visits").drop("device"), table_path(data_dir, "visits"))
    with pytest.raises(ValueError, match="visits lacks .* device"):
        quality.raw_data_audit(spark, data_dir)


def test_tables_can_be_queried_by_name(spark, tmp_path):
    register_views(spark, write_data_dir(tmp_path, visits=[make_visit(), make_visit()]))
    assert spark.sql("SELECT count(*) FROM visits").first()[0] == 2


def test_cleaning_overwrites_clean_and_quarantine_tables_even_with_no_rows(
    spark, tmp_path
):
    valid_visit = make_visit()
    catalogue = [{"city": "Avon", "landmark_id": "mill"}]
    for name, visits in {
        "before": [make_visit(party_size=0)],
        "after": [valid_visit, valid_visit],
    }.items():
        data_dir = write_data_dir(
            tmp_path / name, visits=visits, landmark_meta=catalogue
        )
        quality.clean_visits(spark, data_dir, str(tmp_path))

    partition_prefix = f"{tmp_path}/judged_visits/destination="
    assert to_sorted_tuples(spark.read.parquet(partition_prefix + "clean")) == [
        (*valid_visit.values(), 2, "ok")
    ]
    assert spark.read.parquet(partition_prefix + "quarantine").count() == 0


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), ENTRIES)
    assert to_sorted_tuples(append_table.read()) == []
    for batch_id in (0, 1, 1):
        append_table.write(entries(spark, a=batch_id), batch_id)
    assert to_sorted_tuples(append_table.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upserts_and_deletes(spark, tmp_path, compact_after):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ENTRIES, ["key"], compact_after=compact_after
    )
    upsert_table.create(entries(spark, a=1, b=1, c=1))
    upsert_table.upsert(entries(spark, b=2, d=2))
    upsert_table.upsert(entries(spark, d=0), delete=entries(spark, c=0, d=0, unknown=0))
    upsert_table.upsert(entries(spark, e=4))
    upsert_table.create(entries(spark, ignored=0))

    assert to_sorted_tuples(upsert_table.read()) == [
        ("a", 1),
        ("b", 2),
        ("d", 0),
        ("e", 4),
    ]
    assert to_sorted_tuples(upsert_table.read(before=1)) == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("d", 2),
    ]
    active_dirs = {
        str(Path(path.removeprefix("file://")).parent)
        for path in upsert_table.read().inputFiles()
    }
    assert len(upsert_table.superseded()) == (3 if compact_after == 2 else 0)
    assert active_dirs.isdisjoint(upsert_table.superseded())


def test_upsert_keeps_highest_version_after_compaction(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ENTRIES, ["key"], version=["value"]
    )
    upsert_table.upsert(entries(spark, a=5, b=5))
    upsert_table.compact()
    for _ in range(2):
        upsert_table.upsert(entries(spark, a=4, b=6))
    assert to_sorted_tuples(upsert_table.read()) == [("a", 5), ("b", 6)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ENTRIES, ["key"])
    upsert_table.create(entries(spark, a=1))
    with pytest.raises(Exception, match="executor lost"):
        upsert_table.upsert(with_injected_failure(entries(spark, a=2)))
    assert to_sorted_tuples(upsert_table.read()) == [("a", 1)]
    upsert_table.upsert(entries(spark, a=3))
    assert to_sorted_tuples(upsert_table.read()) == [("a", 3)]
