"""Tests for interrupting and resuming the full forecast pipeline."""

from dataclasses import replace
from pathlib import Path

import pytest

from footcast.models.forest import ForestSettings
from footcast.plans import modelling
from footcast.plans.backtests_sql import BASELINE_METRIC_BREAKDOWNS
from footcast.plans.full_run import STAGES, ForecastPipeline, full_forecast_run
from footcast.plans.workspace import Workspace
from footcast.sources.storage import MissingOutputError
from tests.support import assert_matches_sql, assert_same_rows

SMALL_FOREST = ForestSettings(trees=5)


def get_modification_times(*folders):
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
    }


def test_resumed_run_matches_uninterrupted_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    paths = Workspace.at(spark, str(tmp_path))

    def run_pipeline(stage=None):
        return full_forecast_run(
            spark, sample_dir, paths.root, stage, settings=SMALL_FOREST
        )

    def raise_connection_error(df, path):
        raise ConnectionError

    with pytest.raises(MissingOutputError, match="needs stage tables"):
        run_pipeline("train")
    assert run_pipeline("tables").count() == 0

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(modelling, "write_csv", raise_connection_error)
        run_pipeline()
    saved_model_metrics = modelling.latest_metrics(
        spark, paths.reports, paths.model
    ).collect()
    mtimes_before_resume = get_modification_times(
        paths.tables, paths.features, paths.model
    )

    metrics_df = run_pipeline()
    assert (
        get_modification_times(paths.tables, paths.features, paths.model)
        == mtimes_before_resume
    )
    assert_same_rows(
        metrics_df, full_forecast_run(spark, sample_dir, settings=SMALL_FOREST)
    )
    assert_same_rows(metrics_df.filter("model = 'random_forest'"), saved_model_metrics)
    baseline_sql = f"""
        SELECT test_rows, mae, rmse, mape FROM ({BASELINE_METRIC_BREAKDOWNS})
        WHERE model = 'baseline' AND level = 'overall'
    """
    baseline_df = metrics_df.filter("model = 'baseline'").drop(
        "model", "cutoff", "train_rows"
    )
    assert_matches_sql(baseline_df, sample_dir, baseline_sql)

    pipeline = ForecastPipeline(spark, sample_dir, paths, forest=SMALL_FOREST)
    assert pipeline.finished_stages() == list(STAGES)
    assert replace(pipeline, seed=1).finished_stages() == ["tables", "features"]
    run_pipeline("tables")
    assert pipeline.finished_stages() == ["tables"]


def test_rejects_unknown_stage(spark, sample_dir):
    with pytest.raises(ValueError, match="unknown stage"):
        full_forecast_run(spark, sample_dir, stage="deploy")
