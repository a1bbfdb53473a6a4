"""Tests for the training, evaluation and scoring jobs and their output files."""

import json
from pathlib import Path

import pandas as pd
import pytest

from footcast.columns import (
    CATEGORICAL_INPUTS,
    VISIT_COUNT,
    NUMERIC_INPUTS,
    PREDICTION,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    TARGET,
)
from footcast.models.comparison import FORECAST_COLUMN_BY_MODEL
from footcast.models.store import load_model
from footcast.plans import backtests, forecasts, modelling, streams
from footcast.plans.features_sql import (
    LABELLED_WEEKS,
    LAG_ROLLING_FEATURES,
    REQUEST_LOOKUP,
)
from footcast.plans.ingest_sql import VALIDATE_REQUEST_PAYLOADS
from footcast.plans.workspace import Workspace
from footcast.sources.storage import MissingOutputError
from footcast.sources.tables import table_path
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def index_by_series_week(pdf):
    return pdf.set_index(list(SERIES_WEEK_KEY)).sort_index()


def errors(pdf, forecast_col):
    abs_error = (pdf[TARGET] - pdf[forecast_col]).abs()
    pct_error = 100 * abs_error / pdf[TARGET].abs().clip(lower=1)
    return {
        "mae": abs_error.mean(),
        "rmse": (abs_error**2).mean() ** 0.5,
        "mape": pct_error.mean(),
    }


def read_report(report_dir):
    part_files = Path(report_dir).glob("part-*.csv")
    return pd.concat(pd.read_csv(path, keep_default_na=False) for path in part_files)


@pytest.fixture(scope="module")
def weeks(data_dir):
    return index_by_series_week(run_sql(data_dir, LABELLED_WEEKS).to_pandas())


@pytest.fixture(scope="module")
def holdout(weeks):
    return weeks[weeks.age <= 12]


@pytest.fixture(scope="module")
def evaluated(spark, data_dir, tmp_path_factory):
    workspace = Workspace.at(spark, str(tmp_path_factory.mktemp("evaluated")))
    return workspace, index_by_series_week(
        forecasts.evaluate_models(spark, data_dir, workspace.root).toPandas()
    )


def test_full_forest_is_saved_and_beats_persistence_baseline(
    spark, data_dir, weeks, holdout, tmp_path
):
    predictions = index_by_series_week(
        forecasts.train_demand_forest(spark, data_dir, str(tmp_path)).toPandas()
    )
    train = weeks[weeks.age > 12]
    assert predictions[TARGET].to_dict() == holdout[TARGET].to_dict()
    assert set(predictions.train_rows) == {len(train)}
    assert (
        predictions[PREDICTION].between(train[TARGET].min(), train[TARGET].max()).all()
    )
    assert errors(predictions, PREDICTION)["mae"] < errors(holdout, VISIT_COUNT)["mae"]

    model = load_model(spark, str(tmp_path / "model"))
    assert model.forest.tree_count == 400
    assert (
        {model.cutoff}
        == set(predictions.split_cutoff)
        == {min(key[2] for key in holdout.index)}
    )
    assert model.holdout_metrics == pytest.approx(errors(predictions, PREDICTION))


def test_evaluation_joins_all_three_forecasts(spark, data_dir, holdout, evaluated):
    _, predictions = evaluated
    seasonal = index_by_series_week(
        backtests.seasonal_arma_forecast(spark, data_dir).toPandas()
    )
    assert predictions.pred_baseline.to_dict() == holdout[VISIT_COUNT].to_dict()
    assert predictions.pred_sarimax.to_dict() == pytest.approx(
        seasonal.forecast.to_dict()
    )
    assert (
        errors(predictions, "pred_ml")["mae"]
        < errors(predictions, "pred_baseline")["mae"]
    )


def test_saved_reports_match_forecasts(evaluated):
    workspace, predictions = evaluated
    summary = json.loads(Path(workspace.reports, "metrics_summary.json").read_text())
    for model, column in FORECAST_COLUMN_BY_MODEL.items():
        assert summary[model] == pytest.approx(errors(predictions, column))

    for name, keys in {"city": ["city"], "landmark": list(SERIES_KEY)}.items():
        report = read_report(f"{workspace.reports}/metrics_by_{name}.csv").set_index(
            ["model", *keys]
        )
        assert report.drop(columns="test_rows").to_dict("index") == {
            (model, *key): pytest.approx(errors(group, column))
            for model, column in FORECAST_COLUMN_BY_MODEL.items()
            for key, group in predictions.groupby(keys)
        }
    assert read_report(f"{workspace.reports}/predictions_test.csv").shape == (
        len(predictions),
        29 + 3,
    )
    assert (
        read_report(
            f"{workspace.reports}/top_landmark_forecasts.csv"
        ).landmark_id.nunique()
        == 5
    )


def test_rejects_holdout_overlapping_training_weeks(spark, evaluated, tmp_path):
    workspace, _ = evaluated
    with pytest.raises(ValueError, match="overlaps"):
        modelling.evaluate_saved_model(
            spark, workspace.features, workspace.model, str(tmp_path), 13
        )


def test_scoring_reports_missing_model_or_feature_table(
    spark, data_dir, evaluated, tmp_path
):
    (workspace, _), missing_path = evaluated, str(tmp_path / "nowhere")
    requests_path = table_path(data_dir, "score_requests")
    with pytest.raises(MissingOutputError, match="model"):
        modelling.score_requests(spark, workspace.features, missing_path, requests_path)
    with pytest.raises(MissingOutputError, match="feature table"):
        modelling.score_requests(spark, missing_path, workspace.model, requests_path)


def test_batch_request_and_streaming_scores_match(spark, data_dir, tmp_path):
    workspace = Workspace.at(spark, str(tmp_path))
    batch_scores = forecasts.batch_scoring(spark, data_dir, workspace.root)
    labelled_sql = f"SELECT week_start, city, landmark_id, {TARGET}::DOUBLE FROM ({LABELLED_WEEKS})"
    assert_same_rows(batch_scores.drop(PREDICTION), run_sql(data_dir, labelled_sql))
    expected = {
        (city, landmark, str(week)): round(value, 3)
        for week, city, landmark, _, value in batch_scores.collect()
    }

    stream_scores = streams.stream_request_scoring(spark, data_dir, workspace.root)
    parsed_sql = (
        f"SELECT * EXCLUDE (status, first_bad_field) FROM ({VALIDATE_REQUEST_PAYLOADS})"
    )
    assert_matches_sql(stream_scores.drop("status", PREDICTION), data_dir, parsed_sql)

    request_scores = forecasts.request_scoring(spark, data_dir)
    status_sql = f"""
        SELECT request_id, if(status SIMILAR TO 'ok|invalid.*', status, 'not_found') AS status
        FROM ({REQUEST_LOOKUP})
    """
    assert_matches_sql(
        request_scores.select("request_id", "status"), data_dir, status_sql
    )

    for _, *request_key, status, prediction in (
        request_scores.collect() + stream_scores.collect()
    ):
        assert prediction == expected.get(tuple(request_key))
        assert (status == "ok") == (prediction is not None)
        assert (status == "invalid_request") == (None in request_key)


def test_returns_all_forecasts_for_top_landmarks(spark, data_dir, evaluated):
    _, predictions = evaluated
    top_totals = predictions.groupby("landmark_id")[TARGET].sum().nlargest(5)
    actual = index_by_series_week(
        forecasts.top_landmark_forecasts(spark, data_dir).toPandas()
    )
    rankings = set(
        zip(
            actual.landmark_rank, actual.index.get_level_values(1), actual.holdout_total
        )
    )
    assert rankings == {
        (rank, *total) for rank, total in enumerate(top_totals.items(), 1)
    }
    expected = predictions[
        predictions.index.isin(top_totals.index, level="landmark_id")
    ]
    pd.testing.assert_frame_equal(actual[expected.columns], expected)


def test_each_landmark_has_one_best_model(spark, data_dir, evaluated):
    expected = []
    for series_key, group in evaluated[1].groupby(list(SERIES_KEY)):
        scores = {
            m: [*map(float, errors(group, c).values())]
            for m, c in FORECAST_COLUMN_BY_MODEL.items()
        }
        best_model = min(scores, key=lambda model: scores[model][:2])
        expected += [
            (*series_key, m, len(group), *score, m == best_model)
            for m, score in scores.items()
        ]
    assert_same_rows(forecasts.best_model_per_series(spark, data_dir), expected)


def test_tuning_validates_on_weeks_before_holdout(spark, data_dir, weeks):
    results = forecasts.forest_tuning(spark, data_dir).toPandas()
    assert len(results) == 8
    for row in results.itertuples():
        validation = weeks[(weeks.age - 1) // 12 == row.fold]
        assert row.train_rows == (weeks.age > validation.age.max()).sum()
        assert row.validation_rows == len(validation)
        assert row.baseline_mae == pytest.approx(errors(validation, VISIT_COUNT)["mae"])
    best = results[results.is_best]
    assert sorted(best.fold) == [1, 2]
    assert (
        best.mae.mean()
        == results.groupby(["max_depth", "min_leaf_rows"]).mae.mean().min()
    )
    assert best.mae.mean() < best.baseline_mae.mean()


def test_rerun_overwrites_next_week_forecast(spark, data_dir, weeks, tmp_path):
    latest_week_sql = f"""
        SELECT city, landmark_id, week_start, week_start + 7 AS forecast_week,
               {VISIT_COUNT}::DOUBLE AS {VISIT_COUNT}, rolling_mean_4w
        FROM ({LAG_ROLLING_FEATURES}) WHERE {TARGET} ISNULL AND rolling_mean_4w NOTNULL
    """
    for _ in range(2):
        result = forecasts.next_week_forecast(spark, data_dir, str(tmp_path))
    assert_matches_sql(result.drop(PREDICTION), data_dir, latest_week_sql)
    assert_same_rows(forecasts.forecast_table(spark, str(tmp_path)).read(), result)
    assert (
        result.toPandas()[PREDICTION]
        .between(weeks[TARGET].min(), weeks[TARGET].max())
        .all()
    )


def test_next_week_forecast_is_rank_correlated_with_rolling_mean(spark, sample_dir):
    predictions = forecasts.next_week_forecast(spark, sample_dir).toPandas()
    assert predictions[PREDICTION].rank().corr(predictions.rolling_mean_4w.rank()) > 0.9


def test_feature_importance_and_scenarios_handle_edge_case_data(spark, awkward_dir):
    importance = forecasts.forest_feature_importance(spark, awkward_dir).toPandas()
    assert sorted(importance.feature) == sorted(CATEGORICAL_INPUTS + NUMERIC_INPUTS)
    scenarios = forecasts.demand_scenarios(spark, awkward_dir).toPandas()
    assert set(scenarios.groupby(list(SERIES_KEY)).scenario.nunique()) == {3}
    assert importance.notna().all(axis=None) and scenarios.notna().all(axis=None)
