"""Tests for the command-line interface."""

import pandas as pd
import pytest

from footcast import cli
from footcast.models.store import load_model
from footcast.sources.tables import table_path
from tests.support import monday, make_visit, make_weekly_visits, write_data_dir


def test_help_lists_all_jobs():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.JOBS)


def test_missing_data_dir_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_landmarks"])
    assert "--data-dir" in capsys.readouterr().err


def test_result_csv_is_written_and_cannot_overwrite_input(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", visits=[make_visit(), make_visit()])
    cli.main(
        ["top_landmarks", "--data-dir", data_dir, "--result-csv", str(tmp_path / "top")]
    )
    (part_file,) = (tmp_path / "top").glob("*.csv")
    assert pd.read_csv(part_file).to_numpy().tolist() == [["Avon", "mill", 2]]
    with pytest.raises(ValueError, match="would replace"):
        cli.main(["top_landmarks", "--data-dir", data_dir, "--result-csv", data_dir])


def test_options_are_passed_to_jobs(spark, tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path, visits=make_weekly_visits([3, 1, 4, 1, 5, 9, 2, 6])
    )
    feature_path = table_path(data_dir, "weekly_features")
    model_path = str(tmp_path / "model")
    cli.main(["weekly_features", "--data-dir", data_dir, "--output-dir", data_dir])
    options = ["--holdout-weeks", "2", "--trees", "3"]
    cli.main(
        [
            "train_model",
            "--feature-path",
            feature_path,
            "--model-path",
            model_path,
            *options,
        ]
    )

    assert "predicted_next_week_visit_count" in capsys.readouterr().out
    model = load_model(spark, model_path)
    assert (model.cutoff, model.forest.tree_count) == (monday(5), 3)


def test_parses_date_span_and_rejects_reversed_bounds(capsys):
    parser = cli.build_parser()
    job_args = ["daily_visit_outlook", "--data-dir", "any"]
    options = parser.parse_args([*job_args, "--outlook", "2026-01-01..2026-02-01"])
    assert (options.history.last.year, options.outlook.last.year) == (2024, 2026)
    with pytest.raises(SystemExit):
        parser.parse_args([*job_args, "--history", "2026-02-01..2026-01-01"])
    assert "--history" in capsys.readouterr().err
