"""Resumable pipeline for table loading, feature engineering, training and evaluation."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footcast.models.forest import ForestSettings
from footcast.models.store import model_metadata
from footcast.operators.holdout import HOLDOUT_WEEKS
from footcast.plans import modelling
from footcast.plans.features import weekly_features
from footcast.plans.workspace import Workspace
from footcast.schemas import RAW_TABLES
from footcast.sources.defaults import read_holidays
from footcast.sources.storage import (
    MissingOutputError,
    join_path,
    is_complete,
    read_json,
    require_no_path_overlap,
    write_json,
)
from footcast.sources.tables import (
    read_raw_tables,
    require_declared_columns,
    table_path,
    write_tables,
)

__all__ = ["full_forecast_run"]

logger = logging.getLogger(__name__)

STAGES = ("tables", "features", "train", "evaluate")
_INPUT_TABLES = (*RAW_TABLES, "holiday_dates")


class _Stage(NamedTuple):
    run: Callable[[], object]
    find_output: Callable[[], object]
    settings: dict


@dataclass(frozen=True)
class ForecastPipeline:
    """Runs the stages in order, each reading the saved output of its upstream stages.

    Each stage writes a completion marker containing its settings. A stage is rerun if its marker
    or output is missing, if its settings have changed, or if an upstream stage was rerun.
    """

    spark: SparkSession
    data_dir: str
    paths: Workspace
    holdout_weeks: int = HOLDOUT_WEEKS
    seed: int = 42
    forest: ForestSettings = ForestSettings()

    def finished_stages(self) -> list[str]:
        """Return the stages preceding the first incomplete or stale stage."""
        return list(takewhile(self._is_finished, STAGES))

    def resume(self) -> None:
        """Resume the pipeline from the first unfinished stage."""
        for stage in STAGES[len(self.finished_stages()) :]:
            self._run(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if already finished, and invalidate its downstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        finished_count = len(self.finished_stages())
        if finished_count < STAGES.index(stage):
            raise MissingOutputError(
                f"stage {stage} needs stage {STAGES[finished_count]} to finish first"
            )
        self._run(stage)

    def _stage(self, name: str) -> _Stage:
        spark = self.spark
        workspace = self.paths
        holdout_weeks = self.holdout_weeks
        source_settings = {"data_dir": self.data_dir}
        training_settings = {
            **source_settings,
            "holdout_weeks": holdout_weeks,
            "seed": self.seed,
            **asdict(self.forest),
        }
        model_args = (spark, workspace.features, workspace.model)
        stages = {
            "tables": _Stage(self._store_tables, self._has_tables, source_settings),
            "features": _Stage(
                partial(weekly_features, spark, workspace.tables, workspace.root),
                partial(is_complete, spark, workspace.features),
                source_settings,
            ),
            "train": _Stage(
                partial(
                    modelling.train_model,
                    *model_args,
                    holdout_weeks,
                    self.seed,
                    self.forest,
                ),
                partial(model_metadata, spark, workspace.model),
                training_settings,
            ),
            "evaluate": _Stage(
                partial(
                    modelling.evaluate_saved_model,
                    *model_args,
                    workspace.reports,
                    holdout_weeks,
                ),
                partial(modelling.read_summary, spark, workspace.reports),
                training_settings,
            ),
        }
        return stages[name]

    def _store_tables(self) -> None:
        spark, source_dir = self.spark, self.data_dir
        require_no_path_overlap(spark, self.paths.tables, source_dir)
        require_declared_columns(spark, source_dir, RAW_TABLES)
        tables = {
            **read_raw_tables(spark, source_dir),
            "holiday_dates": read_holidays(spark, source_dir),
        }
        write_tables(spark, self.paths.tables, tables)

    def _has_tables(self) -> bool:
        paths = [table_path(self.paths.tables, name) for name in _INPUT_TABLES]
        return all(is_complete(self.spark, path) for path in paths)

    def _record_path(self, name: str) -> str:
        return join_path(self.paths.stages, f"{name}.json")

    def _is_finished(self, name: str) -> bool:
        stage = self._stage(name)
        saved_settings = read_json(self.spark, self._record_path(name))
        return saved_settings == stage.settings and bool(stage.find_output())

    def _run(self, name: str) -> None:
        logger.info("Running stage %s", name)
        for stale_stage in reversed(STAGES[STAGES.index(name) :]):
            write_json(self.spark, self._record_path(stale_stage), {})
        stage = self._stage(name)
        stage.run()
        write_json(self.spark, self._record_path(name), stage.settings)


def full_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    holdout_weeks: int = HOLDOUT_WEEKS,
    seed: int = 42,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run every unfinished stage, or just the named one, and return the latest saved metrics."""
    workspace = Workspace.at(spark, output_dir)
    pipeline = ForecastPipeline(
        spark, data_dir, workspace, holdout_weeks, seed, settings
    )
    if stage is None:
        pipeline.resume()
    else:
        pipeline.run_stage(stage)
    return modelling.latest_metrics(spark, workspace.reports, workspace.model)
