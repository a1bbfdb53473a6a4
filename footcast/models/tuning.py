"""Tune forest depth and leaf size by time series cross-validation, excluding the final holdout."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from footcast.columns import VISIT_COUNT, PREDICTION, TARGET
from footcast.models.forest import (
    COMPACT_FOREST,
    DemandForest,
    ForestEncoder,
    ForestSettings,
)
from footcast.operators.holdout import HOLDOUT_WEEKS, TimeSplit, split_by_time
from footcast.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from footcast.session import run_concurrently
from footcast.sources.tables import create_small_dataframe

_RESULT_SCHEMA = build_schema(
    max_depth=INT,
    min_leaf_rows=INT,
    fold=INT,
    train_rows=LONG,
    validation_rows=LONG,
    baseline_mae=DOUBLE,
    mae=DOUBLE,
    is_best=BOOLEAN,
)


class _ValidationScore(NamedTuple):
    train_rows: int
    validation_rows: int
    baseline_mae: float
    mae: float


def _evaluate_fold(
    fold: TimeSplit, candidates: list[ForestSettings]
) -> dict[ForestSettings, _ValidationScore]:
    """Evaluate every candidate on one fold, reusing a single fitted encoder."""
    encoder = ForestEncoder.fit(fold.train)

    def evaluate(settings: ForestSettings) -> _ValidationScore:
        scored_df = DemandForest.fit(fold.train, settings, encoder=encoder).predict(
            fold.test
        )
        mae_exprs = [
            avg(F.abs(col(TARGET) - col(name))) for name in (VISIT_COUNT, PREDICTION)
        ]
        return _ValidationScore(
            encoder.train_rows, *scored_df.agg(count("*"), *mae_exprs).first()
        )

    scores = run_concurrently(
        fold.rows.sparkSession,
        [partial(evaluate, candidate) for candidate in candidates],
    )
    return dict(zip(candidates, scores))


def tune_forest(
    features_df: DataFrame,
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (2, 10),
    num_folds: int = 2,
    fold_weeks: int = HOLDOUT_WEEKS,
    base_settings: ForestSettings = COMPACT_FOREST,
) -> DataFrame:
    """Grid search depth and leaf size over ``num_folds`` validation windows before the holdout.

    Each fold trains on all earlier weeks. ``is_best`` marks the lowest mean MAE; ties go to the
    simpler forest.
    """
    spark = features_df.sparkSession
    splits = [split_by_time(features_df, fold_weeks)]
    for _ in range(num_folds):
        splits.append(split_by_time(splits[-1].train, fold_weeks))
    candidates = [
        replace(base_settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in product(
            sorted(depths), sorted(leaf_sizes, reverse=True)
        )
    ]
    fold_scores = run_concurrently(
        spark, [partial(_evaluate_fold, fold, candidates) for fold in splits[1:]]
    )
    best = min(
        candidates,
        key=lambda candidate: fmean(scores[candidate].mae for scores in fold_scores),
    )
    rows = [
        (
            candidate.max_depth,
            candidate.min_leaf_rows,
            fold,
            *scores[candidate],
            candidate == best,
        )
        for candidate in candidates
        for fold, scores in enumerate(fold_scores, start=1)
    ]
    return create_small_dataframe(spark, rows, _RESULT_SCHEMA)
