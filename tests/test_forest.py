"""Tests for the random forest model, using synthetic features with a known signal."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, floor, lit, when

from footcast.columns import (
    CATEGORICAL_INPUTS,
    VISIT_COUNT,
    NUMERIC_INPUTS,
    PREDICTION,
    TARGET,
    WEEK,
)
from footcast.functions.arithmetic import deterministic_uniform
from footcast.models import what_if
from footcast.models.forest import COMPACT_FOREST, DemandForest, ForestSettings
from footcast.models.store import TrainedModel, load_model, save_model
from footcast.operators.holdout import split_by_time
from footcast.schemas import WEEKLY_FEATURES
from footcast.sources.storage import materialize
from tests.support import assert_same_rows, monday, to_sorted_tuples


def make_synthetic_split(spark, num_rows, overrides):
    """Build a weekly train/test split for 100 landmarks. Only `overrides` columns carry signal."""
    exprs = {
        **{name: lit(None) for name in WEEKLY_FEATURES.names},
        **{name: deterministic_uniform(1, name, "id") for name in NUMERIC_INPUTS},
        "city": lit("Avon"),
        "landmark_id": col("id") % 100,
        WEEK: date_add(lit(monday(0)), 7 * floor(col("id") / 100).cast("int")),
        **overrides,
    }
    columns = [
        exprs[field.name].cast(field.dataType).alias(field.name)
        for field in WEEKLY_FEATURES
    ]
    return split_by_time(materialize(spark.range(num_rows).select(*columns)))


@pytest.fixture(scope="module")
def split(spark):
    """Build a split where rain halves next week's visits and nothing else changes them.

    One landmark is an outlier with far more visits than the other 99.
    """
    landmark_id = col("id") % 100
    base_visits = when(landmark_id == 0, 100_000.0).otherwise(10.0 + landmark_id)
    is_rainy = deterministic_uniform(1, "rain", "id") < 0.5
    overrides = {
        VISIT_COUNT: base_visits,
        "rolling_mean_4w": base_visits,
        "rainy_days_count": when(is_rainy, 7).otherwise(0),
        TARGET: when(is_rainy, base_visits / 2).otherwise(base_visits),
    }
    return make_synthetic_split(spark, 4000, overrides)


@pytest.fixture(scope="module")
def forest(split):
    return DemandForest.fit(split.train, COMPACT_FOREST)


def test_beats_persistence_baseline_for_outlier_and_typical_landmarks(split, forest):
    errors_df = (
        forest.predict(split.test)
        .groupBy(col("landmark_id") == "0")
        .agg(
            *[avg(F.abs(col(TARGET) - col(name))) for name in (PREDICTION, VISIT_COUNT)]
        )
    )
    for _, forest_mae, persistence_mae in errors_df.collect():
        assert forest_mae < persistence_mae / 2


def test_fit_is_independent_of_partitioning_and_join_strategy(
    split, forest, no_broadcast
):
    shuffled_df = materialize(
        split.train.repartition(5).sortWithinPartitions("avg_temp")
    )
    retrained_forest = DemandForest.fit(shuffled_df, COMPACT_FOREST)
    assert_same_rows(retrained_forest.predict(split.test), forest.predict(split.test))


def test_predictions_stay_in_training_range_for_nulls_unseen_categories_and_outliers(
    split, forest
):
    base_df = split.test.limit(1)
    null_df = base_df.withColumns(
        {name: when(lit(False), col(name)) for name in base_df.columns}
    )
    unseen_df = base_df.withColumns(
        {name: lit("unseen") for name in CATEGORICAL_INPUTS}
    )
    outlier_df = base_df.withColumn(VISIT_COUNT, lit(1e12))
    predictions = forest.predict(
        null_df.union(unseen_df).union(outlier_df).drop(TARGET)
    ).collect()
    assert [5.5 <= row[PREDICTION] <= 100_000 for row in predictions] == [True] * 3


def test_missing_feature_error_includes_column_name(split, forest):
    with pytest.raises(ValueError, match="avg_temp"):
        forest.predict(split.test.drop("avg_temp"))


def test_save_and_load_preserves_predictions(spark, split, forest, tmp_path):
    for test_rows in (1, 2):
        model = TrainedModel(forest, split.cutoff, test_rows, {"mae": 0.5})
        save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded == TrainedModel(loaded.forest, split.cutoff, 2, {"mae": 0.5})
    assert to_sorted_tuples(loaded.forest.predict(split.test)) == to_sorted_tuples(
        forest.predict(split.test)
    )


@pytest.mark.parametrize("target_scale", ["log", "count"])
def test_predicts_30x_spike_without_clipping(spark, tmp_path, target_scale):
    events = (deterministic_uniform(1, "event", "id") < 0.05).cast("int")
    overrides = {
        VISIT_COUNT: lit(10),
        "events_count_week": events,
        TARGET: 10 + 290 * events,
    }
    split = make_synthetic_split(spark, 3000, overrides)
    forest = DemandForest.fit(
        split.train, ForestSettings(trees=8, target_scale=target_scale)
    )
    save_model(spark, TrainedModel(forest, split.cutoff, 0, {}), str(tmp_path))
    predictions = load_model(spark, str(tmp_path)).forest.predict(split.test).toPandas()
    assert predictions[PREDICTION].to_numpy() == pytest.approx(
        predictions[TARGET].to_numpy()
    )
    assert predictions[TARGET].max() == 300


def test_each_tree_bootstraps_from_full_training_set(spark, tmp_path):
    split = make_synthetic_split(spark, 41_200, {TARGET: col("id") % 100})
    forest = DemandForest.fit(split.train, ForestSettings(trees=60, max_depth=1))
    forest.trees.save(str(tmp_path / "trees"))
    root_nodes_df = spark.read.parquet(str(tmp_path / "trees" / "data")).where(
        "nodeData.id = 0"
    )
    sample_sizes = [row.nodeData.rawCount for row in root_nodes_df.collect()]
    assert sample_sizes == pytest.approx([40_000] * 60, rel=0.03)


def test_deeper_trees_train_on_fewer_partitions(spark, monkeypatch):
    split = make_synthetic_split(spark, 41_200, {TARGET: col("id") % 100})
    stats_by_depth = {}

    def record_input_stats(regressor, df):
        stats_by_depth[regressor.getMaxDepth()] = (
            df.rdd.getNumPartitions(),
            df.count(),
        )

    monkeypatch.setattr(RandomForestRegressor, "fit", record_input_stats)
    for depth in (5, 10):
        DemandForest.fit(split.train, ForestSettings(trees=24, max_depth=depth))
    assert stats_by_depth == {5: (6, 40_000), 10: (4, 40_000)}


def test_permutation_importance_identifies_informative_features(split, forest):
    ranking = sorted(what_if.permutation_importance(forest, split.test).collect())
    assert [row.importance_rank for row in ranking] == list(range(1, 27))
    important_features = {row.feature for row in ranking if row.mae_increase > 1}
    assert {"rainy_days_count"} < important_features
    assert important_features <= {
        "rainy_days_count",
        "landmark_id",
        "rolling_mean_4w",
        VISIT_COUNT,
    }
    assert (
        sum(row.split_share for row in ranking if row.feature in important_features)
        > 0.99
    )
    assert sum(row.split_share for row in ranking) == pytest.approx(1)


def test_price_scenario_recovers_known_effect(spark):
    price = 10 + 40 * deterministic_uniform(1, "price", "id")
    split = make_synthetic_split(
        spark, 4000, {"ticket_price": price, TARGET: 3000 / price}
    )
    effects_df = what_if.compute_scenario_effects(
        DemandForest.fit(split.train, COMPACT_FOREST), split.rows
    )
    price_effects = effects_df.where("scenario = 'higher_price'").toPandas()
    assert price_effects.change_ratio.mean() == pytest.approx(1 / 1.2 - 1, abs=0.03)
    assert price_effects.meaning.str.contains("held fixed").all()


def test_only_rain_scenario_changes_forecast(split, forest):
    effects = what_if.compute_scenario_effects(
        forest, split.rows.where("rainy_days_count = 0")
    ).toPandas()
    assert len(effects) == 300
    assert set(effects.weeks) == {4}
    changes = effects.groupby("scenario").change_ratio.mean().to_dict()
    expected = {"rainy_week": -0.5, "higher_price": 0, "added_event": 0}
    assert changes == pytest.approx(expected, abs=0.1)
