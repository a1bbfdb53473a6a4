"""Block-wise random forest training produces the same models as Spark ML."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, col, lit, log1p, when

from footcast.columns import TARGET
from footcast.functions.arithmetic import deterministic_uniform
from footcast.models import bootstrap, forest
from footcast.models.tree_growth import grow_forest
from tests.test_forest import make_synthetic_split


def forbid_row_level_fit(monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )


def describe_trees(model):
    """Return the debug string lines for every split and leaf, in full precision."""
    return model.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(("seed", "size"), [(43, 300_000), (-7, 5), (2**40 + 1, 9000)])
def test_poisson_counts_match_jvm_generator_for_same_seed(spark, seed, size):
    poisson = spark._jvm.org.apache.commons.math3.distribution.PoissonDistribution(1.0)
    poisson.reseedRandomGenerator(seed)
    expected = spark._jvm.java.util.Arrays.toString(poisson.sample(size))[1:-1].split(
        ","
    )
    counts = bootstrap.poisson_counts(seed, size, bootstrap.characteristic_polynomial())
    assert np.array_equal(counts, np.array(expected, int))


@pytest.mark.parametrize(
    ("rows", "parts", "depth", "leaf"),
    [(15_000, 3, 5, 2), (900, 2, 10, 10), (12, 16, 3, 1)],
)
def test_splits_and_leaves_match_spark_ml(spark, monkeypatch, rows, parts, depth, leaf):
    noise = deterministic_uniform(1, "noise", "id")
    step = col("id") % 7
    features = array(
        lit(1.0), step, -step, noise - 0.5, (noise < 0.1).cast("int"), "id"
    )
    label = when(step == 0, 3.0).otherwise(
        log1p(step * noise + deterministic_uniform(1, "label", "id"))
    )
    train_df = spark.range(rows, numPartitions=parts).select(
        array_to_vector(features).alias("features"), label.alias("label")
    )
    regressor = RandomForestRegressor(
        numTrees=9,
        maxDepth=depth,
        minInstancesPerNode=leaf,
        featureSubsetStrategy="all",
        seed=5,
    )
    expected = regressor.fit(train_df)
    forbid_row_level_fit(monkeypatch)
    actual = grow_forest(regressor, train_df)
    assert describe_trees(actual) == describe_trees(expected)
    assert actual.featureImportances == expected.featureImportances


def test_full_forest_uses_blockwise_training_on_large_dataset(spark, monkeypatch):
    def fake_grow_forest(regressor, train_df):
        return regressor.getNumTrees(), train_df.count()

    split = make_synthetic_split(spark, 131_200, {TARGET: col("id") % 100})
    forbid_row_level_fit(monkeypatch)
    monkeypatch.setattr(forest, "grow_forest", fake_grow_forest)
    assert forest.DemandForest.fit(split.train).trees == (400, 130_000)
