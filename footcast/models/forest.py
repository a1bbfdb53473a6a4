"""A global random forest that forecasts next week's visits for every landmark.

Three design choices let the same model scale from five landmarks to millions:

* By default the target is log(1 + visits), an invertible transform. On raw counts, the largest
  landmarks dominate the splits and a single outlier week outweighs all others.
* Count features use equal-width bins on a log scale. Spark's quantile binning would put a
  landmark with a tenth of all visits in the same bin as moderately busy ones.
* Categorical features are target encoded with the mean log target instead of one-hot encoded.
  A regression tree would order the categories this way anyway, and it keeps the model at 26
  features. The category means are stored in lookup tables alongside the model.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from footcast.columns import (
    VISIT_COUNT,
    PREDICTION,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    TARGET,
)
from footcast.models.encoding import ModelInputs, imputation_means
from footcast.models.tree_growth import grow_forest
from footcast.operators.joins import skew_aware_join
from footcast.schemas import DOUBLE, STRING, build_schema
from footcast.session import run_concurrently
from footcast.sources.storage import join_path, overwrite_writer, create_scratch_folder
from footcast.sources.tables import require_columns

_CATEGORY_MEANS = build_schema(_value=STRING, _mean=DOUBLE)
_COUNT_INPUTS = (
    VISIT_COUNT,
    "visits_last_week",
    "visits_last_2_weeks",
    "rolling_mean_4w",
)
_BINS = 32
# The (transform, inverse transform) pair for each supported target scale.
_TARGET_SCALES = {"log": (log1p, expm1), "count": (col, col)}
_MAX_PARTITION_ROWS = 200_000
# Histogram merge cost of each extra partition, in row equivalents, up to _SHALLOW_DEPTH.
_PARTITION_OVERHEAD = 1200
_SHALLOW_DEPTH = 5
# A partition count whose overhead is acceptable at any depth.
_FEW_PARTITIONS = 4
# Size of a row's binned features. Spark stores another 4 bytes per tree for each row.
_BINNED_ROW_BYTES = 200
_MAX_PARTITION_BYTES = 360_000_000
# Minimum rows * trees at which block-based training is worth its fixed overhead.
_MANY_DRAWS = 50_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``target_scale`` is either ``log`` or ``count``."""

    trees: int = 400
    max_depth: int = 5
    min_leaf_rows: int = 2
    inputs_per_split: str = "all"
    target_scale: str = "log"

    def __post_init__(self) -> None:
        if self.target_scale not in _TARGET_SCALES:
            raise ValueError(f"target_scale must be one of {', '.join(_TARGET_SCALES)}")


# Within about 1% of the full forest's error, for jobs in which training is only one step.
COMPACT_FOREST = ForestSettings(trees=24)


def num_training_partitions(num_rows: int, settings: ForestSettings) -> int:
    """Return the number of partitions to use for ``num_rows`` training rows.

    Each partition shuffles one histogram per node, regardless of its row count. Each extra level
    doubles the nodes but adds only one pass over the data, so deeper trees get fewer, larger
    partitions, subject to the memory limit.
    """

    def nodes_per_level(depth: int) -> float:
        return (2**depth - 1) / depth

    def estimate_partitions(row_count: float) -> float:
        return max(
            math.sqrt(row_count / _PARTITION_OVERHEAD), row_count / _MAX_PARTITION_ROWS
        )

    depth = max(settings.max_depth, _SHALLOW_DEPTH)
    depth_adjusted = estimate_partitions(
        num_rows * (nodes_per_level(_SHALLOW_DEPTH) / nodes_per_level(depth))
    )
    min_for_memory = (
        num_rows * (_BINNED_ROW_BYTES + 4 * settings.trees) / _MAX_PARTITION_BYTES
    )
    return math.ceil(
        min(
            estimate_partitions(num_rows),
            max(depth_adjusted, min_for_memory, _FEW_PARTITIONS),
        )
    )


def _write_means(means: DataFrame, path: str) -> None:
    overwrite_writer(means).partitionBy("input").parquet(path)


@dataclass(frozen=True)
class ForestEncoder:
    """A fitted feature encoder holding imputation values, category means and the target range."""

    inputs: ModelInputs
    means_path: str
    fills: dict[str, float]
    target_range: tuple[float, float]
    train_rows: int

    @classmethod
    def fit(
        cls, train: DataFrame, inputs: ModelInputs = ModelInputs()
    ) -> "ForestEncoder":
        """Fit the encoder on the training data and write the category means to a scratch table."""
        require_columns(train, [*inputs.names, TARGET], "the training table")
        spark = train.sparkSession
        means_path = create_scratch_folder(spark)
        train = train.withColumn("_log_target", log1p(TARGET))
        mean_log_target = avg("_log_target")
        means = (
            train.unpivot("_log_target", list(inputs.categorical), "input", "_value")
            .groupBy("input", "_value")
            .agg(mean_log_target.alias("_mean"))
        )
        stats_df = train.agg(
            count("*"),
            imputation_means(inputs.numeric),
            mean_log_target,
            F.min(TARGET),
            F.max(TARGET),
        )
        write_means = partial(_write_means, means, means_path)
        num_rows, numeric_means, global_mean, min_target, max_target = run_concurrently(
            spark, [stats_df.first, write_means]
        )[0]
        if not num_rows:
            raise ValueError("there are no rows to train on")
        fill_values = (
            dict.fromkeys(inputs.categorical, global_mean) | numeric_means.asDict()
        )
        return cls(inputs, means_path, fill_values, (min_target, max_target), num_rows)

    def copy_means(self, spark: SparkSession, path: str) -> None:
        """Copy the category means to permanent storage at ``path``."""
        means = spark.read.schema(build_schema(_CATEGORY_MEANS, input=STRING)).parquet(
            self.means_path
        )
        _write_means(means, path)

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each feature name to its numeric column in the encoded DataFrame."""
        mean_columns = {name: f"_mean_{name}" for name in self.inputs.categorical}
        return mean_columns | {name: name for name in self.inputs.numeric}

    def encode(self, df: DataFrame) -> DataFrame:
        """Join the category means onto ``df``. Null or unseen categories get a null mean."""
        require_columns(df, self.inputs.names, "the table to score")
        encoded_df = df
        reader = df.sparkSession.read.schema(_CATEGORY_MEANS)
        for name in self.inputs.categorical:
            # Read each feature's partition directly so Spark estimates each join's size separately.
            means = reader.parquet(join_path(self.means_path, f"input={name}"))
            lookup_df = means.toDF(name, self.columns[name])
            encoded_df = skew_aware_join(
                encoded_df, lookup_df, [name], SERIES_KEY, skew_like=df
            )
        return encoded_df

    def _input(self, name: str) -> Column:
        value = coalesce(self.columns[name], lit(self.fills[name]))
        if name not in _COUNT_INPUTS:
            return value
        log_min, log_max = map(math.log1p, self.target_range)
        bin_index = F.round(
            (log1p(value) - log_min) / (log_max - log_min or 1) * (_BINS - 1)
        )
        return least(greatest(bin_index, lit(0)), lit(_BINS - 1))

    def vector(self) -> Column:
        """Build the feature vector for an encoded row, imputing nulls with training means."""
        # Cast to float32 to drop rounding noise in sums and means, which varies with row order.
        values = array(*map(self._input, self.columns)).cast("array<float>")
        return array_to_vector(values).alias("_inputs")


@dataclass(frozen=True)
class DemandForest:
    """A fitted random forest and its feature encoder."""

    encoder: ForestEncoder
    trees: RandomForestRegressionModel
    target_scale: str

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: ForestSettings = ForestSettings(),
        seed: int = 42,
        encoder: ForestEncoder | None = None,
    ) -> "DemandForest":
        """Fit the forest on stored or materialized features, reusing ``encoder`` if provided."""
        encoder = encoder or ForestEncoder.fit(train)
        transform, _ = _TARGET_SCALES[settings.target_scale]
        label = transform(TARGET).alias("_label")
        labeled_df = encoder.encode(train).select(
            *SERIES_WEEK_KEY, encoder.vector(), label
        )
        # Bootstrap samples depend on partitioning and row order. Deriving both from only the data
        # and settings makes a seed reproducible across clusters and file layouts.
        num_partitions = num_training_partitions(encoder.train_rows, settings)
        partitioned_df = labeled_df.repartition(
            num_partitions, *SERIES_WEEK_KEY
        ).sortWithinPartitions(*SERIES_WEEK_KEY)
        regressor = RandomForestRegressor(
            featuresCol="_inputs",
            labelCol="_label",
            predictionCol="_forecast",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=_BINS,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=settings.inputs_per_split,
            seed=seed,
        )
        is_large = encoder.train_rows * settings.trees >= _MANY_DRAWS
        # Both implementations produce the same trees.
        if is_large and settings.inputs_per_split == "all":
            return cls(
                encoder, grow_forest(regressor, partitioned_df), settings.target_scale
            )
        return cls(encoder, regressor.fit(partitioned_df), settings.target_scale)

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return self.trees.getNumTrees

    def split_shares(self) -> list[float]:
        """Return the feature importances: each feature's share of the total variance reduction."""
        return self.trees.featureImportances.toArray().tolist()

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add a forecast of next week's visits, based only on each row's own features."""
        return self.predict_encoded(self.encoder.encode(df), output_col).select(
            *df.columns, output_col
        )

    def predict_encoded(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Score already encoded rows like :meth:`predict`, skipping the lookup joins."""
        scored_df = self.trees.transform(df.select("*", self.encoder.vector()))
        _, inverse_transform = _TARGET_SCALES[self.target_scale]
        # Predictions are means of training targets, so clipping only corrects rounding error.
        min_target, max_target = map(lit, self.encoder.target_range)
        visits = least(greatest(inverse_transform("_forecast"), min_target), max_target)
        return scored_df.select(*df.columns, visits.alias(output_col))
