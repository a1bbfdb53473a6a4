"""Ridge regression across all landmarks, as an interpretable alternative to the random forest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    var_pop,
    when,
)

from footcast.columns import NUMERIC_INPUTS, PREDICTION, TARGET
from footcast.functions.arithmetic import has_multiple_values


@dataclass(frozen=True)
class ScaledInput:
    """A feature with the training mean and standard deviation used to standardize it."""

    name: str
    mean: float
    deviation: float

    def value(self) -> Column:
        """Return the standardized feature, imputing nulls with the mean."""
        return coalesce((col(self.name) - self.mean) / self.deviation, lit(0.0))


@dataclass(frozen=True)
class RidgeModel:
    """A linear model of next week's visits, with coefficients on standardized features."""

    intercept: float
    weights: dict[ScaledInput, float]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        feature_cols: Sequence[str] = NUMERIC_INPUTS,
        penalty: float = 0.01,
    ) -> "RidgeModel":
        """Minimize the mean squared error plus ``penalty`` times the sum of squared weights.

        Features that are constant or entirely null in the training data are excluded.
        """
        stats = _compute_scaling_stats(train, [*feature_cols, TARGET])
        if TARGET not in stats:
            raise ValueError("there are no rows to train on")
        target = stats[TARGET]
        features = [stats[name] for name in feature_cols if stats[name].deviation]
        if not features or not target.deviation:
            return cls(target.mean, {})
        # Spark ML divides regParam by the target's standard deviation, so multiply to compensate.
        regression = LinearRegression(
            labelCol=TARGET, solver="normal", regParam=penalty * target.deviation
        )
        vector = array_to_vector(array(*[feature.value() for feature in features]))
        model = regression.fit(train.select(TARGET, vector.alias("features")))
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add the forecast column, without clipping or rounding."""
        terms = (feature.value() * weight for feature, weight in self.weights.items())
        return df.withColumn(output_col, sum(terms, lit(self.intercept)))


def _compute_scaling_stats(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, ScaledInput]:
    """Compute each column's mean and population standard deviation after mean imputation."""
    imputed_variance = var_pop("value") * count("value") / count("*")
    stats_df = (
        train.unpivot([], list(columns), "name", "value")
        .groupBy("name")
        .agg(
            avg("value"),
            when(has_multiple_values("value"), sqrt(imputed_variance)).otherwise(0.0),
        )
    )
    return {row["name"]: ScaledInput(*row) for row in stats_df.collect()}
