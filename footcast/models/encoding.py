"""Feature encoding and imputation, fitted on training rows only.

Category cardinality equals the number of landmarks, so vocabularies stay in DataFrames and are
joined, whereas Spark ML's built-in encoders would collect them into the model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    struct,
)

from footcast.columns import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    SERIES_KEY,
    SERIES_WEEK_KEY,
)
from footcast.functions.nulls import null_to_zero, present
from footcast.operators.holdout import TimeSplit
from footcast.operators.joins import skew_aware_join
from footcast.operators.ordering import with_row_number


@dataclass(frozen=True)
class ModelInputs:
    """A model's input columns."""

    categorical: tuple[str, ...] = CATEGORICAL_INPUTS
    numeric: tuple[str, ...] = NUMERIC_INPUTS

    @property
    def names(self) -> tuple[str, ...]:
        """All input column names, categorical first."""
        return (*self.categorical, *self.numeric)


def imputation_means(columns: Sequence[str]) -> Column:
    """Aggregate the column means into a struct, using 0 for a column with no non-null values."""
    return struct(*[null_to_zero(avg(name)).alias(name) for name in columns])


def one_hot_encode(split: TimeSplit, inputs: ModelInputs = ModelInputs()) -> DataFrame:
    """Build the one-hot design matrix in sparse long format: one row per source row and input.

    Indicators come first, one per training value in code point order, and are emitted only where
    they are 1, so a null or unseen category has none. Numeric features follow, with nulls imputed
    with the training mean.
    """

    def explode_categories(df: DataFrame) -> DataFrame:
        values = posexplode(array(*inputs.categorical)).alias("position", "value")
        return df.select(*SERIES_WEEK_KEY, values).filter(present("value"))

    def lookup_column_name(columns: Sequence[str]) -> Column:
        return lit(list(columns))[col("position")]

    key_cols = ["position", "value"]
    vocabulary = with_row_number(
        explode_categories(split.train).select(*key_cols).distinct(), key_cols, "number"
    )
    indicators = skew_aware_join(
        explode_categories(split.rows), vocabulary, key_cols, SERIES_KEY, "inner"
    ).select(
        *SERIES_WEEK_KEY,
        (col("number") - 1).alias("feature_index"),
        concat_ws("=", lookup_column_name(inputs.categorical), "value").alias(
            "feature"
        ),
        lit(1.0).alias("feature_value"),
    )

    train_means = split.train.agg(imputation_means(inputs.numeric)).first()[0]
    imputed = array(
        *[coalesce(name, lit(train_means[name])) for name in inputs.numeric]
    )
    numerics = split.rows.select(
        *SERIES_WEEK_KEY, posexplode(imputed).alias(*key_cols)
    ).select(
        *SERIES_WEEK_KEY,
        (vocabulary.agg(count("*")).scalar() + col("position")).alias("feature_index"),
        lookup_column_name(inputs.numeric).alias("feature"),
        col("value").alias("feature_value"),
    )
    return indicators.union(numerics).withColumn(
        "feature_index", col("feature_index").cast("int")
    )
