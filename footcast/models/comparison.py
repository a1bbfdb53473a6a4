"""Comparison of the three models' forecasts on the same holdout set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footcast.columns import VISIT_COUNT
from footcast.models.forest import DemandForest
from footcast.models.seasonal_arma import forecast_holdout
from footcast.operators.holdout import TimeSplit

# Maps each model's report label to its forecast column.
FORECAST_COLUMN_BY_MODEL = {
    "baseline": "pred_baseline",
    "random_forest": "pred_ml",
    "sarimax": "pred_sarimax",
}


def build_holdout_forecasts(split: TimeSplit, forest: DemandForest) -> DataFrame:
    """Return the holdout rows with persistence, random forest and seasonal forecasts of the target.

    The first two forecast one week ahead from each row. The seasonal model forecasts the whole
    holdout from its start, so it has the harder task and the errors are not directly comparable.
    """
    return forest.predict(forecast_holdout(split), "pred_ml").select(
        *split.rows.columns,
        col(VISIT_COUNT).alias("pred_baseline"),
        "pred_ml",
        col("forecast").alias("pred_sarimax"),
    )
