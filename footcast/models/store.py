"""Save and load a trained forest and its metadata.

A model directory contains ``trees``, ``category_means`` and ``metadata.json``. The metadata is
cleared first and written last, so a partial save is never mistaken for a complete model.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from footcast.columns import TARGET
from footcast.models.encoding import ModelInputs
from footcast.models.forest import DemandForest, ForestEncoder
from footcast.session import run_concurrently
from footcast.sources.storage import (
    MissingOutputError,
    join_path,
    read_json,
    write_json,
)

_TREES = "trees"
_MEANS = "category_means"
_METADATA = "metadata.json"


@dataclass(frozen=True)
class TrainedModel:
    """A trained forest with its cutoff (the first holdout week) and holdout metrics."""

    forest: DemandForest
    cutoff: date
    test_rows: int
    holdout_metrics: dict[str, float]


def save_model(spark: SparkSession, model: TrainedModel, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    encoder = model.forest.encoder
    write_json(spark, join_path(path, _METADATA), {})
    save_trees = partial(
        model.forest.trees.write().overwrite().save, join_path(path, _TREES)
    )
    run_concurrently(
        spark, [save_trees, partial(encoder.copy_means, spark, join_path(path, _MEANS))]
    )
    metadata = {
        "target": TARGET,
        "categorical_inputs": encoder.inputs.categorical,
        "numeric_inputs": encoder.inputs.numeric,
        "train_rows": encoder.train_rows,
        "test_rows": model.test_rows,
        "cutoff": model.cutoff.isoformat(),
        "holdout_metrics": model.holdout_metrics,
        "trees": model.forest.tree_count,
        "target_scale": model.forest.target_scale,
        "fills": encoder.fills,
        "target_range": encoder.target_range,
    }
    write_json(spark, join_path(path, _METADATA), metadata)


def model_metadata(spark: SparkSession, path: str) -> dict:
    """Return the model metadata at ``path``, or an empty dict if there is no complete model."""
    return read_json(spark, join_path(path, _METADATA))


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """Load a saved model, restoring the feature list it was trained on."""
    metadata = model_metadata(spark, path)
    if not metadata:
        raise MissingOutputError(f"no complete model at {path}; train one first")
    encoder = ForestEncoder(
        ModelInputs(
            tuple(metadata["categorical_inputs"]), tuple(metadata["numeric_inputs"])
        ),
        join_path(path, _MEANS),
        metadata["fills"],
        tuple(metadata["target_range"]),
        metadata["train_rows"],
    )
    trees = RandomForestRegressionModel.load(join_path(path, _TREES))
    return TrainedModel(
        DemandForest(encoder, trees, metadata["target_scale"]),
        date.fromisoformat(metadata["cutoff"]),
        metadata["test_rows"],
        metadata["holdout_metrics"],
    )
