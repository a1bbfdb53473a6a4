"""Output directory layout for a forecasting run."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from footcast.plans.features import FEATURE_TABLE
from footcast.sources.storage import join_path, create_scratch_folder
from footcast.sources.tables import table_path


@dataclass(frozen=True)
class Workspace:
    """Output paths for a single run."""

    root: str
    tables: str
    features: str
    model: str
    reports: str
    predictions: str
    forecasts: str
    stages: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Workspace":
        """Return a workspace rooted at ``output_dir``, or at a new scratch directory if unset."""
        root = output_dir or create_scratch_folder(spark)
        return cls(
            root=root,
            tables=join_path(root, "tables"),
            features=table_path(root, FEATURE_TABLE),
            model=join_path(root, "model"),
            reports=join_path(root, "reports"),
            predictions=join_path(root, "predictions.csv"),
            forecasts=join_path(root, "forecasts"),
            stages=join_path(root, "stages"),
        )
