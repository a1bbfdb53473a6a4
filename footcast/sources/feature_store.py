"""The stored feature table, either written whole or kept up to date a landmark at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from footcast.columns import SERIES_KEY, WEEK
from footcast.schemas import WEEKLY_FEATURES
from footcast.sources.incremental import UpsertTable
from footcast.sources.storage import MissingOutputError, is_complete


def refreshable_features(spark: SparkSession, path: str) -> UpsertTable:
    """A feature table in which a batch replaces all rows of the landmarks it holds."""
    return UpsertTable(spark, path, WEEKLY_FEATURES, SERIES_KEY)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table of either kind, refusing one that is missing or half-written."""
    if is_complete(spark, path):
        return spark.read.parquet(path).withColumn(WEEK, to_date(WEEK))
    upsert_table = refreshable_features(spark, path)
    if upsert_table.is_created():
        return upsert_table.read()
    raise MissingOutputError(
        f"no complete feature table at {path}; build the features first"
    )
