"""Clustering landmarks by seasonal demand profile, independent of visit volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from footcast.columns import SERIES_KEY
from footcast.functions.dates import REPORTING_SPAN, DateSpan
from footcast.functions.nulls import present
from footcast.models.errors import ConvergenceError

_TOLERANCE = 1e-6
_ATTEMPTS = 5


def build_seasonal_profiles(
    visits: DataFrame, span: DateSpan = REPORTING_SPAN, min_visits: int = 50
) -> DataFrame:
    """Return monthly shares (``profile``) and peak month for landmarks reaching ``min_visits``."""
    month = F.month("visit_timestamp")
    return (
        visits.filter(present(*SERIES_KEY))
        .filter(span.holds("visit_timestamp"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("visits"),
            array(*[count_if(month == number) for number in range(1, 13)]).alias(
                "monthly"
            ),
        )
        .filter(col("visits") >= min_visits)
        .select(
            *SERIES_KEY,
            "visits",
            array_position("monthly", array_max("monthly"))
            .cast("int")
            .alias("peak_month"),
            transform("monthly", lambda count: count / col("visits")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    seed: int = 42,
    max_iterations: int = 500,
) -> DataFrame:
    """Replace each ``profile`` with its k-means ``cluster`` and its ``distance`` to the centroid.

    No cluster is empty, and there are fewer than ``num_clusters`` only if there are fewer distinct
    profiles. ``profiles`` is read repeatedly, so pass a stored or materialized table. Raises
    ``ConvergenceError`` if k-means does not converge within ``max_iterations``.
    """
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=k, maxIter=max_iterations, tol=_TOLERANCE, predictionCol="cluster"
    )
    # Random initialisation can leave a cluster empty. More init steps make that less likely.
    for attempt in range(_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 ** (attempt + 1)).fit(points)
        )
        if model.summary.numIter >= max_iterations:
            raise ConvergenceError(
                f"k-means has not settled within {max_iterations} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        raise RuntimeError(f"k-means left one of {k} clusters empty {_ATTEMPTS} times")

    centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[
        col("cluster")
    ]
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        model.transform(points)
        .withColumn("distance", distance)
        .drop("profile", "features")
    )
