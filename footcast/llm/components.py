"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each edge points from a ``node`` to a smaller ``root``. Each step is a min aggregation, which is
combined map-side before the shuffle, and a join, where adaptive query execution handles the skew
from high-degree roots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from footcast.llm.tasks import Checkpointer, join_aggregate


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_roots, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, _min_root_per_node(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", lit(1).alias("down")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg((F.max("down") * count("*")).alias("edges"))
    return degrees.filter(col("edges") > 1).count() == 0


def connected_components(edges: DataFrame, checkpoint: Checkpointer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Runs until convergence. Each iteration is checkpointed, so losing an executor requires
    recomputing at most one iteration.
    """
    edges = checkpoint(
        edges.select("node", "root").filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
