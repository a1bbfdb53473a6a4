"""Level-wise training of large random forests on blocks of binned rows.

Spark ML passes each row through every tree in turn, which causes constant CPU cache misses with
hundreds of trees, and it stores four bytes per row per tree. This module packs each partition into
one cached, compressed block, and each task passes all its rows through one tree at a time.
Histograms are then grouped by node, and only the best splits are collected to the driver.

Binning, bootstrap sampling and the split criterion match Spark ML, as does the resulting model.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import ArrayType

from footcast.models import bootstrap, tree_fit
from footcast.schemas import DOUBLE, INT, LONG, STRING, build_schema
from footcast.session import persisted, get_shuffle_partitions
from footcast.sources.storage import join_path, scratch_space, write_file
from footcast.sources.tables import create_small_dataframe

# Pickle the fitting code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(bootstrap)
cloudpickle.register_pickle_by_value(tree_fit)

# Table schemas of a saved Spark ML forest.
_TREE_SCHEMA = build_schema(treeID=INT, metadata=STRING, weights=DOUBLE)
_NODE_SCHEMA = build_schema(
    treeID=INT,
    nodeData=build_schema(
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=LONG,
        gain=DOUBLE,
        leftChild=INT,
        rightChild=INT,
        split=build_schema(
            featureIndex=INT,
            leftCategoriesOrThreshold=ArrayType(DOUBLE),
            numCategories=INT,
        ),
    ),
)


@dataclass
class _Node:
    """A tree node. Open nodes may still be split; ``left`` is the left child's index, 0 if none."""

    sums: list[float] | None = None
    is_open: bool = True
    input: int = 0
    last_bin: int = tree_fit.LAST_BIN
    gain: float = -1.0
    left: int = 0


def _find_bin_thresholds(
    regressor: RandomForestRegressor, df: DataFrame
) -> list[list[float]]:
    """Get Spark ML's bin thresholds per feature from the JVM, as PySpark does not expose them."""
    jvm = df.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    regressor._transfer_params_to_java()
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        regressor._java_obj, df._jdf, getattr(jvm, "scala.Option").empty()
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(regressor.getMaxBins())
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, regressor.getSeed()
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


def _build_blocks(
    regressor: RandomForestRegressor, df: DataFrame, thresholds: list[list[float]]
) -> DataFrame:
    """Build one block per partition of ``df``, including the bootstrap samples for all trees."""
    seed = regressor.getSeed()
    num_trees = regressor.getNumTrees()
    modulus = bootstrap.characteristic_polynomial()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            partition = pa.Table.from_batches(non_empty_batches)
            partition_seed = seed + partition["part"][0].as_py() + 1
            draws = bootstrap.poisson_counts(
                partition_seed, len(partition) * num_trees, modulus
            )
            yield tree_fit.pack_block(
                partition, thresholds, draws.reshape(-1, num_trees)
            )

    return df.select(
        spark_partition_id().alias("part"),
        vector_to_array(col(regressor.getFeaturesCol())).alias("inputs"),
        col(regressor.getLabelCol()).cast("double").alias("label"),
    ).mapInArrow(pack_partition, tree_fit.BLOCK)


def _find_best_splits(
    blocks_df: DataFrame,
    trees: list[list[_Node]],
    depth: int,
    threshold_counts: np.ndarray,
    min_leaf_rows: int,
) -> list[Row]:
    """Find the best split for every open node, using one pass over the blocks and one shuffle."""
    tree_arrays, node_sums = {}, {}
    for tree_id, nodes in enumerate(trees):
        if open_node_sums := {
            (tree_id, i): node.sums for i, node in enumerate(nodes) if node.is_open
        }:
            node_sums |= open_node_sums
            node_fields = [
                (node.input, node.last_bin, node.left or i, node.is_open)
                for i, node in enumerate(nodes)
            ]
            tree_arrays[tree_id] = np.array(node_fields).T.copy()

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from tree_fit.compute_block_histograms(
                    block, tree_arrays, depth, threshold_counts.max() + 1
                )

    def select_split(parts: pa.Table) -> pa.Table:
        return tree_fit.find_best_split(
            parts, node_sums, threshold_counts, min_leaf_rows
        )

    if not tree_arrays:
        return []
    return (
        blocks_df.mapInArrow(compute_histograms, tree_fit.HISTOGRAM)
        .repartition(get_shuffle_partitions(blocks_df.sparkSession), "tree", "node")
        .groupBy("tree", "node")
        .applyInArrow(select_split, tree_fit.SPLIT)
        .collect()
    )


def _apply_split(nodes: list[_Node], split: Row) -> None:
    node = nodes[split.node]
    node.sums, node.is_open = split.sums, False
    if split.gain > 0:
        node.input, node.last_bin, node.gain = split.input, split.bin, split.gain
        node.left = len(nodes)
        for sums in (split.left, split.right):
            nodes.append(
                _Node(sums, abs(tree_fit.variance(sums)) >= np.finfo(float).eps)
            )


def _to_spark_model(
    spark: SparkSession,
    regressor: RandomForestRegressor,
    trees: list[list[_Node]],
    thresholds: list[list[float]],
) -> RandomForestRegressionModel:
    """Write the trees in Spark ML's persistence format and load them back as a model."""

    def build_metadata(model_type: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": 0,
        }
        header |= {"sparkVersion": spark.version, "uid": regressor.uid}
        return json.dumps(
            header | {"paramMap": params, "defaultParamMap": {}} | extra_fields
        )

    def serialize_node(node_id: int, node: _Node) -> tuple:
        count, total, _ = node.sums
        base_fields = (
            node_id,
            total / count,
            tree_fit.variance(node.sums),
            node.sums,
            int(count),
        )
        if not node.left:
            return (*base_fields, node.gain, -1, -1, (-1, [], -1))
        split = (node.input, [thresholds[node.input][node.last_bin]], -1)
        return (*base_fields, node.gain, node.left, node.left + 1, split)

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForest", params, numFeatures=len(thresholds), numTrees=len(trees)
    )
    tree_rows = [
        (tree_id, build_metadata("DecisionTree", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    node_rows = [
        (tree_id, serialize_node(*entry))
        for tree_id, nodes in enumerate(trees)
        for entry in enumerate(nodes)
    ]
    with scratch_space(spark) as temp_dir:
        write_file(spark, join_path(temp_dir, "metadata"), forest_metadata.encode())
        create_small_dataframe(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            join_path(temp_dir, "treesMetadata")
        )
        create_small_dataframe(spark, node_rows, _NODE_SCHEMA).write.parquet(
            join_path(temp_dir, "data")
        )
        return RandomForestRegressionModel.load(temp_dir)


def grow_forest(
    regressor: RandomForestRegressor, df: DataFrame
) -> RandomForestRegressionModel:
    """Train the same model as ``regressor.fit(df)`` with all features considered at every split.

    Features must be continuous. Only the regressor's column names, number of trees, max depth,
    max bins, minimum leaf size and seed may differ from the defaults.
    """
    thresholds = _find_bin_thresholds(regressor, df)
    threshold_counts = np.array(
        [len(feature_thresholds) for feature_thresholds in thresholds]
    )
    trees = [[_Node()] for _ in range(regressor.getNumTrees())]
    min_leaf_rows = regressor.getMinInstancesPerNode()
    with persisted(_build_blocks(regressor, df, thresholds)) as blocks_df:
        for depth in range(regressor.getMaxDepth()):
            for split in _find_best_splits(
                blocks_df, trees, depth, threshold_counts, min_leaf_rows
            ):
                _apply_split(trees[split.tree], split)
    # Fall back to Spark ML if a root has no statistics (max depth 0 or an empty bootstrap sample).
    if not all(root.sums for root, *_ in trees):
        return regressor.fit(df)
    return _to_spark_model(df.sparkSession, regressor, trees, thresholds)
