"""Exact Jaccard verification of candidate buckets, and clustering into duplicate classes.

Candidate pairs are never materialised as rows. Identical sets are deduplicated into one node, and
nodes that share buckets are grouped into blocks of bounded size. Two blocks that share a bucket form
a tile, for which one task computes all intersection sizes at once. Each pair of nodes belongs to a
single tile, so no link is counted twice, and a tile emits only a link count and one spanning edge
per node.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from footcast.llm.arrays import flatten_lists, offsets_to_parent_indices, run_start_mask
from footcast.llm.components import connected_components
from footcast.llm.tasks import Checkpointer, join_aggregate

BLOCK_ITEMS = 1 << 19
CLASS_COLUMNS = ["doc_id", "class_id", "n_links"]
# Fixed overhead added to each set's item count. It limits a block to about a thousand sets.
_SET_WEIGHT = 512
# Items that occur in more of a tile's sets than this are counted by a matrix product, not pairwise.
_RARE_ITEM_FREQUENCY = 12
_PRODUCT_COLUMNS = 2048


def compute_set_digests(items: np.ndarray, offsets: np.ndarray) -> dict:
    """Return the 128-bit ``digest`` and the ``size`` of each sorted set."""
    digests = [
        xxhash.xxh3_128_digest(item_set) for item_set in np.split(items, offsets[1:-1])
    ]
    return {"digest": pa.array(digests, pa.binary()), "size": np.diff(offsets)}


def deduplicate_sets(doc_digests: DataFrame, *min_cols: str) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its number of ``copies``.

    Keeps the minimum of ``doc_id`` and of each column in ``min_cols``. Node ids are
    non-deterministic, so the result must be materialised before it is used.
    """
    min_exprs = [F.min(col_name).alias(col_name) for col_name in ("doc_id", *min_cols)]
    return (
        doc_digests.filter(col("size") > 0)
        .groupBy(*doc_digests.drop("doc_id", *min_cols).columns)
        .agg(*min_exprs, count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def plan_tiles(
    bucket_members: DataFrame, checkpoint: Checkpointer, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Assign each node a ``block`` and list the blocks to compare it against in ``meets``.

    Expects columns ``node``, ``size``, ``bucket`` and ``opens``. A bucket is active only if it has
    at least two members and ``opens`` is true for any of them. Nodes are grouped by ``home``, the
    smallest node id in their active buckets, which co-locates near-duplicates. A group too large for
    one block is hash-partitioned into several. Nodes with no active bucket are dropped.
    """
    active_buckets = (
        bucket_members.groupBy("bucket")
        .agg(
            F.min("node").alias("first"),
            ((count("*") > 1) & F.max("opens")).alias("counts"),
        )
        .filter("counts")
    )
    node_groups = checkpoint(
        join_aggregate(bucket_members, active_buckets, "bucket")
        .groupBy("node", "size")
        .agg(F.min("first").alias("home"), collect_set("bucket").alias("buckets"))
    )
    num_blocks = ceil(F.sum(col("size") + _SET_WEIGHT) / block_items).alias("parts")
    assignments = join_aggregate(
        node_groups, node_groups.groupBy("home").agg(num_blocks), "home"
    ).select(
        "node",
        xxhash64("home", pmod(xxhash64("node"), "parts")).alias("block"),
        explode("buckets").alias("bucket"),
    )
    blocks_by_bucket = assignments.groupBy("bucket").agg(
        collect_set("block").alias("blocks")
    )
    return (
        join_aggregate(assignments, blocks_by_bucket, "bucket")
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("meets"))
    )


def _pairwise_intersection_sizes(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of sets, with a zero diagonal."""
    num_sets = len(offsets) - 1
    order = np.argsort(items)
    set_ids = offsets_to_parent_indices(offsets)[order]
    item_ids = np.cumsum(run_start_mask(items[order]))
    frequencies = np.bincount(item_ids)[item_ids]
    intersections = np.zeros((num_sets, num_sets), np.int32)
    rare_indices = np.flatnonzero(
        (frequencies > 1) & (frequencies <= _RARE_ITEM_FREQUENCY)
    )
    for lag in range(1, min(num_sets, _RARE_ITEM_FREQUENCY)):
        matches = rare_indices[:-lag][
            item_ids[rare_indices[:-lag]] == item_ids[rare_indices[lag:]]
        ]
        np.add.at(
            intersections.ravel(),
            set_ids[matches] * num_sets + set_ids[matches + lag],
            np.int32(1),
        )
    intersections = intersections + intersections.T
    is_frequent = frequencies > _RARE_ITEM_FREQUENCY
    set_ids = set_ids[is_frequent]
    col_indices = np.cumsum(run_start_mask(item_ids[is_frequent])) - 1
    for start in range(0, col_indices.max(initial=-1) + 1, _PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(col_indices, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros((num_sets, col_indices[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], col_indices[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, 0)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_tile(block_pair: tuple, tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    node_ids, block_ids, copies = (
        tile[col_name].to_numpy() for col_name in ("node", "block", "copies")
    )
    items, offsets = flatten_lists(tile["items"])
    intersections = _pairwise_intersection_sizes(items, offsets)
    sizes = np.diff(offsets).astype(np.int32)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    if block_pair[0] != block_pair[1]:
        adjacency &= block_ids[:, None] != block_ids
    link_counts = adjacency @ copies
    result = pa.table(
        {
            "node": node_ids,
            "links": link_counts,
            "root": node_ids[_find_component_roots(adjacency)],
        }
    )
    return result.filter(link_counts > 0)


def assign_duplicate_classes(
    doc_digests: DataFrame,
    nodes: DataFrame,
    tile_plan: DataFrame,
    threshold: float,
    checkpoint: Checkpointer,
) -> DataFrame:
    """Verify the tiles and add ``class_id`` and ``n_links`` to each document in ``doc_digests``.

    ``tile_plan`` is the output of ``plan_tiles``, with each node's ``copies`` and sorted ``items``.
    Linked documents also get a ``root``, which identifies their class even if ids are duplicated.
    """
    tile_results = checkpoint(
        tile_plan.select(
            "node", "block", "copies", "items", explode("meets").alias("other")
        )
        .groupBy(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .applyInArrow(
            lambda block_pair, tile: _verify_tile(block_pair, tile, threshold),
            "node long, links long, root long",
        )
    )
    linked_nodes = (
        tile_results.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(tile_results, checkpoint), "node", "left")
        .join(nodes.select("node", "digest", "doc_id", "copies"), "node", "right")
        .select(
            "digest",
            "doc_id",
            coalesce("root", "node").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    linked_nodes = checkpoint(linked_nodes.filter(col("n_links") > 0))
    class_ids = linked_nodes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = join_aggregate(linked_nodes, class_ids, "root").drop("doc_id")
    return doc_digests.join(classes, "digest", "left").withColumns(
        {"class_id": coalesce("class_id", "doc_id"), "n_links": zeroifnull("n_links")}
    )
