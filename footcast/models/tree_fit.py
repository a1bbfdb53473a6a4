"""Numerical routines for training regression trees: block histograms and split selection.

``sums`` holds the sufficient statistics of a set of rows: count, label sum and squared label sum,
weighted by bootstrap count. A node's histogram holds these statistics per feature and bin.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

BLOCK = "part int, bins binary, labels binary, draws array<binary>"
HISTOGRAM = "tree long, node long, part long, sums binary"
SPLIT = (
    "tree long, node long, input long, bin long, gain double,"
    " sums array<double>, left array<double>, right array<double>"
)
LAST_BIN = 255
_CODEC = "zstd"
_ROWS_AT_ONCE = 256


def variance(sums: Sequence) -> np.ndarray:
    """Compute the label variance from the sufficient statistics in ``sums``."""
    count, total, sum_squares = sums
    return (sum_squares - total * total / count) / count


def pack_block(
    table: pa.Table, thresholds: list[list[float]], draws: np.ndarray
) -> pa.RecordBatch:
    """Pack binned features, labels and bootstrap ``draws`` (rows x trees) into a single record."""
    features = (
        table["inputs"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    bins = [
        np.searchsorted(*pair).astype(np.uint8) for pair in zip(thresholds, features.T)
    ]
    # Transpose in small chunks for CPU cache locality.
    draws_by_tree = np.empty(draws.T.shape, np.uint8)
    for start in range(0, len(table), _ROWS_AT_ONCE):
        draws_by_tree[:, start : start + _ROWS_AT_ONCE] = draws[
            start : start + _ROWS_AT_ONCE
        ].T
    block = {
        "part": table["part"][:1].combine_chunks(),
        "bins": [np.array(bins).tobytes()],
        "labels": [table["label"].to_numpy().tobytes()],
        "draws": [
            [
                pa.compress(tree_draws, _CODEC, asbytes=True)
                for tree_draws in draws_by_tree
            ]
        ],
    }
    return pa.record_batch(block)


def compute_block_histograms(
    block: pa.StructScalar,
    tree_arrays: dict[int, np.ndarray],
    depth: int,
    num_bins: int,
) -> Iterator[pa.RecordBatch]:
    """Yield histograms with ``num_bins`` bins for the open nodes reached by the block's rows.

    ``tree_arrays`` maps each tree to four arrays indexed by node: the split feature, the last bin
    that goes left, the left child's index (the right child is next), and whether the node is open.
    """
    labels = np.frombuffer(block["labels"].as_buffer())
    bins = np.frombuffer(block["bins"].as_buffer(), np.uint8).reshape(-1, len(labels))
    for tree_id, (
        split_features,
        last_bins,
        left_children,
        is_open,
    ) in tree_arrays.items():
        compressed = block["draws"][tree_id].as_buffer()
        draws = np.frombuffer(pa.decompress(compressed, len(labels), _CODEC), np.uint8)
        row_indices = np.flatnonzero(draws > 0)
        node_ids = np.zeros_like(row_indices)
        feature_offsets = split_features * len(labels)
        for _ in range(depth):
            node_ids = left_children[node_ids] + (
                bins.take(feature_offsets[node_ids] + row_indices) > last_bins[node_ids]
            )

        weights = draws[row_indices].astype(float)
        sampled_labels = labels[row_indices]
        weighted_labels = weights * sampled_labels
        terms = (weights, weighted_labels, weighted_labels * sampled_labels)
        sums = np.empty((len(terms), len(bins), len(left_children) * num_bins))
        node_offsets = node_ids * num_bins
        flat_indices = np.empty_like(node_ids)
        for feature_index, feature_bins in enumerate(bins):
            # Indices are always in range; mode="clip" only avoids the bounds check.
            np.add(
                node_offsets,
                feature_bins.take(row_indices, mode="clip"),
                out=flat_indices,
            )
            for term_sums, term in zip(sums[:, feature_index], terms):
                term_sums[:] = np.bincount(flat_indices, term, len(term_sums))

        sums = sums.reshape(len(terms), len(bins), -1, num_bins)
        active_nodes = np.flatnonzero(is_open & sums[0, 0].any(axis=1))
        if len(active_nodes):
            yield pa.record_batch(
                {
                    "tree": np.full_like(active_nodes, tree_id),
                    "node": active_nodes,
                    "part": np.full_like(active_nodes, block["part"].as_py()),
                    "sums": [sums[:, :, node_id].tobytes() for node_id in active_nodes],
                }
            )


def find_best_split(
    parts: pa.Table,
    node_sums: dict[tuple, list | None],
    threshold_counts: np.ndarray,
    min_leaf_rows: int,
) -> pa.Table:
    """Merge a node's partial histograms and find the split with the largest variance reduction.

    ``threshold_counts`` has one entry per feature. The gain is negative if no split is valid.
    """
    key = {name: parts[name][0].as_py() for name in ("tree", "node")}
    # Floating-point rounding breaks ties between splits, so sum in a deterministic order.
    histograms = (
        np.frombuffer(blob.as_buffer()) for blob in parts.sort_by("part")["sums"]
    )
    left = (
        reduce(np.add, histograms).reshape(3, len(threshold_counts), -1).cumsum(axis=2)
    )
    right = left[:, :, -1:] - left
    sums = (
        node_sums[key["tree"], key["node"]]
        or (left + right)[:, np.argmax(threshold_counts > 0), 0]
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        left_loss, right_loss = (
            side[0] / sums[0] * variance(side) for side in (left, right)
        )
        gains = variance(sums) - left_loss - right_loss
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = -1
    best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
    split = {
        "input": best_feature,
        "bin": best_bin,
        "gain": gains[best_feature, best_bin],
        "sums": sums,
        "left": left[:, best_feature, best_bin],
        "right": right[:, best_feature, best_bin],
    }
    return pa.Table.from_pylist([key | split])
