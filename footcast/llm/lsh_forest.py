"""Jaccard similarity self-join of documents on their word shingles, using an LSH forest.

Each tree of the forest (Bawa, Condie and Ganesan 2005) is a prefix trie of MinHash labels, stored as
a sorted table: a subtree is a contiguous range, and a leaf shares its longest common prefix with an
adjacent row. For each document, the required prefix is shortened until the probability of finding
all its links reaches the target recall. All resulting candidates are verified exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from footcast.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    deduplicate_hashes,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from footcast.llm.links import (
    BLOCK_ITEMS,
    CLASS_COLUMNS,
    deduplicate_sets,
    compute_set_digests,
    assign_duplicate_classes,
    plan_tiles,
)
from footcast.llm.tasks import (
    Checkpointer,
    join_aggregate,
    store,
    temporary_tables,
    sanitise_text,
    with_kernel_columns,
)
from footcast.operators.joins import prefiltered_join

_SYMBOL_BYTES = 2
_MAX_DEPTH = 16
_ROW_KEY_COLUMNS = ["doc_id", "row_key"]


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Similarity and recall settings for the Jaccard join.

    Labels are short enough that even a pair exactly at the threshold is found with probability
    ``target_recall``. A document with many candidates is more likely to miss a link, so its prefix
    is shortened by up to ``max_climb`` additional levels.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.9999
    max_climb: int = 2
    block_items: int = BLOCK_ITEMS
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256):
            raise ValueError(
                "the threshold must lie in (0, 1], and the trees number 1 to 256"
            )
        if self.miss_chance(1) > 1 - self.target_recall:
            raise ValueError("the target recall needs more trees at this threshold")

    def miss_chance(self, depth):
        """Return the probability that a pair at the threshold collides in no tree at ``depth``."""
        return (1 - self.threshold**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The label length: the longest prefix that meets the target recall for a single link."""
        depths = range(1, _MAX_DEPTH + 1)
        return max(
            depth
            for depth in depths
            if self.miss_chance(depth) <= 1 - self.target_recall
        )

    @property
    def shortest_prefix(self) -> int:
        """The minimum prefix length used to find candidates."""
        return max(1, self.depth - self.max_climb)


DEFAULT_JOIN_SETTINGS = JaccardJoinSettings()


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word-shingle hashes of each lowercased text, with their offsets.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + shingle_words)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = hash_words(words)
    shingles = padded_hashes
    for shift in range(1, shingle_words):
        shingles = combine_hashes(shingles[:-1], padded_hashes[shift:])
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return deduplicate_hashes(
        shingles[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
    )


def _compute_minhash_signatures(texts: pa.Array, settings: JaccardJoinSettings) -> dict:
    """Compute each shingle set's digest, size and signature, keeping 16 bits per MinHash value."""
    shingles, offsets = build_shingle_sets(texts, settings.shingle_words)
    rng = np.random.default_rng(settings.seed)
    multipliers = rng.integers(
        1 << 32, size=settings.trees * settings.depth, dtype=np.uint32
    )
    hashes = (shingles ^ (shingles >> 32)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), len(multipliers)), np.uint16)
    for column, multiplier in enumerate(multipliers | 1):
        signatures[non_empty, column] = np.minimum.reduceat(
            hashes * multiplier, offsets[non_empty]
        )
    byte_offsets = signatures[0].nbytes * np.arange(len(texts) + 1)
    return {
        **compute_set_digests(shingles, offsets),
        "signature": to_binary_array(signatures, byte_offsets),
    }


def _add_common_prefix_lengths(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Add ``matched``, each sorted leaf's longest common prefix with an adjacent leaf, in symbols.

    A leaf at a batch boundary can't be compared with one of its neighbours, so a full match is
    assumed.
    """
    for leaves in batches:
        labels = flatten_bytes(leaves["label"])[0].reshape(len(leaves), -1)
        prefix_bytes = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1
        )
        prefix_lengths = np.pad(
            (prefix_bytes - 1) // _SYMBOL_BYTES, 1, constant_values=depth
        )
        yield leaves.append_column(
            "matched", pa.array(np.maximum(prefix_lengths[:-1], prefix_lengths[1:]))
        )


def _find_candidate_leaves(
    nodes: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Return the leaves that may share a bucket with another leaf.

    Sorting by both label and node lets range partitioning split even a heavily skewed label.
    """
    label_bytes = settings.depth * _SYMBOL_BYTES
    labels = [
        concat(
            lit(bytes([tree])),
            substring("signature", tree * label_bytes + 1, label_bytes),
        )
        for tree in range(settings.trees)
    ]

    def filter_by_prefix_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaves in _add_common_prefix_lengths(batches, settings.depth):
            yield leaves.filter(
                pc.greater_equal(leaves["matched"], settings.shortest_prefix)
            )

    leaves = nodes.select("node", "size", explode(array(labels)).alias("label"))
    return leaves.orderBy("label", "node").mapInArrow(
        filter_by_prefix_length, "node long, size long, label binary, matched long"
    )


def _assign_prefix_buckets(
    leaves: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Bucket nodes by label prefix. ``opens`` flags the buckets at each node's stopping depth."""
    depth = col("depth")
    depths = sequence(lit(settings.shortest_prefix), col("matched").cast("int"))
    prefix = substring("label", 1, 1 + depth * _SYMBOL_BYTES)
    node_buckets = leaves.withColumn("depth", explode(depths)).select(
        "node", "size", "depth", xxhash64(prefix).alias("bucket")
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    below_target_recall = (col("count") - 1) * settings.miss_chance(
        depth
    ) > 1 - settings.target_recall
    required_depth = F.min(
        when(below_target_recall, depth - 1).otherwise(settings.depth)
    )
    stop_depth = greatest(
        required_depth.over(Window.partitionBy("node")), lit(settings.shortest_prefix)
    )
    bucket_members = join_aggregate(node_buckets, shared_buckets, "bucket")
    return bucket_members.select(
        "node", "size", "bucket", (depth == stop_depth).alias("opens")
    )


def _with_row_key(docs: DataFrame, payload: Column) -> DataFrame:
    """Drop rows with a null id and add a ``row_key`` to distinguish texts that share an id."""
    row_key = xxhash64("doc_id", "text").alias("row_key")
    return docs.filter(col("doc_id").isNotNull()).select("doc_id", row_key, payload)


def _cluster_documents(
    docs: DataFrame, settings: JaccardJoinSettings, checkpoint: Checkpointer
) -> DataFrame:
    texts = _with_row_key(docs, sanitise_text().alias("text"))
    compute_signatures = partial(_compute_minhash_signatures, settings=settings)
    schema = "digest binary, size long, signature binary"
    doc_digests = checkpoint(
        with_kernel_columns(texts, col("text"), compute_signatures, schema).drop("text")
    )
    nodes = checkpoint(deduplicate_sets(doc_digests, "row_key"))
    bucket_members = checkpoint(
        _assign_prefix_buckets(
            checkpoint(_find_candidate_leaves(nodes, settings)), settings
        )
    )
    tile_plan = plan_tiles(bucket_members, checkpoint, settings.block_items)
    candidates = tile_plan.join(nodes.select("node", "row_key", "copies"), "node")
    with_shingles = with_kernel_columns(
        prefiltered_join(texts, checkpoint(candidates), "row_key").dropDuplicates(
            ["row_key"]
        ),
        col("text"),
        lambda batch: {
            "items": to_list_array(*build_shingle_sets(batch, settings.shingle_words))
        },
        "items array<long>",
    )
    return assign_duplicate_classes(
        doc_digests, nodes, with_shingles, settings.threshold, checkpoint
    )


def jaccard_join(
    docs: DataFrame, settings: JaccardJoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    Two documents are linked if the Jaccard similarity of their shingles, compared by 64-bit hash,
    is at least the threshold. A class is a connected component, identified by its smallest
    ``doc_id``. Candidate and link counts are not capped, and texts are never truncated.

    A text that is null or has no words has no links. Rows with a null id are dropped. Duplicate
    rows are treated like any other exact match: all are returned, linked to each other. Empty input
    gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    with temporary_tables(docs.sparkSession) as checkpoint:
        return store(
            _cluster_documents(docs, settings, checkpoint).select(CLASS_COLUMNS)
        )


def first_of_each_class(
    docs: DataFrame, settings: JaccardJoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` per ``jaccard_join`` class.

    All columns are preserved, and duplicate rows are reduced to one. Distinct texts that share an id
    are evaluated separately, and ties within a class are broken by a hash of the text. Rows with a
    null id are dropped.
    """
    with temporary_tables(docs.sparkSession) as checkpoint:
        linked_docs = _cluster_documents(docs, settings, checkpoint).filter(
            col("n_links") > 0
        )
        members = checkpoint(
            linked_docs.select("root", struct(_ROW_KEY_COLUMNS).alias("row")).distinct()
        )
        representatives = members.groupBy("root").agg(F.min("row").alias("first"))
        duplicates = join_aggregate(members, representatives, "root").filter(
            col("row") != col("first")
        )
        duplicate_keys = store(duplicates.select("row.*"))
    # Duplicate rows are dropped before the only shuffle of the texts, which the join then reuses.
    keyed_docs = _with_row_key(docs, struct("*").alias("doc")).dropDuplicates(
        _ROW_KEY_COLUMNS
    )
    return keyed_docs.join(duplicate_keys, _ROW_KEY_COLUMNS, "left_anti").select(
        "doc.*"
    )
