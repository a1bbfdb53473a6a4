"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke 2008).

Common words are frequent in prose and rare in menus and banners, so the content words that follow
them capture a page's main content and ignore its boilerplate.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lpad,
    row_number,
    transform,
    when,
    xxhash64,
)

from footcast.llm.arrays import (
    combine_hashes,
    flatten_lists,
    deduplicate_hashes,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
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
    join_aggregate,
    ship_library,
    store,
    temporary_tables,
    sanitise_text,
    with_kernel_columns,
)

# Articles and forms of "to be" in English, German, French and Spanish, one language per line.
ANCHOR_WORDS = tuple("""
    a an the is are was were be
    der die das ein eine ist sind war
    le la les un une est sont
    el los las una es son
    """.split())
# Conjunctions, prepositions and pronouns in the same languages, skipped when building chains.
STOP_WORDS = tuple("""
    and or of to in on at by for from with as it that this
    und oder von zu mit auf für den des dem nicht
    et ou de du en pour par sur avec que qui
    y o del por para con se
    """.split())
# After this many words without an anchor, one word in eight is hash-sampled as a fallback anchor.
_MAX_ANCHOR_GAP = 32


@dataclass(frozen=True)
class SpotSignatureSettings:
    """A signature is an anchor and the next ``chain_length`` content words, ``distance`` apart."""

    anchors: tuple[str, ...] = ANCHOR_WORDS
    skipped: tuple[str, ...] = STOP_WORDS
    chain_length: int = 3
    distance: int = 1

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct signature hashes of each text."""
        words, offsets = split_words(pc.utf8_lower(texts), trim=string.punctuation)
        text_idx = offsets_to_parent_indices(offsets)
        hashes = hash_words(words)
        positions = np.arange(len(words))
        is_anchor, is_stop_word = (
            np.isin(hashes, hash_words(pa.array(word_list, pa.string())))
            for word_list in (self.anchors, self.skipped)
        )
        is_content = ~is_anchor & ~is_stop_word
        is_spot = is_anchor | (positions == offsets[text_idx])
        exceeds_max_gap = (
            positions - np.maximum.accumulate(positions * is_spot) > _MAX_ANCHOR_GAP
        )
        is_spot |= exceeds_max_gap & (hashes % 8 == 0)

        spots = np.flatnonzero(is_spot)
        content_offsets = lengths_to_offsets(is_content)
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        chain_hashes = hashes[spots]
        text_end = content_offsets[offsets[text_idx[spots] + 1]]
        for step in range(1, self.chain_length + 1):
            idx = content_offsets[spots + 1] + step * self.distance - 1
            chain_hashes = combine_hashes(
                chain_hashes, content_hashes[np.where(idx < text_end, idx, -1)]
            )
        return to_list_array(
            *deduplicate_hashes(chain_hashes, lengths_to_offsets(is_spot)[offsets])
        )


DEFAULT_SPOT_SETTINGS = SpotSignatureSettings()


def fingerprint(
    text_col: str, settings: SpotSignatureSettings = DEFAULT_SPOT_SETTINGS
) -> Column:
    """Return the spot signatures of ``text_col`` as a sorted array of 64-bit hashes.

    Case and punctuation around words are ignored. The first word also acts as an anchor, and long
    gaps get fallback anchors, so only null texts and texts without words have no signatures.
    Chains stop at the end of the text, which is never truncated. The result depends only on the
    text, so duplicate rows get identical fingerprints regardless of other rows and columns.
    """
    ship_library(SparkSession.active())

    @arrow_udf("array<long>")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [settings.signatures(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return spot_signatures(sanitise_text(text_col))


def fingerprint_to_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per signature."""
    return array_join(
        transform(fingerprint_col, lambda sig: lpad(F.hex(sig), 16, "0")), ""
    )


def jaccard_similarity(left: str, right: str, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Returns 0 without comparing the sets if their size ratio is below ``at_least``.
    """
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) / greatest(*sizes) < at_least, 0.0)
        .otherwise(intersection_size / (sizes[0] + sizes[1] - intersection_size))
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return the length partition for a set of the given size, or null for an empty set.

    Partitions grow by a factor just over 1 / threshold, so matching sets fall in the same or
    adjacent partitions.
    """
    return floor(log(size) / math.log(1.01 / threshold))


def _build_pruned_postings(nodes: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length partition, keeping only each set's rarest signatures.

    Each set is indexed in its own partition and the next one up. This is prefix filtering: two sets
    that share none of their rarest (1 - threshold) fraction of signatures can't meet the threshold.
    """
    postings = nodes.select("node", "size", explode("items").alias("signature"))
    frequencies = postings.groupBy("signature").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    partition = length_partition(col("size"), threshold)
    return (
        join_aggregate(postings, frequencies, "signature")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") / col("size") >= threshold)
        .withColumn("above", explode(lit([0, 1])))
        .withColumn("bucket", xxhash64("signature", partition + col("above")))
        .select("node", "size", "bucket", (col("above") == 0).alias("opens"))
    )


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    settings: SpotSignatureSettings = DEFAULT_SPOT_SETTINGS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    Documents are linked if their fingerprints' Jaccard similarity is at least ``threshold``, with
    no false negatives. A class is a connected component, identified by its smallest ``doc_id``.
    Texts without signatures have no links, rows with a null id are dropped, and duplicate rows are
    linked to each other. Empty input returns an empty result. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")

    def compute_fingerprints(texts: pa.Array) -> dict:
        signatures = settings.signatures(texts)
        return {**compute_set_digests(*flatten_lists(signatures)), "items": signatures}

    texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")
    schema = "digest binary, size long, items array<long>"
    with temporary_tables(docs.sparkSession) as checkpoint:
        fingerprints = checkpoint(
            with_kernel_columns(
                texts, sanitise_text(), compute_fingerprints, schema
            ).drop("text")
        )
        nodes = checkpoint(deduplicate_sets(fingerprints))
        tile_plan = plan_tiles(
            checkpoint(_build_pruned_postings(nodes, threshold)),
            checkpoint,
            block_items,
        )
        classes = assign_duplicate_classes(
            fingerprints, nodes, tile_plan.join(nodes, "node"), threshold, checkpoint
        )
        return store(classes.select(CLASS_COLUMNS))
