"""Exact substring deduplication across a corpus (Lee et al. 2022).

A single suffix array would be many times the size of the corpus. Instead, identical substrings are
co-located in shards of bounded size, and each shard gets its own suffix array:

1. Each window of ``min_bytes`` gets an anchor (minimiser): the minimum hash of its fixed-length
   substrings. Equal windows have equal anchors, so a window whose anchor occurs once is unique.
2. The remaining anchors are grouped by first occurrence, so that copies of a passage are shuffled
   to the same shard, each as one fragment. Identical fragments are deduplicated before sorting.
3. A hot anchor that exceeds one shard is salted across several. Each of those shards emits its
   distinct windows for a second pass, which repeats the search with whole windows as anchors.

Hashes only determine partitioning. Repeats are detected from the suffix arrays.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    log,
    pmod,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from footcast.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from footcast.llm.suffix_array import build_lcp_array, build_suffix_array
from footcast.llm.tasks import (
    Checkpointer,
    join_aggregate,
    map_slices,
    store,
    temporary_tables,
    with_kernel_columns,
)

MIN_REPEAT_BYTES = 200
_ANCHOR_BYTES = 64
_KEY_BYTES = 16
# Windows hashed per batch, sized so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
# Approximate cap on windows per run, so a long periodic text doesn't become a single fragment.
_MAX_RUN = 1 << 16
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def _find_minimisers(
    content: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return each window's minimiser position and the hashes of all anchor-length substrings."""
    hashes = np.ndarray(len(content) - 7, np.uint64, content, strides=(1,)).copy()
    width = 8
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    num_candidates = window - anchor_bytes + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return [minima.astype(np.uint32), hashes]


def _find_anchor_runs(batch: pa.RecordBatch, window: int, anchor_bytes: int) -> dict:
    """Find runs of consecutive windows that share an anchor, and count its occurrences per run."""
    content, offsets = flatten_bytes(batch["content"])
    padded = np.pad(content, (0, window))
    chunk_runs = []
    for base in range(0, len(content) + 1, _HASH_BATCH_SIZE):
        chunk = padded[base : base + _HASH_BATCH_SIZE + window - 1]
        minimisers, hashes = _find_minimisers(chunk, window, anchor_bytes)
        is_run_start = run_start_mask(minimisers)
        is_run_start[
            offsets[(offsets >= base) & (offsets < base + len(minimisers))] - base
        ] = True
        idx = np.flatnonzero(is_run_start)
        chunk_runs.append(
            (
                base + idx,
                base + minimisers[idx].astype(np.int64),
                hashes[minimisers[idx]],
            )
        )
    starts, positions, anchors = map(np.concatenate, zip(*chunk_runs))
    row = np.minimum(np.searchsorted(offsets, starts, "right"), len(batch)) - 1
    ends = np.minimum(
        np.append(starts[1:], len(content)), offsets[row + 1] - window + 1
    )
    is_valid = starts < ends
    row, starts, ends, positions, anchors = (
        x[is_valid] for x in (row, starts, ends, positions, anchors)
    )
    run_starts = np.flatnonzero(
        run_start_mask(row, anchors, (starts - offsets[row]) // _MAX_RUN)
    )
    return {
        "key": batch["key"].take(row[run_starts]),
        "anchor": anchors[run_starts].view(np.int64),
        "start": (starts - offsets[row])[run_starts],
        "windows": np.add.reduceat(ends - starts, run_starts),
        "occurrences": np.add.reduceat(
            run_start_mask(positions), run_starts, dtype=np.int64
        ),
    }


def _assign_anchor_groups(runs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Assign each repeated anchor to a ``group`` of at most roughly ``shard_bytes``.

    Anchors are bucketed by the byte range of their first occurrence, with narrower ranges for more
    frequent anchors. An anchor that exceeds a shard gets its own group, to be split into ``parts``.
    """
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(col("windows") + window).alias("bytes"),
        F.min(shiftleft(xxhash64("key"), 31) + col("start")).alias("first_place"),
    )
    copy_count_bits = 4 * ceil(log(16.0, col("bytes") / window)).cast("int")
    range_bits = greatest(shard_bytes.bit_length() - 1 - copy_count_bits, lit(0))
    range_id = call_function("shiftright", col("first_place"), range_bits)
    num_parts = ceil(col("bytes") / shard_bytes)
    group = when(num_parts > 1, col("anchor")).otherwise(xxhash64(range_id, range_bits))
    repeated_anchors = anchor_stats.filter(col("occurrences") > 1)
    return repeated_anchors.select(
        "anchor", group.alias("group"), num_parts.alias("parts")
    )


def _fields(struct_lists: pa.Array) -> list[np.ndarray]:
    """Flatten lists of structs into their parent row indices followed by one array per field."""
    columns = [pc.list_parent_indices(struct_lists), *struct_lists.flatten().flatten()]
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def _extract_fragments(batch: pa.RecordBatch, window: int) -> dict:
    """Extract the bytes of each run, merging adjacent runs of the same group into one fragment."""
    content, offsets = flatten_bytes(batch["content"])
    row, start, num_windows, group, num_parts = _fields(batch["runs"])
    cumulative_gap = start - lengths_to_offsets(num_windows)[:-1]
    first_run = np.flatnonzero(
        run_start_mask(row, group, cumulative_gap, start // _MAX_RUN)
    )
    sizes = np.add.reduceat(num_windows, first_run) + window - 1
    fragment_bytes = content[
        concat_ranges(offsets[row[first_run]] + start[first_run], sizes)
    ]
    return {
        "source": batch["key"].take(row[first_run]),
        "offset": start[first_run],
        "group": group[first_run],
        "parts": num_parts[first_run],
        "content": to_binary_array(fragment_bytes, lengths_to_offsets(sizes)),
    }


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of a shard's fragments that are covered by a repeated window.

    For fragments whose group is ``split`` across shards, also return spans covering the first
    occurrence of each window. These include their ``content`` for the second pass.
    """
    content, offsets = flatten_bytes(shard["content"].combine_chunks())
    text = np.insert(content.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = _END
    bounds = offsets + np.arange(len(offsets))
    suffixes = build_suffix_array(text)
    fragment_idx = offsets_to_parent_indices(bounds)
    matches_previous = build_lcp_array(text, suffixes) >= window
    is_repeated = shard["copies"].to_numpy()[fragment_idx] > 1
    is_repeated[suffixes[matches_previous | np.roll(matches_previous, -1)]] = True
    is_first_occurrence = np.zeros(len(text), bool)
    is_first_occurrence[
        np.minimum.reduceat(suffixes, np.flatnonzero(~matches_previous))
    ] = True

    def mask_to_spans(mask: np.ndarray, with_content: bool) -> pa.Table:
        mask[concat_ranges(bounds[1:] - window, np.full(shard.num_rows, window))] = (
            False
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        )
        row = fragment_idx[run_starts]
        sizes = run_ends - run_starts + window - 1
        start = run_starts - bounds[row]
        payload_sizes = sizes * with_content
        payload = to_binary_array(
            content[concat_ranges(offsets[row] + start, payload_sizes)],
            lengths_to_offsets(payload_sizes),
        )
        columns = [shard["key"].take(row), start, start + sizes, payload]
        return pa.table(columns, names=["key", "start", "end", "content"])

    needs_second_pass = is_first_occurrence & shard["split"].to_numpy()[fragment_idx]
    return pa.concat_tables(
        [mask_to_spans(is_repeated, False), mask_to_spans(needs_second_pass, True)]
    )


def _digest(id_col: Column, content: Column) -> Column:
    prefix = concat_ws("", id_col.cast("string"), lit(":")).cast("binary")
    return unhex(sha2(concat(prefix, content), 256)).substr(1, _KEY_BYTES)


def _build_candidate_fragments(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    checkpoint: Checkpointer,
) -> DataFrame:
    """Return the text fragments whose anchors occur more than once, each with its group."""
    with temporary_tables(texts.sparkSession) as temp_checkpoint:
        find_runs = partial(_find_anchor_runs, window=window, anchor_bytes=anchor_bytes)
        schema = "key binary, anchor long, start long, windows long, occurrences long"
        runs = temp_checkpoint(
            map_slices(texts, "content", find_runs, schema, max_bytes=1 << 19)
        )
        run = struct("start", "windows", "group", "parts")
        candidate_runs = temp_checkpoint(
            join_aggregate(
                runs, _assign_anchor_groups(runs, window, shard_bytes), "anchor"
            )
            .groupBy("key")
            .agg(sort_array(collect_set(run)).alias("runs"))
        )
        extract_fragments = partial(_extract_fragments, window=window)
        schema = "source binary, offset long, group long, parts long, content binary"
        fragments = map_slices(
            texts.join(candidate_runs, "key"), "content", extract_fragments, schema
        )
        return checkpoint(
            fragments.withColumn("key", _digest(col("group"), col("content")))
        )


def _shift_spans(spans: DataFrame, key: Column, offset: Column) -> DataFrame:
    """Shift fragment-relative spans by ``offset`` so they refer to the parent text ``key``."""
    shifted_bounds = [(offset + col(name)).alias(name) for name in ("start", "end")]
    return spans.select(key.alias("key"), *shifted_bounds)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    shard_bytes: int,
    checkpoint: Checkpointer,
) -> DataFrame:
    """Find repeated spans ``(key, start, end)`` in ``(key, content)`` rows. Spans may overlap."""
    fragments = _build_candidate_fragments(
        texts, window, anchor_bytes, shard_bytes, checkpoint
    )
    total_bytes = fragments.agg(F.sum(length("content"))).first()[0] or 1
    # With whole windows as anchors, even a hot anchor has only one distinct fragment.
    num_parts = col("parts") if anchor_bytes < window else lit(1)
    shard_hash = xxhash64("group", pmod(xxhash64("key"), num_parts))
    shard_spans = checkpoint(
        fragments.groupBy("key", "group", "parts", "content")
        .agg(count("*").alias("copies"), (num_parts > 1).alias("split"))
        .groupBy(
            pmod(shard_hash, lit(math.ceil(total_bytes / shard_bytes))).alias("shard")
        )
        .applyInArrow(
            lambda rows: _find_shard_repeats(rows, window),
            "key binary, start long, end long, content binary",
        )
    )
    needs_second_pass = length("content") > 0
    spans = shard_spans.filter(~needs_second_pass).drop("content")
    span_key = concat("key", col("start").cast("string").cast("binary"))
    second_pass_texts = shard_spans.filter(needs_second_pass).select(
        span_key.alias("key"), "content"
    )
    if anchor_bytes < window and second_pass_texts.count():
        cross_shard_spans = _find_repeated_spans(
            second_pass_texts, window, window, shard_bytes, checkpoint
        )
        start = substr("key", lit(_KEY_BYTES + 1)).cast("string").cast("long")
        spans = spans.union(
            _shift_spans(cross_shard_spans, col("key").substr(1, _KEY_BYTES), start)
        )
    return _shift_spans(fragments.join(spans, "key"), col("source"), col("offset"))


def _remove_spans(rows: pa.StructArray, whole_characters: bool) -> dict:
    """Merge each text's sorted spans where they overlap or touch, then remove them."""
    content, offsets = flatten_bytes(rows.field("content"))
    row, start, end = _fields(rows.field("spans"))
    if whole_characters:
        is_continuation_byte = np.append(content & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            start = start - is_continuation_byte[offsets[row] + start]
            end = end + is_continuation_byte[offsets[row] + end]
    max_end = np.maximum.accumulate(offsets[row] + end)
    first_span = np.flatnonzero(
        run_start_mask(row) | (offsets[row] + start > np.roll(max_end, 1))
    )
    row = row[first_span]
    start = start[first_span]
    end = np.maximum.reduceat(end, first_span)
    bounds = (offsets[row, None] + np.column_stack([start, end])).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(content))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row, np.arange(len(rows) + 1))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "removed_spans": to_list_array(spans, span_offsets),
        "kept_bytes": to_binary_array(
            content[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
        ),
    }


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = 1 << 18,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed_spans``, the merged removed ranges as byte offsets ``start`` and ``end``
    (exclusive), and ``kept_bytes``, the rest of the UTF-8 ``text``. Existing columns with those
    names are replaced. All occurrences are removed, so no tie-breaking is needed. Repeats may occur
    within one text and overlap themselves, but never cross document boundaries. With
    ``whole_characters``, spans expand to character boundaries so the remainder is valid UTF-8.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated, so duplicate rows
    count as repeats of each other. Null text is treated as empty, and empty input returns an empty
    result. Texts are never truncated. ``shard_bytes`` sets the size of each suffix array and
    doesn't affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    content = coalesce(col("text").cast("binary"), lit(b""))
    key = _digest(col("doc_id"), content).alias("key")
    with temporary_tables(docs.sparkSession) as checkpoint:
        texts = docs.select(key, content.alias("content"))
        anchor_bytes = min(_ANCHOR_BYTES, min_bytes // 2 + 1)
        spans = _find_repeated_spans(
            texts, min_bytes, anchor_bytes, shard_bytes, checkpoint
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans = store(spans.groupBy("key").agg(sorted_spans.alias("spans")))
    output_columns = ("removed_spans", "kept_bytes")
    docs_with_spans = (
        docs.drop(*output_columns)
        .select(struct("*").alias("doc"), key)
        .join(spans, "key", "left")
    )
    kernel_input = struct(col("doc.text").cast("binary").alias("content"), "spans")
    schema = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    return with_kernel_columns(
        docs_with_spans, kernel_input, remove_spans, schema
    ).select("doc.*", *output_columns)
