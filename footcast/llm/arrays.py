"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# Per-row overhead, so that slices of empty strings are also bounded in size.
_ROW_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` over a string or list array.

    Values are never split. Structs are sized by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a byte array and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each range as signed integers. Return the hashes and new offsets."""
    hashes = hashes.astype(np.int64)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes, offsets_to_parent_indices(offsets))
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit integers."""
    combined = left * _HASH_MULTIPLIER
    combined ^= combined >> np.uint64(29)
    combined += right
    combined *= _HASH_MULTIPLIER
    return combined


def split_words(texts: pa.Array, trim: str = "") -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text offsets.

    ASCII characters in ``trim`` are stripped from both ends of each word. Empty words are dropped.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pc.ascii_trim(word_lists.flatten(), trim) if trim else word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute the 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
