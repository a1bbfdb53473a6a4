"""Elias-Fano sequences and an n-gram trie built on them (Pibiri and Venturini 2017)."""

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np

from footcast.llm.arrays import lengths_to_offsets

_HEADER_BYTES = 16
# A value's low bits are read with one unaligned 64-bit load, which may start up to 7 bits early.
_MAX_LOW_BITS = 56


def encode_sequence(values: np.ndarray) -> np.ndarray:
    """Encode sorted non-negative integers as bytes, using about 2 + log2(max / count) bits each.

    The low bits of all values are bit-packed, and the high bits are stored as unary-coded gaps.
    """
    count = len(values)
    mean_gap = int(values[-1]) // count if count else 0
    low_width = min(max(mean_gap.bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
    low = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    set_bits = (values >> low_width) + np.arange(count)
    high = np.zeros(set_bits.max(initial=0) + 65, bool)
    high[set_bits] = True
    header = np.array([count, low_width], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *(np.packbits(bits, bitorder="little") for bits in (low, high))]
    )


class EliasFano:
    """Random access and successor search on an encoded sequence, without copying its buffer.

    Only an index over the unary-coded high bits is built in memory, lazily on first use.
    """

    def __init__(self, encoded: np.ndarray):
        self._count, self._width = encoded[:_HEADER_BYTES].view("<i8").tolist()
        num_low_bytes = (self._count * self._width + 7) // 8
        self._low_words = np.ndarray(
            num_low_bytes + 1, "<i8", encoded, _HEADER_BYTES, strides=(1,)
        )
        self._high = encoded[_HEADER_BYTES + num_low_bytes :]

    def __len__(self) -> int:
        return self._count

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """The high bits of each value, and the start offset of each high-bits bucket."""
        set_bits = np.flatnonzero(
            np.unpackbits(self._high, bitorder="little").view(bool)
        )
        high_bits = set_bits - np.arange(self._count)
        return high_bits, lengths_to_offsets(np.append(np.bincount(high_bits), 0))

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._directory[0][indices] << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if none."""
        offsets = self._directory[1]
        high = np.minimum(targets >> self._width, len(offsets) - 2)
        start = offsets[high]
        end = offsets[high + 1]
        low = targets & ((1 << self._width) - 1)
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < low[active]
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            start[active], end[active] = left, right
            active = active[left < right]
        return start


def build_trie(ngrams: np.ndarray) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Build a trie from n-grams of positive word IDs, given as one row per n-gram position.

    Returns the encoded levels and each n-gram's node at every level. Nodes in a level are sorted
    by parent and word ID. Each child's word ID is offset by the last value stored before its
    sibling group, making the level a monotonic sequence; pointers mark the start of each group.
    """
    levels, paths = {}, []
    nodes = np.zeros(ngrams.shape[1], np.int64)
    num_parents = 1
    for depth, word_ids in enumerate(ngrams):
        radix = int(word_ids.max(initial=0)) + 1
        children, nodes = np.unique(nodes * radix + word_ids, return_inverse=True)
        parent_ids, child_word_ids = np.divmod(children, radix)
        pointers = lengths_to_offsets(np.bincount(parent_ids, minlength=num_parents))
        bases = lengths_to_offsets(np.append(0, child_word_ids)[pointers[1:]])
        levels[f"pointers_{depth}"] = encode_sequence(pointers)
        levels[f"words_{depth}"] = encode_sequence(
            np.append(0, bases[parent_ids] + child_word_ids)
        )
        paths.append(nodes)
        num_parents = len(children)
    return levels, paths


class NgramTrie:
    """Reader for the trie levels encoded by ``build_trie``."""

    def __init__(self, levels: Mapping[str, np.ndarray], order: int):
        self._levels = [
            (
                EliasFano(levels[f"pointers_{depth}"]),
                EliasFano(levels[f"words_{depth}"]),
            )
            for depth in range(order)
        ]

    def walk(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of n-grams with a matching prefix, and their nodes."""
        matched = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for (pointers, words), query_word_ids in zip(self._levels, ngrams):
            start, end = pointers[nodes], pointers[nodes + 1]
            targets = words[start] + query_word_ids[matched]
            indices = np.minimum(words.successor(targets), end)
            is_match = (indices > start) & (words[indices] == targets)
            matched = matched[is_match]
            nodes = indices[is_match] - 1
            yield matched, nodes
