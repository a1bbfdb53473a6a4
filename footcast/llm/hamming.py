"""Binary quantisation of vectors and an index for exact Hamming radius search."""

import math
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from footcast.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64


@dataclass(frozen=True)
class BinaryQuantiser:
    """Centres a vector and encodes it as one sign bit per rotated axis."""

    centre: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        return np.packbits((vectors - self.centre) @ self.axes > 0).view(np.uint64)


def fit_quantiser(
    sample: np.ndarray, seed: int, iterations: int = 30
) -> BinaryQuantiser:
    """Fit a quantiser by iterative quantisation (Gong and Lazebnik 2011), which rotates the
    principal components to minimise the binary quantisation error."""
    centre = sample.mean(axis=0)
    centred = sample - centre
    centred /= np.abs(centred).max() or 1
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    projected = centred @ components
    rotation = np.random.default_rng(seed).normal(size=(components.shape[1], CODE_BITS))
    for _ in range(iterations):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, _, vh = np.linalg.svd(projected.T @ signs, full_matrices=False)
        rotation = u @ vh
    return BinaryQuantiser(centre, components @ rotation)


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all ``width``-bit masks with up to ``most`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= most)


class _SubstringHashTable:
    """Hash table of row indices, keyed by a contiguous bit range of each code."""

    def __init__(self, codes: np.ndarray, start_bit: int, end_bit: int):
        self._shift = start_bit
        self._width = end_bit - start_bit
        keys = self._keys(codes)
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=1 << self._width)
        self._starts = lengths_to_offsets(self._sizes)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return ((codes >> self._shift) & ((1 << self._width) - 1)).astype(np.int64)

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        buckets = _bit_flip_masks(self._width, radius) ^ self._keys(code)
        return self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]


class MultiIndexHash:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Codes are split into substrings of about log2(rows) bits, with one hash table per substring.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        num_tables = math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 8), 16))
        bit_offsets = [CODE_BITS * i // num_tables for i in range(num_tables + 1)]
        self._tables = [
            _SubstringHashTable(codes, *bounds) for bounds in pairwise(bit_offsets)
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of rows within Hamming distance ``radius`` of ``code``.

        With m substrings and a radius of m * r + a, the pigeonhole principle guarantees that a
        match is within r bits on one of the first a + 1 substrings or within r - 1 on another.
        """
        sub_radius, remainder = divmod(radius, len(self._tables))
        is_candidate = np.zeros(len(self.codes), bool)
        for i, table in enumerate(self._tables):
            is_candidate[
                table.probe(code, sub_radius if i <= remainder else sub_radius - 1)
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]
