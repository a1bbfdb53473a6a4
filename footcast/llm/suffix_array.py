"""Suffix arrays by two-stage sorting (Itoh and Tanaka 1999), and longest common prefix (LCP) arrays.

A suffix is S-type if it sorts before the next suffix in the text, and L-type otherwise. Only S-type
suffixes are sorted directly; the order of the L-type suffixes is induced from them.
Texts are arrays of symbols from 1 to 511, terminated by a single 0 sentinel.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footcast.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_KEY_SYMBOLS = 6
_COMPARISON_BATCH_SIZE = 1 << 22


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark the S-type suffixes. The next different symbol sets the type of a run of equal ones."""
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _substring_sort_keys(
    text: np.ndarray, is_s_type: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Return two sort keys that order S-type suffixes at least up to the next S-type position."""
    typed_symbols = np.pad(2 * text + is_s_type, (0, _KEY_SYMBOLS))
    prefix_keys = np.zeros(len(starts), np.int64)
    for step in range(_KEY_SYMBOLS):
        prefix_keys <<= 10
        prefix_keys |= typed_symbols[step:][starts]
    substring_keys = np.zeros(len(starts), np.int64)
    long_indices = np.flatnonzero(np.diff(starts) >= _KEY_SYMBOLS)
    encoded = typed_symbols.astype(">u2").tobytes()
    bounds = zip(starts[long_indices].tolist(), starts[long_indices + 1].tolist())
    substrings = [encoded[2 * first : 2 * last + 2] for first, last in bounds]
    ranks = {substring: rank for rank, substring in enumerate(sorted(set(substrings)))}
    substring_keys[long_indices] = [ranks[substring] for substring in substrings]
    return [prefix_keys, substring_keys]


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort the S-type suffixes by prefix doubling (stage one).

    Ties are broken by the ranks of the 1st, 2nd, 4th, ... following S-type suffix.
    """
    starts = np.flatnonzero(is_s_type)
    count = len(starts)
    order = np.arange(count)
    rank = np.zeros(count, np.int64)

    def refine_ranks(
        positions: np.ndarray, suffix_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sort the suffixes at these positions of ``order`` and return the positions still tied."""
        sort_order = np.argsort(keys)
        suffix_ids = suffix_ids[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        order[positions] = suffix_ids
        rank[suffix_ids] = np.maximum.accumulate(positions * is_run_start)
        return positions[~(is_run_start & np.append(is_run_start[1:], True))]

    prefix_keys, substring_keys = _substring_sort_keys(text, is_s_type, starts)
    tied = refine_ranks(np.arange(count), np.arange(count), prefix_keys)
    step = 0
    while len(tied):
        suffix_ids = order[tied]
        tiebreakers = rank[suffix_ids + step] if step else substring_keys[suffix_ids]
        tied = refine_ranks(tied, suffix_ids, rank[suffix_ids] * count + tiebreakers)
        step = max(1, 2 * step)
    return starts[order]


def _induced_sort(text: np.ndarray, sorted_s_type: np.ndarray) -> np.ndarray:
    """Induce the order of the L-type suffixes from the sorted S-type suffixes (stage two).

    Buckets are scanned in ascending order of first symbol. If a suffix's predecessor in the text is
    L-type, that predecessor is appended to its own bucket, where L-type sorts before S-type.
    """
    positions = np.arange(len(text))
    offset_in_run = positions - np.maximum.accumulate(positions * run_start_mask(text))
    s_type_bounds = lengths_to_offsets(
        np.bincount(text[sorted_s_type], minlength=int(text.max()) + 1)
    )
    queues = {
        int(symbol): [positions[:0]] for symbol in np.flatnonzero(np.bincount(text))
    }
    buckets = []
    for symbol, queue in queues.items():
        run_ends = np.concatenate(queue)
        # Expand runs of the symbol at once; a scan would add one suffix per pass over the bucket.
        lengths = offset_in_run[run_ends] + 1
        passes = concat_ranges(np.zeros_like(lengths), lengths)
        sorted_l_type = (np.repeat(run_ends, lengths) - passes)[
            np.argsort(passes, kind="stable")
        ]
        bucket = np.append(
            sorted_l_type,
            sorted_s_type[s_type_bounds[symbol] : s_type_bounds[symbol + 1]],
        )
        buckets.append(bucket)
        predecessors = bucket[text[bucket - 1] > symbol] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        bounds = [
            *np.flatnonzero(run_start_mask(text[predecessors])).tolist(),
            len(predecessors),
        ]
        for start, end in pairwise(bounds):
            queues[text[predecessors[start]]].append(predecessors[start:end])
    return np.concatenate(buckets)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a 16-bit symbol array, in sorted order."""
    return _induced_sort(text, _sort_s_type_suffixes(text, _s_type_mask(text)))


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in growing windows."""
    padded = np.pad(text, (0, len(text) + 8))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    width = 8
    while len(active_pairs):
        windows = sliding_window_view(padded, width)
        matched = lengths[active_pairs]
        mismatches = (
            windows[left[active_pairs] + matched]
            != windows[right[active_pairs] + matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active_pairs] = matched + np.where(has_mismatch, first_mismatch, width)
        active_pairs = active_pairs[~has_mismatch]
        width = max(
            8,
            min(
                4 * width, len(text), _COMPARISON_BATCH_SIZE // (len(active_pairs) + 1)
            ),
        )
    return lengths


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with the previous suffix in sorted order.

    If the same symbol precedes both, the LCP is one less than for the suffix starting one position
    earlier (Kärkkäinen, Manzini and Puglisi 2009), so only irreducible pairs are compared.
    """
    irreducible = np.flatnonzero(run_start_mask(text[suffixes - 1]))[1:]
    starts = suffixes[irreducible]
    match_ends = np.arange(len(text))
    match_ends[starts] += _match_lengths(text, starts, suffixes[irreducible - 1])
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
