"""Subword segmentation lattices with forward Viterbi and backward A* search.

A Viterbi pass finds the best score from a word's start to each position. Those scores are the exact
cost-to-go of a backward A* search, which therefore yields paths best first (Nagata 1994).
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import count, pairwise

import numpy as np

from footcast.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

# This sentinel byte never occurs in valid UTF-8, so no piece can match across it.
_GROUP_END = 0xFF


class PieceTrie:
    """A byte-level trie of vocabulary pieces, with a 256-bit child bitmap per node."""

    def __init__(self, piece_to_id: Mapping[bytes, int]):
        prefixes = {
            piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        has_child = np.zeros((len(prefixes), 256), bool)
        for prefix in prefixes[1:]:
            has_child[prefix_to_node[prefix[:-1]], prefix[-1]] = True
        self._maps = np.packbits(has_child, bitorder="little").view("<u8")
        self._first_child = lengths_to_offsets(np.bitwise_count(self._maps)) + 1
        self._pieces = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends and ids of all pieces matching at ``starts``, shortest first."""
        node, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            byte = text[starts + length]
            slot = 4 * node + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            child_bitmap = self._maps[slot]
            node = self._first_child[slot] + np.bitwise_count(child_bitmap & (bit - 1))
            active = np.flatnonzero(child_bitmap & bit > 0)
            starts = starts[active]
            node = node[active]
            length = length + 1
            matched = np.flatnonzero(self._pieces[node] >= 0)
            yield starts[matched], starts[matched] + length, self._pieces[node[matched]]


class Lattice:
    """A batch of lattices, one per group of words. Nodes are byte positions and edges are pieces.

    ``offsets`` delimits the words in ``content``, and ``groups`` selects the offsets at which a new
    lattice begins or the last one ends. No piece spans two words. A character without a piece of
    its own can fall back to ``byte_pieces``.
    """

    def __init__(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        groups: np.ndarray | slice,
        trie: PieceTrie,
        scores: np.ndarray,
        byte_pieces: np.ndarray,
    ):
        group_offsets = offsets[groups]
        text = np.insert(content, group_offsets[1:], _GROUP_END)
        word_idx = np.insert(offsets_to_parent_indices(offsets), group_offsets[1:], -1)
        self._bounds = group_offsets + np.arange(len(group_offsets))
        is_char_start = text & 0xC0 != 0x80
        edges = []
        for starts, ends, pieces in trie.matches(text, np.flatnonzero(is_char_start)):
            within_word = word_idx[starts] == word_idx[ends - 1]
            edges.append((starts[within_word], ends[within_word], pieces[within_word]))
        char_idx = np.cumsum(is_char_start)
        in_vocab = np.zeros(len(text) + 1, bool)
        for starts, ends, _ in edges[:4]:
            in_vocab[char_idx[starts[char_idx[ends - 1] == char_idx[starts]]]] = True
        fallback_starts = np.flatnonzero(~in_vocab[char_idx] & (text != _GROUP_END))
        edges.append(
            (fallback_starts, fallback_starts + 1, byte_pieces[text[fallback_starts]])
        )
        self._start, self._end, self._piece = map(np.concatenate, zip(*edges))
        self._forward = self._viterbi(scores)
        candidate_scores = self._forward[self._start] + scores[self._piece]
        self._loss = self._forward[self._end] - candidate_scores

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Compute forward scores for all lattices at once; step n finalises byte offset n of each."""
        depth = (
            np.arange(self._bounds[-1])
            - self._bounds[offsets_to_parent_indices(self._bounds)]
        )
        forward = np.where(depth == 0, 0.0, -np.inf)
        step = depth.astype(np.min_scalar_type(depth.max(initial=0)))[self._end]
        order = np.argsort(step, kind="stable")
        starts = self._start[order]
        ends = self._end[order]
        edge_scores = scores[self._piece[order]]
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(step)).tolist()):
            np.maximum.at(
                forward, ends[lo:hi], forward[starts[lo:hi]] + edge_scores[lo:hi]
            )
        return forward

    def best_paths(self) -> tuple[np.ndarray, ...]:
        """Return the best paths' concatenated piece ids, offsets, scores, and margins over the
        second-best paths. Ties are broken in favour of the longest final piece."""
        best_edge = np.full(len(self._forward), -1)
        margins = np.full(len(self._forward), np.inf)
        optimal_edges = np.flatnonzero(self._loss == 0)
        np.maximum.at(best_edge, self._end[optimal_edges], optimal_edges)
        other_losses = self._loss.copy()
        other_losses[best_edge[best_edge >= 0]] = np.inf
        np.minimum.at(margins, self._end, other_losses)
        on_path = np.zeros(len(self._forward), bool)
        nodes = self._bounds[1:] - 1
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._start[best_edge[nodes]]
        return (
            self._piece[best_edge[on_path]],
            lengths_to_offsets(on_path)[self._bounds],
            self._forward[self._bounds[1:] - 1],
            np.minimum.reduceat(np.where(on_path, margins, np.inf), self._bounds[:-1]),
        )

    @cached_property
    def _arrivals(self) -> tuple[list[int], list[tuple[float, int, int]]]:
        """Incoming-edge index: per-node offsets and (loss, start, piece) tuples sorted by end node."""
        order = np.argsort(self._end, kind="stable")
        columns = [
            column[order].tolist() for column in (self._loss, self._start, self._piece)
        ]
        offsets = lengths_to_offsets(
            np.bincount(self._end, minlength=len(self._forward))
        )
        return offsets.tolist(), list(zip(*columns))

    def ranked_paths(self, group: int) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield a group's paths best first, as (loss relative to best, [(byte offset, piece), ...]).

        A partial path's score plus its node's forward score is below the best score by exactly the
        sum of its edge losses, so the priority queue is ordered by that sum.
        """
        offsets, edges = self._arrivals
        group_start, group_end = self._bounds[group : group + 2].tolist()
        heap = [(0.0, group_end - 1, 0, None)]
        tiebreaker = count(1)
        while heap:
            loss, node, _, suffix = heapq.heappop(heap)
            for edge_loss, start, piece in edges[offsets[node] : offsets[node + 1]]:
                heapq.heappush(
                    heap,
                    (loss + edge_loss, start, next(tiebreaker), (start, piece, suffix)),
                )
            if node == group_start:
                path = []
                while suffix:
                    start, piece, suffix = suffix
                    path.append((start - group_start, piece))
                yield loss, path
