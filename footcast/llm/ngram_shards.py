"""Build and query the shards of a persisted trigram language model.

Words are sharded by their hash, and trigrams by a hash of their first two words, so neither the
vocabulary nor the trie has to fit on one machine. The model interpolates three estimates:

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v, w) + prior * P(w)) / (c(v) + prior)
    P(w | u,v) = (max(c(u, v, w) - discount, 0) + discount * successors(u, v) * P(w | v)) / c(u, v)

The trie stores each n-gram's own term in these probabilities and each bigram's backoff weight,
quantised to one byte each.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from footcast.llm.arrays import combine_hashes
from footcast.llm.elias_fano import NgramTrie, build_trie
from footcast.llm.packets import read_arrays, write_arrays
from footcast.sources.storage import join_path

_ABSENT_CODE = 255
_DECADES = 12
# Maps each one-byte code to a probability. Steps are finest near 1, and under 6% down to 0.001.
PROBABILITY_CODEBOOK = np.append(
    10 ** (-_DECADES * np.linspace(0, 1, _ABSENT_CODE) ** 2), 0.0
)

ShardReader = Callable[[np.ndarray], np.ndarray]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to the nearest one-byte codes in ``PROBABILITY_CODEBOOK``."""
    neg_log_probs = np.clip(-np.log10(probabilities), 0, _DECADES)
    return np.rint((_ABSENT_CODE - 1) * np.sqrt(neg_log_probs / _DECADES)).astype(
        np.uint8
    )


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: storage path, totals N and V, smoothing parameters and shard counts."""

    path: str
    tokens: int
    vocabulary: int
    prior: float
    discount: float
    word_shards: int
    trie_shards: int

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition signed word hashes, returning shard ids that increase with the hash."""
        return ((hashes >> 32) + (1 << 31)) * self.word_shards >> 32

    def trie_shard(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's shard id, based on a hash of its first two word ids."""
        first, second = trigrams[:2].view(np.uint64)
        return (combine_hashes(first, second) >> 32) * self.trie_shards >> 32

    def _file(self, kind: str, shard: int) -> str:
        return join_path(self.path, f"{kind}-{shard:06d}.arrow")

    def write_words(self, shard: int, entries: np.ndarray) -> int:
        """Aggregate (hash, count) entries, assign ids, write the shard and return its word count.

        Ids interleave the shards' frequency ranks, so common words get small ids without a global sort.
        """
        hashes, inverse = np.unique(entries[0], return_inverse=True)
        counts = np.bincount(inverse, entries[1]).astype(np.int64)
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(ids)) * self.word_shards + shard + 1
        )
        write_arrays(
            self._file("words", shard), {"hashes": hashes, "ids": ids, "counts": counts}
        )
        return len(hashes)

    def word_reader(self, shard: int) -> ShardReader:
        """Return a lookup from a row of word hashes to (id, count) rows; both are 0 if unknown."""
        shard_data = read_arrays(self._file("words", shard))

        def look_up(queries: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(shard_data["hashes"], queries[0])
            found = indices < len(shard_data["hashes"])
            found[found] = shard_data["hashes"][indices[found]] == queries[0, found]
            results = np.zeros((2, len(indices)), np.int64)
            results[:, found] = (
                shard_data["ids"][indices[found]],
                shard_data["counts"][indices[found]],
            )
            return results

        return look_up

    def write_trie(self, shard: int, entries: np.ndarray) -> int:
        """Aggregate (u, v, w, c(u), count) entries, write the trie and return its trigram count."""
        levels, (_, bigram_idx, trigram_idx) = build_trie(entries[:3])
        bigram_counts = np.bincount(bigram_idx, entries[4])
        trigram_counts = np.bincount(trigram_idx, entries[4])
        first_word_counts = np.zeros(len(bigram_counts))
        context_idx = np.zeros(len(trigram_counts), np.int64)
        first_word_counts[bigram_idx], context_idx[trigram_idx] = entries[3], bigram_idx
        levels["pair_shares"] = quantise(
            bigram_counts / (first_word_counts + self.prior)
        )
        levels["backoffs"] = quantise(
            self.discount * np.bincount(context_idx) / bigram_counts
        )
        levels["triple_shares"] = quantise(
            (trigram_counts - self.discount) / bigram_counts[context_idx]
        )
        write_arrays(self._file("trigrams", shard), levels)
        return len(trigram_counts)

    def trie_reader(self, shard: int) -> ShardReader:
        """Return a lookup from (u, v, w) rows to quantised rows: the bigram term of P(v | u), the
        backoff weight of (u, v), and the trigram term of P(w | u,v)."""
        shard_data = read_arrays(self._file("trigrams", shard))
        trie = NgramTrie(shard_data, order=3)

        def look_up(trigrams: np.ndarray) -> np.ndarray:
            _, (has_bigram, bigram_idx), (has_trigram, trigram_idx) = trie.walk(
                trigrams
            )
            results = np.repeat(
                [[_ABSENT_CODE], [0], [_ABSENT_CODE]], trigrams.shape[1], axis=1
            )
            results[0, has_bigram] = shard_data["pair_shares"][bigram_idx]
            results[1, has_bigram] = shard_data["backoffs"][bigram_idx]
            results[2, has_trigram] = shard_data["triple_shares"][trigram_idx]
            return results

        return look_up
