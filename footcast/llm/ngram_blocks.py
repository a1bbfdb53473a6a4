"""Blocks of tokenised texts, and the counts and lookup requests they send to n-gram model shards.

Each block is one dictionary-encoded row: it lists its distinct words, and ``codes`` holds each
token's index in that list. Entries are deduplicated before the shuffle, so a block emits a hot word
or n-gram only once. Lookup results are returned in request order, so they need no join keys.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footcast.llm.arrays import (
    hash_words,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)
from footcast.llm.ngram_shards import PROBABILITY_CODEBOOK, NgramModel
from footcast.llm.packets import (
    partition_by_shard,
    encode_packet,
    shard_order,
    decode_packets,
)

BLOCK_BYTES = 1 << 22
BLOCK_SCHEMA = (
    "doc_id array<long>, is_training array<boolean>, n_tokens array<long>, tokens long,"
    " training_tokens long, codes binary, words binary"
)
SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, base_score double, score double"


def tokenise(docs: pa.RecordBatch) -> dict:
    """Tokenise a batch into one block, with sorted hashes and training counts in ``words``."""
    words, offsets = split_words(pc.ascii_lower(docs["text"]))
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    tokens = np.insert(hash_words(words), offsets[1:], hash_words(pa.array([""]))[0])
    hashes, codes = np.unique(tokens.view(np.int64), return_inverse=True)
    lengths = np.diff(offsets) + 1
    block_offsets = np.array([0, len(docs)])
    training_codes = codes[
        np.repeat(docs["is_training"].to_numpy(zero_copy_only=False), lengths)
    ]
    return {
        "doc_id": to_list_array(docs["doc_id"], block_offsets),
        "is_training": to_list_array(docs["is_training"], block_offsets),
        "n_tokens": to_list_array(lengths, block_offsets),
        "tokens": [len(codes)],
        "training_tokens": [len(training_codes)],
        "codes": [encode_packet(codes)],
        "words": [
            encode_packet(hashes, np.bincount(training_codes, minlength=len(hashes)))
        ],
    }


def word_counts(block: pa.RecordBatch, model: NgramModel) -> dict:
    """Partition the training texts' word hashes and counts into per-shard packets."""
    words = decode_packets(block["words"])
    hashes, counts = words[:, words[1] > 0]
    return partition_by_shard(model.word_shard(hashes), hashes, counts)


def word_questions(block: pa.RecordBatch, model: NgramModel) -> dict:
    """Build per-shard lookup requests for all distinct words in the block."""
    hashes, _ = decode_packets(block["words"])
    return partition_by_shard(model.word_shard(hashes), hashes)


def number_words(block: pa.Table, answers: np.ndarray) -> pa.Table:
    """Re-encode the block with the model's word ids and counts as ``words``, sorted by id."""
    ids, first_idx, inverse = np.unique(
        answers[0], return_index=True, return_inverse=True
    )
    codes = encode_packet(inverse[decode_packets(block["codes"])[0]])
    words = encode_packet(ids, answers[1, first_idx])
    return (
        block.drop("codes")
        .append_column("codes", [[codes]])
        .append_column("words", [[words]])
    )


def _flatten_block_column(block: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(block[name]).to_numpy(zero_copy_only=False)


def _token_contexts(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (previous, current, next) codes, padding both sides of a text with the end token."""
    ends = np.cumsum(lengths) - 1
    next_codes = np.roll(codes, -1)
    next_codes[ends] = codes[ends]
    return np.roll(codes, 1), codes, next_codes


def _unique_trigrams(
    trigrams: tuple[np.ndarray, ...], num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct trigrams of codes and the inverse index of each input trigram."""
    bigrams = trigrams[0] * num_words + trigrams[1]
    fits_int64 = num_words**3 < 1 << 63
    order = (
        np.argsort(bigrams * num_words + trigrams[2])
        if fits_int64
        else np.lexsort(trigrams[::-1])
    )
    is_run_start = run_start_mask(bigrams[order], trigrams[2][order])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    unique_idx = order[is_run_start]
    return np.array([column[unique_idx] for column in trigrams]), inverse


def trigram_counts(block: pa.RecordBatch, model: NgramModel) -> dict:
    """Build per-shard packets of training trigrams, first-word totals and trigram counts."""
    (codes,), (ids, counts) = decode_packets(block["codes"]), decode_packets(
        block["words"]
    )
    lengths = _flatten_block_column(block, "n_tokens")
    is_training = np.repeat(_flatten_block_column(block, "is_training"), lengths)
    training_trigrams = tuple(
        column[is_training] for column in _token_contexts(codes, lengths)
    )
    trigram_codes, inverse = _unique_trigrams(training_trigrams, len(ids))
    trigrams = ids[trigram_codes]
    return partition_by_shard(
        model.trie_shard(trigrams),
        *trigrams,
        counts[trigram_codes[0]],
        np.bincount(inverse)
    )


def trigram_questions(block: pa.RecordBatch, model: NgramModel) -> dict:
    """Build per-shard lookup requests for all distinct trigrams in the block."""
    (codes,), (ids, _) = decode_packets(block["codes"]), decode_packets(block["words"])
    trigrams = ids[
        _unique_trigrams(
            _token_contexts(codes, _flatten_block_column(block, "n_tokens")), len(ids)
        )[0]
    ]
    return partition_by_shard(model.trie_shard(trigrams), *trigrams)


def score_texts(block: pa.Table, answers: np.ndarray, model: NgramModel) -> pa.Table:
    """Interpolate token probabilities from trie lookup results and sum their log10 per text."""
    (codes,), (ids, counts) = decode_packets(block["codes"]), decode_packets(
        block["words"]
    )
    lengths = _flatten_block_column(block, "n_tokens")
    trigram_codes, inverse = _unique_trigrams(_token_contexts(codes, lengths), len(ids))
    by_trigram = np.empty(answers.shape, np.uint8)
    by_trigram[:, shard_order(model.trie_shard(ids[trigram_codes[:2]]))] = answers
    bigram_term, backoff, trigram_term = PROBABILITY_CODEBOOK[by_trigram[:, inverse]]

    unigram_counts = counts[codes]
    doc_starts = lengths_to_offsets(lengths)[:-1]
    unigram_prob = (unigram_counts + 1) / (model.tokens + model.vocabulary + 1)
    bigram_prob = (
        bigram_term
        + model.prior / (np.roll(unigram_counts, 1) + model.prior) * unigram_prob
    )
    trigram_prob = np.roll(trigram_term, 1) + np.roll(backoff, 1) * bigram_prob
    trigram_prob[doc_starts] = bigram_prob[doc_starts]
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_id"]),
            "is_training": pc.list_flatten(block["is_training"]),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_prob), doc_starts),
            "score": np.add.reduceat(np.log10(np.minimum(trigram_prob, 1)), doc_starts),
        }
    )
