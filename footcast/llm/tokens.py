"""Tokenising documents with a byte-level BPE and splitting long documents into pieces."""

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from footcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from footcast.llm.packing import SEQUENCE_TOKENS
from footcast.llm.tasks import map_slices, sanitise_text

ID_BYTES = 4
_WORD_CACHE_BYTES = 1 << 23
_WORDS_PER_CALL = 50
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _word_boundary_mask(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces before a visible character, where the byte-level pre-tokenizer always splits."""
    is_boundary = np.append(
        (content == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[np.roll(content, -1)], False
    )
    is_boundary[offsets - 1] = False
    return is_boundary


class _WordEncoder:
    """Encodes texts word by word, caching the first words seen, which are mostly common ones."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._words = self._ids = pa.array([b""])
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.array([0])

    def _tokenise(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by byte length."""
        content, offsets = flatten_bytes(words)
        is_chunk_start = ~_word_boundary_mask(content, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(content, offsets[is_chunk_start])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, ID_BYTES * token_offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        hashes = hash_words(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        entries = np.empty_like(order)
        entries[order] = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]
        entries[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._tokenise(words.take(misses))])
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            self._sorted_hashes = np.insert(
                self._sorted_hashes, positions, hashes[misses]
            )
            self._entries = np.insert(self._entries, positions, entries[misses])
        return ids.take(entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        content, offsets = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(content, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )


_worker_encoder = lru_cache(maxsize=1)(_WordEncoder)


def _tokenise_and_split(
    docs: pa.RecordBatch, tokenizer_json: str, end_id: int, capacity: int
) -> dict:
    ids, offsets = _worker_encoder(tokenizer_json).encode(docs["text"])
    token_counts = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    remaining_pieces = piece_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
    stop = token_counts[doc_indices] - capacity * remaining_pieces
    length = np.minimum(stop, capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": (np.arange(len(doc_indices)) - piece_offsets[doc_indices]).astype(
            np.int32
        ),
        "start": stop - length,
        "length": length,
        "ids": to_binary_array(
            np.insert(ids, offsets[1:], end_id), ID_BYTES * lengths_to_offsets(length)
        ),
    }


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split if longer than ``capacity``.

    Returns ``doc_id``, the zero-based ``piece``, its ``start`` offset in the document's ids, its
    ``length`` and its ``ids`` as little-endian uint32. Only a document's first piece may be shorter
    than ``capacity``. A null or empty text yields just the end id. Every row is a document, even
    with a null or duplicate id; empty input yields no pieces, and other columns are ignored. The
    tokenizer file is read once, on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if config["normalizer"] or any(
        pre_tokenizer.get(name) != value for name, value in expected.items()
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return map_slices(
        docs.select(col("doc_id").cast("long"), sanitise_text().alias("text")),
        "text",
        lambda batch: _tokenise_and_split(
            batch, tokenizer_broadcast.value, end_id, capacity
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )
