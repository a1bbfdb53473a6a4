"""Encode texts as their n-best SentencePiece segmentations, and decode ids back to text."""

from bisect import bisect_right
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
)

from footcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from footcast.llm.piece_lattice import Lattice, PieceTrie
from footcast.llm.tasks import sanitise_text, with_kernel_columns

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Scores are rounded to multiples of this, so sums are exact and ties compare equal.
_SCORE_STEP = 2.0**-20
# Text bytes or ids per slice. A lattice is on the order of a hundred times the size of its words.
_SLICE_SIZE = 1 << 18
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVE_TYPE = pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
_ENCODED_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score: double,"
    " edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)


class PieceModel:
    """The pieces and scores of a SentencePiece model file with byte fallback. Nothing is trained.

    A unigram model's scores are log-probabilities and are used as they are. A BPE model stores
    merge ranks, which are turned into log-probabilities by Zipf's law; its best path is then a
    valid encoding, but not always the one that replaying the merges gives. Texts aren't normalised.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._byte_pieces = np.array(
            [model[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        if not all(model.is_byte(self._byte_pieces.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(id_).replace("▁", " ").encode(): id_ for id_ in normal_ids
        }
        self._trie = PieceTrie(piece_to_id)
        is_leading_byte = np.arange(256) & 0xC0 != 0x80
        self._always_cut = np.tile(is_leading_byte, (256, 1))
        for pair in {pair for piece in piece_to_id for pair in pairwise(piece)}:
            self._always_cut[pair] = False
        self._prefix = b" " if model.normalize("a").startswith("▁") else b""

        id_to_piece = {id_: piece for piece, id_ in piece_to_id.items()}
        id_to_piece |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_pieces)
        }
        self._spellings = pa.array(
            [id_to_piece.get(id_, b"") for id_ in range(len(model) + 1)]
        )

        piece_scores = np.array(model.get_score(normal_ids))
        if np.all(piece_scores == piece_scores.round()):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            piece_scores = np.log(weights / weights.sum())
        self.scores = np.zeros(len(model))
        self.scores[normal_ids] = (piece_scores / _SCORE_STEP).round() * _SCORE_STEP
        self.scores[self._byte_pieces[is_leading_byte]] = (
            self.scores.min() - _UNKNOWN_PENALTY
        )

    def _lattice(
        self, words: pa.Array, groups: np.ndarray | slice = slice(None)
    ) -> Lattice:
        """Build a lattice for each word, or for each group of words delimited by ``groups``."""
        content, offsets = flatten_bytes(words)
        return Lattice(
            content, offsets, groups, self._trie, self.scores, self._byte_pieces
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offset.

        A word ends between any two characters whose adjacent byte pair occurs in no piece.
        """
        texts = texts.cast(pa.binary())
        prefixes = pc.if_else(pc.equal(texts, b""), b"", self._prefix)
        content, offsets = flatten_bytes(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        is_boundary = np.append(self._always_cut[np.roll(content, 1), content], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(content, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array, n_best: int) -> dict:
        """Return each text's best ids and score, plus its next-best segmentations as edits.

        No piece spans two words, so each distinct word is segmented once. A text's n best paths
        can differ only within the n - 1 words with the smallest margin over their second-best path.
        """
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        pieces, piece_offsets, scores, margins = self._lattice(
            dict_encoded.dictionary
        ).best_paths()
        word_codes = dict_encoded.indices.to_numpy()
        lengths = np.diff(piece_offsets)[word_codes]
        ids = pieces[concat_ranges(piece_offsets[word_codes], lengths)]
        id_offsets = lengths_to_offsets(lengths)
        text_scores = np.diff(np.append(0, np.cumsum(scores[word_codes]))[text_offsets])

        candidate_idx = [
            text_start + np.sort(np.argsort(text_margins, kind="stable")[: n_best - 1])
            for text_start, text_margins in zip(
                text_offsets, np.split(margins[word_codes], text_offsets[1:-1])
            )
        ]
        candidates = words.take(np.concatenate(candidate_idx))
        groups = lengths_to_offsets(list(map(len, candidate_idx)))
        lattice = self._lattice(candidates, groups)
        word_lengths = np.diff(flatten_bytes(candidates)[1])

        def iter_alternatives(text_idx: int):
            word_ends = list(
                accumulate(
                    word_lengths[groups[text_idx] : groups[text_idx + 1]].tolist()
                )
            )
            starts = (
                id_offsets[candidate_idx[text_idx]] - id_offsets[text_offsets[text_idx]]
            ).tolist()
            best_ids = [
                ids[id_offsets[i] : id_offsets[i + 1]].tolist()
                for i in candidate_idx[text_idx]
            ]
            for loss, path in lattice.ranked_paths(text_idx):
                ids_by_word = [[] for _ in best_ids]
                for offset, piece in path:
                    ids_by_word[bisect_right(word_ends, offset)].append(piece)
                changes = zip(starts, best_ids, ids_by_word)
                if edits := [
                    (start, len(old), new) for start, old, new in changes if new != old
                ]:
                    yield text_scores[text_idx] - loss, edits

        alternatives = [
            list(islice(iter_alternatives(i), n_best - 1)) for i in range(len(texts))
        ]
        return {
            "ids": to_list_array(ids, id_offsets[text_offsets]),
            "score": text_scores,
            "alternatives": pa.array(alternatives, pa.list_(_ALTERNATIVE_TYPE)),
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes."""
        ids, offsets = flatten_lists(id_lists)
        empty_piece_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < empty_piece_id), ids, empty_piece_id).astype(
            np.int32
        )
        content, piece_offsets = flatten_bytes(self._spellings.take(ids))
        decoded = to_binary_array(content, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(self._prefix) for text in decoded], pa.binary()
        )


def encode(
    docs: DataFrame, model: PieceModel, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add each full text's best ``ids``, their log-probability ``score``, and ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` further segmentations, best first. Each has a
    ``score`` and the ``edits`` that derive it from ``ids``; ``explode_segmentations`` applies them.
    Ties go to the path with the longer final piece. A null or empty text has no ids and a score
    of 0. No shuffle is required. Duplicate rows are encoded identically, and empty input produces
    empty output. Existing columns with the output names are replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> dict:
        return broadcast_model.value.encode(texts, n_best)

    return with_kernel_columns(
        docs, sanitise_text(text_col), encode_batch, _ENCODED_SCHEMA, _SLICE_SIZE
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Return one row per segmentation from ``encode``, with its 1-based ``rank`` and full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    ranked_df = encoded_df.withColumn(
        "rank", explode(sequence(lit(1), size("alternatives") + 1))
    )
    alternative = get("alternatives", col("rank") - 2)
    edited_ids = aggregate(reverse(alternative["edits"]), col("ids"), apply_edit)
    return ranked_df.withColumns(
        {
            "ids": coalesce(edited_ids, "ids"),
            "score": coalesce(alternative["score"], "score"),
        }
    ).drop("alternatives")


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text for the ids. This is the exact inverse of ``encode``.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become the replacement character.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> dict:
        return {"decoded": broadcast_model.value.decode(id_lists)}

    decoded_df = with_kernel_columns(
        df, col(ids_col), decode_batch, "decoded binary", _SLICE_SIZE
    )
    return decoded_df.withColumn("decoded", sanitise_text("decoded"))
