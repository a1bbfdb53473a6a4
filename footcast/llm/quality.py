"""Score text quality with a k-nearest-neighbours classifier.

Texts are compared in a latent semantic space (Deerwester et al. 1990): hashed term counts are
weighted by TF-IDF and projected onto the leading singular vectors of the labelled examples.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from footcast.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    hash_words,
    to_list_array,
    offsets_to_parent_indices,
    split_words,
)
from footcast.llm.tasks import map_slices, sanitise_text, with_kernel_columns

# Character classes for word-shape features. All other bytes count as letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:",
    "!?",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_LONG_WORD_LENGTH = 12
_REPEAT_DISTANCE = 4
# Number of terms in each feature group. Every word contributes one term per group: its hash
# bucket, its shape, its length, and a bitmask of which immediately preceding words it repeats.
_FEATURE_GROUP_SIZES = (
    512,
    _NUM_CHARACTER_CLASSES**3,
    _LONG_WORD_LENGTH + 1,
    2**_REPEAT_DISTANCE,
)
_NUM_TERMS = sum(_FEATURE_GROUP_SIZES)
_BLOCK_ROWS = 64
_TIE_TOLERANCE = 1e-12


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_classes[list(characters.encode())] = class_id
    return byte_classes


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the term count matrix, with one row per text."""
    words, offsets = split_words(texts)
    text_idx = offsets_to_parent_indices(offsets)
    hashes = hash_words(pc.ascii_lower(words))
    content, word_offsets = flatten_bytes(words)
    first = word_offsets[:-1]
    last = word_offsets[1:] - 1
    byte_classes = _build_byte_class_table()
    word_shape = np.zeros(len(words), np.int64)
    for position in (first, np.maximum(last - 1, first), last):
        word_shape = (
            word_shape * _NUM_CHARACTER_CLASSES + byte_classes[content[position]]
        )
    repeat_mask = np.zeros(len(words), np.int64)
    for lag in range(1, _REPEAT_DISTANCE + 1):
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            text_idx[lag:] == text_idx[:-lag]
        )
        repeat_mask[lag:] += is_repeat << (lag - 1)
    hash_bucket = (hashes % _FEATURE_GROUP_SIZES[0]).astype(np.int64)
    feature_groups = (
        hash_bucket,
        word_shape,
        np.minimum(np.diff(word_offsets), _LONG_WORD_LENGTH),
        repeat_mask,
    )
    return np.hstack(
        [
            np.bincount(text_idx * size + terms, minlength=len(texts) * size).reshape(
                -1, size
            )
            for terms, size in zip(feature_groups, _FEATURE_GROUP_SIZES)
        ]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class KnnQualityClassifier:
    """A k-NN classifier holding labelled unit vectors and the projection that embeds term counts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised embedding, or a zero vector if it has no words."""
        return _normalise_rows(np.sqrt(count_terms(texts)) @ self.projection)

    def _vote(self, block: np.ndarray) -> np.ndarray:
        similarities = block @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
        row_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(threshold - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = similarities[row_idx, neighbour_idx]
        total_weight = np.bincount(row_idx, weights, len(block))
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(block)
        )
        return np.divide(
            positive_weight,
            total_weight,
            np.full(len(block), self.labels.mean()),
            where=total_weight > 0,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        blocks = np.split(
            self.embed(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
        )
        return np.concatenate([self._vote(block) for block in blocks]).round(9)


def _featurise_batch(batch: pa.RecordBatch) -> dict:
    counts = count_terms(batch["text"]).astype(np.int32).ravel()
    return {
        "label": batch["label"],
        "counts": to_list_array(counts, _NUM_TERMS * np.arange(len(batch) + 1)),
    }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 9,
    seed: int = 42,
) -> KnnQualityClassifier:
    """Train on a bounded sample of documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    ``max_examples`` limits what is collected and later broadcast; sampling is by a hash of the id.
    Null ids and other labels are ignored. A document with multiple labels gets their mean, and
    examples with identical term counts and label are deduplicated. ``neighbours`` is capped at half
    the square root of the example count, so a rare class can still win a vote in a small sample.
    """
    sampled_labels_df = (
        labels.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_examples)
    )
    sample_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = sample_df.select("label", sanitise_text().alias("text"))
    examples = (
        map_slices(
            texts_df, "text", _featurise_batch, "label double, counts array<int>"
        )
        .distinct()
        .orderBy(xxhash64("counts"), "label")
        .limit(max_examples)
        .toArrow()
    )
    term_freqs = np.sqrt(flatten_lists(examples["counts"])[0].reshape(-1, _NUM_TERMS))
    idf = 1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    tfidf = _normalise_rows(term_freqs * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return KnnQualityClassifier(
        projection,
        _normalise_rows(term_freqs @ projection),
        examples["label"].to_numpy(),
        max(1, min(neighbours, int(len(term_freqs) ** 0.5 / 2))),
    )


def with_quality_score(
    docs: DataFrame, classifier: KnnQualityClassifier, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the estimated probability (0 to 1) that the text has label 1.

    Each full text is compared with every example by exact search, one block of texts at a time.
    Examples tied with the k-th neighbour also vote. A text that is null, has no words or has no
    similar example gets the examples' mean label; with no examples, every text scores 0.5. No shuffle
    is required. Duplicate rows get identical scores, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_kernel_columns(
        docs,
        sanitise_text(text_col),
        lambda texts: {"score": broadcast_model.value.scores(texts)},
        "score double",
    )
