"""Document-level language identification using a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from footcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from footcast.llm.byte_network import (
    DEFAULT_NETWORK_SETTINGS,
    ByteNetwork,
    NetworkSettings,
    train_network,
)
from footcast.llm.tasks import map_slices, sanitise_text, with_kernel_columns

UNDETERMINED_LANGUAGE = "und"
_LETTER_PATTERN = r"\p{L}"
# Sized so that the activations of one forward pass fit in the CPU cache.
_WINDOWS_PER_PASS = 48


class _ByteWindows:
    """Zero-padded sliding windows over the bytes of lowercased texts.

    Windows overlap so that every filter-width span falls entirely within some window.
    """

    def __init__(self, texts: pa.Array, settings: NetworkSettings):
        text_bytes, offsets = flatten_bytes(pc.utf8_lower(texts))
        overlap = max(settings.widths) - 1
        stride = settings.window - overlap
        self.firsts = lengths_to_offsets(
            np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        )
        self.text = offsets_to_parent_indices(self.firsts)
        self.place = np.arange(len(self.text)) - self.firsts[self.text]
        self._starts = offsets[self.text] + stride * self.place
        self.lengths = np.minimum(
            offsets[self.text + 1] - self._starts, settings.window
        )
        self._view = sliding_window_view(
            np.pad(text_bytes, (0, settings.window)), settings.window
        )

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        valid_mask = np.arange(self._view.shape[1]) < self.lengths[indices, None]
        return self._view[self._starts[indices]] * valid_mask


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class. Under 1 MB in size."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    settings: NetworkSettings

    def predict(self, texts: pa.Array) -> dict:
        """Predict each text's language by averaging window probabilities, weighted by byte length."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows = _ByteWindows(texts, self.settings)
        batch_starts = range(0, len(windows.lengths), _WINDOWS_PER_PASS)
        window_probs = np.vstack(
            [
                self.network.probabilities(windows[i : i + _WINDOWS_PER_PASS])
                for i in batch_starts
            ]
        )
        weighted_sums = np.add.reduceat(
            window_probs * windows.lengths[:, None], windows.firsts[:-1]
        )
        confidence = weighted_sums.max(axis=1) / np.maximum(
            weighted_sums.sum(axis=1), 1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        predictions = pa.array(self.languages).take(weighted_sums.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            "score": pc.if_else(has_letter, confidence.round(9), 0.0),
        }


def _sample_training_windows(
    batch: pa.RecordBatch, settings: NetworkSettings, per_document: int
) -> dict:
    """Sample up to ``per_document`` evenly spaced windows from each text."""
    batch = batch.filter(pc.match_substring_regex(batch["text"], _LETTER_PATTERN))
    windows = _ByteWindows(batch["text"], settings)
    step = -(-np.diff(windows.firsts) // per_document)
    sampled_indices = np.flatnonzero(windows.place % step[windows.text] == 0)
    offsets = settings.window * np.arange(len(sampled_indices) + 1)
    return {
        "lang": batch["lang"].take(windows.text[sampled_indices]),
        "window": to_binary_array(windows[sampled_indices].ravel(), offsets),
    }


def train_language_identifier(
    docs: DataFrame,
    documents_per_language: int = 1000,
    windows_per_document: int = 8,
    max_languages: int = 1000,
    max_windows: int = 400_000,
    settings: NetworkSettings = DEFAULT_NETWORK_SETTINGS,
) -> LanguageIdentifier:
    """Train an identifier on the ``text`` and ``lang`` columns of a bounded sample of ``docs``.

    Samples about ``documents_per_language`` documents, by a hash of ``doc_id``, for each of the
    ``max_languages`` most frequent languages, and up to ``windows_per_document`` windows per
    document. At most ``max_windows`` windows are collected to the driver. Rows with a null language
    or no letters are ignored. If no rows remain, the identifier predicts ``und`` for every text.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("doc_id", "lang", "text")
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    hash_bucket = pmod(xxhash64("doc_id", lit(settings.seed)), "count")
    sample = (
        labelled.join(broadcast(lang_counts), "lang")
        .filter(hash_bucket < documents_per_language)
        .select("lang", sanitise_text().alias("text"))
    )
    sample_windows = partial(
        _sample_training_windows, settings=settings, per_document=windows_per_document
    )
    examples = (
        map_slices(sample, "text", sample_windows, "lang string, window binary")
        .orderBy(xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )
    if not examples.num_rows:
        return LanguageIdentifier((), None, settings)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows = flatten_bytes(examples["window"].combine_chunks())[0].reshape(
        -1, settings.window
    )
    return LanguageIdentifier(
        tuple(languages), train_network(windows, labels, settings), settings
    )


def with_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add each text's predicted language, ``lang_pred``, and its probability, ``score``.

    The prediction uses the full text, without truncation, and no other column. A text that is null
    or has no letters gets ``und`` with score 0. Ties go to the first language in code point order.
    No shuffle is needed: duplicate rows get identical predictions and empty input gives empty
    output. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    schema = "lang_pred string, score double"
    return with_kernel_columns(
        docs, sanitise_text(text_col), identifier.predict, schema
    )
