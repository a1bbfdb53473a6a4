"""Tests for Elias-Fano encoding, the n-gram trie and the sharded language model."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from footcast.llm.elias_fano import EliasFano, NgramTrie, build_trie, encode_sequence
from footcast.llm.language_model import load_model, score, train_and_score
from footcast.llm.ngram_shards import PROBABILITY_CODEBOOK, quantise
from footcast.llm.packets import read_arrays, encode_packet, decode_packet, write_arrays
from footcast.sources.storage import MissingOutputError
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, perturb_text
from tests.support import assert_same_rows

END = b""
LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)
TRIGRAMS = st.lists(
    st.tuples(*[st.integers(1, 4) | st.integers(1, 10**9)] * 3), max_size=60
)


class ReferenceModel:
    def __init__(
        self, texts, rounded=lambda p: p and PROBABILITY_CODEBOOK[quantise(p)]
    ):
        self.triples = Counter(
            trigram for text in texts for trigram in self.trigrams(text)
        )
        self.pairs = Counter(trigram[:2] for trigram in self.triples.elements())
        self.words = Counter(bigram[1] for bigram in self.pairs.elements())
        self.successors = Counter(trigram[:2] for trigram in self.triples)
        self.rounded = rounded
        self.smoothed_total = self.words.total() + len(self.words) + 1

    @staticmethod
    def trigrams(text):
        padded = [END, *(text or "").encode().lower().split(), END, END]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, word, *context):
        prob = (self.words[word] + 1) / self.smoothed_total
        if context:
            total = self.words[context[-1]] + 500
            prob = (
                self.rounded(self.pairs[context[-1], word] / total) + 500 / total * prob
            )
        if count := self.pairs[context]:
            discounted = max(self.triples[(*context, word)] - 0.75, 0) / count
            return (
                self.rounded(discounted)
                + self.rounded(0.75 * self.successors[context] / count) * prob
            )
        return prob

    def row(self, text):
        tokens = [trigram[1] for trigram in self.trigrams(text)]
        contexts = [(END,), *zip([END, *tokens], tokens)]
        probs = [
            self.probability(word, *context) for word, context in zip(tokens, contexts)
        ]
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            sum(math.log10(self.probability(word)) for word in tokens),
            sum(math.log10(min(prob, 1)) for prob in probs),
        )


@given(*[st.lists(st.integers(0, 40) | st.integers(0, 2**60))] * 2)
def test_access_and_successor_search(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(encode_sequence(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_encoded_size_meets_elias_fano_space_bound():
    values = np.sort(np.random.default_rng(0).integers(100_000 * 2**7, size=100_000))
    assert 8 * len(encode_sequence(values)) / len(values) < 7 + 2.01


@given(TRIGRAMS, TRIGRAMS)
def test_trie_finds_exactly_the_stored_prefixes(stored, others):
    queries = [*stored, *others, *[(u, 0, w) for u, _, w in stored], (0, 0, 0)]
    levels, _ = build_trie(np.array(stored, np.int64).reshape(-1, 3).T)
    for depth, (matches, nodes) in enumerate(
        NgramTrie(levels, 3).walk(np.array(queries).T), 1
    ):
        prefixes = sorted({ngram[:depth] for ngram in stored})
        query_prefixes = enumerate(ngram[:depth] for ngram in queries)
        expected = {
            i: prefixes.index(prefix)
            for i, prefix in query_prefixes
            if prefix in prefixes
        }
        assert dict(zip(matches.tolist(), nodes.tolist())) == expected


@given(st.lists(st.tuples(LONGS, LONGS)), st.booleans())
def test_packets_round_trip(rows, sort_rows):
    table = np.array(sorted(rows) if sort_rows else rows, np.int64).reshape(-1, 2).T
    assert decode_packet(encode_packet(*table)).tolist() == table.tolist()


def test_stored_arrays_are_memory_mapped(tmp_path):
    write_arrays(
        (tmp_path / "shard").as_uri(), {"some": np.arange(5), "none": np.arange(0)}
    )
    arrays = read_arrays((tmp_path / "shard").as_uri())
    assert arrays["some"].tolist() == [0, 1, 2, 3, 4] and not len(arrays["none"])
    assert not arrays["some"].flags.owndata and not arrays["some"].flags.writeable


@pytest.mark.parametrize(
    "context", [(END,), (b"the",), (b"el", b"the"), (b"never", b"seen")]
)
def test_probabilities_sum_to_one_within_quantisation_error(context):
    texts = [prose(seed, 300) for seed in range(20)] + [""]
    for model, tolerance in (
        (ReferenceModel(texts, rounded=float), 1e-9),
        (ReferenceModel(texts), 0.03),
    ):
        total = sum(
            model.probability(word, *context) for word in [*model.words, b"unknown"]
        )
        assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize("shard_tokens", [2000, 10**6])
def test_scores_match_reference_model_across_shard_sizes(spark, tmp_path, shard_tokens):
    texts = [prose(seed % 25, 40 + seed) for seed in range(60)] + EDGE_CASE_TEXTS * 2
    texts += ["The THE\x0bthe É é\xa0x", "ha " * 30_000, prose(99, 20_000)]
    ids = [None, 1, 1, *range(3, len(texts))]
    docs = documents(spark, texts, ids).withColumns(
        {"block": lit("x"), "score": lit("x")}
    )
    path = str(tmp_path / "a model")
    model, scores = train_and_score(
        docs, col("doc_id") % 7 > 0, path, shard_tokens=shard_tokens
    )

    train_mask = [bool(doc_id and doc_id % 7) for doc_id in ids]
    reference = ReferenceModel(
        text for text, is_train in zip(texts, train_mask) if is_train
    )
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_same_rows(
        scores,
        [(n, t, *reference.row(text)) for n, t, text in zip(ids, train_mask, texts)],
    )

    unseen = [
        perturb_text(prose(3), 1),
        " ".join(reversed(prose(3).split())),
        prose(3, lang="east"),
    ]
    rescored = (
        score(documents(spark, unseen), load_model(spark, path))
        .orderBy("doc_id")
        .collect()
    )
    assert_same_rows(
        rescored, [(doc_id, *reference.row(text)) for doc_id, text in enumerate(unseen)]
    )
    assert rescored[0].score > rescored[1].score > rescored[2].score


def test_shard_skewed_by_one_bigram_merges_incrementally(spark):
    texts = [
        " ".join(f"of the w{(seed + n) % 900}" for n in range(900))
        for seed in range(12)
    ]
    docs = documents(spark, texts, partitions=12)
    _, scores = train_and_score(docs, lit(True), shard_tokens=1000)
    reference = ReferenceModel(texts)
    assert_same_rows(
        scores, [(n, True, *reference.row(text)) for n, text in enumerate(texts)]
    )


def test_empty_input_empty_training_set_and_missing_model(spark, tmp_path):
    assert train_and_score(documents(spark, []), lit(True))[1].collect() == []
    _, scores = train_and_score(documents(spark, ["two words"]), lit(False))
    assert_same_rows(scores, [(0, False, 3, 0, 0.0, 0.0)])
    with pytest.raises(MissingOutputError):
        load_model(spark, str(tmp_path))
