"""Tests for bin completion against brute force, and for token pieces against tokenizer output."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from footcast.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    bin_count_lower_bound,
)
from footcast.llm.packing import assemble_sequences, pack
from footcast.llm.queries import resolve_tokenizer_path
from footcast.llm.tokens import tokenise_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows


def brute_force_packing(sizes, capacity):
    """Return the optimal bin count by minimising (bin count, last bin fill) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (b, f + s) if f + s <= capacity else (b + 1, s)
                for b, f, s in candidates
            )
        )
    return best[-1][0]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10),
    st.sampled_from([30, 31]),
)
def test_bin_completion_is_optimal(sizes, capacity):
    size_counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    bins, is_optimal = solve_bin_packing(size_counts, 10**6)
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(sum(contents) <= capacity for contents in bins)
    assert is_optimal and bin_count_lower_bound(size_counts) <= len(
        bins
    ) == brute_force_packing(sizes, capacity)


@pytest.mark.parametrize("seed", range(20))
def test_triplet_instances_are_packed_optimally(seed):
    size_pairs = np.random.default_rng(seed).integers(26, 37, size=(8, 2))
    size_counts = np.bincount(
        [*size_pairs.ravel(), *(100 - size_pairs.sum(axis=1))], minlength=101
    )
    assert (
        len(best_fit_decreasing(size_counts))
        > len(solve_bin_packing(size_counts, 10**6).bins)
        == 8
    )


def test_exhausted_search_budget_returns_best_fit_marked_non_optimal():
    size_counts = np.bincount([4, 4, 3, 3, 3, 3], minlength=11)
    assert solve_bin_packing(size_counts, 0) == (
        best_fit_decreasing(size_counts),
        False,
    )


def test_grouped_packing_uses_fewer_bins_than_best_fit(spark):
    lengths = [4] * 600 + [3] * 1200 + [10] * 50 + [None, 0, 11]
    pieces = spark.createDataFrame(
        [(n, "x", "x") for n in lengths], ["length", "key", "offset"]
    )
    rows = pack(pieces, capacity=10, group_pieces=500).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    assert (
        count_gapless_sequences([row for row in rows if row.offset is not None], 10)
        <= 650 + 4
    )


def test_packed_pieces_match_tokenizer_output(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(0)
    fragments = [*"  \n\t\r\x1c\x85\xa0\u3000ab1.'é🙂", "'s", "<|endoftext|>", " the"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 30_000), " a" * 63, " a" * 64, "same", "same"]
    ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *range(len(tokens) % 64 or 64, len(tokens), 64)]
        for piece_index, (start, chunk) in enumerate(
            zip(starts, np.split(tokens, starts[1:]))
        ):
            expected.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))

    docs = documents(spark, texts, ids).withColumn("length", lit(0))
    packed = pack(tokenise_into_pieces(docs, path, end_id=2, capacity=64), capacity=64)
    rows = packed.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_gapless_sequences(rows, 64) <= sum(row.length for row in rows) / 64 + 3
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input_and_unsupported_tokenizer(spark):
    docs = documents(spark, [])
    assert (
        pack(
            tokenise_into_pieces(docs, resolve_tokenizer_path("byte_bpe_50k.json"), 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenise_into_pieces(docs, resolve_tokenizer_path("word_bpe_49k.json"), 2)
