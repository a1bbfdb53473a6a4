"""Tests for two-stage suffix sorting and substring deduplication against brute-force references."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footcast.llm.repeats import remove_repeated_substrings
from footcast.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, perturb_text
from tests.support import assert_same_rows

PARTS = st.lists(st.integers(1, 3) | st.integers(1, 257), min_size=1, max_size=9)


def remove_repeated_spans(texts, window):
    contents = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [doc[i : i + window] for i in range(len(doc) - window + 1)] for doc in contents
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for content, ngrams in zip(contents, ngrams_by_doc):
        repeat_mask = bytearray(len(content))
        for start in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            repeat_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)], kept_bytes


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PARTS, st.integers(1, 12)), max_size=9))
def test_suffix_and_lcp_arrays_match_brute_force(repeated_parts):
    text = [symbol for part, repeats in repeated_parts for symbol in part * repeats] + [
        0
    ]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    suffixes = build_suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == expected
    assert build_lcp_array(np.array(text, np.uint16), suffixes).tolist() == [
        0,
        *expected_lcp,
    ]


@pytest.mark.parametrize(
    "window, shard_bytes", [(200, 1 << 18), (200, 4096), (16, 2048)]
)
def test_substring_deduplication_matches_brute_force(
    spark, no_broadcast, window, shard_bytes
):
    passage = prose(0, 70, "east")
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        f"{prose(seed, 30)} {passage} {prose(-seed, seed)}" for seed in range(1, 40)
    ]
    texts += [perturb_text(prose(50, 200), seed, seed % 4) for seed in range(40)]
    texts += [
        f"<{digits[:199]}>",
        f"({digits[:199]})",
        f"<{digits[200:400]}>",
        digits[200:400],
    ]
    texts += [
        digits[400:500],
        digits[500:600],
        digits[400:600],
        digits[200:400] + digits[600:],
    ]
    texts += [
        digits[600:],
        "b" * 200,
        "c" * 201,
        "xyz" * 90,
        "uvw" * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [prose(60, 30_000) + prose(60, 100), prose(61), prose(61), prose(62)]
    ids = [None, *range(1, len(texts) - 3), 999, 999, 999]
    docs = documents(spark, texts, ids).withColumns(
        {"key": lit(1), "kept_bytes": lit(1)}
    )
    rows = remove_repeated_substrings(docs, window, shard_bytes).collect()
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
            for row in rows
        ],
        [
            (doc_id, *result)
            for doc_id, result in zip(ids, remove_repeated_spans(texts, window))
        ],
    )
    assert {row.key for row in rows} == {1}


@pytest.mark.parametrize("texts", [[], [None, ""], [prose(1), prose(2)]])
def test_texts_without_repeats_are_unchanged(spark, texts):
    actual = remove_repeated_substrings(documents(spark, texts)).select(
        "removed_spans", "kept_bytes"
    )
    assert_same_rows(actual, [([], (text or "").encode()) for text in texts])
