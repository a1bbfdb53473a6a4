"""Tests for spot signatures against a naive reference implementation."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from footcast.llm.spot_signatures import (
    DEFAULT_SPOT_SETTINGS,
    SpotSignatureSettings,
    fingerprint_to_hex,
    fingerprint,
    jaccard_similarity,
    match_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    brute_force_clusters,
    prose,
    perturb_text,
)
from tests.support import assert_same_rows


def signature_sets(texts, settings=DEFAULT_SPOT_SETTINGS):
    return [
        set(hashes)
        for hashes in settings.signatures(pa.array(texts, pa.string())).to_pylist()
    ]


def reference_signatures(text, settings):
    words = text.split()
    signatures = set()
    stopwords = settings.anchors + settings.skipped
    for position, word in enumerate(words):
        if word in settings.anchors or not position:
            content_words = [w for w in words[position + 1 :] if w not in stopwords]
            chain_words = content_words[settings.distance - 1 :: settings.distance]
            signatures.add((word, *chain_words[: settings.chain_length]))
    return signatures


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_SPOT_SETTINGS, SpotSignatureSettings(chain_length=2, distance=2)],
)
def test_signature_overlaps_match_reference(settings):
    base = prose(1, 120) + " and of the end"
    texts = [
        base,
        perturb_text(base, 1, 9),
        prose(2),
        "the",
        "the cat",
        "cat the cat of the cat",
    ]
    actual = signature_sets(texts, settings)
    expected = [reference_signatures(text, settings) for text in texts]
    overlaps = [
        [[len(a & b) for a in sets] for b in sets] for sets in (actual, expected)
    ]
    assert overlaps[0] == overlaps[1]


def test_signatures_are_robust_to_case_punctuation_and_boilerplate():
    article = prose(3, 200)
    original, reformatted, with_boilerplate = signature_sets(
        [
            article,
            article.upper().replace(" ", "! "),
            f"home | news | contact\n{article}",
        ]
    )
    assert original == reformatted
    assert len(original ^ with_boilerplate) == 2


def test_text_without_anchors_keeps_most_signatures_after_edits():
    text = prose(4, 900).replace(" the ", " ")
    before, after = signature_sets([text, perturb_text(text, 1, 3)])
    assert len(before) > 30 and len(before & after) > 0.8 * len(before)


def test_fingerprints_of_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(5, 300_000),
        prose(5, 300_000) + " the very last words",
        "one",
    ]
    fingerprints_df = documents(spark, texts).withColumn("own", fingerprint("text"))
    rows = collect_by_id(
        fingerprints_df.select("doc_id", "own", fingerprint_to_hex("own").alias("hex"))
    )
    assert [len(rows[doc_id].own) for doc_id in range(7)] == [0, 0, 0, 1, 1, 1, 1]
    assert rows[7].own != rows[8].own and rows[4].hex == rows[9].hex
    assert all(len(row.hex) == 16 * len(row.own) for row in rows.values())
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_jaccard_similarity_with_and_without_length_pruning(spark):
    pairs = [([], []), ([], [1]), ([1, 2, 3], [2, 3, 4]), ([1], [1, 2, 3, 4])]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    actual = df.select(
        jaccard_similarity("a", "b"), jaccard_similarity("a", "b", at_least=0.5)
    ).collect()
    assert list(map(tuple, actual)) == [(1, 1), (0, 0), (0.5, 0.5), (0.25, 0)]


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_fingerprint_clusters_match_brute_force(spark, threshold):
    texts = [perturb_text(prose(0, 150), seed, seed % 8) for seed in range(60)]
    texts += (
        [prose(1, num_words) for num_words in range(5, 200, 7)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    docs = documents(spark, texts).withColumns({"node": lit(1), "items": lit("x")})
    actual = match_fingerprints(docs, threshold, block_items=12_000)
    assert_same_rows(actual, brute_force_clusters(signature_sets(texts), threshold))


def test_matching_empty_input_returns_no_rows(spark):
    assert match_fingerprints(documents(spark, [])).collect() == []
