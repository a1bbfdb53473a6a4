"""Tests for the Jaccard join against a brute-force reference, and for connected components."""

import random

import pytest
from pyspark.sql.functions import lit

from footcast.llm.components import connected_components
from footcast.llm.lsh_forest import JaccardJoinSettings, jaccard_join
from footcast.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_clusters,
    prose,
    perturb_text,
)
from tests.support import assert_same_rows


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def make_mixed_corpus():
    dense_cluster = [perturb_text(prose(0, 120), seed, seed % 4) for seed in range(150)]
    chain = [prose(1, num_words) for num_words in range(20, 300, 9)]
    near_threshold = [
        prose(seed, num_words) for seed in range(10, 40) for num_words in (44, 54, 55)
    ]
    shared_footer = [prose(seed, 30) + " " + prose(2, 40) for seed in range(100, 140)]
    long_texts = [
        prose(3, 60_000),
        perturb_text(prose(3, 60_000), 1, 50),
        prose(3, 30_000),
    ]
    return [
        *dense_cluster,
        *chain,
        *near_threshold,
        *shared_footer,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
    ]


@pytest.mark.parametrize(
    "settings",
    [JaccardJoinSettings(), JaccardJoinSettings(threshold=0.6, block_items=20_000)],
)
def test_clusters_and_link_counts_match_brute_force(spark, no_broadcast, settings):
    texts = make_mixed_corpus()
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts).withColumns({"node": lit("x"), "class_id": lit("x")})
    expected = brute_force_clusters(list(map(shingles, texts)), settings.threshold)
    assert_same_rows(jaccard_join(docs, settings), expected)


def test_null_ids_and_duplicate_rows(spark):
    texts = [prose(1), prose(1), perturb_text(prose(1), 1), prose(1), prose(2)]
    actual = jaccard_join(
        documents(spark, texts, ids=[5, 5, -(2**63), None, 2**63 - 1])
    )
    cluster_rows = [(doc_id, -(2**63), 2) for doc_id in (5, 5, -(2**63))]
    assert_same_rows(actual, [*cluster_rows, (2**63 - 1, 2**63 - 1, 0)])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_depth_decreases_with_higher_recall_or_lower_threshold():
    low_recall = JaccardJoinSettings(target_recall=0.9)
    default = JaccardJoinSettings()
    low_threshold = JaccardJoinSettings(threshold=0.5)
    assert low_recall.depth > default.depth > low_threshold.depth
    assert (
        default.miss_chance(default.depth)
        <= 1e-4
        < default.miss_chance(default.depth + 1)
    )
    with pytest.raises(ValueError, match="more trees"):
        JaccardJoinSettings(trees=2)


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(0).sample(range(120), 120)
    paths = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, root long"), store
    )
    assert_same_rows(
        actual, [(node, min(path)) for path in paths for node in sorted(path)[1:]]
    )
