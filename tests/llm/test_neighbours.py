"""Tests for multi-index hashing and nearest-neighbour search against linear scans."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from footcast.llm.hamming import MultiIndexHash, fit_quantiser
from footcast.llm.neighbours import SearchSettings, build_index, load_index
from footcast.sources.storage import MissingOutputError
from tests.support import assert_same_rows
from tests.work import measured_work

SMALL_SEARCH_SETTINGS = SearchSettings(
    shard_rows=500, block_queries=25, sample_rows=400, probe_rows=60
)


def make_vector_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("rows", [1, 300, 40_000])
@pytest.mark.parametrize("radius", [0, 3, 8, 21, 30, 64])
def test_probing_finds_every_code_within_the_radius(rows, radius):
    rng = np.random.default_rng(rows)
    flipped = rng.random((rows, 64)) < rng.random((rows, 1)) * 0.6
    codes = np.packbits(flipped).view(np.uint64) ^ np.uint64(0xDEADBEEF12345678)
    expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius)
    assert MultiIndexHash(codes).within(codes[0], radius).tolist() == expected.tolist()


def test_learned_rotation_reduces_quantisation_loss():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(3, 0.2, 80)
    baseline = fit_quantiser(sample, 0, iterations=1)
    trained = fit_quantiser(sample, 0)
    margins = [
        np.abs((sample - quantiser.centre) @ quantiser.axes).sum()
        for quantiser in (baseline, trained)
    ]
    assert margins[1] > margins[0]
    assert np.allclose(trained.axes.T @ trained.axes, np.eye(64))


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_against_brute_force(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = 3 * rng.normal(size=(clusters, 48))
    vectors = centres[rng.integers(clusters, size=1200)] + rng.normal(size=(1200, 48))
    df = make_vector_df(spark, list(enumerate(vectors.tolist())))
    queries = df.filter("vec_id % 20 = 0")
    index = build_index(df, SMALL_SEARCH_SETTINGS)
    results = index.search(queries).collect()

    distances = np.linalg.norm(vectors[::20, None] - vectors, axis=2)
    ground_truth = np.argsort(distances, axis=1)[:, 1:11]
    recall = np.mean(
        [row.vec_id in ground_truth[row.query_id // 20] for row in results]
    )
    assert len(results) == 600 and recall >= 0.9
    assert all(
        math.isclose(row.score, distances[row.query_id // 20, row.vec_id])
        for row in results
    )
    assert index.recall(queries, spark.createDataFrame(results)) == pytest.approx(
        recall
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    others = np.random.default_rng(1).normal(size=(800, 8)).tolist()
    df = make_vector_df(spark, list(enumerate([[1.0] * 8] * 400 + others)))
    results = build_index(df, SMALL_SEARCH_SETTINGS).search(
        df.filter("vec_id = 3"), radius=0
    )
    assert [row.vec_id for row in results.orderBy("rank").collect()] == [
        0,
        1,
        2,
        *range(4, 11),
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-4.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
    ]
    df = make_vector_df(
        spark, [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 10)]
    )
    df = df.withColumns({"shard": lit("x"), "score": lit("x"), "rank": lit(0)})
    results = build_index(df).search(df).orderBy("query_id", "rank").collect()
    assert [row[:4] for row in results[:3]] == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 5.0),
    ]
    assert [row.query_id for row in results] == [0] * 3 + [1] * 3 + [2] * 3 + [3] * 3


def test_empty_input_returns_no_rows(spark):
    df = make_vector_df(spark, [])
    assert build_index(df).search(df).collect() == []


def make_tight_clusters(spark, num_clusters=50, cluster_size=12):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(num_clusters, 64)), cluster_size, axis=0)
    vectors = centres + rng.normal(scale=1e-6, size=centres.shape)
    return make_vector_df(spark, list(enumerate(vectors.tolist())))


def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path):
    df = make_tight_clusters(spark)
    path = str(tmp_path / "index")
    with pytest.raises(MissingOutputError):
        load_index(spark, path)
    built = build_index(df, SMALL_SEARCH_SETTINGS, path)
    queries = df.filter("vec_id % 20 = 0")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_index(queries, SMALL_SEARCH_SETTINGS, path)
    loaded = load_index(spark, path)
    assert (loaded.size, loaded.radius, loaded.settings) == (
        600,
        built.radius,
        SMALL_SEARCH_SETTINGS,
    )
    assert_same_rows(loaded.search(queries), built.search(queries))


def test_radius_expands_only_for_queries_with_too_few_candidates(spark):
    df, num_shards = make_tight_clusters(spark), 20
    index = build_index(df, SearchSettings(shard_rows=600 // num_shards))
    with measured_work(spark) as metrics:
        results = index.search(df, radius=2).collect()
    assert len(results) == 6000 and all(
        row.query_id // 12 == row.vec_id // 12 for row in results
    )
    assert metrics["shuffled"] < num_shards * len(results) / 4

    outlier_df = make_vector_df(spark, [(1000, [1.0, -1.0] * 32)])
    results = index.search(df.filter("vec_id = 0").union(outlier_df), radius=2)
    expected = [(query_id, rank) for query_id in (0, 1000) for rank in range(1, 11)]
    assert_same_rows(results.select("query_id", "rank"), expected)
