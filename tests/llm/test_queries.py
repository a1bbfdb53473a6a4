"""Tests for the corpus queries on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from footcast.llm import queries, queries_sql
from footcast.llm.__main__ import main
from footcast.sources.tables import table_path
from tests.llm.corpus import brute_force_clusters
from tests.llm.test_lsh_forest import shingles
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_repeats import remove_repeated_spans
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    """Return the sample documents as a dict of columns, sorted by their zero-based doc_id."""
    return (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pydict()
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "pages"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(sql))


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    table = pq.read_table(table_path(sample_dir, "embeddings")).sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    ground_truth = np.linalg.norm(vectors[::100, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    rows = queries.nearest_neighbours(spark, sample_dir).collect()
    assert len(rows) == ground_truth.size
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 100] for row in rows])
        >= 0.9
    )


def test_url_rules_match_sql(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    actual = verdicts.select("page_id", "host", "path", "rule", rule_verdict)
    assert_same_rows(actual, run_sql(sample_dir, queries_sql.URL_RULES_SQL))


def test_cli_writes_output_and_refuses_to_overwrite_input(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data-dir", sample_dir, "--output-path", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), queries.url_verdicts(spark, sample_dir)
    )
    with pytest.raises(ValueError, match="would replace"):
        main(
            [
                "url_verdicts",
                "--data-dir",
                str(tmp_path),
                "--output-path",
                str(tmp_path),
            ]
        )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) > 0.95
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, docs):
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert np.mean([row.lang_pred == docs["lang"][row.doc_id] for row in rows]) > 0.98


def test_piece_segmentations_round_trip(spark, sample_dir, docs):
    encoded = queries.piece_segmentations(spark, sample_dir)
    assert encoded.filter("round_trip").count() == len(docs["text"])


def test_unigram_scores_match_sql_and_trigrams_score_higher_on_held_out_texts(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(
        scores.drop("score"), run_sql(sample_dir, queries_sql.WORD_SCORES_SQL)
    )
    assert (
        np.mean(
            [row.score > row.base_score for row in scores.filter("held_out").collect()]
        )
        > 0.5
    )


def test_packed_sequences_contain_all_tokens_and_are_nearly_full(
    spark, sample_dir, docs
):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(text).ids, 2], "<u4") for text in docs["text"]]
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    assert count_gapless_sequences(rows, 1024) < 1.005 * sum(map(len, ids)) / 1024


def test_near_duplicate_classes_match_brute_force(spark, sample_dir, docs):
    expected = brute_force_clusters(list(map(shingles, docs["text"])), 0.8)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_repeated_passages_match_brute_force(spark, sample_dir, docs):
    sizes = [len(text.encode()) for text in docs["text"]]
    expected = []
    for doc_id, (spans, kept_bytes) in enumerate(
        remove_repeated_spans(docs["text"], 200)
    ):
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, sizes[doc_id], sizes[doc_id] - len(kept_bytes), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
