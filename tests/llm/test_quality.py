"""Tests for the k-NN quality classifier: held-out accuracy and agreement with a reference loop."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from footcast.llm.quality import train_quality_classifier, with_quality_score
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def graded_text(number):
    """Generate a text, corrupting it in one of three ways if `number` is a multiple of four."""
    words = prose(number, 30 + number % 90).split()
    if number % 4:
        return " ".join(words)
    return [" ".join(words[:1] * 60), "!! ".join(words).upper(), "### ".join(words)][
        number % 3
    ]


@pytest.fixture(scope="module")
def voters(spark):
    docs = documents(spark, [graded_text(doc_id) for doc_id in range(400)])
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (5, None), (5, 1), (6, 7), (9999, 0)]
    labels_df = spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, quality int"
    )
    return train_quality_classifier(
        docs.withColumn("label", lit(0)), labels_df, max_examples=300
    )


def test_held_out_accuracy_with_capped_training_sample(spark, voters):
    doc_ids = range(1000, 1300)
    scored = with_quality_score(
        documents(spark, list(map(graded_text, doc_ids)), doc_ids), voters
    )
    assert 250 < len(voters.labels) <= 300
    assert (
        np.mean(
            [(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored.collect()]
        )
        > 0.98
    )


def test_score_is_cosine_weighted_vote_of_nearest_neighbours(voters):
    texts = pa.array(
        [graded_text(n) + " " + graded_text(n + 3)[: 4 * n] for n in range(1, 150)]
    )
    expected = []
    for vector in voters.embed(texts):
        similarities = voters.vectors @ vector
        neighbour_mask = (
            similarities >= np.sort(similarities)[-voters.neighbours] - 1e-12
        )
        expected.append(
            np.average(
                voters.labels[neighbour_mask], weights=similarities[neighbour_mask]
            )
        )
    assert voters.scores(texts) == pytest.approx(expected, abs=1e-8)
    assert any(0 < score < 1 for score in expected)


def test_scores_edge_case_rows(spark, voters):
    junk_with_clean_prefix = graded_text(1) + " " + " ".join([graded_text(4)] * 9000)
    texts = [*EDGE_CASE_TEXTS, graded_text(1), graded_text(1), junk_with_clean_prefix]
    rows = collect_by_id(
        with_quality_score(
            documents(spark, texts).withColumn("score", lit("x")), voters
        )
    )
    assert [rows[doc_id].score for doc_id in range(3)] == pytest.approx(
        [voters.labels.mean()] * 3
    )
    assert [rows[doc_id].score for doc_id in (7, 8, 9)] == [1, 1, 0]
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert with_quality_score(documents(spark, []), voters).collect() == []


def test_score_defaults_to_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    classifier = train_quality_classifier(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert {row.score for row in with_quality_score(docs, classifier).collect()} == {
        0.5
    }
