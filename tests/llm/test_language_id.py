"""Tests for ByteNetwork gradients and language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from footcast.llm.byte_network import ByteNetwork, NetworkSettings
from footcast.llm.language_id import train_language_identifier, with_language
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, collect_by_id, documents, prose


def make_labelled_documents(spark, seeds, num_words):
    langs = [list(SYLLABLES)[seed % 3] for seed in seeds]
    return documents(
        spark,
        [prose(s, num_words, lang) for s, lang in zip(seeds, langs)],
        seeds,
        langs,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_docs = documents(
        spark, [None, "12 345", prose(0)], [None, 7, 7], ["none", "digits", None]
    )
    training_docs = make_labelled_documents(spark, range(150), 60).union(invalid_docs)
    return train_language_identifier(
        training_docs, 40, settings=NetworkSettings(steps=150)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, 3)) for width in (2, 4)]
    network = ByteNetwork(kernels, rng.normal(size=(6, 3)), rng.normal(size=3))
    windows = rng.integers(256, size=(5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def test_identifies_short_held_out_texts(spark, identifier):
    rows = with_language(
        make_labelled_documents(spark, range(1000, 1300), 8), identifier
    ).collect()
    assert identifier.languages == ("east", "north", "south")
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_long_text_is_not_truncated(spark, identifier):
    text = prose(1, 50_000, "north") + " " + prose(1, 200_000, "south")
    row = with_language(documents(spark, [text]), identifier).first()
    assert row.lang_pred == "south" and 0.7 < row.score < 0.85


def test_handles_edge_case_texts_and_column_name_conflicts(spark, identifier):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, prose(9), prose(9).upper()], langs=["east"] * 9
    )
    docs_with_conflicts = docs.withColumns({"score": lit("x"), "new": lit(1)})
    rows = collect_by_id(with_language(docs_with_conflicts, identifier))
    assert [(rows[n].lang_pred, rows[n].score) for n in range(4)] == [("und", 0)] * 4
    assert all(
        rows[n].lang_pred in SYLLABLES and 0 < rows[n].score <= 1 for n in range(4, 9)
    )
    assert (
        rows[7].lang_pred == "north"
        and rows[7].score == rows[8].score
        and rows[7].new == 1
    )


def test_predicts_undetermined_without_training_data(spark):
    untrained = train_language_identifier(documents(spark, []))
    assert with_language(documents(spark, []), untrained).collect() == []
    assert (
        with_language(documents(spark, [prose(1)]), untrained).first().lang_pred
        == "und"
    )
