"""Tests for each pipeline stage on synthetic documents, edge cases and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from footcast.llm import stages
from footcast.llm.stages import DOCUMENT_COLUMNS
from footcast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    perturb_text,
)

CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "class_id",
    "kept_bytes",
    "key",
    "length",
    "offset",
)


def shouted(seed, lang="north"):
    """Generate low-quality text by uppercasing prose and inserting exclamation marks."""
    return prose(seed, lang=lang).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def apply(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    langs = list(SYLLABLES) * 60
    texts = [
        (prose if seed % 4 else shouted)(seed, lang=lang)
        for seed, lang in enumerate(langs)
    ]
    docs = documents(spark, texts, langs=langs)
    docs.write.parquet(table_path(data_dir, "documents"))
    labels = docs.select("doc_id", (col("doc_id") % 4 > 0).cast("int").alias("quality"))
    labels.write.parquet(table_path(data_dir, "labels"))

    def apply_stage(stage, texts, **columns):
        input_df = documents(spark, texts, **columns).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
        )
        result = stage(spark, input_df, data_dir)
        assert (
            stage is stages.pack_sequences
            or result.dtypes == input_df[DOCUMENT_COLUMNS].dtypes
        )
        return result

    return apply_stage


def collect_doc_ids(df):
    return sorted((row.doc_id for row in df.collect()), key=lambda doc_id: doc_id or 0)


def test_language_filter_drops_unknown_and_mixed_language_texts(apply):
    mixed_text = " ".join(
        prose(1, 300 if lang == "east" else 450, lang) for lang in SYLLABLES
    )
    texts = [prose(1, 100_000), prose(900, lang="east"), prose(901), prose(901)]
    ids = [None, 1, 2, 2, *range(100, 105)]
    result = apply(
        stages.keep_known_languages, [*texts, *EDGE_CASE_TEXTS[:4], mixed_text], ids=ids
    )
    assert collect_doc_ids(result) == ids[:4]


def test_language_filter_keeps_all_rows_without_training_languages(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert stages.keep_known_languages(spark, docs, str(tmp_path)).count() == len(
        EDGE_CASE_TEXTS
    )


def test_quality_filter_drops_low_quality_texts(apply):
    texts = [
        prose(500),
        prose(501, 100_000),
        None,
        "",
        prose(502),
        prose(502),
        shouted(503),
    ]
    result = apply(stages.keep_good_quality, texts, ids=[None, 1, 2, 3, 4, 4, 5])
    assert collect_doc_ids(result) == [None, 1, 2, 3, 4, 4]


def test_deduplication_keeps_one_document_per_cluster(apply):
    long_text = prose(1, 100_000)
    texts = [
        long_text,
        perturb_text(long_text, 1, 40),
        prose(2),
        prose(2),
        prose(2),
        prose(3),
        None,
        "",
        "x",
    ]
    result = apply(
        stages.drop_near_duplicates, texts, ids=[2, 1, 3, 3, 4, 5, 6, 7, None]
    )
    assert collect_doc_ids(result) == [1, 3, 5, 6, 7]


def test_texts_sharing_an_id_are_deduplicated_independently(apply):
    first, second, third, fourth = (prose(seed, 400) for seed in range(4))
    texts = [
        first,
        second,
        perturb_text(first, 1),
        third,
        fourth,
        perturb_text(fourth, 2),
    ]
    result = apply(stages.drop_near_duplicates, texts, ids=[1, 1, 2, 2, 3, 3])
    actual = sorted((row.doc_id, row.text) for row in result.collect())
    assert actual[:3] == sorted([(1, first), (1, second), (2, third)])
    assert actual[3:] in ([(3, texts[4])], [(3, texts[5])])


def test_repeated_passages_are_removed_at_character_boundaries(apply):
    passage, long_text = prose(1), prose(2, 100_000)
    texts = [
        f"a{passage}é",
        f"{long_text}{passage}è",
        passage,
        prose(3),
        prose(3),
        None,
        " ",
        "short",
    ]
    rows = collect_by_id(
        apply(stages.cut_repeated_passages, texts, ids=[0, 1, 2, 3, 3, 4, 5, None])
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        0: "a",
        1: long_text,
        None: "short",
    }
    assert all(row.n_chars == len(row.text) for row in rows.values())


def test_every_row_is_packed(apply):
    texts = [None, "", " a" * 2500, "same", "same"]
    rows = apply(stages.pack_sequences, texts, ids=[None, 1, 2, 3, 3]).collect()
    assert sorted(row.length for row in rows) == [1, 1, 2, 2, 453, 1024, 1024]
    assert len({row.sequence_id for row in rows}) == 3


@pytest.mark.parametrize(
    "stage",
    [
        stages.keep_known_languages,
        stages.keep_good_quality,
        stages.drop_near_duplicates,
        stages.cut_repeated_passages,
        stages.pack_sequences,
    ],
)
def test_empty_input_returns_no_rows(apply, stage):
    assert apply(stage, []).collect() == []
