"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return only ``DOCUMENT_COLUMNS``, dropping any extra columns. Texts are never truncated, nulls
outside ``doc_id`` and ``text`` are preserved, and empty input returns an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from footcast.llm.language_id import with_language
from footcast.llm.lsh_forest import first_of_each_class
from footcast.llm.packing import pack
from footcast.llm.quality import with_quality_score
from footcast.llm.queries import (
    GOOD_QUALITY,
    train_corpus_language_identifier,
    train_corpus_quality_classifier,
    build_training_pieces,
)
from footcast.llm.repeats import remove_repeated_substrings
from footcast.llm.tasks import sanitise_text

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_CONFIDENCE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has low language confidence.

    The identifier is trained on the documents in ``data_dir``; if they have no language labels,
    nothing is dropped. Duplicate rows are kept or dropped together.
    """
    identifier = train_corpus_language_identifier(spark, data_dir)
    if not identifier.languages:
        return docs.select(DOCUMENT_COLUMNS)
    predictions = with_language(docs.select(DOCUMENT_COLUMNS), identifier)
    return predictions.filter(col("score") >= MIN_LANGUAGE_CONFIDENCE).select(
        DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``GOOD_QUALITY``.

    The classifier is trained on the labelled documents in ``data_dir``. Null or empty text is
    scored with the mean label. Duplicate rows are kept or dropped together.
    """
    scored = with_quality_score(
        docs.select(DOCUMENT_COLUMNS), train_corpus_quality_classifier(spark, data_dir)
    )
    return scored.filter(col("score") >= GOOD_QUALITY).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each class.

    Texts without words never match other documents. Rows with a null id are dropped, and duplicate
    rows are reduced to one. Different texts that share an id are evaluated independently.
    """
    return first_of_each_class(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated substrings of 200 bytes or more and recompute ``n_chars``.

    Removed spans expand to character boundaries. Documents that end up blank are dropped, including
    those already null or blank. Duplicate rows of 200 bytes or more are all dropped.
    """
    return (
        remove_repeated_substrings(docs.select(DOCUMENT_COLUMNS), whole_characters=True)
        .withColumn("text", sanitise_text("kept_bytes"))
        .filter(col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row's tokens into 1024-token sequences. Null or empty text yields one end token.

    Each piece keeps its ``ids`` because its text may no longer match the ``documents`` table.
    ``packing.assemble_sequences`` concatenates them into full sequences. Duplicate rows are kept.
    """
    return pack(build_training_pieces(docs))
