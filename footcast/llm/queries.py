"""Full-table queries for each corpus operator. Each takes a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from footcast.llm import pieces
from footcast.llm.language_id import (
    LanguageIdentifier,
    train_language_identifier,
    with_language,
)
from footcast.llm.language_model import train_and_score
from footcast.llm.lsh_forest import jaccard_join
from footcast.llm.neighbours import build_index
from footcast.llm.packing import pack
from footcast.llm.quality import (
    KnnQualityClassifier,
    train_quality_classifier,
    with_quality_score,
)
from footcast.llm.repeats import remove_repeated_substrings
from footcast.llm.spot_signatures import match_fingerprints
from footcast.llm.tasks import sanitise_text
from footcast.llm.tokens import tokenise_into_pieces
from footcast.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from footcast.sources.tables import table_path

__all__ = [
    "document_languages",
    "fingerprint_matches",
    "language_model_scores",
    "near_duplicate_classes",
    "nearest_neighbours",
    "packed_sequences",
    "piece_segmentations",
    "quality_scores",
    "repeated_passages",
    "url_verdicts",
]

CORPUS_TABLES = ("documents", "labels", "pages", "embeddings")
GOOD_QUALITY = 0.3
END_OF_DOCUMENT = 2
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_corpus_language_identifier(
    spark: SparkSession, data_dir: str
) -> LanguageIdentifier:
    """Train the language identifier on the documents, excluding the holdout fold."""
    return train_language_identifier(
        read_corpus_table(spark, data_dir).filter(~held_out())
    )


def train_corpus_quality_classifier(
    spark: SparkSession, data_dir: str
) -> KnnQualityClassifier:
    """Train the k-NN quality classifier on the labelled documents, excluding the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_classifier(read_corpus_table(spark, data_dir), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces of at most 1024 token ids and add a checksum to each."""
    pieces_df = tokenise_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and match count at SpotSigs similarity >= 0.8."""
    return match_fingerprints(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``SITE_RULES``, falling back to URL keywords if none matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``GOOD_QUALITY`` threshold."""
    scored = with_quality_score(
        read_corpus_table(spark, data_dir),
        train_corpus_quality_classifier(spark, data_dir),
    )
    predicted = (col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    model = pieces.PieceModel(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    decoded = pieces.decode(
        pieces.encode(read_corpus_table(spark, data_dir), model), model
    )
    round_trip = (col("decoded") == sanitise_text()).alias("round_trip")
    return decoded.select("doc_id", "ids", "score", "alternatives", round_trip)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 6/7 of the corpus and return each document's log10 probability."""
    model, scores = train_and_score(read_corpus_table(spark, data_dir), ~held_out(7, 2))
    return scores.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document pieces into 1024-token sequences and return each piece's placement."""
    return pack(build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count at 5-word shingle similarity >= 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    predictions = with_language(
        read_corpus_table(spark, data_dir),
        train_corpus_language_identifier(spark, data_dir),
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document coverage by repeated 200-byte substrings and a hash of the kept bytes."""
    num_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
