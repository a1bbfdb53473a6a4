"""Corpus pipeline: filter, deduplicate and pack raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from footcast.llm import stages
from footcast.llm.queries import read_corpus_table
from footcast.llm.tasks import store

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return each packed chunk's placement.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the
    next, so losing an executor requires recomputing at most the current stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
