"""End-to-end pipeline test on a corpus with low-quality text, duplicates and repeated passages."""

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from footcast.llm.packing import assemble_sequences
from footcast.llm.queries import END_OF_DOCUMENT, resolve_tokenizer_path
from footcast.sources.tables import table_path
from tests.llm.corpus import collect_by_id, documents, prose, perturb_text
from tests.llm.test_stages import shouted


def test_pipeline_packs_only_clean_text(spark, tmp_path):
    langs = ["north", "south"] * 40
    clean = [prose(seed, 150, lang) for seed, lang in enumerate(langs)]
    clean[2:4] = [f"{clean[2]}.", f"{clean[3]}!"]
    texts = [
        text + prose(999) * (doc_id in (2, 3)) for doc_id, text in enumerate(clean)
    ]
    texts += [
        clean[0],
        perturb_text(clean[4], 1),
        None,
        "12 345",
        *map(shouted, range(200, 240)),
    ]
    docs = documents(spark, texts, langs=langs + ["north"] * 44)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    labels = docs.select("doc_id", (col("doc_id") < 84).cast("int").alias("quality"))
    labels.write.parquet(table_path(str(tmp_path), "labels"))

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    tokens_by_doc = defaultdict(list)
    sequences = collect_by_id(assemble_sequences(pieces), "sequence_id")
    for piece in pieces.orderBy("piece").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [[*tokenizer.encode(text).ids, END_OF_DOCUMENT] for text in clean]
    assert tokens_by_doc == dict(enumerate(expected))
