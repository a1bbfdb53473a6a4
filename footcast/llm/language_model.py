"""Distributed training and scoring for a trigram language model over a full corpus.

No word or n-gram is pruned, so the model grows with the corpus and is never broadcast or collected.
Each block of texts sends n-gram lookup requests to the owning shards, and the responses are shuffled
back. A task maps one shard file at a time; the model directory must be accessible to PyArrow.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from footcast.llm import ngram_blocks
from footcast.llm.arrays import run_start_mask, iter_slices
from footcast.llm.ngram_blocks import BLOCK_BYTES, BLOCK_SCHEMA, SCORE_SCHEMA
from footcast.llm.ngram_shards import NgramModel, ShardReader
from footcast.llm.packets import encode_packet, decode_packet, decode_packets
from footcast.llm.tasks import (
    Checkpointer,
    map_slices,
    store,
    temporary_tables,
    sanitise_text,
)
from footcast.sources.storage import (
    MissingOutputError,
    join_path,
    qualify_path,
    read_json,
    create_scratch_folder,
    write_json,
)

_METADATA = "model.json"
_PacketBuilder = Callable[[pa.RecordBatch, NgramModel], dict]


def _tokenise_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("is_training"),
        sanitise_text().alias("text"),
    )
    blocks = map_slices(texts, "text", ngram_blocks.tokenise, BLOCK_SCHEMA, BLOCK_BYTES)
    return blocks.select(monotonically_increasing_id().alias("block"), "*")


def _total(df: DataFrame, col_name: str) -> int:
    return df.agg(F.sum(col_name)).first()[0] or 0


def _build_packets(
    blocks: DataFrame, packet_builder: _PacketBuilder, model: NgramModel
) -> DataFrame:
    def build_block_packets(block: pa.RecordBatch) -> dict:
        packets = packet_builder(block, model)
        return {"block": pa.repeat(block["block"][0], len(packets["shard"])), **packets}

    return map_slices(
        blocks, "codes", build_block_packets, "block long, shard long, packet binary", 1
    )


def _merge_counts(entries: np.ndarray) -> np.ndarray:
    """Sum the counts in the last row of ``entries``, grouping by the keys in the other rows."""
    entries = entries[:, np.lexsort(entries[:-1])]
    group_starts = np.flatnonzero(run_start_mask(*entries[:-1]))
    return np.vstack(
        [entries[:-1, group_starts], np.add.reduceat(entries[-1], group_starts)]
    )


def _write_shards(
    packets: DataFrame,
    num_shards: int,
    num_columns: int,
    write_shard: Callable[[int, np.ndarray], int],
    buffer_size: int,
) -> int:
    """Write every shard, including empty ones, and return the total number of entries.

    A shard that receives more than ``buffer_size`` entries merges them incrementally, so even a
    skewed shard holds little more than its distinct entries in memory.
    """

    def build_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining_capacity = [], buffer_size
        for packet in (
            packet for batch in batches for packet in batch["packet"].to_pylist()
        ):
            buffer.append(decode_packet(packet))
            remaining_capacity -= buffer[-1].shape[1]
            if remaining_capacity < 0:
                buffer = [_merge_counts(np.hstack(buffer))]
                remaining_capacity = max(buffer_size, buffer[0].shape[1])
        buffer = np.hstack(buffer)
        yield pa.record_batch({"entries": [write_shard(key[0].as_py(), buffer)]})

    empty_packet = lit(encode_packet(*np.zeros((num_columns, 0))))
    placeholders = packets.sparkSession.range(num_shards, numPartitions=1).select(
        "id", empty_packet
    )
    by_shard = packets.select("shard", "packet").union(placeholders).groupBy("shard")
    return _total(store(by_shard.applyInArrow(build_shard, "entries long")), "entries")


def _query_shards(
    requests: DataFrame, open_shard: Callable[[int], ShardReader], num_readers: int
) -> DataFrame:
    """Look up each request packet in its shard, using up to ``num_readers`` tasks per shard."""

    def query_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        look_up = open_shard(key[0].as_py())
        for batch in batches:
            for chunk in iter_slices(batch["packet"], 1 << 17):
                decoded = [
                    decode_packet(packet)
                    for packet in batch["packet"][chunk].to_pylist()
                ]
                ends = np.cumsum([request.shape[1] for request in decoded])
                responses = [
                    encode_packet(*rows)
                    for rows in np.hsplit(look_up(np.hstack(decoded)), ends[:-1])
                ]
                yield batch[chunk].select(["block", "shard"]).append_column(
                    "packet", responses
                )

    salt = pmod(xxhash64("block"), lit(num_readers)).alias("share")
    return requests.groupBy("shard", salt).applyInArrow(query_shard, requests.schema)


def _apply_lookup_results(
    blocks: DataFrame,
    responses: DataFrame,
    apply_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema,
) -> DataFrame:
    def apply_to_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return apply_fn(
            block, decode_packets(block_responses.sort_by("shard")["packet"])
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _num_readers_per_shard(blocks: DataFrame, model: NgramModel) -> int:
    """Return the number of tasks per shard that limits each task's lookups to about the shard size."""
    return max(1, round(_total(blocks, "tokens") / max(model.tokens, 1)))


def _assign_word_ids(blocks: DataFrame, model: NgramModel) -> DataFrame:
    requests = _build_packets(blocks, ngram_blocks.word_questions, model)
    responses = _query_shards(
        requests, model.word_reader, _num_readers_per_shard(blocks, model)
    )
    return _apply_lookup_results(
        blocks.drop("words"), responses, ngram_blocks.number_words, blocks.schema
    )


def _score_blocks(
    blocks: DataFrame, model: NgramModel, checkpoint: Checkpointer
) -> DataFrame:
    requests = _build_packets(blocks, ngram_blocks.trigram_questions, model)
    responses = checkpoint(
        _query_shards(
            requests, model.trie_reader, _num_readers_per_shard(blocks, model)
        )
    )
    score_texts = partial(ngram_blocks.score_texts, model=model)
    return store(_apply_lookup_results(blocks, responses, score_texts, SCORE_SCHEMA))


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    model_path: str | None = None,
    prior: float = 500.0,
    discount: float = 0.75,
    shard_tokens: int = 600_000,
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows where ``is_training`` is true, then score all rows as ``score`` does.

    The corpus is read once. The model is saved to ``model_path``, or to a scratch directory by
    default. ``shard_tokens`` bounds per-task memory and doesn't affect the scores. With no training
    rows, every token maps to the unknown word and has probability 1.
    """
    if prior <= 0 or not 0 < discount < 1:
        raise ValueError("the prior must be positive and the discount between 0 and 1")
    spark = docs.sparkSession
    buffer_size = 3 * shard_tokens
    path = qualify_path(spark, model_path or create_scratch_folder(spark))
    write_json(spark, join_path(path, _METADATA), {})
    with temporary_tables(spark) as checkpoint:
        with temporary_tables(spark) as checkpoint_tokens:
            blocks = checkpoint_tokens(_tokenise_documents(docs, is_training))
            num_tokens = _total(blocks, "training_tokens")
            num_shards = max(1, math.ceil(num_tokens / shard_tokens))
            model = NgramModel(
                path,
                num_tokens,
                0,
                prior,
                discount,
                math.ceil(num_shards / 8),
                num_shards,
            )
            word_packets = _build_packets(blocks, ngram_blocks.word_counts, model)
            vocab_size = _write_shards(
                word_packets, model.word_shards, 2, model.write_words, buffer_size
            )
            model = replace(model, vocabulary=vocab_size)
            blocks = checkpoint(_assign_word_ids(blocks, model))
        trigram_packets = _build_packets(blocks, ngram_blocks.trigram_counts, model)
        _write_shards(
            trigram_packets, model.trie_shards, 5, model.write_trie, buffer_size
        )
        write_json(spark, join_path(path, _METADATA), asdict(model))
        return model, _score_blocks(blocks, model, checkpoint)


def load_model(spark: SparkSession, model_path: str) -> NgramModel:
    """Load a saved model. Raises ``MissingOutputError`` if training didn't complete."""
    metadata = read_json(spark, join_path(model_path, _METADATA))
    if not metadata:
        raise MissingOutputError(f"there is no finished language model at {model_path}")
    return NgramModel(**{**metadata, "path": qualify_path(spark, model_path)})


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute each text's log10 probability: ``score`` (trigram) and ``base_score`` (unigram).

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended; a null or
    empty text has only the end token. ``n_tokens`` counts all tokens and ``n_known`` counts those in
    the vocabulary. Words are identified by a 64-bit hash. Every input row produces a result, even if
    its ``doc_id`` is null or duplicated, and empty input gives empty output. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    with temporary_tables(spark) as checkpoint:
        with temporary_tables(spark) as checkpoint_tokens:
            blocks = checkpoint(
                _assign_word_ids(
                    checkpoint_tokens(_tokenise_documents(docs, lit(False))), model
                )
            )
        return _score_blocks(blocks, model, checkpoint).drop("is_training")
