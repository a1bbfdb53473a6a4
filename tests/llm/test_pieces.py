"""Tests for n-best segmentation against exhaustive search and the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footcast.llm.pieces import PieceModel, decode, encode, explode_segmentations
from footcast.llm.queries import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

TOY_PIECES = "▁ a b é ▁▁ ▁a ▁b ab ba aa éa ▁ab aba bab ▁aé".split()
TOY_SCORES = {
    piece: -random.Random(piece).randint(1000, 9000) / 1024 for piece in TOY_PIECES
}
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def write_toy_model(path, byte_fallback=True):
    """Write a unigram model in SentencePiece's protocol buffer format and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(*item, NORMAL) for item in TOY_SCORES.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(2, bytes([0x98, 0x02, byte_fallback]))
    normalizer_spec = encode_field(3, b"\x20\x00")
    path.write_bytes(b"".join([*pieces, trainer_spec, normalizer_spec]))
    return str(path)


@pytest.fixture(scope="module")
def toy_path(tmp_path_factory):
    return write_toy_model(tmp_path_factory.mktemp("pieces") / "toy.model")


@pytest.fixture(scope="module")
def toy(toy_path):
    return PieceModel(toy_path)


@pytest.fixture(scope="module")
def public():
    return PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


def all_segmentation_scores(escaped_text):
    if not escaped_text:
        return [0.0]
    prefixes = [piece for piece in TOY_SCORES if escaped_text.startswith(piece)]
    return [
        TOY_SCORES[p] + rest
        for p in prefixes
        for rest in all_segmentation_scores(escaped_text[len(p) :])
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", max_size=11), min_size=1, max_size=4), st.integers(1, 7)
)
def test_n_best_scores_match_exhaustive_search(toy, texts, n_best):
    for text, row in zip(
        texts, pa.table(toy.encode(pa.array(texts), n_best)).to_pylist()
    ):
        expected = sorted(
            all_segmentation_scores(text and f" {text}".replace(" ", "▁")), reverse=True
        )
        actual = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert actual == expected[:n_best]


def test_unigram_segmentations_match_sentencepiece(spark, toy, toy_path):
    texts = ["abab aéa", "ba  aba b", "éab ж aa"]
    reference = sentencepiece.SentencePieceProcessor(model_file=toy_path)
    df = explode_segmentations(encode(documents(spark, texts), toy, 5)).orderBy(
        "doc_id", "rank"
    )
    expected = [ids for text in texts for ids in reference.nbest_encode_as_ids(text, 5)]
    assert [row.ids for row in df.collect()] == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n<s>ab"), min_size=1, max_size=5))
def test_encode_decode_round_trip(public, texts):
    ids = public.encode(pa.array(texts), 2)["ids"]
    assert public.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_segmentations_decode_to_original_text(spark, public):
    texts = [*EDGE_CASE_TEXTS, "  two\tspaces  ", prose(1, 200_000), "one", "xy" * 3000]
    docs = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(1)})
    rows = decode(explode_segmentations(encode(docs, public, 3)), public).collect()
    reference = sentencepiece.SentencePieceProcessor(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    assert all(
        row.decoded == (row.text or "") == reference.decode(row.ids) for row in rows
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)
    assert [(row.ids, row.score) for row in rows if row.doc_id < 2] == [
        ([], 0),
        ([], 0),
    ]
    assert [row.rank for row in rows if row.doc_id == 8] == [1, 2, 3]
    assert decode(encode(docs.limit(0), public), public).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, public):
    lead_byte_id = 3 + 0xC3
    id_lists = [None, [], [1, 272, None, -5, 10**6, 2], [lead_byte_id]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<int>")
    rows = collect_by_id(decode(df, public))
    assert [rows[doc_id].decoded for doc_id in range(4)] == ["", "", "the", "\ufffd"]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(write_toy_model(tmp_path / "closed.model", byte_fallback=False))
