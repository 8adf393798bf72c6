"""Test the encoder and decoder transducers against the SentencePiece library."""

from __future__ import annotations

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_texts,
    documents,
    property_test_settings,
    with_conflicting_columns,
)
from touchledger.llm.piece_model import SentencePieceModel
from touchledger.llm.piece_transducer import PieceDecoder, PieceEncoder
from touchledger.llm.sentence_pieces import decode_pieces, encode_pieces
from touchledger.llm.tokenizing import get_tokenizer_path

MODEL_FILE = get_tokenizer_path("piece_bpe_32k.model")

fragment_strategy = st.sampled_from(
    [*" ▁\nﬁＡ𝒳​", "  ", " " * 17, "the", "ing", "aaa", "<s>", "==", "é"]
)
texts = st.lists(
    st.lists(fragment_strategy | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    length_varint = bytes(
        [len(payload) & 127 | 128, len(payload) >> 7 & 127 | 128, len(payload) >> 14]
    )
    return bytes([8 * field_number + 2]) + length_varint + payload


def build_model_with_overrides(field_number: int, message: bytes) -> bytes:
    """Return the serialized model with extra settings appended. In protobuf, later values override earlier ones."""
    return MODEL_FILE.read_bytes() + encode_protobuf_field(field_number, message)


def build_unigram_model() -> bytes:
    """Build a serialized model of all short strings over a small alphabet, with random scores and no byte pieces."""
    rng = random.Random(0)
    strings = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("▁theinga", repeat=size)
    ]
    pieces = [
        encode_protobuf_field(1, string.encode())
        + b"\x15"
        + struct.pack("<f", -rng.uniform(1, 9))
        for string in strings
    ]
    return b"".join(
        encode_protobuf_field(1, piece)
        for piece in [encode_protobuf_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


@pytest.fixture(scope="module", params=["as given", "with rewrite rules"])
def model(request):
    model_proto = MODEL_FILE.read_bytes()
    if request.param == "with rewrite rules":
        options = dict(
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        )
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", **options)
        model_proto = build_model_with_overrides(
            3, normalizer.serialized_normalizer_spec()
        )
    return (
        PieceEncoder(model_proto),
        PieceDecoder(model_proto),
        SentencePieceProcessor(model_proto=model_proto),
    )


@property_test_settings
@given(strings=texts)
def test_encode_and_decode_match_sentencepiece(model, strings):
    encoder, decoder, reference = model
    ids = encoder.encode(to_texts(strings))
    assert ids.to_pylist() == reference.encode(strings)
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]


def test_unigram_model_selects_most_likely_pieces_and_merges_consecutive_unknowns():
    model_proto = build_unigram_model()
    strings = ["the neat thing", "  eating  at night ", "tight?! 😀😀 hinge", "", " "]
    ids = PieceEncoder(model_proto).encode(to_texts(strings)).to_pylist()
    assert ids == SentencePieceProcessor(model_proto=model_proto).encode(strings)


def test_decoding_control_unknown_and_invalid_byte_ids_matches_sentencepiece(model):
    _, decoder, reference = model
    ids = [[1, 261, 262, 2], [0, 261], [230, 160, 261], [35, 261], [28705, 28705, 261]]
    assert decoder.decode(pa.array([*ids, None])).to_pylist() == [
        *reference.decode(ids),
        "",
    ]
    with pytest.raises(ValueError, match="31999"):
        decoder.decode(pa.array([[32000]]))


def test_rejects_word_model_type():
    with pytest.raises(ValueError, match="Supported"):
        SentencePieceModel.parse(build_model_with_overrides(2, b"\x18\x03"))


def test_edge_cases_round_trip_exactly(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 20_000]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    actual = (
        decode_pieces(encode_pieces(docs, MODEL_FILE), MODEL_FILE).toArrow().to_pylist()
    )
    reference = SentencePieceProcessor(model_file=str(MODEL_FILE))
    assert len(actual) == len(rows)
    assert all(
        row["decoded"] == (row["text"] or "")
        and row["ids"] == reference.encode(row["decoded"])
        for row in actual
    )
    assert encode_pieces(docs.limit(0), MODEL_FILE).isEmpty()
