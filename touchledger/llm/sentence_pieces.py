"""Row-level operators that encode text to SentencePiece IDs and decode it again, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import iter_bounded_slices, make_struct_array
from touchledger.llm.piece_model import SentencePieceModel
from touchledger.llm.piece_transducer import PieceDecoder, PieceEncoder
from touchledger.llm.tables import (
    WorkerSingleton,
    make_batch_udf,
    make_text_udf,
    valid_utf8_text,
    with_struct_fields,
)
from touchledger.llm.text import TextBuffer

_SLICE_IDS = 1 << 18


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add an `ids` column of token IDs, without BOS or EOS tokens. Null or empty text yields an empty array."""
    encoder = WorkerSingleton(
        docs.sparkSession, partial(PieceEncoder, _read_validated_model(model_file))
    )
    return docs.withColumn(
        "ids",
        make_text_udf(lambda texts: encoder.get().encode(texts), "array<int>")(
            valid_utf8_text()
        ),
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`.

    Control IDs are skipped, a null array yields an empty string, and an ID outside the vocabulary raises an error.
    The result matches the original text, except for normalization by the model and U+2581, which becomes a space.
    """
    decoder = WorkerSingleton(
        encoded_df.sparkSession,
        partial(PieceDecoder, _read_validated_model(model_file)),
    )

    def decode(ids: pa.ListArray) -> Iterator[pa.Array]:
        for row_slice in iter_bounded_slices(
            ids.value_lengths().fill_null(0).to_numpy(), _SLICE_IDS
        ):
            yield decoder.get().decode(ids[row_slice])

    return encoded_df.withColumn(
        "decoded", make_batch_udf(decode, "string")(F.col("ids"))
    )


def encode_and_decode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add `ids` and `decoded` in a single UDF, to audit an encoding without sending the IDs back to Python."""
    model_bytes = _read_validated_model(model_file)
    codec = WorkerSingleton(
        docs.sparkSession,
        lambda: (PieceEncoder(model_bytes), PieceDecoder(model_bytes)),
    )

    def round_trip(texts: TextBuffer) -> pa.StructArray:
        encoder, decoder = codec.get()
        ids = encoder.encode(texts)
        return make_struct_array(ids=ids, decoded=decoder.decode(ids))

    return with_struct_fields(
        docs,
        make_text_udf(round_trip, "ids array<int>, decoded string")(valid_utf8_text()),
    )


def _read_validated_model(model_file: str | Path) -> bytes:
    """Read and validate the model file, so an unsupported model fails on the driver rather than in every task."""
    model_bytes = Path(model_file).read_bytes()
    SentencePieceModel.parse(model_bytes)
    return model_bytes
