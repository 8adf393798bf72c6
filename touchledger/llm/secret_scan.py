"""Detect and redact credentials using regex patterns, plus a sequence tagger for those that match no pattern."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import ranges_to_mask, lengths_to_offsets, make_struct_array
from touchledger.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from touchledger.llm.secret_features import FEATURE_COUNT, TokenChain
from touchledger.llm.secret_patterns import ANY_PATTERN, Span, find_pattern_spans
from touchledger.llm.tables import (
    unpack_row,
    pack_row,
    make_text_udf,
    valid_utf8_text,
    with_struct_fields,
)
from touchledger.llm.text import CHARACTER_START, TextBuffer

TAGGED = "tagged"
MASK = "<SECRET>"
_CHAIN_TOKENS = 40
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_secret_tagger(
    examples: DataFrame, max_examples: int = 5_000, max_chars: int = 2_000
) -> LinearChainCRF:
    """Train the tagger on texts whose secrets are labelled in `spans` (`start` and exclusive `end`, in code points).

    Uses at most `max_examples` texts and skips any longer than `max_chars` characters, so pass long files as excerpts.
    """
    eligible_df = examples.select(valid_utf8_text(), "spans").where(
        F.length("text") <= max_chars
    )
    sample = eligible_df.orderBy(F.xxhash64("text")).limit(max_examples).toArrow()
    chain = TokenChain(TextBuffer.of(sample["text"].combine_chunks()))
    chunk_indices = np.arange(
        -(-chain.length // _CHAIN_TOKENS) * _CHAIN_TOKENS
    ).reshape(-1, _CHAIN_TOKENS)
    tags = _build_gold_tags(chain, sample["spans"].combine_chunks()).take(
        chunk_indices, mode="clip"
    )
    # Drop chunks that start inside a secret, because the model assumes every sequence follows an OUTSIDE token.
    chunk_indices, tags = (
        chunk_indices[tags[:, 0] != INSIDE],
        tags[tags[:, 0] != INSIDE],
    )
    features = np.stack(
        [
            column.take(chunk_indices, mode="clip").astype(np.int32)
            for column in chain.features()
        ]
    )
    return fit_crf(features, tags, FEATURE_COUNT)


def find_secrets(
    docs: DataFrame, tagger: LinearChainCRF, mask: str = MASK
) -> DataFrame:
    """Add `secrets`, `findings` and `redacted` columns. This is a row-level operator.

    `secrets` lists spans with a `kind`, a `start` and an exclusive `end` in code points. It includes every regex
    match, plus tagger predictions (kind `TAGGED`) not already covered by regex matches. Spans are sorted by start,
    then by kind in pattern order. `findings` is the same, except that assignment spans include the key name.

    `redacted` is the text with each secret, or group of overlapping secrets, replaced by `mask`. Key names are not
    redacted. A null text has no secrets and stays null.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    result_schema = f"secrets {spans_type}, findings {spans_type}, redacted string"
    scanned_df = with_struct_fields(
        docs,
        make_text_udf(partial(scan_texts, tagger, mask), result_schema, 1 << 19)(
            valid_utf8_text()
        ),
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def redact_secrets(
    docs: DataFrame, tagger: LinearChainCRF, mask: str = MASK
) -> DataFrame:
    """Replace `text` with its redacted version, preserving all input rows and columns."""
    return unpack_row(find_secrets(pack_row(docs), tagger, mask), F.col("redacted"))


def _build_gold_tags(chain: TokenChain, spans: pa.ListArray) -> np.ndarray:
    tokens, texts = chain.tokens, chain.tokens.texts
    char_to_byte = np.append(
        np.flatnonzero(texts.flags(CHARACTER_START)), len(texts.data)
    )
    text_starts = lengths_to_offsets(texts.count(CHARACTER_START))[
        pc.list_parent_indices(spans).to_numpy()
    ]
    starts, ends = (
        char_to_byte[text_starts + spans.flatten().field(field).to_numpy()]
        for field in ("start", "end")
    )
    is_secret = ranges_to_mask(len(texts.data), starts, ends)
    is_continuation = is_secret[tokens.starts - 1] & (
        tokens.starts > texts.offsets[tokens.rows]
    )
    return chain.spread(
        np.where(
            is_secret[tokens.starts], np.where(is_continuation, INSIDE, BEGIN), OUTSIDE
        )
    )


def _predict_spans(tagger: LinearChainCRF, texts: TextBuffer) -> dict[int, list[Span]]:
    chain = TokenChain(texts)
    tokens = chain.tokens
    emissions = tagger.emissions(chain.features())
    emissions[~chain.spread(np.ones(len(tokens), bool)), OUTSIDE] = np.inf
    tags = tagger.decode(emissions)
    is_secret = tags != OUTSIDE
    is_continuation = (tags == INSIDE) & np.roll(is_secret, 1)
    first_tokens, last_tokens = (
        np.flatnonzero((is_secret & ~is_inner)[chain.places])
        for is_inner in (is_continuation, np.roll(is_continuation, -1))
    )

    rows = tokens.rows[first_tokens]
    continuation_bytes = np.flatnonzero(~texts.flags(CHARACTER_START))
    byte_offsets = np.stack(
        [texts.offsets[rows], tokens.starts[first_tokens], tokens.ends[last_tokens]]
    )
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    ).tolist()
    spans_by_row = defaultdict(list)
    for row, text_start, start, end in zip(
        rows.tolist(), text_starts, starts, ends, strict=True
    ):
        spans_by_row[row].append(Span(TAGGED, start - text_start, end - text_start))
    return spans_by_row


def scan_texts(tagger: LinearChainCRF, mask: str, texts: TextBuffer) -> pa.StructArray:
    """Return `secrets`, `findings` and `redacted` for each text. `redacted` is null if the text has no secrets."""
    predicted_spans = _predict_spans(tagger, texts)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts.to_arrow(), ANY_PATTERN)
    ).to_pylist()
    secrets = [[]] * len(texts)
    findings = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row in {*predicted_spans, *candidate_rows}:
        content = texts[row].decode()
        pattern_spans = find_pattern_spans(content)
        is_covered = ranges_to_mask(
            len(content),
            *np.array([span[1:] for span in pattern_spans], int).reshape(-1, 2).T,
        )
        extra_spans = [
            span
            for span in predicted_spans[row]
            if not is_covered[span.start : span.end].all()
        ]
        secrets[row] = sorted(pattern_spans + extra_spans, key=lambda span: span.start)
        findings[row] = sorted(
            find_pattern_spans(content, with_names=True) + extra_spans,
            key=lambda span: span.start,
        )
        redacted[row] = _redact(content, secrets[row], mask) if secrets[row] else None
    return make_struct_array(
        secrets=pa.array(secrets, _SPANS_TYPE),
        findings=pa.array(findings, _SPANS_TYPE),
        redacted=pa.array(redacted, pa.string()),
    )


def _redact(content: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [content[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + content[cursor:]
