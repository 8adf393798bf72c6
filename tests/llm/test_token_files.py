"""Test that token files store the tokenizer's IDs in document order with the requested storage layout."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, get_physical_plan
from touchledger.llm.token_files import (
    StorageLayout,
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from touchledger.llm.tokenizing import get_tokenizer_path

WORDS = get_tokenizer_path("word_bpe_49k.json")
BYTES = get_tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize(("tokenizer", "word_by_word"), [(WORDS, True), (BYTES, False)])
@pytest.mark.usefixtures("split_groups")
def test_writes_token_ids_sorted_by_doc_id(spark, tmp_path, tokenizer, word_by_word):
    samples = [
        *EDGE_CASE_TEXTS,
        "it's.It'S,x!'d a.́ 3.5,b?<|endoftext|>.",
        LONG_TEXT,
        *map(prose, range(40)),
    ]
    texts = {(index * 37) % 101 - 9: text for index, text in enumerate(samples)}
    docs = with_conflicting_columns(
        documents(spark, with_duplicate_and_null_ids(texts)), "ids", "start"
    )
    write_token_files(
        docs, str(tmp_path / "ids"), tokenizer, end_id=2, word_by_word=word_by_word
    )

    reference = Tokenizer.from_file(str(tokenizer))
    expected = [
        reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        for doc_id in sorted(texts)
    ]
    actual = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "ids").glob("*.parquet")))
    )
    assert (
        actual["doc_id"].to_pylist() == sorted(texts)
        and actual["ids"].to_pylist() == expected
    )
    offsets = accumulate(map(len, expected), initial=0)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected]
    expected_manifest = zip(
        sorted(texts), offsets, map(len, expected), checksums, strict=False
    )
    assert_same_rows(
        build_token_manifest(read_token_files(spark, str(tmp_path / "ids"))),
        expected_manifest,
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored_as
):
    layout = StorageLayout(
        encoding, row_group_bytes=20_000, page_bytes=8_000, page_rows=16
    )
    docs = documents(spark, {n: prose(n) for n in range(1500)})
    write_token_files(docs, str(tmp_path / "ids"), WORDS, 2, layout, word_by_word=True)
    footer = pq.read_metadata(next((tmp_path / "ids").glob("*.parquet")))
    doc_id_column, _, ids_column = map(footer.row_group(0).column, range(3))
    assert footer.num_row_groups > 1 and stored_as in ids_column.encodings
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    token_counts_df = (
        read_token_files(spark, str(tmp_path / "ids"))
        .where("doc_id = 700")
        .select("n_tokens")
    )
    assert "EqualTo(doc_id,700)" in get_physical_plan(
        token_counts_df
    ) and "array<int>" not in get_physical_plan(token_counts_df)


def test_rejects_unsupported_word_by_word_tokenizer_and_handles_empty_input(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            documents(spark, []), str(tmp_path / "ids"), BYTES, 2, word_by_word=True
        )
    write_token_files(documents(spark, []), str(tmp_path / "ids"), BYTES, 2)
    assert build_token_manifest(
        read_token_files(spark, str(tmp_path / "ids"))
    ).isEmpty()
