"""Test that every pipeline stage affects the output. The corrupted texts and the credential are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from touchledger.llm.tokenizing import get_tokenizer_path

QUESTION = " ".join(f"q{number}" for number in range(20))
CLEAN_DOCS = {n: prose(n, 120) for n in range(30)}
LOW_QUALITY_DOCS = {n: prose(n, 120).replace(" ", "### ") for n in range(30, 45)}
DROPPED_DOCS = {
    50: None,
    51: "short",
    52: CLEAN_DOCS[3],
    53: mutate_text(CLEAN_DOCS[4], 0, 1),
    54: f"{prose(54, 120)} {QUESTION}",
}
MODIFIED_DOCS = {
    60: (f"{prose(60, 600)} {{}}", QUESTION, ""),
    61: (f"{prose(61, 120)} token={{}}", "abc123def456", "<SECRET>"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DROPPED_DOCS
        | {
            doc_id: template.format(original)
            for doc_id, (template, original, _) in MODIFIED_DOCS.items()
        }
    )
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "n_chars": len(text or "")}
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "quality": int(n in CLEAN_DOCS)} for n in range(10, 40)
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_pipeline_keeps_clean_documents_and_tokenizes_cleaned_text(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    expected = CLEAN_DOCS | {
        doc_id: template.format(replacement)
        for doc_id, (template, _, replacement) in MODIFIED_DOCS.items()
    }
    reference = SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())
    for row in rows:
        assert (row.ids, row.n_tokens, row.n_chars) == (
            reference.encode(row.text),
            len(row.ids),
            len(row.text),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_input_columns(
    spark, folder, name, stage
):
    rows = with_duplicate_and_null_ids(
        dict(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, prose(0)], start=100))
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "spans", "secrets", "new_text"
    )
    result = stage(spark, docs, folder).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns and set(
        result["kept"].to_pylist()
    ) == {"mine"}
    passing_count = sum(
        not brute_force.compute_base_statistics(text)[-1] for _, text in rows
    )
    assert len(result) == {
        "quality_rules": passing_count,
        "near_duplicates": len(rows) - 4,
    }.get(name, len(rows))
