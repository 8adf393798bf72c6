"""Test the named text queries on a four-language corpus against SQL, reference implementations or held-out labels."""

from __future__ import annotations

import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_same_rows
from touchledger.llm import queries
from touchledger.llm.tokenizing import get_tokenizer_path

QUERIES = [
    queries.toxicity_scores,
    queries.perplexity_verdicts,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.quality_verdicts,
    queries.secret_findings,
    queries.token_file_manifest,
    queries.sentence_piece_round_trip,
    queries.benchmark_overlap,
]


@pytest.fixture(scope="module")
def result(spark, corpus_data):
    """Yield a function that returns a query's rows sorted by `doc_id`.

    The queries run concurrently because small Spark jobs spend most of their time waiting.
    """

    def run_query(query):
        return query(spark.newSession(), corpus_data).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result().sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(corpus_data):
    columns = (
        pq.read_table(f"{corpus_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"], strict=True))


@pytest.fixture(scope="module")
def labelled(result, corpus_data):
    return (
        lambda query: result(query)
        .to_pandas()
        .merge(pq.read_table(f"{corpus_data}/labels.parquet").to_pandas())
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark overlap", "near duplicates"],
)
def test_query_matches_reference_sql(result, corpus_data, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_data}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert result(query).column_names == expected.column_names
    assert_same_rows(result(query), expected)


def test_quality_verdicts(result, labelled, texts):
    expected = [
        (doc_id, *brute_force.compute_base_statistics(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result(queries.quality_verdicts).select(range(7)), expected)
    rows = labelled(queries.quality_verdicts)
    assert (rows.kept == ((rows.quality == 1) & ~rows.base_failed)).mean() > 0.99


def test_repeated_passage_removal(result, texts):
    reference = brute_force.remove_repeated_substrings(texts)
    expected = [
        (doc_id, *counts, brute_force.sha256(kept_bytes))
        for doc_id, (*counts, kept_bytes) in reference.items()
    ]
    assert_same_rows(result(queries.repeated_passage_removal), expected)


def test_perplexity_verdicts(result, labelled):
    rows = labelled(queries.perplexity_verdicts)
    assert rows.kept[rows.quality == 0].mean() < 0.5
    passes_perplexity = np.array(result(queries.perplexity_verdicts)["kept"])
    passes_rules = np.array(result(queries.quality_verdicts)["kept"])
    assert passes_perplexity[passes_rules].mean() > 0.97


def test_secret_findings(result, texts):
    for row in result(queries.secret_findings).to_pylist():
        spans = brute_force.find_secrets_by_regex(texts[row["doc_id"]], group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert (row["base_sha256"], row["spans"]) == (
            brute_force.sha256(serialized_spans),
            serialized_spans,
        )


def test_token_file_manifest(result, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    offset = 0
    for row, (doc_id, text) in zip(
        result(queries.token_file_manifest).to_pylist(), texts.items(), strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert tuple(row.values()) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        offset += len(ids)


def test_toxicity_scores(labelled):
    rows = labelled(queries.toxicity_scores)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out]
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.7
        and held_out.predicted[held_out.toxic == 0].mean() < 0.02
    )


def test_sentence_piece_round_trip(result, texts):
    columns = result(queries.sentence_piece_round_trip).to_pydict()
    reference = SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    assert columns["ids"] == reference.encode(list(texts.values()))
    assert all(columns["round_trip"]) and columns["decoded_sha256"] == list(
        map(brute_force.sha256, texts.values())
    )
