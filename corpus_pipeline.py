"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. Every stage except the last preserves the input schema and updates `n_chars` where the text changed.

Null and empty texts fail the quality rules, and pass through each later stage unchanged. Deduplication drops rows
with a null id and keeps one row per id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.decontamination import decontaminate
from touchledger.llm.near_duplicates import drop_near_duplicates
from touchledger.llm.quality_rules import drop_low_quality, learn_quality_rules
from touchledger.llm.secret_examples import generate_synthetic_examples
from touchledger.llm.secret_scan import fit_secret_tagger, redact_secrets
from touchledger.llm.sentence_pieces import encode_pieces
from touchledger.llm.tables import read_table, stage
from touchledger.llm.tokenizing import get_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rules or the rules learned from the labels."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a mask."""
    return redact_secrets(docs, fit_secret_tagger(generate_synthetic_examples(docs)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids (`ids`) and token count (`n_tokens`)."""
    return encode_pieces(docs, get_tokenizer_path("piece_bpe_32k.model")).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
