"""Queries that run the text operators on a directory of tables and return a compact result per document."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.decontamination import find_contamination
from touchledger.llm.kneser_ney import train_trigram_model
from touchledger.llm.near_duplicates import find_near_duplicate_groups
from touchledger.llm.perplexity import filter_by_perplexity
from touchledger.llm.quality_rules import apply_quality_rules, learn_quality_rules
from touchledger.llm.repeated_passages import remove_repeated_passages
from touchledger.llm.secret_examples import generate_synthetic_examples
from touchledger.llm.secret_patterns import PATTERNS
from touchledger.llm.secret_scan import TAGGED, find_secrets, fit_secret_tagger
from touchledger.llm.sentence_pieces import encode_and_decode_pieces
from touchledger.llm.tables import filter_documents_by_id, read_table, text_or_empty
from touchledger.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from touchledger.llm.tokenizing import get_tokenizer_path
from touchledger.llm.toxicity import fit_toxicity, score_toxicity
from touchledger.runtime.scratch import create_scratch_folder

# DuckDB reference implementations of two of the queries, written for clarity rather than scale.
_SQL_DIR = Path(__file__).with_name("sql")
BENCHMARK_OVERLAP_SQL = (_SQL_DIR / "benchmark_overlap.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicate_components.sql").read_text(
    encoding="utf-8"
)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned quality rules."""
    docs = read_table(spark, sf_dir, "documents")
    flagged_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining bytes."""
    deduped_df = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and language threshold, training on all documents labelled high quality."""
    docs = read_table(spark, sf_dir, "documents")
    train_df = filter_documents_by_id(
        docs, read_table(spark, sf_dir, "labels").where(F.col("quality") == 1)
    )
    return filter_by_perplexity(docs, train_trigram_model(train_df))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document, by the fixed patterns alone and combined with the tagger."""
    docs = read_table(spark, sf_dir, "documents")
    findings_df = find_secrets(
        docs, fit_secret_tagger(generate_synthetic_examples(docs))
    )

    def format_findings(*kinds: str) -> Column:
        matches = F.filter("findings", lambda secret: secret["kind"].isin(*kinds))
        return F.transform(
            matches,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(format_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _sha256_digest(format_findings(*PATTERNS)).alias("base_sha256"),
        F.array_join(format_findings(*PATTERNS, TAGGED), ",").alias("spans"),
        F.size(format_findings(TAGGED)).cast("long").alias("n_tagged"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at a similarity of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def token_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to Parquet, then read them back and return each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/ids"
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        path,
        tokenizer_path,
        end_id=2,
        word_by_word=True,
    )
    return build_token_manifest(read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained with a third of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, a hash of the decoded text, and whether it matches the input."""
    tokenized_df = encode_and_decode_pieces(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    overlap_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_cols = [
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_digest(F.col("item_ids")).alias("items_sha256"),
    ]
    return overlap_df.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def _sha256_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
