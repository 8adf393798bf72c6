"""Filter out low-quality documents using two fixed rules and a learned, interpretable decision list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.decision_list import DecisionList, learn_decision_list
from touchledger.llm.tables import sample_labelled_documents, unpack_row, pack_row
from touchledger.llm.text_statistics import RATIOS, with_text_statistics

FEATURES = (*RATIOS, "n_words")


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that match documents whose `labels.quality` is 0.

    Samples at most `max_examples` labelled documents and collects only their statistics to the driver. Unless both
    classes are present, the decision list is empty and rejects nothing.
    """
    sample_df = with_text_statistics(
        sample_labelled_documents(docs, labels, "quality", max_examples)
    )
    examples = (
        sample_df.select(F.xxhash64("doc_id").alias("order"), "label", *FEATURES)
        .toArrow()
        .sort_by("order")
    )
    features = {name: examples[name].to_numpy() for name in FEATURES}
    return learn_decision_list(
        features, examples["label"].to_numpy() == 0, min_precision
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add columns for the text statistics, `base_failed`, `rejected_by` (the first matching learned rule) and `kept`.

    This is a row-level transformation with no shuffle. A text fails the base rules if it has fewer than `min_words`
    words (including null and empty texts) or if more than `max_repeat_percent` of its words are in repeated windows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    rule_cols = {
        "base_failed": (F.col("n_words") < min_words) | too_repetitive,
        "rejected_by": rules.first_match(),
    }
    flagged_df = with_text_statistics(docs).withColumns(rule_cols)
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, **thresholds: int
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns unchanged."""
    return unpack_row(
        apply_quality_rules(pack_row(docs), rules, **thresholds).where("kept")
    )
