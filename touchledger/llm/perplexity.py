"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.kneser_ney import TrigramModel, compute_log_probabilities
from touchledger.llm.tables import select_id_and_text, stage, deduplicate_documents
from touchledger.operators.skew import salted_join

# Quantiles use binned log perplexities, which bounds each language's histogram size regardless of document count.
GRID_STEP = 0.001


def filter_by_perplexity(
    docs: DataFrame, model: TrigramModel, keep_share: float = 0.9
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept`. This is a corpus-level operator.

    The threshold is the `keep_share` quantile of perplexity within each `lang`, rounded up by at most 0.1%. A null
    `lang` forms its own group. Documents at or below the threshold are kept, including all ties. A text with no words
    has zero tokens and a null perplexity, is excluded from the quantile and is not kept. Texts in the model's training
    data are biased towards low perplexity.
    """
    docs = deduplicate_documents(docs)
    scores = docs.select("doc_id", "lang").join(
        compute_log_probabilities(select_id_and_text(docs), model), "doc_id", "left"
    )
    scores = stage(
        scores.select(
            "doc_id",
            "lang",
            F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
            F.exp(-F.col("log_probability") / F.col("n_tokens")).alias("perplexity"),
            F.to_json(F.array("lang")).alias("language"),
        )
    )
    quantile_bin_sql = f"percentile_disc({float(keep_share)}) WITHIN GROUP (ORDER BY floor(log(perplexity) / {GRID_STEP}))"
    thresholds = stage(
        scores.groupBy("language").agg(
            F.exp((F.expr(quantile_bin_sql) + 1) * GRID_STEP).alias("threshold")
        )
    )
    with_thresholds = salted_join(scores, thresholds, ["language"])
    is_kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return with_thresholds.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", is_kept.alias("kept")
    )
