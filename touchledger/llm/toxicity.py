"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

There is no built-in blocklist. Lexicons of whole words and stems are learned from the labelled documents, so they
adapt to whichever languages the labels cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm import text
from touchledger.llm.arrays import make_list_array, sum_segments
from touchledger.llm.tables import (
    sample_labelled_documents,
    unpack_row,
    pack_row,
    make_text_udf,
    text_or_empty,
)
from touchledger.llm.text import TextBuffer, TokenizedWords, byte_class
from touchledger.runtime.scratch import materialize

STEM_BYTES = (4, 5, 6)
CONTEXT_WINDOW_WORDS = 4
NUM_FOLDS = 4

# Each term is modelled as either benign or, rarely, abusive. Most texts that contain an abusive term are toxic.
_ABUSIVE_TERM_PRIOR_ODDS = 1e-3
_P_TOXIC_GIVEN_ABUSIVE = 0.9

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself youre u ur du dich dir dein deine euch euer tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

# Map leetspeak characters, which are used to evade filters, back to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_OBFUSCATION_CHAR = byte_class(rb"[013457@$*]")
_WORD_BYTE = byte_class(rb"[0-9A-Za-z\x80-\xFF@$*]")
_EMPHASIS = byte_class(rb"[!?]")

FEATURES = (
    "lexicon_words",
    "lexicon_word_density",
    "lexicon_stems",
    "lexicon_stem_density",
    "distinct_hits",
    "second_person_density",
    "aimed_hit_share",
    "capital_share",
    "shouted_word_share",
    "punctuation_share",
    "emphasis_per_word",
    "obfuscated_word_share",
    "obfuscated_hits",
)


@dataclass(frozen=True)
class Lexicon:
    """Probability that a word, or any word with a given prefix, is abusive. Keys are lowercase UTF-8 bytes."""

    words: Mapping[bytes, float] = field(default_factory=dict)
    stems: Mapping[bytes, float] = field(default_factory=dict)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If a class had too few examples, `trees` is None and every score is `base_rate`."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    known_words: Iterable[str] = (),
    trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model to `labels.toxic` on at most `max_examples` labelled documents, deduplicated by text.

    Features are computed from out-of-fold lexicons, so lexicon hits in training resemble those on unseen text. One
    fold is held out for calibration and the trees are trained on the rest. `known_words` are added on top of the
    learned terms, which are capped at `max_terms`.
    """
    sample_df = (
        sample_labelled_documents(docs, labels, "toxic", max_examples)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    sample_df = materialize(
        sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    class_counts = np.zeros((NUM_FOLDS, 2), int)
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    base_rate = float(class_counts[:, 1].sum() / max(1, class_counts.sum()))
    if not (class_counts[0].all() and class_counts[1:].sum(axis=0).all()):
        return ToxicityModel(Lexicon(), base_rate)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(
        sample_df, base_rate, max_terms, known_words
    )
    fold_dfs = [
        _with_features(
            sample_df.where(F.col("fold") == fold), out_of_fold_lexicons[fold]
        )
        for fold in range(NUM_FOLDS)
    ]
    # The examples are bounded and narrow, so use one sorted partition to make training reproducible on any cluster.
    examples_df = reduce(DataFrame.union, fold_dfs).select("fold", "label", "values")
    examples_df = materialize(
        examples_df.repartition(1).sortWithinPartitions(*examples_df.columns)
    )
    examples_df = examples_df.withColumn("features", array_to_vector("values"))
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=256,
        minInstancesPerNode=3,
        seed=1,
    )
    gbt.setCheckpointInterval(-1)
    gbt_model = gbt.fit(examples_df.where(F.col("fold") > 0))
    calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        lexicon,
        base_rate,
        gbt_model,
        calibrator.fit(_with_margin(examples_df.where("fold = 0"), gbt_model)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the calibrated toxicity probability, and `predicted`, 1 if `score >= threshold` and 0 otherwise.

    This is a row-wise operator that reads only `text`. Null or empty text is scored with all features set to 0.
    """
    df = pack_row(docs)
    if model.trees:
        df = _with_features(df, model.lexicon).withColumn(
            "features", array_to_vector("values")
        )
        df = model.calibration.transform(_with_margin(df, model.trees))
    else:
        df = df.withColumn("score", F.lit(model.base_rate))
    predicted = (F.col("score") >= threshold).cast("int")
    scored_row = (
        F.col("row")
        .withField("score", F.col("score"))
        .withField("predicted", predicted)
    )
    return unpack_row(df.withColumn("row", scored_row))


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return df.withColumn(
        "values",
        make_text_udf(partial(dense_features, lexicon), "array<double>")(
            text_or_empty()
        ),
    )


def _learn_lexicons(
    sample_df: DataFrame, base_rate: float, max_terms: int, known_words: Iterable[str]
) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon learned from all folds."""
    terms = F.explode(
        make_text_udf(_extract_terms, "array<binary>")(F.col("text"))
    ).alias("term")
    # Each example that contains a term adds the log-likelihood ratio of its label, abusive versus benign.
    toxic_log_ratio = np.log(
        (base_rate + (1 - base_rate) * _P_TOXIC_GIVEN_ABUSIVE) / base_rate
    )
    clean_log_ratio = np.log(1 - _P_TOXIC_GIVEN_ABUSIVE)

    def estimate_probability(held_out_fold: int) -> Column:
        n_toxic, n_clean = (
            F.count_if((F.col("fold") != held_out_fold) & (F.col("label") == label))
            for label in (1, 0)
        )
        log_odds = (
            n_toxic * toxic_log_ratio
            + n_clean * clean_log_ratio
            + np.log(_ABUSIVE_TERM_PRIOR_ODDS)
        )
        return F.when((n_toxic > 1) & (n_toxic > n_clean), 1 / (1 + F.exp(-log_odds)))

    probabilities = F.array(*map(estimate_probability, range(NUM_FOLDS + 1))).alias(
        "chances"
    )
    terms_df = (
        sample_df.select("fold", "label", terms).groupBy("term").agg(probabilities)
    )
    max_probability = F.array_max("chances")
    top_terms = (
        terms_df.where(max_probability.isNotNull())
        .orderBy(max_probability.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    known_weights = dict.fromkeys(
        _deobfuscate(
            TextBuffer.of(pa.array(list(known_words), pa.string()))
        ).to_pylist(),
        1.0,
    )

    def build_lexicon(held_out_fold: int) -> Lexicon:
        weights = {
            bytes(term): probs[held_out_fold]
            for term, probs in top_terms
            if probs[held_out_fold]
        }
        words = {
            term[:-1]: weight for term, weight in weights.items() if term.endswith(b" ")
        }
        return Lexicon(
            words | known_weights,
            {
                term: weight
                for term, weight in weights.items()
                if not term.endswith(b" ")
            },
        )

    return [build_lexicon(held_out_fold) for held_out_fold in range(NUM_FOLDS + 1)]


def _deobfuscate(words: TextBuffer) -> pa.Array:
    """Lowercase the words, strip asterisks and trailing symbols, and translate leetspeak to letters."""
    stripped = TextBuffer.of(
        pc.replace_substring_regex(words.lower().to_arrow(), r"[@$*]+$|\*", "")
    )
    return TextBuffer(
        stripped.data.translate(_LEETSPEAK_TABLE), stripped.offsets
    ).to_arrow()


def _extract_terms(texts: TextBuffer) -> pa.ListArray:
    """Return each text's distinct stems and words. Words have a trailing space to distinguish them from stems."""
    words = texts.words(_WORD_BYTE)
    terms_by_word = [
        (word + b" ", *(word[:size] for size in STEM_BYTES if len(word) >= size))
        for word in _deobfuscate(words.vocabulary).to_pylist()
    ]
    terms = [set() for _ in range(len(texts))]
    for row, code in zip(
        *(column.tolist() for column in words.distinct()), strict=True
    ):
        terms[row].update(terms_by_word[code])
    return pa.array(map(list, terms), pa.list_(pa.binary()))


def dense_features(lexicon: Lexicon, texts: TextBuffer) -> pa.ListArray:
    """Return the feature vector for each text, in `FEATURES` order."""
    words = texts.words(_WORD_BYTE)
    vocabulary = words.vocabulary
    normalized = _deobfuscate(words.vocabulary)
    word_weights = _lookup_weights(normalized, lexicon.words)
    stem_weights = np.max(
        [
            _lookup_weights(pc.binary_slice(normalized, 0, size), lexicon.stems)
            for size in STEM_BYTES
        ],
        axis=0,
    )
    is_hit = np.maximum(word_weights, stem_weights) > 0.5
    is_second_person = (
        _lookup_weights(
            normalized, {word.encode(): 1.0 for word in SECOND_PERSON_PRONOUNS}
        )
        > 0
    )
    n_letters = vocabulary.count(text.LETTER)
    n_uppercase = vocabulary.count(text.CAPITAL)
    is_obfuscated = (n_letters > 0) & (vocabulary.count(_OBFUSCATION_CHAR) > 0)

    hit_indices = np.flatnonzero(is_hit[words.codes])
    distinct_hit_rows = np.unique(
        np.stack([words.rows[hit_indices], words.codes[hit_indices]]), axis=1
    )[0]
    is_targeted_hit = _flag_nearby_words(words, is_second_person) & is_hit[words.codes]
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(texts.lengths, 1)
    word_scores, stem_scores = (
        np.bincount(words.rows, weights[words.codes], len(texts))
        for weights in (word_weights, stem_weights)
    )
    features = {
        "lexicon_words": word_scores,
        "lexicon_word_density": word_scores / n_words,
        "lexicon_stems": stem_scores,
        "lexicon_stem_density": stem_scores / n_words,
        "distinct_hits": np.bincount(distinct_hit_rows, minlength=len(texts)),
        "second_person_density": words.total(is_second_person) / n_words,
        "aimed_hit_share": sum_segments(is_targeted_hit, words.offsets)
        / np.maximum(words.total(is_hit), 1),
        "capital_share": words.total(n_uppercase)
        / np.maximum(words.total(n_letters), 1),
        "shouted_word_share": words.total(
            (n_uppercase > 1) & (n_uppercase == n_letters)
        )
        / n_words,
        "punctuation_share": texts.count(text.PUNCTUATION) / n_bytes,
        "emphasis_per_word": texts.count(_EMPHASIS) / n_words,
        "obfuscated_word_share": words.total(is_obfuscated) / n_words,
        "obfuscated_hits": words.total(is_obfuscated & is_hit),
    }
    matrix = np.stack([features[name] for name in FEATURES], axis=1, dtype=np.float64)
    return make_list_array(np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel())


def _lookup_weights(words: pa.Array, weights: Mapping[bytes, float]) -> np.ndarray:
    """Return each word's weight, or 0 if the word is not in `weights`."""
    indices = (
        pc.index_in(words, pa.array(list(weights), words.type)).fill_null(-1).to_numpy()
    )
    return np.array([*weights.values(), 0.0])[indices]


def _flag_nearby_words(
    words: TokenizedWords, vocabulary_mask: np.ndarray
) -> np.ndarray:
    """Flag the words within `CONTEXT_WINDOW_WORDS` of a word selected by `vocabulary_mask` in the same text."""
    positions = np.flatnonzero(vocabulary_mask[words.codes])[:, None]
    rows = words.rows[positions]
    is_nearby = np.zeros(len(words), bool)
    is_nearby[
        np.clip(
            positions + np.arange(-CONTEXT_WINDOW_WORDS, CONTEXT_WINDOW_WORDS + 1),
            words.offsets[rows],
            words.offsets[rows + 1] - 1,
        )
    ] = 1
    return is_nearby
