"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Counts cover every
word in the training text, are never pruned, and stay in DataFrames. Only a bounded vocabulary of frequent words is
broadcast. Frequent words are identified by compact ids, and all other (rare) words by their 64-bit hashes.

Counts are sharded by context, so each shard can compute its probabilities independently. Contexts ending in a frequent
word span a range of adjacent shards proportional to its frequency, and the word's bigrams are replicated to each of
them. Contexts ending in a rare word map to a single shard. Texts are scored by joining their trigrams to the shards
and their rare words to the unigram counts, then summing the log probabilities per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchledger.llm import packed
from touchledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    splitmix64,
    stable_argsort,
)
from touchledger.llm.tables import (
    WorkerSingleton,
    shuffle_partitions,
    stage,
    materialize_summary,
    text_or_empty,
)
from touchledger.llm.text import (
    ALPHANUMERIC,
    NOT_SPACE,
    TextBuffer,
    TokenizedWords,
    iter_text_slices,
)
from touchledger.operators.skew import salted_join

Batches = Iterator[pa.RecordBatch]

# Each n-gram is a matrix column. The first row bit-packs three word ids: the last context word, the word before it,
# and the predicted word. The other rows hold the hash of each of those words if it is rare, and 0 otherwise.
_NGRAM_ROWS = 4
_IDS, _LAST, _BEFORE, _OWN = range(_NGRAM_ROWS)
_WORD_ID_BITS = 20
_WORD_ID_MASK = 2**_WORD_ID_BITS - 1
_SHIFT = {_LAST: 2 * _WORD_ID_BITS, _BEFORE: _WORD_ID_BITS, _OWN: 0}
# Flag bits above the ids sort n-grams by the positions of their rare words, so the zeros in the hash rows compress.
_RARE_FLAG = {_LAST: 1 << 62, _BEFORE: 1 << 61, _OWN: 1 << 60}
_KEY_HASH_MULTIPLIER = {
    _LAST: 0x1E3779B97F4A7C15,
    _BEFORE: 0x3F58476D1CE4E5B9,
    _OWN: 0x14D049BB133111EB,
}
# An odd multiplier spreads the packed ids over a hash table without introducing key collisions.
_IDS_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_NO_WORD, _START, _END, _RARE, _FIRST_WORD = range(5)

# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
# Log probabilities are summed as fixed-point integers at this resolution, so the result is independent of row order.
_LOG_PROB_RESOLUTION = 2.0**-24
_SLICE_BYTES = 4 << 20
_REQUEST_BATCH_SIZE = 50_000
_LOAD_SAMPLE = 0.01
_DOCUMENT_GROUPS = 3
_REQUEST_SCHEMA = f"{packed.PACKET_SCHEMA}, reply_to long"
# A response row is either a packet of per-document sums, or a rare word whose unigram count has yet to be applied.
_RESPONSE_SCHEMA = pa.schema(
    {
        "target": pa.int64(),
        "packet": pa.binary(),
        "doc_id": pa.int64(),
        "hash": pa.int64(),
        "times": pa.int64(),
        "gain": pa.float64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent words in id order, and the range partitioning of the contexts that end in each word.

    Word `w` owns the key range from `bounds[w]` to `bounds[w + 1]`, whose length is its count. The key space is split
    into shards of width `shard_width`. Rare words share one range, in which each hashes to a single key.
    """

    hashes: pd.Index
    bounds: np.ndarray
    shard_width: int

    def trigrams(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and trigram for every word, and for the end marker of each text that has words."""
        words = _tokenize(texts)
        hashes = words.vocabulary.hashes().view(np.int64)
        vocab_indices = self.hashes.get_indexer(hashes)
        # Append the start and end markers after the words, so that codes -2 and -1 index them.
        ids = np.append(
            np.where(vocab_indices < 0, _RARE, vocab_indices + _FIRST_WORD),
            [_START, _END],
        )
        rare_hashes = np.append(np.where(vocab_indices < 0, hashes, 0), [0, 0])
        has_words = words.counts > 0
        offsets = lengths_to_offsets(words.counts + has_words)
        codes = np.insert(
            words.codes.astype(np.int64), words.offsets[1:][has_words], -1
        )
        ngrams = np.zeros((_NGRAM_ROWS, len(codes)), np.int64)
        for place in (_OWN, _LAST, _BEFORE):
            ngrams[place] = rare_hashes[codes]
            ngrams[_IDS] |= (ids << _SHIFT[place] | (ids == _RARE) * _RARE_FLAG[place])[
                codes
            ]
            codes = np.roll(codes, 1)
            codes[offsets[:-1][has_words]] = -2
        return offsets_to_segment_ids(offsets), ngrams

    def stretch_of(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the key range for each context's last word."""
        last_ids = _ids(ngrams, _LAST)
        starts = self.bounds[last_ids]
        lengths = np.diff(self.bounds)[last_ids]
        rare_indices = np.flatnonzero(last_ids == _RARE)
        starts[rare_indices] += ngrams[_LAST, rare_indices] % lengths[rare_indices]
        lengths[rare_indices] = 1
        return starts, lengths

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        starts, lengths = self.stretch_of(ngrams)
        context_hashes = splitmix64(
            _compute_ngram_keys(ngrams, _LAST, _BEFORE).view(np.uint64)
        ) >> np.uint64(1)
        return (starts + context_hashes.view(np.int64) % lengths) // self.shard_width

    def count_trigrams(self, batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield self._counted(self.trigrams(texts)[1])

    def count_bigrams(self, trigram_packets: Batches) -> Batches:
        """Compute continuation counts: each bigram counts once per distinct preceding word."""
        for (records,) in packed.iter_unpacked(trigram_packets):
            records[_IDS] &= ~(_WORD_ID_MASK << _SHIFT[_BEFORE] | _RARE_FLAG[_BEFORE])
            records[_BEFORE] = 0
            yield self._counted(records[:_NGRAM_ROWS])

    def copy_bigrams(self, bigram_packets: Batches) -> Batches:
        """Replicate each bigram to every shard that holds contexts ending in its first word."""
        for (records,) in packed.iter_unpacked(bigram_packets):
            starts, lengths = self.stretch_of(records)
            first_shard = starts // self.shard_width
            last_shard = (starts + lengths - 1) // self.shard_width
            for shard in range(first_shard.min(), last_shard.max() + 1):
                in_shard = (first_shard <= shard) & (shard <= last_shard)
                yield packed.pack_by_target(
                    np.full(in_shard.sum(), shard), *records.compress(in_shard, axis=1)
                )

    def _counted(self, ngrams: np.ndarray) -> pa.RecordBatch:
        """Pack the n-grams by shard with partial counts. An n-gram with a rare word may appear more than once."""
        ngrams = ngrams.take(stable_argsort(ngrams[_IDS]), axis=1)
        run_offsets = find_run_offsets(*ngrams)
        ngrams = ngrams.take(run_offsets[:-1], axis=1)
        return packed.pack_by_target(
            self.shard_of(ngrams), *ngrams, np.diff(run_offsets)
        )


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model.

    `counts` holds each shard's packed trigram and bigram counts, and `unigrams` the probability of each word id. The
    id shared by rare words has the probability of an unseen word. `rare_shares` holds the additional probability mass
    (`share`) of each rare word in the training text, keyed by `hash`.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    discounts: Mapping[int, np.ndarray]
    unigrams: np.ndarray
    rare_shares: DataFrame


def train_trigram_model(
    training_df: DataFrame, vocabulary_size: int = 250_000, shard_words: int = 1_000_000
) -> TrigramModel:
    """Train a trigram model on the `text` column. If the input has no words, the model is uniform.

    Tokens are lowercased alphanumeric runs and runs of other non-space characters. Every token has its own counts. The
    `vocabulary_size` most frequent tokens get compact ids and balance the shards, which only affects performance.
    """
    if vocabulary_size + _FIRST_WORD > 2**_WORD_ID_BITS:
        raise ValueError(
            f"At most {2**_WORD_ID_BITS - _FIRST_WORD} words can have short ids."
        )
    texts = training_df.select(text_or_empty())
    vocabulary = _build_vocabulary(texts, vocabulary_size, shard_words)
    trigrams = _merge_shard_counts(
        texts.mapInArrow(vocabulary.count_trigrams, packed.PACKET_SCHEMA)
    )
    bigrams = _merge_shard_counts(
        trigrams.mapInArrow(vocabulary.count_bigrams, packed.PACKET_SCHEMA)
    )
    unigrams, rare_shares = _estimate_unigrams(bigrams, len(vocabulary.bounds) - 1)

    def estimate_discounts(df: DataFrame) -> np.ndarray:
        return _discounts(
            np.array(
                [
                    n or 0
                    for n in df.agg(*(F.sum(df.small[k]) for k in range(4))).first()
                ]
            )
        )

    replicated_bigrams = stage(
        bigrams.mapInArrow(vocabulary.copy_bigrams, packed.PACKET_SCHEMA)
    )
    counts_by_order = {3: trigrams.select("target", "packet"), 2: replicated_bigrams}
    counts = reduce(
        DataFrame.union,
        (df.withColumn("order", F.lit(order)) for order, df in counts_by_order.items()),
    )
    return TrigramModel(
        vocabulary,
        counts,
        {3: estimate_discounts(trigrams), 2: estimate_discounts(bigrams)},
        unigrams,
        rare_shares,
    )


def compute_log_probabilities(
    texts: DataFrame, model: TrigramModel, passes: int = 2
) -> DataFrame:
    """Return `doc_id`, `n_tokens` (including the end marker) and `log_probability` for each text that has words.

    The join runs in `passes` passes, each over a subset of the shards, trading extra scans of the texts for less
    shuffle space. Documents are scored one group at a time, and a completed pass leaves only per-document sums on disk.
    """
    build_requests = _broadcast_function(
        texts.sparkSession, partial(_build_requests, model.vocabulary)
    )
    score_requests = _broadcast_function(
        texts.sparkSession, partial(_score_requests, model.discounts, model.unigrams)
    )
    # Salt skewed shards by replicating them across `lane` values. The sample only affects load balancing.
    sampled_requests = texts.sample(_LOAD_SAMPLE, seed=1).mapInArrow(
        partial(build_requests, 0, 1), _REQUEST_SCHEMA
    )
    shard_loads = dict(
        sampled_requests.groupBy("target").agg(F.sum(F.length("packet"))).collect()
    )
    max_load = 2 * sum(shard_loads.values()) / (passes * shuffle_partitions(texts))
    salt_entries = [
        f"{shard}, {math.ceil(load / max_load)}"
        for shard, load in shard_loads.items()
        if load > max_load
    ]
    num_salts = F.expr(
        f"coalesce(map({', '.join(['-1, 1', *salt_entries])})[int(target)], 1)"
    )
    routing_cols = {
        "shard": F.col("target"),
        "target": F.floor(F.col("target") / passes) + F.col("lane"),
    }

    doc_group = F.pmod(F.xxhash64("doc_id"), F.lit(_DOCUMENT_GROUPS))
    partial_sums = []
    for group, part in product(range(_DOCUMENT_GROUPS), range(passes)):
        # Packets are routed by content, so a retried task must build identical packets regardless of input row order.
        sorted_texts = texts.where(doc_group == group).sortWithinPartitions("doc_id")
        counts = model.counts.where(F.col("target") % passes == part)
        counts = counts.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        requests = sorted_texts.mapInArrow(
            partial(build_requests, part, passes), _REQUEST_SCHEMA
        )
        requests = requests.withColumns(
            {"order": F.lit(0), "lane": F.pmod(F.crc32("packet"), num_salts)}
        )
        combined = counts.unionByName(requests, allowMissingColumns=True).withColumns(
            routing_cols
        )
        responses = packed.repartition_by_target(
            combined, "shard", F.desc("order")
        ).mapInArrow(score_requests, from_arrow_schema(_RESPONSE_SCHEMA))
        partial_sums.append(
            materialize_summary(
                responses, partial(_aggregate_responses, model.rare_shares)
            )
        )
    by_document = reduce(DataFrame.union, partial_sums).groupBy("doc_id")
    return by_document.agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("surprise") * -_LOG_PROB_RESOLUTION).alias("log_probability"),
    )


def _broadcast_function(
    spark: SparkSession, step: Callable[..., Batches]
) -> Callable[..., Batches]:
    """Broadcast `step` so that each job using it does not leave a copy of its arrays on every executor's disk."""
    singleton = WorkerSingleton(spark, lambda: step)
    return lambda *args: singleton.get()(*args)


def _tokenize(texts: TextBuffer) -> TokenizedWords:
    in_token = texts.flags(NOT_SPACE)
    is_alnum = texts.flags(ALPHANUMERIC)
    return texts.lower().split(
        in_token, in_token[1:] & in_token[:-1] & (is_alnum[1:] == is_alnum[:-1])
    )


def _ids(ngrams: np.ndarray, place: int) -> np.ndarray:
    return ngrams[_IDS] >> _SHIFT[place] & _WORD_ID_MASK


def _compute_ngram_keys(ngrams: np.ndarray, *places: int) -> np.ndarray:
    """Return a key for the words at the given positions: unique to their ids, or a 64-bit hash if any word is rare."""
    keys = (
        ngrams[_IDS] & sum(_WORD_ID_MASK << _SHIFT[place] for place in places)
    ) * _IDS_HASH_MULTIPLIER
    for place in places:
        keys += ngrams[place] * _KEY_HASH_MULTIPLIER[place]
    return keys


def _build_vocabulary(texts: DataFrame, size: int, shard_words: int) -> Vocabulary:
    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                words = _tokenize(text_slice)
                hashes = words.vocabulary.hashes().view(np.int64)
                yield pa.record_batch({"word": hashes, "n": np.bincount(words.codes)})
                yield pa.record_batch(
                    {
                        "word": pa.nulls(1, pa.int64()),
                        "n": [np.count_nonzero(words.counts)],
                    }
                )

    # The row with a null word counts the texts that have words, which equals the number of start markers.
    counts = stage(
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    num_tokens, num_starts = counts.selectExpr(
        "sum(n)", "sum(if(word IS NULL, n, 0))"
    ).first()
    # There are few distinct counts. Finding the cutoff first avoids collecting the top `size` rows of every partition.
    min_count, num_selected = 0, 0
    for n, num_words in sorted(
        counts.dropna().groupBy("n").count().collect(), reverse=True
    ):
        if num_selected < size:
            min_count = n
            num_selected = num_selected + num_words
    top_words = (
        counts.dropna()
        .where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(size)
        .toArrow()
    )
    hashes, frequencies = (column.to_numpy() for column in top_words.columns)
    special_counts = np.ones(_FIRST_WORD, np.int64)
    special_counts[[_START, _RARE]] += (
        num_starts or 0,
        (num_tokens or 0) - (num_starts or 0) - frequencies.sum(),
    )
    bounds = lengths_to_offsets(np.concatenate([special_counts, frequencies]))
    shard_width = min(
        shard_words, math.ceil(bounds[-1] / (2 * shuffle_partitions(texts)))
    )
    return Vocabulary(pd.Index(hashes), bounds, shard_width)


def _merge_shard_counts(packets: DataFrame) -> DataFrame:
    """Merge each shard's count packets into one, with the count-of-counts for 1 through 4 in `small`."""

    def merge(batches: Batches) -> Batches:
        for shard, records in packed.sum_by_target(batches, _NGRAM_ROWS):
            yield pa.record_batch(
                {
                    "target": [shard],
                    "packet": [packed.pack(records)],
                    "small": [_count_of_counts(records[-1])],
                }
            )

    return stage(
        packed.repartition_by_target(packets).mapInArrow(
            merge, f"{packed.PACKET_SCHEMA}, small array<long>"
        )
    )


def _estimate_unigrams(bigrams: DataFrame, ids: int) -> tuple[np.ndarray, DataFrame]:
    """Estimate `unigrams` and `rare_shares` from continuation counts (distinct preceding words per word)."""
    continuations = bigrams.mapInArrow(_count_unigrams, "word long, hash long, n long")
    continuations = stage(
        continuations.groupBy("word", "hash").agg(F.sum("n").alias("n"))
    )
    count_exprs = (f"count_if(n = {n})" for n in range(1, 5))
    discounts = _discounts(np.array(continuations.selectExpr(*count_exprs).first()))
    discount = F.lit(discounts.tolist())[F.least("n", F.lit(3)).cast("int")]
    num_words, total, total_discount = continuations.agg(
        F.count_if(F.col("word") != _END), F.sum("n"), F.sum(discount)
    ).first()
    # Distribute the discounted mass uniformly over the words, the end marker and one unseen word.
    unigrams = np.full(ids, (total_discount / total if total else 1) / (num_words + 2))
    shares = continuations.withColumn("share", (F.col("n") - discount) / (total or 1))
    frequent_shares = (
        shares.where(F.col("word") != _RARE).select("word", "share").toArrow()
    )
    unigrams[frequent_shares["word"].to_numpy()] += frequent_shares["share"].to_numpy()
    return unigrams, shares.where(F.col("word") == _RARE).select("hash", "share")


def _count_unigrams(bigram_packets: Batches) -> Batches:
    for (records,) in packed.iter_unpacked(bigram_packets):
        words = np.stack(
            [_ids(records, _OWN), records[_OWN], np.ones_like(records[_OWN])]
        )
        yield pa.record_batch(
            list(packed.sum_by_key([words], keys=2)), ["word", "hash", "n"]
        )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _discounts(count_of_counts: np.ndarray) -> np.ndarray:
    if count_of_counts.all():
        counts = np.arange(1, 4)
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimated = (
            counts - (counts + 1) * scale * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (estimated > 0).all():
            return np.append(0, estimated)
    return _DEFAULT_DISCOUNTS


class _NgramLevel:
    """Discounted probabilities and backoff weights for one shard's n-grams of a single order."""

    def __init__(
        self, order: int, records: np.ndarray, discounts: Mapping[int, np.ndarray]
    ):
        self._context = (_LAST, _BEFORE)[: order - 1]
        context_codes, context_keys = pd.factorize(
            _compute_ngram_keys(records, *self._context)
        )
        ngram_codes, ngram_keys = pd.factorize(
            _compute_ngram_keys(records, *self._context, _OWN)
        )
        self._contexts = pd.Index(context_keys)
        self._grams = pd.Index(ngram_keys)
        counts = records[-1]
        discount = discounts[order][np.minimum(counts, 3)]
        totals = np.bincount(context_codes, counts)
        # The appended entries are the defaults for unseen n-grams and contexts (index -1).
        self._shares = np.append(
            np.bincount(ngram_codes, (counts - discount) / totals[context_codes]), 0
        )
        self._freed = np.append(np.bincount(context_codes, discount) / totals, 1)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight."""
        discounted_probs = self._shares[
            self._grams.get_indexer(_compute_ngram_keys(ngrams, *self._context, _OWN))
        ]
        return (
            discounted_probs,
            self._freed[
                self._contexts.get_indexer(_compute_ngram_keys(ngrams, *self._context))
            ],
        )


def _build_requests(
    vocabulary: Vocabulary, part: int, parts: int, batches: Batches
) -> Batches:
    """Pack each document's trigrams and their counts into scoring requests for the shards in pass `part`."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            row_indices, ngrams = vocabulary.trigrams(texts)
            shards = vocabulary.shard_of(ngrams)
            selected = np.flatnonzero(shards % parts == part)
            selected = selected[stable_argsort(ngrams[_IDS][selected])]
            run_offsets = find_run_offsets(
                *ngrams.take(selected, axis=1), row_indices[selected]
            )
            selected = selected[run_offsets[:-1]]
            doc_ids = batch["doc_id"][rows].to_numpy()
            ngrams = ngrams.take(selected, axis=1)
            packets = packed.pack_by_target(
                shards[selected],
                *ngrams,
                doc_ids[row_indices[selected]],
                np.diff(run_offsets),
            )
            # Route every shard's responses for this slice of documents to the same task.
            reply_to = splitmix64(doc_ids[:1].view(np.uint64)).view(np.int64)
            yield packets.append_column("reply_to", np.repeat(reply_to, len(packets)))


def _score_requests(
    discounts: Mapping[int, np.ndarray], unigrams: np.ndarray, joined: Batches
) -> Batches:
    """Score the requests and sum each packet by document. Requests have order 0 and must follow their shard's counts.

    A rare word is scored without its unigram `share` and emitted with `gain`, the relative increase in its probability
    per unit of that share.
    """
    for _, shard_packets in groupby(
        packed.iter_unpacked(joined, "target", "shard", "order", "reply_to"),
        itemgetter(0, 1),
    ):
        levels = []
        for order, packets in groupby(shard_packets, itemgetter(2)):
            if order:
                levels.append(
                    _NgramLevel(
                        order,
                        np.hstack([records for *_, records in packets]),
                        discounts,
                    )
                )
                continue
            for requests in _batch_requests(packet[-2:] for packet in packets):
                yield from _score_request_batch(
                    levels, unigrams, *zip(*requests, strict=True)
                )


def _batch_requests(
    requests: Iterable[tuple[int, np.ndarray]],
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Batch request packets for scoring, since packets get smaller as the number of shards grows."""
    buffer, num_records = [], 0
    for reply_to, records in requests:
        buffer.append((reply_to, records))
        num_records += records.shape[1]
        if num_records >= _REQUEST_BATCH_SIZE:
            yield buffer
            buffer, num_records = [], 0
    if buffer:
        yield buffer


def _score_request_batch(
    levels: Sequence[_NgramLevel],
    unigrams: np.ndarray,
    reply_to: Sequence[int],
    requests: Sequence[np.ndarray],
) -> Batches:
    ngrams, (doc_ids, counts) = np.split(np.hstack(requests), [_NGRAM_ROWS])
    word_ids = _ids(ngrams, _OWN)
    prob = np.zeros(len(counts))
    weight = np.ones(len(counts))
    for level in levels:
        discounted_prob, backoff_weight = level.look_up(ngrams)
        prob = prob + weight * discounted_prob
        weight = weight * backoff_weight
    prob += weight * unigrams[word_ids]
    neg_log_prob = np.rint(-np.log(prob) / _LOG_PROB_RESOLUTION).astype(np.int64)
    split_offsets = lengths_to_offsets([records.shape[1] for records in requests])[1:-1]
    request_scores = np.hsplit(
        np.stack([doc_ids, counts, counts * neg_log_prob]), split_offsets
    )
    packed_sums = [
        packed.pack(packed.sum_by_key([scores])) for scores in request_scores
    ]
    yield _build_response_batch(
        len(packed_sums), target=list(reply_to), packet=packed_sums
    )
    rare_indices = np.flatnonzero(word_ids == _RARE)
    columns = {
        "doc_id": doc_ids,
        "hash": ngrams[_OWN],
        "times": counts,
        "gain": weight / prob,
    }
    yield _build_response_batch(
        len(rare_indices),
        **{name: column[rare_indices] for name, column in columns.items()},
    )


def _build_response_batch(
    num_rows: int, **columns: np.ndarray | list
) -> pa.RecordBatch:
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _RESPONSE_SCHEMA
        ],
        schema=_RESPONSE_SCHEMA,
    )


def _aggregate_responses(rare_shares: DataFrame, answers: DataFrame) -> DataFrame:
    packets = packed.repartition_by_target(
        answers.select("target", "packet").where(F.isnotnull("target"))
    )
    doc_sums = packets.mapInArrow(
        _sum_by_document, "doc_id long, n_tokens long, surprise long"
    )
    return doc_sums.union(_sum_rare_word_corrections(answers, rare_shares))


def _sum_rare_word_corrections(answers: DataFrame, rare_shares: DataFrame) -> DataFrame:
    """Return the correction to each document's negative log probability (`surprise`) from rare-word unigram shares."""
    rare_words = answers.drop("target", "packet").where(F.isnotnull("hash"))
    correction = F.rint(
        -F.log1p(F.col("gain") * F.col("share")) / _LOG_PROB_RESOLUTION
    ).cast("long")
    by_document = salted_join(rare_words, rare_shares, ["hash"]).groupBy("doc_id")
    return by_document.agg(
        F.lit(0).cast("long").alias("n_tokens"),
        F.sum(F.col("times") * correction).alias("surprise"),
    )


def _sum_by_document(answers: Batches) -> Batches:
    for _, records in packed.sum_by_target(answers):
        yield pa.record_batch(list(records), ["doc_id", "n_tokens", "surprise"])
