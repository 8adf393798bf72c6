"""Brute-force reference implementations of the text operators, written for clarity rather than performance."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def compute_base_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def remove_repeated_substrings(
    texts: Mapping[int, str | None], window: int = 100
) -> dict[int, tuple]:
    """Return each document's size in bytes, removed byte count, removed span count and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remaining,
        )
    return results


def near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return each document's id, distinct shingle count, connected component and whether it has the component's smallest id."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(lower(text))
        shingles[doc_id] = set(windows(words, min(5, len(words)))) if words else set()
    component = {}
    for root_id in sorted(shingles):
        queue = [] if root_id in component else [root_id]
        component.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id in shingles.keys() - component.keys():
                overlap = len(shingles[doc_id] & shingles[other_id])
                if overlap and 100 * overlap >= 75 * (
                    len(shingles[doc_id]) + len(shingles[other_id]) - overlap
                ):
                    component[other_id] = root_id
                    queue.append(other_id)
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id in shingles
    ]


def compute_contamination(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word count, sorted benchmark item ids and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for ngram in windows(words, min(window, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for size in sizes
            for start, ngram in enumerate(windows(words, size))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + i for start, ngram in matches for i in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in ngram_index[ngram]
                if item_id is not None
            }
        )
        results.append(
            (
                len(words),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def find_secrets_by_regex(
    text: str | None, group: int = 2
) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


class KneserNey:
    """An interpolated modified Kneser-Ney trigram model over a fixed vocabulary, using the textbook recursion."""

    def __init__(self, sentences: Sequence[Sequence[str]], vocabulary: set[str]):
        self.vocabulary = vocabulary
        self.unknown_types = (
            len({word for words in sentences for word in words} - vocabulary) + 1
        )
        counts = {
            3: Counter(ngram for words in sentences for ngram in self.trigrams(words))
        }
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.discounts = {
            order: self._discounts(Counter(counts[order].values())) for order in counts
        }
        self.following = defaultdict(dict)
        for ngram, count in (counts[1] | counts[2] | counts[3]).items():
            self.following[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[k] for k in (1, 2, 3, 4)):
            estimated = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return [0, *estimated]
        return [0, 0.5, 1, 1.5]

    def trigrams(self, words: Sequence[str]) -> list[tuple]:
        tokens = [word if word in self.vocabulary else "<UNK>" for word in words]
        return windows(["<S>", "<S>", *tokens, "</S>"], 3) if words else []

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        next_counts = self.following.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(next_counts.values())

    def perplexity(self, words: Sequence[str]) -> float | None:
        ngrams = self.trigrams(words)
        probs = [
            self.probability(ngram)
            / (self.unknown_types if ngram[-1] == "<UNK>" else 1)
            for ngram in ngrams
        ]
        return math.exp(-sum(map(math.log, probs)) / len(ngrams)) if ngrams else None
