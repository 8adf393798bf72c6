"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

See Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown on two thirds of the examples, one test at a
time, and pruned on the remaining third. The examples it covers are then removed and the next rule is learned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.above else values <= self.value


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold tests, with its support and precision on examples not covered by earlier rules."""

    tests: tuple[Threshold, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))

    def condition(self) -> Column:
        return reduce(and_, (test.holds(F.col(test.feature)) for test in self.tests))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. A row that matches no rule is classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a CASE expression that evaluates to the text of the first matching rule, or null if none matches."""
        case_expr = F
        for rule in self.rules:
            case_expr = case_expr.when(rule.condition(), str(rule))
        return case_expr if self.rules else F.lit(None).cast("string")


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples, until the next rule falls below `min_support` or `min_precision`.

    The result is deterministic for the same examples in the same order. It has no rules unless both classes occur.
    """
    rules, remaining = [], np.arange(len(labels))
    while labels[remaining].any():
        rows_by_class = remaining[np.argsort(~labels[remaining], kind="stable")]
        unpruned_tests = _grow_rule(
            examples, labels, np.delete(rows_by_class, slice(2, None, 3))
        )
        if not unpruned_tests:
            break
        tests = _prune_rule(unpruned_tests, examples, labels, rows_by_class[2::3])
        covered = _filter_matching_rows(tests, examples, remaining)
        rule = Rule(tests, len(covered), float(labels[covered].mean()))
        if rule.support < min_support or rule.precision < min_precision:
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return DecisionList(tuple(rules))


def _filter_matching_rows(
    tests: Sequence[Threshold], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for test in tests:
        rows = rows[test.holds(examples[test.feature][rows])]
    return rows


def _grow_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray
) -> tuple[Threshold, ...]:
    """Greedily add the test with the highest information gain until no negative is covered or no gain is positive."""
    tests = []
    while not labels[rows].all():
        candidates = [
            _find_best_threshold(feature, above, values[rows], labels[rows])
            for feature, values in examples.items()
            if np.ptp(values[rows]) > 0
            for above in (True, False)
        ]
        gain, _, test = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        tests.append(test)
        rows = _filter_matching_rows([test], examples, rows)
    return tuple(tests)


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the best split's FOIL gain, its relative margin (used as a tie-breaker) and its midpoint threshold."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] != values[:-1])
    true_pos = cum_positives[splits]
    gains = true_pos * (
        np.log2(np.maximum(true_pos, 1) / (splits + 1))
        - np.log2(cum_positives[-1] / len(values))
    )
    included, excluded = values[splits[gains.argmax()] :][:2]
    margin = abs(included - excluded) / (abs(included) + abs(excluded))
    return (
        float(gains.max()),
        float(margin),
        Threshold(feature, above, float((included + excluded) / 2)),
    )


def _prune_rule(
    tests: tuple[Threshold, ...],
    examples: Examples,
    labels: np.ndarray,
    rows: np.ndarray,
) -> tuple[Threshold, ...]:
    """Return the shortest rule prefix whose smoothed precision on `rows` is within one standard error of the best."""
    prefix_labels = [
        labels[_filter_matching_rows(tests[:n], examples, rows)]
        for n in range(1, len(tests) + 1)
    ]
    sizes = np.array([len(covered) + 2 for covered in prefix_labels])
    precision = np.array([covered.sum() + 1 for covered in prefix_labels]) / sizes
    within_std_error = (
        precision + np.sqrt(precision * (1 - precision) / sizes) >= precision.max()
    )
    pruned_tests = tests[: 1 + within_std_error.argmax()]
    # Deduplicate by feature and direction, keeping the last test: it is stricter, so earlier ones are redundant.
    return tuple({(test.feature, test.above): test for test in pruned_tests}.values())
