"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) sequence tagging.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A token's features are integer indices into a
weight table. Every sequence is implicitly padded with an `OUTSIDE` token at both ends.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from touchledger.llm.arrays import find_true_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterised by the log-potentials `weights[feature, tag]` and `transitions[tag, next tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores per token and tag, given one array of feature indices per feature template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for one sequence, using the Viterbi algorithm.

        If a token's `OUTSIDE` score leads by more than any pair of transitions can offset, the best path must tag it
        `OUTSIDE`. Such tokens split the sequence into independent segments, which are decoded as one vectorised batch.
        """
        trans = self.transitions
        max_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0) + (
            trans - trans[[OUTSIDE]]
        ).max(axis=1)
        ambiguous = np.any(
            [
                emissions[:, tag] + max_gain[tag] >= emissions[:, OUTSIDE]
                for tag in (BEGIN, INSIDE)
            ],
            0,
        )
        starts, ends = find_true_runs(ambiguous)
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

        best_scores = np.tile(
            np.where(np.array(TAGS) == OUTSIDE, 0, -np.inf), (len(starts), 1)
        )
        backpointers = []
        for pos, n_active in enumerate(active_counts):
            path_scores = best_scores[:n_active, :, None] + trans
            backpointers.append(path_scores.argmax(axis=1).astype(np.int8))
            best_scores[:n_active] = (
                path_scores.max(axis=1) + emissions[starts[:n_active] + pos]
            )

        tags = np.full(len(emissions), OUTSIDE, np.int8)
        current = (best_scores + trans[:, OUTSIDE]).argmax(axis=1)
        for pos, n_active in reversed(list(enumerate(active_counts))):
            tags[starts[:n_active] + pos] = current[:n_active]
            current[:n_active] = backpointers[pos][
                np.arange(n_active), current[:n_active]
            ]
        return tags

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token tag marginals and expected transition counts, using the forward-backward algorithm.

        All sequences must have the same length. `emissions` and the marginals are indexed by sequence, position, tag.
        """
        pad = np.broadcast_to(np.array(TAGS) == OUTSIDE, emissions[:, :1].shape)
        potentials = np.concatenate(
            [pad, np.exp(emissions - emissions.max(axis=2, keepdims=True)), pad], axis=1
        )
        trans = np.exp(self.transitions)
        forward = potentials.astype(float)
        backward = potentials.astype(float)
        for pos in range(1, potentials.shape[1]):
            forward[:, pos] = _shares(
                forward[:, pos - 1] @ trans * potentials[:, pos], 1
            )
            backward[:, -1 - pos] = _shares(
                backward[:, -pos] @ trans.T * potentials[:, -1 - pos], 1
            )
        pair_marginals = _shares(
            forward[:, :-1, :, None] * trans * backward[:, 1:, None, :], (2, 3)
        )
        return pair_marginals[:, 1:].sum(axis=3), pair_marginals.sum(axis=(0, 1))


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    epochs: int = 6,
    batch_size: int = 128,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.02,
) -> LinearChainCRF:
    """Maximise the conditional likelihood of `tags[sequence, position]` given `features[template, sequence, position]`.

    Runs AdaGrad on mini-batches in a fixed order. `l2_penalty` applies only to the feature weights used in each batch.
    """
    order = np.random.default_rng(0).permutation(len(tags))
    batches = [
        (
            *np.unique(features[:, batch_indices], return_inverse=True),
            tags[batch_indices],
        )
        for batch_indices in np.array_split(order, 1 + len(order) // batch_size)
    ]
    weights = np.zeros((feature_count, len(TAGS)), np.float32)
    transitions = np.zeros((len(TAGS), len(TAGS)))
    weight_grad_sq = np.ones_like(weights)
    trans_grad_sq = np.ones_like(transitions)
    for active, local_ids, true_tags in batches * epochs:
        weight_grad, trans_grad = _compute_gradients(
            LinearChainCRF(weights[active], transitions), local_ids, true_tags
        )
        weight_grad -= l2_penalty * weights[active]
        weight_grad_sq[active] += weight_grad**2
        trans_grad_sq += trans_grad**2
        weights[active] += learning_rate * weight_grad / np.sqrt(weight_grad_sq[active])
        transitions += learning_rate * trans_grad / np.sqrt(trans_grad_sq)
    return LinearChainCRF(weights, transitions)


def _compute_gradients(
    model: LinearChainCRF, features: np.ndarray, tags: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the weights and the transitions."""
    marginals, expected = model.marginals(model.emissions(features))
    residuals = np.eye(len(TAGS))[tags] - marginals
    tag_grads = [
        np.broadcast_to(residuals[..., tag], features.shape).ravel() for tag in TAGS
    ]
    padded_tags = np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)
    observed = np.zeros_like(expected)
    np.add.at(observed, (padded_tags[:, :-1], padded_tags[:, 1:]), 1)
    weight_grad = np.stack(
        [np.bincount(features.ravel(), grad, len(model.weights)) for grad in tag_grads],
        axis=1,
    )
    return [weight_grad, observed - expected]


def _shares(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
