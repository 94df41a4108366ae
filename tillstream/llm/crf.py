"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Chains are processed as a batch: step t handles the t-th item of every chain that is long enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.optimize import minimize


class Chain(NamedTuple):
    """An input sequence with the feature names and incoming edge type of each item."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]


@dataclass(frozen=True)
class Crf:
    """CRF weights: ``emissions`` by feature and label, ``transitions`` by edge type and label pair."""

    vocabulary: Mapping[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: Sequence[Chain]) -> list[np.ndarray]:
        """Return each chain's most likely labels using Viterbi. Ties resolve to the lower label."""
        batch = _FlattenedChains(chains, self.vocabulary)
        best_scores = batch.scores(self.emissions)
        backpointers = np.zeros(best_scores.shape, int)
        for indices in batch.steps:
            path_scores = (
                best_scores[indices - 1, :, None]
                + self.transitions[batch.edges[indices]]
            )
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(batch.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return np.split(labels, batch.offsets[1:])[:-1]


def train_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    label_count: int,
    edge_kinds: int,
    penalty: float = 1.0,
) -> Crf:
    """Train a CRF by maximizing the L2-regularized log-likelihood of the labels."""
    feature_names = sorted(
        {name for seq in chains for item in seq.features for name in item}
    )
    vocabulary = {name: index for index, name in enumerate(feature_names)}
    batch = _FlattenedChains(chains, vocabulary)
    one_hot_labels = np.eye(label_count)[list(chain.from_iterable(labels))]
    one_hot_pairs = (
        one_hot_labels[batch.later - 1, :, None] * one_hot_labels[batch.later, None]
    )
    observed_counts = batch.counts(one_hot_labels, one_hot_pairs, edge_kinds)

    def build_model(weights: np.ndarray) -> Crf:
        emissions, transitions = np.split(weights, [len(feature_names) * label_count])
        transition_shape = (edge_kinds, label_count, label_count)
        return Crf(
            vocabulary,
            emissions.reshape(-1, label_count),
            transitions.reshape(transition_shape),
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_z, node_marginals, edge_marginals = _forward_backward(
            batch, build_model(weights)
        )
        loss = log_z - weights @ observed_counts + penalty * (weights @ weights) / 2
        return (
            loss,
            batch.counts(node_marginals, edge_marginals, edge_kinds)
            - observed_counts
            + penalty * weights,
        )

    return build_model(minimize(objective, len(observed_counts), max_steps=250))


class _FlattenedChains:
    """A batch of chains concatenated into flat arrays. Out-of-vocabulary features are ignored."""

    def __init__(self, chains: Sequence[Chain], vocabulary: Mapping[str, int]):
        lengths = np.array([len(seq.edges) for seq in chains], int)
        self.offsets = lengths_to_offsets(lengths)
        self.lasts = self.offsets[1:][lengths > 0] - 1
        self.edges = np.fromiter(chain.from_iterable(seq.edges for seq in chains), int)
        self.steps = [
            self.offsets[:-1][lengths > t] + t for t in range(1, lengths.max(initial=0))
        ]
        self.later = np.concatenate([np.zeros(0, int), *self.steps])

        features = [item for seq in chains for item in seq.features]
        feature_ids = np.fromiter(
            map(vocabulary.get, chain.from_iterable(features), repeat(-1)), int
        )
        item_indices = np.repeat(
            np.arange(len(features)), np.fromiter(map(len, features), int)
        )
        self._owners = item_indices[feature_ids >= 0]
        self._features = feature_ids[feature_ids >= 0]
        self._feature_count = len(vocabulary)

    def scores(self, emissions: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            self._owners, emissions.take(self._features, axis=0), len(self.edges)
        )

    def counts(
        self, node_marginals: np.ndarray, edge_marginals: np.ndarray, edge_kinds: int
    ) -> np.ndarray:
        """Compute the expected feature count for each weight from the node and edge marginals."""
        emission_counts = _sum_by_group(
            self._features,
            node_marginals.take(self._owners, axis=0),
            self._feature_count,
        )
        flat_marginals = edge_marginals.reshape(
            len(edge_marginals), node_marginals.shape[1] ** 2
        )
        return np.append(
            emission_counts,
            _sum_by_group(self.edges[self.later], flat_marginals, edge_kinds),
        )


def _forward_backward(
    batch: _FlattenedChains, model: Crf
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the sum of the chains' log partition functions, and the node and edge marginals."""
    scores = batch.scores(model.emissions)
    transitions = model.transitions[batch.edges]
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for indices in batch.steps:
        forward[indices] += np.logaddexp.reduce(
            forward[indices - 1, :, None] + transitions[indices], axis=1
        )
    for indices in reversed(batch.steps):
        suffix_scores = scores[indices] + backward[indices]
        backward[indices - 1] = np.logaddexp.reduce(
            transitions[indices] + suffix_scores[:, None], axis=2
        )

    edge_targets = batch.later
    log_z = np.logaddexp.reduce(forward + backward, axis=1)[:, None]
    suffix_scores = (scores + backward - log_z)[edge_targets]
    edge_marginals = np.exp(
        forward[edge_targets - 1, :, None]
        + transitions[edge_targets]
        + suffix_scores[:, None]
    )
    return log_z[batch.lasts].sum(), np.exp(forward + backward - log_z), edge_marginals


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, group_count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in rows.T],
        axis=1,
        dtype=float,
    )
