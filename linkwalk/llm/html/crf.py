"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkwalk.llm import batches
from linkwalk.llm.training import Adam

# Training splits chains into segments of this length so forward-backward is vectorised across them.
_SEGMENT_LENGTH = 48
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3
_REG_PARAM = 0.05
_MIN_CHAINS = 2


class Chain(NamedTuple):
    """A training sequence: each item's feature names, relation to the previous item, and label."""

    features: Sequence[Sequence[str]]
    relations: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights for label 1, and ``transitions[relation][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], relations: Sequence[int]
    ) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to 0."""
        scores, backpointers = (0.0, -np.inf), []
        for names, relation in zip(features, relations, strict=True):
            from_0, from_1 = self.transitions[relation]
            candidates = [
                (scores[0] + from_0[label], scores[1] + from_1[label])
                for label in (0, 1)
            ]
            backpointers.append([via_1 > via_0 for via_0, via_1 in candidates])
            scores = (
                max(candidates[0]),
                max(candidates[1])
                + sum([self.weights.get(name, 0.0) for name in names]),
            )
        label, labels = scores[1] > scores[0], []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(chains: Sequence[Chain], n_relations: int) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional likelihood. Chains start from label 0."""
    chain_counts = Counter(
        name
        for chain in chains
        for name in {n for names in chain.features for n in names}
    )
    names = sorted(
        name for name, n_chains in chain_counts.items() if n_chains >= _MIN_CHAINS
    )
    name_to_id = {name: feature_id for feature_id, name in enumerate(names)}
    rows = [
        [name_to_id[n] for n in item if n in name_to_id]
        for chain in chains
        for item in chain.features
    ]
    feature_ids = np.array([feature_id for row in rows for feature_id in row], np.intp)

    lengths = np.array([len(chain.labels) for chain in chains], np.intp)
    offsets = batches.counts_to_offsets(
        -(-lengths // _SEGMENT_LENGTH) * _SEGMENT_LENGTH
    )
    positions = batches.concat_ranges(offsets[:-1], lengths)
    item_ids = np.repeat(positions, [len(row) for row in rows])
    mask, labels, relations = np.zeros(
        (3, offsets[-1] // _SEGMENT_LENGTH, _SEGMENT_LENGTH), np.intp
    )
    mask.ravel()[positions] = 1
    labels.ravel()[positions] = [label for chain in chains for label in chain.labels]
    relations.ravel()[positions] = [
        relation for chain in chains for relation in chain.relations
    ]
    prev_labels = np.roll(labels.ravel(), 1)
    prev_labels[offsets[:-1][lengths > 0]] = 0
    prev_labels = prev_labels.reshape(labels.shape)
    observed = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)[positions]
    relation_one_hot = np.eye(n_relations)[relations.ravel()[positions]].T

    weights = np.zeros(len(names))
    transitions = np.zeros((n_relations, 2, 2))
    optimiser = Adam({"weights": weights, "transitions": transitions})
    for step in range(_TRAINING_STEPS):
        potentials = transitions[relations] * mask[..., None, None]
        potentials[..., 1] += np.bincount(
            item_ids, weights[feature_ids], labels.size
        ).reshape(-1, _SEGMENT_LENGTH, 1)
        residuals = (
            pair_marginals(potentials, prev_labels[:, 0]).reshape(-1, 2, 2)[positions]
            - observed
        )
        emission_grads = np.bincount(
            positions, residuals[:, 0, 1] + residuals[:, 1, 1], labels.size
        )
        gradients = {
            "weights": np.bincount(feature_ids, emission_grads[item_ids], len(names))
            + _REG_PARAM * weights,
            "transitions": np.tensordot(relation_one_hot, residuals, 1)
            + _REG_PARAM * transitions,
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return ChainModel(
        dict(zip(names, weights.tolist(), strict=True)), transitions.tolist()
    )


def pair_marginals(potentials: np.ndarray, initial_labels: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of each label pair at each item using forward-backward.

    Args:
        potentials: Log-potentials indexed by chain, item, previous label and label.
        initial_labels: The label preceding each chain's first item.
    """
    n_chains, length = potentials.shape[:2]
    log_alpha, log_beta = np.zeros((2, n_chains, length + 1, 2))
    log_alpha[np.arange(n_chains), 0, 1 - initial_labels] = -np.inf
    for t in range(length):
        forward_scores = log_alpha[:, t, :, None] + potentials[:, t]
        log_alpha[:, t + 1] = np.logaddexp(forward_scores[:, 0], forward_scores[:, 1])
    for t in reversed(range(length)):
        backward_scores = potentials[:, t] + log_beta[:, t + 1, None, :]
        log_beta[:, t] = np.logaddexp(backward_scores[..., 0], backward_scores[..., 1])
    log_z = np.logaddexp(log_alpha[:, -1, 0], log_alpha[:, -1, 1])[:, None, None, None]
    return np.exp(
        log_alpha[:, :-1, :, None] + potentials + log_beta[:, 1:, None, :] - log_z
    )
