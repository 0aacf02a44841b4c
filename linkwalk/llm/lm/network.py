"""A single causal self-attention layer (Vaswani et al., 2017) in NumPy, with backpropagation.

The input is a batch of overlapping windows of token ids. The leading positions of a window only
provide context; each of the last ``stride`` positions predicts the class of the next token.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkwalk.llm import batches
from linkwalk.llm.training import Parameters, init_weight_matrix

#: Added where a sum or a probability could underflow to 0.
EPSILON = 1e-35
#: Number of float32 values (ULPs) between x and e * x. Weights are scaled to produce logits in these units.
STEPS_PER_NAT = 2**23 / math.log(2)
_BITS_OF_ONE = 127.0 * 2**23


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. With the defaults, training takes well under a microsecond per token.

    Attributes:
        n_tokens: Size of the embedding table. All rarer tokens share the last embedding.
        n_classes: Number of token classes the network predicts.
        width: Embedding dimension.
        hidden: Number of units in the feed-forward layer.
        window: Number of positions in the attention window.
        stride: Offset between consecutive windows.
    """

    n_tokens: int = 2048
    n_classes: int = 16
    width: int = 8
    hidden: int = 16
    window: int = 24
    stride: int = 16

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.stride > self.window or self.width % 2:
            raise ValueError(
                "sizes must be positive, the width even and the stride within the window"
            )

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative distance from each key position to each query position; negative for future keys."""
        return (
            np.arange(self.window - self.stride, self.window)
            - np.arange(self.window)[:, None]
        )

    def initial_parameters(self, rng: np.random.Generator) -> Parameters:
        return {
            "embedding": rng.normal(0, 0.3, (self.n_tokens, self.width)).astype(
                np.float32
            ),
            "query": init_weight_matrix(rng, self.width, self.width),
            "distance": -np.log1p(np.arange(self.window, dtype=np.float32)),
            "hidden": init_weight_matrix(rng, 2 * self.width, self.hidden).T,
            "hidden_bias": np.full((self.hidden, 1), 0.5, np.float32),
            "output": init_weight_matrix(rng, self.hidden, self.n_classes).T,
        }

    def windows(
        self, inputs: np.ndarray, lengths: np.ndarray, pad_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split concatenated texts into sliding windows that never cross a text boundary.

        Returns:
            The windows, padded with ``pad_id``, and each input token's index among their
            prediction positions. Every token maps to exactly one such position.
        """
        context_len = self.window - self.stride
        offsets = batches.counts_to_offsets(
            -(-(lengths + context_len) // self.stride) * self.stride
        )
        positions = batches.concat_ranges(offsets[:-1], lengths)
        padded = np.full(context_len + offsets[-1], pad_id, inputs.dtype)
        padded[context_len:][positions] = inputs
        return sliding_window_view(padded, self.window)[:: self.stride], positions


def fast_exp(steps: np.ndarray, bias: np.ndarray | float) -> np.ndarray:
    """Approximate ``exp(steps / STEPS_PER_NAT + bias)`` within 6% via float bit manipulation (Schraudolph, 1999).

    Softmax normalizes by the sum of the same approximations, so its output still sums to 1. A bias
    of ``-inf`` gives exactly 0. ``steps`` is modified in place.
    """
    steps += bias * STEPS_PER_NAT + _BITS_OF_ONE
    flat = steps.clip(0, 1.75 * _BITS_OF_ONE, out=steps).reshape(-1)
    np.copyto(flat.view(np.int32), flat, casting="unsafe")
    return steps


def forward(
    arch: Architecture,
    weights: Parameters,
    windows: np.ndarray,
    exp: Callable = fast_exp,
) -> tuple[np.ndarray, Callable[[np.ndarray], Parameters]]:
    """Run the forward pass on a batch of windows.

    With a single head, the key projection is absorbed into ``query`` and the value projection into
    ``hidden``. Activations have one column per prediction position to keep NumPy's inner loops long.

    Returns:
        The class probabilities, and a backward function that takes the class labels (-1 to ignore a
        position) and returns the gradients of the mean cross-entropy loss.
    """

    def split_by_window(columns: np.ndarray) -> np.ndarray:
        return columns.reshape(len(columns), len(windows), arch.stride).swapaxes(0, 1)

    def batched_matmul(
        matrices: np.ndarray, columns: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        out = (
            np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
            if out is None
            else out
        )
        np.matmul(matrices, split_by_window(columns), out=split_by_window(out))
        return out

    keys = weights["embedding"].take(windows, axis=0)
    features = np.empty((2 * arch.width, len(windows) * arch.stride), keys.dtype)
    embeddings = features[: arch.width]
    attn_output = features[arch.width :]
    embeddings[:] = keys[:, -arch.stride :].reshape(-1, arch.width).T
    queries = (weights["query"] * STEPS_PER_NAT) @ embeddings
    causal_mask = arch.distances >= 0
    bias = np.where(causal_mask, weights["distance"][arch.distances], -np.inf)
    scores = batched_matmul(keys, queries).reshape(arch.window, -1, arch.stride)
    attention = exp(scores, bias[:, None]).reshape(arch.window, -1)
    # Apply the softmax normalization to the attention output, which has fewer rows than the attention weights.
    scale = _inverse_totals(attention)
    np.multiply(
        batched_matmul(keys.mT, attention, out=attn_output), scale, out=attn_output
    )
    hidden = weights["hidden"] @ features
    hidden += weights["hidden_bias"]
    np.clip(hidden, 0, np.inf, out=hidden)
    probabilities = exp((weights["output"] * STEPS_PER_NAT) @ hidden, 0.0)
    probabilities *= _inverse_totals(probabilities)

    def backward(labels: np.ndarray) -> Parameters:
        loss_weights = ((labels >= 0) / len(labels)).astype(keys.dtype)
        d_logits = probabilities * loss_weights
        d_logits.ravel()[flat_class_indices(labels)] -= loss_weights
        d_hidden = weights["output"].T @ d_logits
        d_hidden *= hidden > 0
        d_embeddings, d_attn_output = (weights["hidden"].T @ d_hidden).reshape(
            2, arch.width, -1
        )
        d_attn_output *= scale
        d_scores = batched_matmul(keys, d_attn_output)
        d_scores -= (d_attn_output * attn_output).sum(axis=0)
        d_scores *= attention
        d_queries = batched_matmul(keys.mT, d_scores)
        d_embeddings += weights["query"].T @ d_queries
        d_keys = split_by_window(attention) @ split_by_window(d_attn_output).mT
        d_keys += (
            split_by_window(d_scores)
            @ split_by_window(queries * (1 / STEPS_PER_NAT)).mT
        )
        d_keys[:, -arch.stride :] += d_embeddings.T.copy().reshape(
            len(windows), arch.stride, -1
        )
        d_bias = np.ones(len(windows), keys.dtype) @ d_scores.reshape(
            arch.window, -1, arch.stride
        )
        return {
            "embedding": _scatter_add_rows(
                d_keys.reshape(-1, arch.width), windows.ravel(), arch.n_tokens
            ),
            "query": d_queries @ embeddings.T,
            "distance": np.bincount(
                arch.distances[causal_mask], d_bias[causal_mask], arch.window
            ),
            "hidden": d_hidden @ features.T,
            "hidden_bias": d_hidden.sum(axis=1, keepdims=True),
            "output": d_logits @ hidden.T,
        }

    return probabilities, backward


def flat_class_indices(labels: np.ndarray) -> np.ndarray:
    """Return the index of each position's class in the flattened probability matrix."""
    return labels * len(labels) + np.arange(len(labels))


def _inverse_totals(columns: np.ndarray) -> np.ndarray:
    return 1 / (columns.sum(axis=0) + EPSILON)


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Sum rows by output index. Viewing column pairs as complex numbers halves the scatter operations."""
    pairs = rows.view(np.result_type(rows, np.complex64))
    indices = indices.astype(np.intp)
    totals = np.zeros((pairs.shape[1], n_output_rows), pairs.dtype)
    for total, column in zip(totals, pairs.T, strict=True):
        np.add.at(total, indices, column)
    return np.ascontiguousarray(totals.T).view(rows.dtype)
