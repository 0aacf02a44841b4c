"""Train the self-attention model on the full output of ``encode_corpus``, and score encoded texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import with_struct_fields
from linkwalk.llm.lm.classes import END, TokenClasses, fit_classes
from linkwalk.llm.lm.network import EPSILON, Architecture, flat_class_indices, forward
from linkwalk.llm.lm.subwords import SubwordVocabulary, unpack
from linkwalk.llm.training import Adam, Parameters
from linkwalk.operators.skew import skew_aware_join
from linkwalk.runtime.lineage import materialize

# Target bytes of packed subwords per training group, and the number of mini-batches per group.
_GROUP_BYTES, _STEPS_PER_GROUP = 2 << 20, 160
_GROUPS_PER_TASK = 8
# Weights are averaged in fixed point at this resolution, so the result is independent of summation order.
_WEIGHT_UNIT = 2.0**-24
# An odd batch size avoids CPU cache conflicts between the rows of an activation matrix.
_SCORING_BATCH_SIZE = 385
_LEARNING_RATE = 0.03
_STEPS_TO_HALVE_RATE = 300


@dataclass(frozen=True)
class AttentionModel:
    """P(token | context) = P(class | context window) x P(token | class, previous token).

    Attributes:
        gains: Score adjustments from ``fit_classes`` for bigrams with a rare token. Not broadcast to tasks.
    """

    shape: Architecture
    classes: TokenClasses
    parameters: Parameters
    gains: DataFrame | None = None

    def token_log_probabilities(
        self, packed: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's natural log-probability and the token count per text, end tokens included.

        Bigrams with a rare token are treated as unseen here; ``score_texts`` adds their ``gains``.
        """
        ids, lengths = unpack(packed, self.classes.end_id)
        return self._log_probabilities(ids, lengths), lengths

    def _log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ranks = self.classes.number_of_id.take(ids)
        windows, targets, positions = _build_examples(self, ranks, lengths)
        target_probs = np.empty(targets.shape, np.float32)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            probabilities, _ = forward(self.shape, self.parameters, windows[batch])
            target_probs[batch].ravel()[:] = (
                probabilities.take(flat_class_indices(targets[batch].ravel())) + EPSILON
            )
        return np.log(target_probs.take(positions)) + self.classes.log_shares(
            ids, ranks
        )

    def score(self, packed: pa.Array) -> pa.Array:
        ids, lengths = unpack(packed, self.classes.end_id)
        log_probs = self._log_probabilities(ids, lengths)
        rare_pairs = self.classes.rare_pairs(ids, lengths)
        totals = np.add.reduceat(
            log_probs, batches.counts_to_offsets(lengths)[:-1], dtype=np.float64
        )
        return batches.record(
            n_subwords=lengths, score=totals / np.log(10), rare_pairs=rare_pairs
        )


def train_attention_model(
    encoded: DataFrame,
    vocabulary: SubwordVocabulary,
    architecture: Architecture = Architecture(),
    phase_ratios: Sequence[float] = (1, 3, 12, 16, 16, 16),
    seed: int = 0,
) -> AttentionModel:
    """Train for one epoch over all tokens, using local gradient descent with model averaging.

    Each row's hash determines its phase, its group and its order within the group. In each phase, all
    groups start from the same weights and train on their own texts, then Spark averages the results,
    weighted by token count. The short early phases move the groups into the same loss basin, where
    averaging works well. The weights do not depend on the input partitioning. Empty input leaves the
    model untrained, but its scores are still finite.

    Args:
        phase_ratios: The relative proportion of texts used in each phase.
    """
    classes, gains = fit_classes(
        encoded, vocabulary.end, architecture.n_tokens, architecture.n_classes
    )
    architecture = replace(
        architecture, n_tokens=len(classes.class_of), n_classes=classes.n_classes
    )
    model = AttentionModel(
        architecture,
        classes,
        architecture.initial_parameters(np.random.default_rng(seed)),
    )
    # Training needs the class assignments but not the much larger within-class probability tables.
    train_classes = replace(
        classes, log_share=classes.log_share[:0], log_total=classes.log_total[:0]
    )
    hashed = encoded.select(
        F.xxhash64(F.lit(seed), "doc_id", "subwords").alias("draw"), "subwords"
    )
    (n_bytes,) = hashed.agg(
        F.sum(F.octet_length("subwords") + 2 * architecture.window)
    ).first()
    split_key = F.shiftrightunsigned("draw", 44) / (1 << 20) * sum(phase_ratios)
    for phase, (low, high) in enumerate(pairwise([0, *accumulate(phase_ratios)])):
        texts = hashed.where((split_key >= low) & (split_key < high))
        n_groups = max(
            1,
            math.ceil((n_bytes or 0) * (high - low) / sum(phase_ratios) / _GROUP_BYTES),
        )
        model_bc = batches.broadcast_model(
            encoded.sparkSession, replace(model, classes=train_classes)
        )
        model = replace(
            model,
            parameters=_train_and_average(texts, n_groups, model_bc, phase)
            or model.parameters,
        )
        model_bc.destroy()
    return replace(model, gains=gains)


def score_texts(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and ``n_subwords``, end token included.

    Windows overlap, and each token is scored once, in the window that gives it the most context.
    A null or empty text is scored as a single end token. Bigrams with a rare token are joined to
    ``model.gains``, which can be arbitrarily large. Each text is loaded fully in one task, using
    about 50 bytes of memory per subword.
    """
    model_bc = batches.broadcast_model(encoded.sparkSession, replace(model, gains=None))
    schema = "n_subwords bigint, score double, rare_pairs array<bigint>"
    scores = batches.map_texts(
        lambda packed: model_bc.value.score(packed), schema, F.col("subwords")
    )
    scored = materialize(
        with_struct_fields(encoded.select("row_key", "subwords"), scores).drop(
            "subwords"
        )
    )
    model_bc.destroy()

    rare_pairs = scored.select("row_key", F.explode("rare_pairs").alias("pair"))
    gains = skew_aware_join(rare_pairs, model.gains, ["pair"]).select(
        "row_key", F.col("gain").alias("score")
    )
    partial_scores = scored.drop("rare_pairs").unionByName(
        gains, allowMissingColumns=True
    )
    totals = partial_scores.groupBy("row_key").agg(
        *(F.sum(name).alias(name) for name in ("n_subwords", "score"))
    )
    return encoded.drop("n_subwords", "score").join(totals, "row_key", "left")


def _build_examples(
    model: AttentionModel, ranks: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return context windows, target classes (-1 for padding), and each token's position in the targets."""
    windows, positions = model.shape.windows(np.roll(ranks, 1), lengths, END)
    targets = np.full((len(windows), model.shape.stride), -1, np.int32)
    targets.ravel()[positions] = model.classes.class_of.take(ranks)
    return windows, targets, positions


def _train_local_model(
    model: AttentionModel, packed: pa.Array, phase: int
) -> tuple[Parameters, int]:
    """Train for one pass over a group's texts. Return the updated weights and the token count."""
    weights = {name: array.copy() for name, array in model.parameters.items()}
    ids, lengths = unpack(packed, model.classes.end_id)
    windows, targets, _ = _build_examples(
        model, model.classes.number_of_id.take(ids), lengths
    )
    optimiser = Adam(weights)
    order = np.random.default_rng(phase).permutation(len(windows))
    minibatches = np.array_split(order, _STEPS_PER_GROUP)
    for step, batch in enumerate(filter(len, minibatches), phase * _STEPS_PER_GROUP):
        _, backward = forward(model.shape, weights, windows[batch])
        optimiser.step(
            backward(targets[batch].ravel()),
            _LEARNING_RATE / (1 + step / _STEPS_TO_HALVE_RATE),
        )
    return weights, len(ids)


def _train_and_average(
    texts: DataFrame, n_groups: int, start: Broadcast, phase: int
) -> Parameters | None:
    def train_group(group: pa.Table) -> pa.Table:
        weights, n_tokens = _train_local_model(
            start.value, group.sort_by("draw")["subwords"].combine_chunks(), phase
        )
        values = np.concatenate([array.ravel() for array in weights.values()])
        quantised = (values / _WEIGHT_UNIT).astype(np.int64)
        token_counts = np.full(len(values), n_tokens)
        return pa.table(
            {
                "place": np.arange(len(quantised)),
                "amount": quantised * token_counts,
                "n_tokens": token_counts,
            }
        )

    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    grouped = texts.withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
    repartitioned = grouped.repartitionById(
        max(min(n_groups, n_cores), n_groups // _GROUPS_PER_TASK), "group"
    )
    results = repartitioned.groupBy("group").applyInArrow(
        train_group, "place bigint, amount bigint, n_tokens bigint"
    )
    mean = (
        F.sum(F.col("amount").cast("decimal(28, 0)")).cast("double")
        / F.sum("n_tokens")
        * _WEIGHT_UNIT
    )
    means = (
        results.groupBy("place")
        .agg(mean.cast("float").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    if not len(means):
        return None
    initial_params = start.value.parameters
    parts = np.split(
        means["value"].to_numpy(),
        np.cumsum([array.size for array in initial_params.values()]),
    )
    return {
        name: part.reshape(array.shape)
        for (name, array), part in zip(initial_params.items(), parts)
    }
