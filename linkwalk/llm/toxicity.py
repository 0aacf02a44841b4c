"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation confirms some toxic texts but provides no reliable labels for the rest. The classifier is
therefore trained on those positives and on unlabelled text, which also contains toxic documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches, training
from linkwalk.llm.training import Adam, SampleLimit, sigmoid
from linkwalk.runtime.lineage import discard, materialize

_STEM_BYTES = np.arange(3, 9)
_NO_STEM = 0
# Term frequencies are per this many words. Half this value is added to each length to smooth short texts.
_RATE_WORDS = 200
# Penalty slope at 0, in standard errors of the initial gradient, and the weight at which it halves.
_PENALTY, _SMALL_WEIGHT = 1.5, 0.003
_STEPS, _RATE = 400, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the term frequencies of selected words and stems, identified by their hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        row_indices, col_indices, rates, _ = _feature_rates(texts, self.features)
        margins = self.bias + np.bincount(
            row_indices, self.weights[col_indices] * rates, len(texts)
        )
        return pa.array(sigmoid(margins))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    limit: SampleLimit = SampleLimit(),
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier with ``labels.toxic`` marking the positives and all documents as unlabelled data.

    No text is used as a negative example. Labels with a null id or value are ignored, and an id with
    conflicting labels is treated as toxic. With no confirmed positives, the model predicts nothing as toxic.
    Texts are deduplicated for both samples and the prior; a text is toxic if any duplicate is confirmed.
    The number of word and stem features is unbounded; regularisation keeps uninformative weights at 0.

    Args:
        prior: Fraction of distinct texts that are toxic. Estimated from the labels by default.
        limit: Size limit for each of the two samples.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    text_index = training.build_text_index(docs, seed, "doc_id")
    texts = training.join_text_labels(
        text_index, training.aggregate_labels(labels, "toxic"), "left"
    )
    is_confirmed = F.col("label").eqNullSafe(1)
    n_toxic, n_labelled, n_texts = texts.agg(
        F.count_if(is_confirmed), F.count("label"), F.count("*")
    ).first()
    positives = training.sample_within_limit(texts.where(is_confirmed), limit)
    unconfirmed = training.sample_within_limit(texts.where(~is_confirmed), limit)
    discard(text_index, texts)
    if not len(positives):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    prior = prior or _estimate_prior(
        n_toxic, n_labelled, n_texts, len(positives) + len(unconfirmed)
    )
    # The fraction of confirmed texts is known exactly, so weight the positives to represent that
    # fraction of the unlabelled data and the unconfirmed sample to represent the remainder.
    sample_sizes = [len(positives), len(unconfirmed)]
    confirmed_fraction = n_toxic / n_texts
    positive_weights = np.repeat([1 / sample_sizes[0], 0], sample_sizes)
    unlabelled_weights = np.repeat(
        [
            confirmed_fraction / sample_sizes[0],
            (1 - confirmed_fraction) / max(sample_sizes[1], 1),
        ],
        sample_sizes,
    )
    initial_gradients = risk_gradients(
        np.full(sum(sample_sizes), _log_odds(prior)),
        positive_weights,
        unlabelled_weights,
        prior,
    )

    row_hashes = np.concatenate([positives["row"], unconfirmed["row"]])
    sample = pa.table(
        {
            "row": row_hashes,
            "number": np.arange(len(row_hashes)),
            "slope": initial_gradients,
        }
    )
    examples = materialize(training.fetch_texts(docs, sample))
    features, penalties = _select_features(examples)

    def encode(texts: pa.Array) -> pa.Array:
        row_indices, col_indices, rates, _ = _feature_rates(texts, features)
        return batches.lists_by_group(
            row_indices, batches.record(column=col_indices, rate=rates), len(texts)
        )

    vector = batches.map_texts(
        encode, "array<struct<column: bigint, rate: double>>"
    ).alias("vector")
    vectors = (
        examples.select("number", vector)
        .toArrow()
        .sort_by("number")["vector"]
        .combine_chunks()
    )
    discard(examples)
    weights, bias = minimise_risk(
        vectors, positive_weights, unlabelled_weights, prior, penalties
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts score the same as a text with no model features. No shuffle is needed. Each
    text is loaded in full by one task, using about 30 bytes of memory per input byte.
    """
    scored = docs.withColumn("score", batches.map_texts(model.probabilities, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def risk_gradients(
    margins: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Compute the gradient of the non-negative risk (sigmoid loss) with respect to each example's margin.

    The negative-class risk is the risk on unlabelled data minus ``prior`` times that on positives. An
    estimate below zero indicates overfitting, in which case the gradient corrects only that term.

    Args:
        positive_weights: Each example's weight in the positive sample.
        unlabelled_weights: Each example's weight in the unlabelled sample.
    """
    probabilities = sigmoid(margins)
    sigmoid_gradients = probabilities * (1 - probabilities)
    negative_weights = unlabelled_weights - prior * positive_weights
    if negative_weights @ probabilities < 0:
        return -negative_weights * sigmoid_gradients
    return (negative_weights - prior * positive_weights) * sigmoid_gradients


def minimise_risk(
    vectors: pa.ListArray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to sparse vectors of ``column`` and ``rate`` entries.

    The weight penalty is logarithmic: its slope at 0 is ``penalties``, and it barely shrinks large weights.
    """
    col_indices, rates = (field.to_numpy() for field in vectors.flatten().flatten())
    row_indices = batches.counts_to_group_ids(vectors.value_lengths().to_numpy())
    weights = np.zeros(len(penalties))
    bias = np.array([_log_odds(prior)])
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(_STEPS):
        margins = bias + np.bincount(
            row_indices, weights[col_indices] * rates, len(vectors)
        )
        margin_gradients = risk_gradients(
            margins, positive_weights, unlabelled_weights, prior
        )
        weight_gradients = penalties / (1 + weights / _SMALL_WEIGHT)
        weight_gradients += np.bincount(
            col_indices, margin_gradients[row_indices] * rates, len(weights)
        )
        optimiser.step(
            {"weights": weight_gradients, "bias": margin_gradients.sum(keepdims=True)},
            _RATE * (1 - step / _STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose negated initial gradient exceeds their penalty, and those penalties.

    The gradient is aggregated in Spark for every sampled word and stem. All other weights stay at 0.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, col_indices, rates, features = _feature_rates(batch["text"])
        gradient_terms = batch["slope"].to_numpy()[row_indices] * rates
        sums = (
            np.bincount(col_indices, gradient_terms**power, len(features)).astype(float)
            for power in (1, 2)
        )
        return pa.record_batch([features, *sums], ["feature", "gradient", "square"])

    partial_sums = batches.map_chunks(
        examples,
        "text",
        compute_partial_sums,
        "feature long, gradient double, square double",
    )
    penalty = (_PENALTY * F.sqrt(F.sum("square"))).cast("float").alias("penalty")
    totals = partial_sums.groupBy("feature").agg(
        F.sum("gradient").alias("gradient"), penalty
    )
    selected = (
        totals.where(F.col("gradient") < -F.col("penalty")).toArrow().sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["penalty"].to_numpy()


def _estimate_prior(
    n_toxic: int, n_labelled: int, n_texts: int, n_sampled: int
) -> float:
    """Estimate the prior as the toxic fraction of labelled texts plus a margin for sampling error.

    The margin is added because underestimating the prior causes overfitting. If all labels are positive,
    that fraction is uninformative, so the confirmed fraction of all texts is used as a lower bound.
    """
    if n_toxic == n_labelled:
        n_labelled = max(n_texts, n_toxic + 1)
    toxic_fraction = n_toxic / n_labelled
    margin = 2 * math.sqrt(
        toxic_fraction * (1 - toxic_fraction) * (1 / n_labelled + 1 / n_sampled)
    )
    return max(
        toxic_fraction, min(toxic_fraction + margin, 1.25 * toxic_fraction, 0.45)
    )


def _feature_rates(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Build a sparse matrix of log-scaled term frequencies, with one row per text.

    Returns the row indices, column indices, values and each column's feature hash. By default,
    every feature found in the texts is included.
    """
    words = batches.split_words(pc.utf8_lower(texts), batches.ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    hashes = _hash_stems(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    if features is None:
        features = pc.unique(hashes[hashes != _NO_STEM]).to_numpy()
    cols_by_word = batches.vocabulary_indices(
        pa.array(hashes.ravel()), pa.array(features)
    ).reshape(hashes.shape)
    has_feature = (cols_by_word >= 0).any(axis=1)[word_ids]
    matched_cols = cols_by_word[word_ids[has_feature]]
    packed_indices, counts = np.unique(
        (words.owners[has_feature, None] << 32 | matched_cols)[matched_cols >= 0],
        return_counts=True,
    )
    row_indices = packed_indices >> 32
    col_indices = packed_indices & 0xFFFFFFFF
    rates = np.log1p(
        counts * _RATE_WORDS / (words.counts[row_indices] + _RATE_WORDS / 2)
    )
    return row_indices, col_indices, rates, features


def _hash_stems(words: pa.Array) -> np.ndarray:
    """Return one row per word: the hashes of its stems (proper prefixes), then the full word's hash."""
    data, offsets = batches.raw_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    byte_positions = np.arange(len(data)) - np.repeat(starts, lengths)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(batches.hash_integers(byte_positions << 8 | data)),
        ]
    )
    word_hashes = ~(prefix_sums[offsets[1:]] - prefix_sums[starts])
    stem_hashes = (
        prefix_sums.take(starts[:, None] + _STEM_BYTES, mode="clip")
        - prefix_sums[starts, None]
    )
    return np.column_stack(
        [np.where(_STEM_BYTES < lengths[:, None], stem_hashes, _NO_STEM), word_hashes]
    ).view(np.int64)
