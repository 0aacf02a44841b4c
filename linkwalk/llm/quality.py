"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

Labels apply to whole documents, but low quality may come from only a few passages. The model
encodes each passage, learns attention weights over the passages, and classifies their weighted mean.
A passage is encoded from the learned embeddings of its hashed words and from surface features.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches, training
from linkwalk.llm.columns import with_struct_fields
from linkwalk.llm.training import (
    Adam,
    Parameters,
    SampleLimit,
    init_weight_matrix,
    sigmoid,
)
from linkwalk.runtime.lineage import discard

_CHARACTER_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *" \n",
    *string.punctuation,
]
_N_KINDS = len(_CHARACTER_KINDS) + 1
_KIND_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHARACTER_KINDS, 1) if chr(byte) in chars), 0
        )
        for byte in range(256)
    ]
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_LONG_WORD_LENGTH = 12
_MAX_NGRAM_SIZE = 4
_N_FEATURES = _N_KINDS + _LONG_WORD_LENGTH + _MAX_NGRAM_SIZE + 2

_WORD_BITS = 13
_EMBEDDING = 4
_HIDDEN = 32
_ATTENTION = 16
_STEPS, _BAGS_PER_STEP = 1000, 64
_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_EMBEDDING_DECAY = 1e-4


class Bags(NamedTuple):
    """A batch of texts, each represented as a bag of passages.

    Attributes:
        features: The feature matrix, with one row per passage.
        sizes: The number of passages in each text.
        words: The word hashes, flattened in passage order.
        n_words: The number of words in each passage.
    """

    features: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder, gated attention and a classifier, with feature standardization statistics."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    parameters: Parameters

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        bags = extract_passage_features(texts, self.passage_words)
        scaled = bags._replace(features=(bags.features - self.centre) / self.spread)
        scores, attention, _ = forward(self.parameters, scaled)
        weights = pa.ListArray.from_arrays(
            batches.counts_to_offsets(bags.sizes), attention.astype(np.float32)
        )
        return batches.record(score=scores, attention=weights)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 40,
    limit: SampleLimit = SampleLimit(),
    seed: int = 0,
    noise_fraction: float = 0.1,
) -> QualityModel:
    """Train on a sample of whole documents labelled by ``labels.quality``, bounded by ``limit``.

    Labels with a null id or value are ignored, and conflicting labels resolve to good. If no
    document is labelled, the model scores every text 0.5.

    Args:
        noise_fraction: The fraction of examples turned into synthetic negatives by randomizing their words.
            This teaches the model to reject gibberish that has the surface features of prose.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be positive")
    text_index = training.build_text_index(docs, seed, "doc_id")
    labelled = training.join_text_labels(
        text_index, training.aggregate_labels(labels, "quality")
    )
    sample = training.fetch_texts(docs, training.sample_within_limit(labelled, limit))
    discard(text_index, labelled)

    def encode(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts, passage_words)
        bag_offsets = batches.counts_to_offsets(bags.sizes)
        return batches.record(
            features=pa.ListArray.from_arrays(
                bag_offsets * _N_FEATURES, bags.features.ravel()
            ),
            words=pa.ListArray.from_arrays(
                batches.counts_to_offsets(bags.n_words)[bag_offsets], bags.words
            ),
            n_words=pa.ListArray.from_arrays(bag_offsets, bags.n_words),
        )

    encoded = batches.map_texts(
        encode, "features array<float>, words array<smallint>, n_words array<long>"
    )
    table = (
        sample.select("draw", "label", encoded.alias("bag")).toArrow().sort_by("draw")
    )
    rng = np.random.default_rng(seed)
    if not len(table):
        initial_weights = initial_parameters(rng, _N_FEATURES)
        return QualityModel(
            passage_words, np.zeros(_N_FEATURES), np.ones(_N_FEATURES), initial_weights
        )
    bag_fields = table["bag"].combine_chunks().flatten()
    features, words, n_words = (field.flatten().to_numpy() for field in bag_fields)
    bags = Bags(
        features.reshape(-1, _N_FEATURES),
        bag_fields[-1].value_lengths().to_numpy(),
        words,
        n_words,
    )
    return QualityModel(
        passage_words, *_fit(bags, table["label"].to_numpy(), noise_fraction, rng)
    )


def _fit(
    bags: Bags, targets: np.ndarray, noise_fraction: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, Parameters]:
    """Train with mini-batch Adam and return the feature means, feature scales and model weights."""
    parameters = initial_parameters(rng, _N_FEATURES)
    bag_offsets = batches.counts_to_offsets(bags.sizes)
    passage_offsets = batches.counts_to_offsets(bags.n_words)
    mean = bags.features.mean(axis=0, dtype=np.float64)
    scale = bags.features.std(axis=0) + 0.05
    decays = dict.fromkeys(parameters, _WEIGHT_DECAY) | {"embedding": _EMBEDDING_DECAY}
    optimiser = Adam(parameters)
    for step in range(_STEPS):
        bag_ids = rng.integers(len(targets), size=_BAGS_PER_STEP)
        sizes = bags.sizes[bag_ids]
        is_noise = rng.random(len(bag_ids)) < noise_fraction
        passage_ids = batches.concat_ranges(bag_offsets[bag_ids], sizes)
        n_words = bags.n_words[passage_ids]
        words = bags.words[batches.concat_ranges(passage_offsets[passage_ids], n_words)]
        noise_mask = is_noise.repeat(sizes).repeat(n_words)
        words[noise_mask] = rng.integers(1 << _WORD_BITS, size=noise_mask.sum())
        minibatch = Bags(
            (bags.features[passage_ids] - mean) / scale, sizes, words, n_words
        )
        gradients = forward(parameters, minibatch)[2](targets[bag_ids] * ~is_noise)
        regularized = {
            name: gradient + decays[name] * parameters[name]
            for name, gradient in gradients.items()
        }
        optimiser.step(regularized, _RATE * (1 - step / _STEPS))
    return mean, scale, parameters


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), per-passage ``attention`` and ``predicted`` (1 if ``score >= threshold``).

    All passages contribute to the score. A null or empty text is treated as one empty passage. No
    shuffle is needed, but each text must fit in one task, at about 50 bytes of memory per input byte.
    """
    scored = with_struct_fields(
        docs, batches.map_texts(model.judge, "score double, attention array<float>")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def initial_parameters(rng: np.random.Generator, n_features: int) -> Parameters:
    """Return random initial weights with a zeroed classifier, so every document scores 0.5."""
    return {
        "embedding": np.zeros((_EMBEDDING, 1 << _WORD_BITS), np.float32),
        "encoder": init_weight_matrix(rng, n_features + _EMBEDDING, _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": init_weight_matrix(rng, _HIDDEN, _ATTENTION),
        "gate": init_weight_matrix(rng, _HIDDEN, _ATTENTION),
        "attention": init_weight_matrix(rng, _ATTENTION),
        "classifier": np.zeros(_HIDDEN),
        "classifier_bias": np.zeros(1),
    }


def forward(
    weights: Parameters, bags: Bags
) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], Parameters]]:
    """Run the forward pass on bags of consecutive passages.

    Returns:
        The bag scores, the passage attention weights, and a backward function that takes the bag
        labels and returns the gradients of the mean cross-entropy loss.
    """
    bag_starts = batches.counts_to_offsets(bags.sizes)[:-1]
    bag_ids = batches.counts_to_group_ids(bags.sizes)
    words = bags.words.astype(np.intp)
    has_words = bags.n_words > 0
    scale = 1 / np.sqrt(np.maximum(bags.n_words, 1))
    embedded = np.zeros((_EMBEDDING, len(has_words)))
    passage_starts = batches.counts_to_offsets(bags.n_words)[:-1][has_words]
    embedded[:, has_words] = np.add.reduceat(
        weights["embedding"].take(words, axis=1), passage_starts, axis=1
    )
    inputs = np.column_stack([bags.features, (embedded * scale).T])
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])

    def backward(labels: np.ndarray) -> Parameters:
        d_logits = (scores - labels) / len(scores)
        d_passage_logits = attention * d_logits[bag_ids]
        d_attn_logits = d_passage_logits * (
            (encoded - pooled[bag_ids]) @ weights["classifier"]
        )
        d_gated = d_attn_logits[:, None] * weights["attention"]
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = (
            d_encoded + d_passage_logits[:, None] * weights["classifier"]
        ) * (1 - encoded**2)
        d_embedded = (weights["encoder"][-_EMBEDDING:] @ d_preactivation.T) * scale
        d_embedding = [
            np.bincount(words, row.repeat(bags.n_words), 1 << _WORD_BITS)
            for row in d_embedded
        ]
        return {
            "embedding": np.array(d_embedding, weights["embedding"].dtype),
            "encoder": inputs.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "classifier": d_logits @ pooled,
            "classifier_bias": d_logits.sum(keepdims=True),
        }

    return scores, attention, backward


def extract_passage_features(texts: pa.Array, passage_words: int) -> Bags:
    """Split texts into passages of about ``passage_words`` words and compute their features.

    The features are the character class and word length distributions, the fractions of word n-grams
    seen earlier in the same text, and the passage's length and position in the text.
    """
    words = batches.split_words(texts)
    sizes = np.maximum(1, (words.counts + passage_words // 2) // passage_words)
    bag_offsets = batches.counts_to_offsets(sizes)
    positions = np.arange(len(words.owners)) - words.offsets[words.owners]
    passage_ids = bag_offsets[words.owners] + np.minimum(
        positions // passage_words, sizes[words.owners] - 1
    )
    n_passages = bag_offsets[-1]
    n_words = np.bincount(passage_ids, minlength=n_passages)

    data, text_starts = batches.raw_bytes(texts)
    after_space = np.concatenate([[True], _IS_SPACE[data]])
    is_non_space = ~after_space[1:]
    after_space[text_starts] = True
    word_starts = np.append(np.flatnonzero(is_non_space & after_space[:-1]), len(data))
    bounds = word_starts[batches.counts_to_offsets(n_words)]
    bounds[bag_offsets] = text_starts
    char_freqs = _category_fractions(
        batches.counts_to_group_ids(np.diff(bounds)),
        _KIND_OF_BYTE[data],
        n_passages,
        _N_KINDS,
    )

    word_lengths = np.minimum(
        np.diff(batches.raw_bytes(words.values)[1]), _LONG_WORD_LENGTH
    )
    length_freqs = _category_fractions(
        passage_ids, word_lengths - 1, n_passages, _LONG_WORD_LENGTH
    )
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    repeat_masks = _flag_repeated_ngrams(word_ids, words.owners, positions)
    repeat_rates = [
        np.bincount(passage_ids, mask, n_passages) / np.maximum(n_words, 1)
        for mask in repeat_masks
    ]
    log_position = (
        np.log1p(np.arange(n_passages) - np.repeat(bag_offsets[:-1], sizes)) / 4
    )
    features = np.column_stack(
        [char_freqs, length_freqs, *repeat_rates, n_words / passage_words, log_position]
    )
    hashes = (
        batches.hash_strings(encoded.dictionary) >> np.uint64(64 - _WORD_BITS)
    ).astype(np.int16)
    return Bags(np.sqrt(features, dtype=np.float32), sizes, hashes[word_ids], n_words)


def _category_fractions(
    group_ids: np.ndarray, categories: np.ndarray, n_groups: int, n_categories: int
) -> np.ndarray:
    counts = np.bincount(
        group_ids * n_categories + categories, minlength=n_groups * n_categories
    ).reshape(-1, n_categories)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _flag_repeated_ngrams(
    word_ids: np.ndarray, text_ids: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return one mask per n-gram size, flagging words that end an n-gram seen earlier in the same text."""
    ngram_ids, repeat_masks = text_ids, []
    for lag in range(_MAX_NGRAM_SIZE):
        lagged_ids = np.where(positions >= lag, np.roll(word_ids, lag) + 1, 0)
        ngram_ids = (
            pa.array(ngram_ids.astype(np.int64) << 32 | lagged_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Ids are assigned in order of first appearance, so only a new n-gram raises the running maximum.
        repeat_masks.append(np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) == 0)
    return repeat_masks
