"""Test the unigram baseline against reference counts, and the attention language model's invariants."""

import math
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from linkwalk.llm import queries
from linkwalk.llm.lm import attention, encoding
from linkwalk.llm.lm.attention import score_texts, train_attention_model
from linkwalk.llm.lm.encoding import encode_corpus
from linkwalk.llm.lm.network import (
    STEPS_PER_NAT,
    Architecture,
    flat_class_indices,
    fast_exp,
    forward,
)
from linkwalk.llm.lm.subwords import SubwordVocabulary, pack
from linkwalk.llm.lm.unigram import count_words, score_words
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_gradients,
    in_fold,
    table,
    make_texts_df,
    tokenize,
)

SMALL_ARCHITECTURE = Architecture(
    n_tokens=9, n_classes=4, width=4, hidden=6, window=7, stride=4
)
COLOURS = "red green blue black".split()


def reference_baseline(train_texts):
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total() + len(counts) + 1

    def compute_metrics(text):
        freqs = [counts[token] for token in [*tokenize(text), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((n + 1) / total) for n in freqs),
        )

    return compute_metrics, counts.total()


def test_baseline_counts_all_training_words(spark, corpus, corpus_folder):
    compute_metrics, n_tokens = reference_baseline(
        row[1] for row in corpus["documents"] if not in_fold(row[0], 7, 2)
    )
    rows = collect_rows(queries.language_model_scores(spark, corpus_folder))
    expected = [
        (n, in_fold(n, 7, 2), *compute_metrics(text))
        for n, text, *_ in corpus["documents"]
    ]
    assert_rows([(*row[:4], row[5]) for row in rows], expected)
    assert all(row[4] == n_tokens and -math.inf < row[6] < 0 for row in rows)


def test_encoding_reuses_spark_session_without_changing_config(spark, monkeypatch):
    monkeypatch.setattr(
        encoding, "materialize", materialize_spy := Mock(wraps=encoding.materialize)
    )
    docs = spark.range(3).selectExpr("id AS doc_id", "'red green' AS text")
    original_conf = spark.conf.getAll
    assert encode_corpus(docs, SubwordVocabulary.load(), count_words(docs)).count() == 3
    assert (
        materialize_spy.call_args.args[0].sparkSession is spark
        and spark.conf.getAll == original_conf
    )


def test_rare_and_common_word_scores_match_reference_and_subwords_round_trip(
    spark, corpus
):
    rows = corpus["documents"][:60] + EDGE_CASE_DOCUMENTS
    vocabulary = SubwordVocabulary.load()
    counts = count_words(table(spark, "documents", rows[:50]))
    compute_metrics, _ = reference_baseline(row[1] for row in rows[:50])
    docs = table(spark, "documents", rows).selectExpr("*", "text AS original")
    scored = score_words(encode_corpus(docs, vocabulary, counts, n_common=20), counts)
    results = scored.select("original", "subwords", "n_tokens", "n_known", "base_score")
    for text, packed, *metrics in collect_rows(results):
        assert metrics == pytest.approx(compute_metrics(text))
        decoded = vocabulary.encoding.decode(np.frombuffer(packed, "<u2").tolist())
        assert decoded == "".join(f" {word}" for word in tokenize(text))


@pytest.fixture(scope="module")
def echo_model(spark):
    """Train on sentences such as "red or red .", where predicting the second colour requires attention."""
    rng = random.Random(0)
    vocabulary = SubwordVocabulary.load()
    docs = make_texts_df(
        spark,
        [
            " ".join(f"{c} or {c} ." for c in rng.choices(COLOURS, k=250))
            for _ in range(3000)
        ],
    )
    encoded = encode_corpus(docs, vocabulary, count_words(docs))
    return train_attention_model(
        encoded.where("doc_id >= 20"), vocabulary
    ), encoded.where("doc_id < 20")


def test_attention_learns_dependencies_beyond_bigrams(echo_model):
    model, held_out = echo_model
    for n_subwords, score in collect_rows(
        score_texts(held_out, model).select("n_subwords", "score")
    ):
        bits_per_sentence = -score / math.log10(2) / 250
        # The entropy is two bits per sentence; a bigram model needs six.
        assert n_subwords == 1001 and 1.9 < bits_per_sentence < 3


def test_next_token_probabilities_sum_to_one(echo_model):
    model, _ = echo_model
    context = SubwordVocabulary.load().encoding.encode(" red or")
    end_id = model.classes.end_id
    ids = np.column_stack(
        [np.tile(context, (end_id + 1, 1)), np.arange(end_id + 1)]
    ).astype("<u2")
    log_probs, _ = model.token_log_probabilities(
        pack(ids.ravel(), np.arange(0, ids.size + 1, 3))
    )
    assert np.exp(log_probs[2::4].astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_subwords_sharing_an_embedding_are_scored_by_bigram_counts(spark, as_if_large):
    vocabulary = SubwordVocabulary.load()
    prefix = "a b c d e f g " * 3
    suffixes = [
        "red green a blue b black",
        "green red a blue b black",
        "black green a blue b red",
    ]
    texts = [prefix + suffix for suffix in suffixes]
    docs = make_texts_df(spark, texts + texts[:1] * 30)
    encoded = encode_corpus(docs, vocabulary, count_words(docs))
    model = train_attention_model(
        encoded.where("doc_id >= 3"), vocabulary, SMALL_ARCHITECTURE
    )
    scores = dict(
        collect_rows(
            score_texts(encoded.where("doc_id < 3"), model).select("doc_id", "score")
        )
    )

    ids = [
        [vocabulary.end, *vocabulary.encoding.encode(f" {text}"), vocabulary.end]
        for text in texts
    ]
    # All three texts map to the same embedding indices, so only the bigram counts distinguish them.
    assert len({tuple(model.classes.number_of_id[seq]) for seq in ids}) == 1
    bigrams = Counter(list(pairwise(ids[0])) * 30)
    class_of = model.classes.class_of[model.classes.number_of_id]
    frequency = 30 * np.bincount(ids[0][1:]) + 0.01

    def within_class_prob(previous, token):
        prior = 20 * frequency[token] / frequency[class_of == class_of[token]].sum()
        total = sum(
            n
            for (a, b), n in bigrams.items()
            if a == previous and class_of[b] == class_of[token]
        )
        return (bigrams[previous, token] + prior) / (total + 20)

    expected = [
        sum(math.log10(within_class_prob(*bigram)) for bigram in pairwise(seq))
        for seq in ids
    ]
    for swapped in (1, 2):
        assert scores[0] - scores[swapped] > 1
        assert scores[0] - scores[swapped] == pytest.approx(
            expected[0] - expected[swapped], abs=1e-4
        )


def test_each_token_is_scored_once_with_context_from_same_document():
    lengths = np.array([1, 4, 5, 13, 2])
    inputs = np.arange(1, lengths.sum() + 1)
    windows, positions = SMALL_ARCHITECTURE.windows(inputs, lengths, 0)
    scored = windows[:, -SMALL_ARCHITECTURE.stride :].ravel()
    assert np.array_equal(scored[positions], inputs) and np.count_nonzero(
        scored
    ) == len(inputs)
    first_tokens = np.repeat(np.cumsum(lengths) - lengths + 1, lengths)
    for token, pos, first in zip(inputs, positions, first_tokens, strict=True):
        context = windows[pos // 4, : 4 + pos % 4]
        assert context.tolist() == [
            n if n >= first else 0 for n in range(token - len(context) + 1, token + 1)
        ]


def test_attention_is_causal():
    rng = np.random.default_rng(0)
    weights = SMALL_ARCHITECTURE.initial_parameters(rng)
    windows = rng.integers(0, 8, (1, 7))
    perturbed = np.where(np.arange(7) == 5, 8, windows)
    unchanged = np.isclose(
        forward(SMALL_ARCHITECTURE, weights, windows)[0],
        forward(SMALL_ARCHITECTURE, weights, perturbed)[0],
        rtol=0,
        atol=0,
    )
    assert unchanged.all(axis=0).tolist() == [True, True, False, False]


def test_network_gradients_match_numerical_gradients():
    rng = np.random.default_rng(1)
    weights = {
        name: array.astype(float)
        for name, array in SMALL_ARCHITECTURE.initial_parameters(rng).items()
    }
    windows = rng.integers(0, 9, (5, 7))
    classes = rng.integers(-1, 4, 20)

    def run_forward():
        return forward(
            SMALL_ARCHITECTURE,
            weights,
            windows,
            lambda steps, bias: np.exp(steps / STEPS_PER_NAT + bias),
        )

    def loss():
        return -(
            np.log(run_forward()[0].take(flat_class_indices(classes))) * (classes >= 0)
        ).mean()

    assert_gradients(loss, weights, run_forward()[1](classes))


def test_fast_exp_approximates_exp_and_returns_zero_when_masked():
    values = np.linspace(-40, 40, 1001, dtype=np.float32)
    assert fast_exp(values * STEPS_PER_NAT, 1.0) == pytest.approx(
        np.exp(values + 1), rel=0.062, abs=0
    )
    assert not fast_exp(values * STEPS_PER_NAT, -np.inf).any()


def reference_score(model, train_ids, ids):
    """Compute a text's log10 probability token by token, using model weights and recomputed bigram counts."""
    arch, end_id = model.shape, model.classes.end_id
    weights = {name: array.astype(float) for name, array in model.parameters.items()}
    class_of = model.classes.class_of[model.classes.number_of_id]
    bigrams = Counter(
        bigram for seq in train_ids for bigram in pairwise([end_id, *seq, end_id])
    )
    frequency = (
        np.bincount([token for seq in train_ids for token in [*seq, end_id]]) + 0.01
    )

    def softmax(logits):
        """Approximate softmax by linearly interpolating the exponential between integer powers of two."""
        exponent, fraction = np.divmod(logits / math.log(2), 1)
        return 2**exponent * (1 + fraction) / (2**exponent @ (1 + fraction))

    overlap, log_prob = arch.window - arch.stride, 0.0
    inputs = weights["embedding"][
        model.classes.number_of_id[[end_id] * (overlap + 1) + ids]
    ]
    for pos, (previous, token) in enumerate(pairwise([end_id, *ids, end_id])):
        context = inputs[pos - pos % arch.stride : pos + overlap + 1]
        attn = softmax(
            context @ weights["query"] @ context[-1]
            + weights["distance"][: len(context)][::-1]
        )
        hidden = (
            weights["hidden"] @ np.append(context[-1], attn @ context)
            + weights["hidden_bias"].ravel()
        )
        class_prob = softmax(weights["output"] @ hidden.clip(0))[class_of[token]]
        prior = 20 * frequency[token] / frequency[class_of == class_of[token]].sum()
        class_count = sum(
            n
            for (a, b), n in bigrams.items()
            if a == previous and class_of[b] == class_of[token]
        )
        log_prob += math.log10(
            class_prob * (bigrams[previous, token] + prior) / (class_count + 20)
        )
    return log_prob


def test_scores_match_reference_and_are_independent_of_partitioning(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(attention, "_GROUP_BYTES", 8_000)
    rows = corpus["documents"][:60] + EDGE_CASE_DOCUMENTS[:5]
    vocabulary = SubwordVocabulary.load()
    docs = table(spark, "documents", rows)
    encoded = encode_corpus(docs, vocabulary, count_words(docs))
    arch = Architecture(n_tokens=40)
    train_df = encoded.where("doc_id < 56")
    repartitioned_dfs = train_df.repartition(1), train_df.repartition(16)
    model, retrained = (
        train_attention_model(df, vocabulary, arch, (1, 3)) for df in repartitioned_dfs
    )
    assert all(
        np.array_equal(array, retrained.parameters[name])
        for name, array in model.parameters.items()
    )

    ids = [
        vocabulary.encoding.encode("".join(f" {word}" for word in tokenize(row[1])))
        for row in rows
    ]
    expected = [
        (rows[i][0], reference_score(model, ids[:56], ids[i]))
        for i in range(54, len(rows))
    ]
    scored = score_texts(encoded.where("doc_id >= 54"), model)
    assert_rows(scored.select("doc_id", "score"), expected, rel=1e-4)


def test_vocabulary_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        SubwordVocabulary.load()
