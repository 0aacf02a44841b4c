"""Tests for the toxicity and quality classifiers: gradients, held-out accuracy and label leakage."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from linkwalk.llm import quality, queries, toxicity, training
from linkwalk.llm.toxicity import risk_gradients, score_toxicity, train_toxicity
from linkwalk.llm.training import SampleLimit, sigmoid, sample_texts
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows, collect_rows
from tests.llm.corpus import (
    assert_gradients,
    in_fold,
    prose,
    table,
    make_texts_df,
    write_corpus,
)


@pytest.mark.parametrize(
    ("query", "threshold", "truth"),
    [
        (queries.toxicity_scores, 0.5, lambda doc_id: doc_id % 6 == 0),
        (queries.quality_scores, 0.3, lambda doc_id: doc_id % 7 > 0),
    ],
)
def test_predicts_held_out_rows_without_label_leakage(
    spark, corpus, corpus_folder, tmp_path, query, threshold, truth
):
    rows = collect_rows(query(spark, corpus_folder))
    assert len(rows) == len(corpus["documents"])
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == in_fold(doc_id, 5, 0)
            and 0 <= score <= 1
            and predicted == (score >= threshold)
        )
    assert all(
        predicted == truth(doc_id)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in range(360)
    )

    altered_labels = [
        (n, 0, 1) if in_fold(n, 5, 0) else (n, *rest) for n, *rest in corpus["labels"]
    ]
    assert_rows(
        query(spark, write_corpus(tmp_path, **corpus | {"labels": altered_labels})),
        rows,
    )


def test_quality_accuracy_on_supplied_dataset(spark, supplied):
    predicted = as_dict(
        queries.quality_scores(spark, supplied)
        .where("held_out")
        .select("doc_id", "predicted")
    )
    labels = plain.table(supplied, "labels")
    assert (
        np.mean(
            [
                predicted[doc_id] == label
                for doc_id, label, _ in labels
                if doc_id in predicted
            ]
        )
        > 0.9
    )


def test_positive_only_training_detects_unlabelled_toxic_documents(spark, corpus):
    docs = table(spark, "documents", corpus["documents"][:360])
    positive_labels = table(
        spark, "labels", [(doc_id, None, 1) for doc_id in range(0, 360, 18)]
    )
    scored_df = score_toxicity(docs, train_toxicity(docs, positive_labels, prior=1 / 6))
    predicted_ids = set(as_dict(scored_df.where("predicted = 1")))
    toxic_ids = set(range(0, 360, 6))
    assert predicted_ids <= toxic_ids and len(predicted_ids) >= 0.95 * len(toxic_ids)


@pytest.mark.parametrize(
    ("original", "only_confirmed", "limit"),
    [
        (1, False, SampleLimit()),
        (6, False, SampleLimit()),
        (6, True, SampleLimit(rows=100)),
    ],
    ids=["clean", "toxic", "toxic beyond the sample's bound"],
)
def test_duplicate_documents_do_not_change_toxicity_model(
    spark, corpus, original, only_confirmed, limit
):
    def train(indices):
        docs = make_texts_df(
            spark, [corpus["documents"][index][1] for index in indices]
        )
        labels = [
            (doc_id, None, int(index % 6 == 0)) for doc_id, index in enumerate(indices)
        ]
        train_labels = [row for row in labels if row[2] or not only_confirmed]
        return train_toxicity(docs, table(spark, "labels", train_labels), limit=limit)

    baseline = train(range(360))
    duplicated = train([*range(360), *[original] * 180])
    assert len(baseline.features) and np.array_equal(
        duplicated.features, baseline.features
    )
    assert duplicated.weights == pytest.approx(
        baseline.weights
    ) and duplicated.bias == pytest.approx(baseline.bias)


def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark):
    docs = make_texts_df(spark, ["some words", None])
    labels = table(spark, "labels", [])
    assert collect_rows(
        score_toxicity(docs, train_toxicity(docs, labels)).select("score")
    ) == [(0,), (0,)]
    scored_df = quality.score_quality(docs, quality.train_quality(docs, labels))
    assert collect_rows(scored_df.select("score")) == [(0.5,), (0.5,)]


def test_risk_gradients_apply_non_negative_correction():
    positive = np.array([0.5, 0.5, 0, 0])
    unlabelled = np.array([0, 0, 0.5, 0.5])
    for margins, overfitted in (
        (np.array([1.0, 0.5, 0.2, -1]), False),
        (np.array([4.0, 3, -4, -5]), True),
    ):

        def objective(margins=margins, overfitted=overfitted):
            negative_risk = unlabelled @ sigmoid(margins) - 0.3 * positive @ sigmoid(
                margins
            )
            assert (negative_risk < 0) == overfitted
            return (
                -negative_risk
                if overfitted
                else 0.3 * positive @ sigmoid(-margins) + negative_risk
            )

        assert_gradients(
            objective,
            {"m": margins},
            {"m": risk_gradients(margins, positive, unlabelled, 0.3)},
        )


def test_gated_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.4, w.shape)
        for name, w in quality.initial_parameters(rng, 5).items()
    }
    n_words = np.array([0, *[4000] * 7])
    labels = np.array([1, 0, 1])
    words = rng.integers(weights["embedding"].shape[1], size=n_words.sum())
    bags = quality.Bags(rng.normal(size=(8, 5)), np.array([1, 4, 3]), words, n_words)

    def compute_loss():
        scores, *_ = quality.forward(weights, bags)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    assert_gradients(compute_loss, weights, quality.forward(weights, bags)[2](labels))


def test_attention_is_highest_on_corrupted_passage(spark):
    rng = random.Random(0)

    def make_text(corrupted_index, n_passages=6):
        return " ".join(
            prose(rng, 40).replace(" ", "#!# " if i == corrupted_index else " ")
            for i in range(n_passages)
        )

    docs = make_texts_df(
        spark,
        [make_text(None if doc_id % 2 else rng.randrange(6)) for doc_id in range(200)],
    )
    model = quality.train_quality(
        docs, table(spark, "labels", [(n, n % 2, None) for n in range(200)])
    )
    clean, corrupted = model.judge(
        pa.array([make_text(None, 12), make_text(11, 12)])
    ).to_pylist()
    assert clean["score"] > 0.9 and corrupted["score"] < 0.1
    assert np.argmax(corrupted["attention"]) == 11 and sum(
        corrupted["attention"]
    ) == pytest.approx(1)


def test_passage_features_are_independent_of_batching(corpus):
    texts = [row[1] or "" for row in corpus["documents"][-20:]]
    per_text = [
        quality.extract_passage_features(pa.array([text]), 40) for text in texts
    ]
    for batched, *unbatched in zip(
        quality.extract_passage_features(pa.array(texts), 40), *per_text, strict=True
    ):
        assert np.array_equal(batched, np.concatenate(unbatched))


def test_sampling_deduplicates_and_respects_row_and_size_limits(spark):
    docs = make_texts_df(spark, [f"{i % 50:010}" for i in range(300)] + ["x" * 1000])
    sizes = [
        sample_texts(docs, SampleLimit(*limit), 0).count()
        for limit in ((7, 999), (99, 125), (99, 999))
    ]
    assert sizes == [7, 12, 50]


def test_sampling_continues_after_skipping_oversized_texts(spark):
    docs = make_texts_df(spark, [f"{i:0{600 if i < 20 else 4}}" for i in range(100)])
    assert sample_texts(docs, SampleLimit(99, 1000), 0).count() == 81


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    text_index = training.build_text_index(
        make_texts_df(spark, map(str, range(1000))), 0, "doc_id"
    )
    labels = training.aggregate_labels(
        spark.range(1_000_000).selectExpr("id AS doc_id", "1 AS good"), "good"
    )
    assert (
        len(
            training.sample_within_limit(
                training.join_text_labels(text_index, labels), SampleLimit()
            )
        )
        == 1000
    )


def test_toxicity_model_learns_large_insult_vocabulary(spark):
    rng = random.Random(0)
    # Use random strings as placeholders for insults.
    insults = ["".join(rng.choices("bcdfgjkmpqvwxz", k=8)) for _ in range(1500)]

    def make_texts(words):
        return [f"{prose(rng, 20)} {word} {prose(rng, 20)}" for word in words]

    docs = make_texts_df(spark, make_texts(insults * 4 + [""] * 24_000))
    model = train_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id < 6000) AS toxic")
    )
    toxic, clean = (
        model.probabilities(pa.array(make_texts(words))).to_numpy()
        for words in (insults, [""] * 1500)
    )
    assert (toxic >= 0.5).mean() > 0.98 and clean.max() < 0.5


def test_toxicity_scores_match_reference_implementation(spark, corpus):
    docs = table(spark, "documents", corpus["documents"])
    model = train_toxicity(docs, table(spark, "labels", corpus["labels"]))
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))
    expected = []
    lowercased = [(row[1] or "").lower().encode() for row in corpus["documents"]]
    tokenized = [re.findall(rb"[a-z0-9\x80-\xff]+", text) for text in lowercased]
    vocabulary, term_weights = sorted(set().union(*tokenized)), {}
    for word, hashes in zip(
        vocabulary, toxicity._hash_stems(pa.array(vocabulary)).tolist(), strict=True
    ):
        terms = [
            *(word[:n] + b"-" if n < len(word) else None for n in range(3, 9)),
            word,
        ]
        term_weights |= {
            term: weights.get(term_hash, 0)
            for term, term_hash in zip(terms, hashes, strict=True)
        }
    for (doc_id, *_), words in zip(corpus["documents"], tokenized, strict=True):
        counts = Counter(
            [
                *words,
                *(
                    word[:n] + b"-"
                    for word in words
                    for n in range(3, min(9, len(word)))
                ),
            ]
        )
        margin = sum(
            term_weights[term] * math.log1p(200 * n / (len(words) + 100))
            for term, n in counts.items()
        )
        expected.append((doc_id, 1 / (1 + math.exp(-model.bias - margin))))
    assert_rows(score_toxicity(docs, model).select("doc_id", "score"), expected)


@pytest.fixture(scope="module")
def rater(spark, supplied):
    docs, labels = (
        queries.read_table(spark, supplied, name) for name in ("documents", "labels")
    )
    return quality.train_quality(docs.where("doc_id % 4 > 0"), labels)


def test_randomizing_letters_lowers_quality_scores(rater, supplied):
    positive_ids = {
        doc_id
        for doc_id, label, _ in plain.table(supplied, "labels")
        if label and doc_id % 4 == 0
    }
    texts = [
        row[1] for row in plain.table(supplied, "documents") if row[0] in positive_ids
    ]
    rng = random.Random(0)
    scrambled = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in texts
    ]
    before, after = (
        rater.judge(pa.array(batch)).field("score").to_numpy()
        for batch in (texts, scrambled)
    )
    assert (before >= 0.3).mean() > 0.9 and (after >= 0.3).mean() < 0.1


def reference_passages(text, size):
    """Yield the feature vector and the words of each passage."""
    matches = list(re.finditer(rb"\S+", text))
    words = [match[0].lower() for match in matches]
    n_passages = max(1, (len(matches) + size // 2) // size)
    offsets = [
        0,
        *(match.start() for match in matches[size : n_passages * size : size]),
        len(text),
    ]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *" \n",
        *string.punctuation,
    ]
    seen = set()
    for index in range(n_passages):
        positions = range(
            index * size, len(words) if index == n_passages - 1 else (index + 1) * size
        )
        span, repeat_counts = text[offsets[index] : offsets[index + 1]], Counter()
        class_counts = [
            sum(chr(byte) in char_class for byte in span) for char_class in char_classes
        ]
        for ngram in (
            (n, *words[max(0, i - n) : i + 1]) for i in positions for n in range(4)
        ):
            repeat_counts[ngram[0]] += ngram in seen
            seen.add(ngram)
        length_counts = [
            sum(min(len(words[i]), 12) == n for i in positions) for n in range(1, 13)
        ]
        features = [
            n / max(len(span), 1)
            for n in (len(span) - sum(class_counts), *class_counts)
        ]
        features += [
            n / max(len(positions), 1)
            for n in (*length_counts, *(repeat_counts[n] for n in range(4)))
        ]
        yield np.sqrt([*features, len(positions) / size, math.log1p(index) / 4]), [
            words[i] for i in positions
        ]


def test_quality_scores_match_reference_implementation(spark, rater, corpus):
    rows = corpus["documents"][-30:]
    weights = rater.parameters
    expected = []
    for doc_id, text, *_ in rows:
        encoded, attention = [], []
        for features, words in reference_passages(
            (text or "").encode(), rater.passage_words
        ):
            embedding = weights["embedding"][
                :, [xxh3_64_intdigest(word) >> 51 for word in words]
            ].sum(axis=1)
            passage = np.append(
                (features - rater.centre) / rater.spread,
                embedding / max(len(words), 1) ** 0.5,
            )
            encoded.append(
                np.tanh(passage @ weights["encoder"] + weights["encoder_bias"])
            )
            gated = np.tanh(encoded[-1] @ weights["content"]) / (
                1 + np.exp(-encoded[-1] @ weights["gate"])
            )
            attention.append(math.exp(gated @ weights["attention"]))
        margin = (
            np.average(encoded, 0, attention) @ weights["classifier"]
            + weights["classifier_bias"][0]
        )
        expected.append((doc_id, 1 / (1 + math.exp(-margin))))
    scored_df = quality.score_quality(table(spark, "documents", rows), rater)
    assert_rows(scored_df.select("doc_id", "score"), expected, rel=1e-4)


def test_quality_training_does_not_truncate_long_texts(spark):
    rng = random.Random(0)
    texts = [prose(rng, 20_000) + " #!#" * 40, *(prose(rng, 80) for _ in range(99))]
    labels = table(
        spark, "labels", [(doc_id, int(doc_id > 0), None) for doc_id in range(100)]
    )
    (result,) = (
        quality.train_quality(make_texts_df(spark, texts), labels)
        .judge(pa.array(texts[:1]))
        .to_pylist()
    )
    assert result["score"] < 0.3 and len(result["attention"]) == 501
