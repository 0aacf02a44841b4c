"""Test phrase counts against substring search, and language identification accuracy on held-out texts."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwalk.llm import queries
from linkwalk.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    identify_languages,
    train_languages,
)
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import in_fold, prose, table, make_texts_df, write_corpus


def count_greedy_phrases(training_text, text):
    text = re.sub(" +", " ", text)
    n_phrases = 0
    start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start:end] in training_text:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(derandomize=True, database=None, deadline=None, max_examples=500)
@given(
    st.text("ab ", max_size=40),
    st.lists(st.text("abc ", max_size=60), min_size=1),
    st.integers(1, 9),
)
def test_phrase_counts_match_greedy_parse_for_any_segment_size(
    training_text, texts, segment_size
):
    model = LanguageModel({"x": SuffixAutomaton.build(training_text.encode())})
    expected = [count_greedy_phrases(training_text, text) for text in texts]
    assert model.phrases(pa.array(texts), segment_size).ravel().tolist() == expected


def test_phrases_span_segments_when_parses_never_synchronize():
    training_text = "ab" * 500
    texts = ["ab" * 450, "ab" * 50_000, "", "b" * 1001]
    model = LanguageModel({"x": SuffixAutomaton.build(training_text.encode())})
    expected = [count_greedy_phrases(training_text, text) for text in texts]
    assert (
        model.phrases(pa.array(texts)).ravel().tolist() == expected == [1, 100, 0, 501]
    )


def test_predictions_use_full_text_and_are_independent_of_batching():
    model = LanguageModel(
        {
            lang: SuffixAutomaton.build(text)
            for lang, text in {"a": b"abab ab", "x": b"xyxy xy"}.items()
        }
    )
    texts = ["ab " * 500 + "xy " * 2000, " AB!", "q", "12 ?", ""]
    batch_predictions = model.identify(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.identify(pa.array([text]))[0].as_py() for text in texts
    ]
    assert [row["lang_pred"] for row in batch_predictions] == [
        "x",
        "a",
        "a",
        "und",
        "und",
    ]
    assert [row["score"] for row in batch_predictions[2:]] == [0.5, 0, 0]
    assert LanguageModel({}).identify(pa.array(["ab"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


@pytest.mark.parametrize("tables", ["corpus_folder", "supplied"])
def test_identifies_languages_of_held_out_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    documents = plain.table(folder, "documents")
    rows = collect_rows(queries.languages(spark, folder))
    labels = {row[0]: row[2] for row in documents if row[0] in range(360)}
    assert len(rows) == len(documents)
    assert all(
        held_out == in_fold(doc_id, 4, 2) and 0 <= score <= 1
        for doc_id, held_out, _, score in rows
    )
    assert (
        np.mean(
            [
                lang == labels[n]
                for n, held_out, lang, _ in rows
                if held_out and n in labels
            ]
        )
        > 0.97
    )
    non_alpha_docs = [
        row for row in documents if not any(map(str.isalpha, row[1] or ""))
    ]
    assert sum(row[2] == "und" for row in rows) == len(non_alpha_docs)


def test_training_passages_are_deduplicated(spark):
    rng = random.Random(0)
    texts = [prose(rng, 20).replace(" ", "")[:30] for _ in range(200)]
    expected, actual = (
        train_languages(make_texts_df(spark, rows)).automata["en"]
        for rows in (texts, texts[:1] * 1000 + texts)
    )
    assert actual.specimen_bytes == expected.specimen_bytes == 128 * 31 - 1
    assert np.array_equal(actual.symbols, expected.symbols) and np.array_equal(
        actual.targets, expected.targets
    )


def test_raises_when_max_languages_is_exceeded(spark, corpus):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_languages(table(spark, "documents", corpus["documents"]), max_languages=2)


def test_long_training_text_is_not_truncated(spark):
    text = f"alpha {prose(random.Random(0), 50_000)} omega"
    model = train_languages(make_texts_df(spark, [text]))
    assert model.automata["en"].specimen_bytes == len(text)
    assert model.phrases(pa.array(["alpha", "omega"])).tolist() == [[1], [1]]


def test_scores_match_reference_implementation(spark, corpus):
    train_rows = corpus["documents"][:60]
    test_rows = corpus["documents"][60:80]

    def normalize(*texts):
        return (
            re.sub("[^a-zü]+", " ", " ".join(sorted(texts))).encode().decode("latin-1")
        )

    samples = [
        normalize(*(row[1] for row in train_rows if row[2] == lang))
        for lang in ("de", "en")
    ]
    expected = []
    for doc_id, text, *_ in test_rows:
        bits = [
            count_greedy_phrases(sample, normalize(text))
            * (math.log2(len(sample) + 1) + 8)
            for sample in samples
        ]
        odds = sum(
            2 ** ((min(bits) - n_bits) / math.sqrt(1 + min(bits))) for n_bits in bits
        )
        expected.append((doc_id, ("de", "en")[np.argmin(bits)], 1 / odds))
    model = train_languages(table(spark, "documents", train_rows))
    predictions = identify_languages(table(spark, "documents", test_rows), model)
    assert_rows(predictions.select("doc_id", "lang_pred", "score"), expected)


def test_held_out_labels_do_not_affect_predictions(
    spark, corpus, corpus_folder, tmp_path
):
    documents = corpus["documents"]
    relabelled = [
        (n, text, "zz" if in_fold(n, 4, 2) else lang, None)
        for n, text, lang, _ in documents
    ]
    rows = collect_rows(
        queries.languages(spark, write_corpus(tmp_path, documents=relabelled))
    )
    assert_rows(queries.languages(spark, corpus_folder), rows)
