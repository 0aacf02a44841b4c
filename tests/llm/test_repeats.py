"""Test that recompression hashes identical passages consistently and repeat removal matches brute force."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwalk.llm import batches, queries
from linkwalk.llm.columns import seeded_row_hash
from linkwalk.llm.repeats.recompression import (
    hash_words,
    recompress,
    window_anchors,
    window_starts,
)
from linkwalk.llm.repeats.removal import remove_repeats
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import prose, table, make_texts_df

SMALL_VOCAB_DOCS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=70), min_size=1, max_size=5
)


def flat(texts):
    words = [word for text in texts for word in text]
    offsets = batches.counts_to_offsets(np.array([len(text) for text in texts]))
    return words, hash_words(pa.array(words, pa.string())), offsets


def assert_matches_brute_force(docs, window):
    rows = collect_rows(docs.select("doc_id", seeded_row_hash(), "text"))
    seen = set()
    expected_by_row = {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[1])):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", row[2] or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        starts, ends = (
            sorted(pos for pos in removed if pos + step not in removed)
            for step in (-1, 1)
        )
        spans = [
            {"start": start, "stop": end + 1}
            for start, end in zip(starts, ends, strict=True)
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected_by_row[row] = (row[0], len(words), len(removed), spans, deduped_text)
    actual = remove_repeats(docs, window).drop("text", "lang", "source")
    assert_rows(actual, [expected_by_row[row] for row in rows])


@settings(deadline=None)
@given(SMALL_VOCAB_DOCS)
def test_each_hash_identifies_one_passage_and_each_text_reduces_to_one_symbol(texts):
    words, hashes, offsets = flat(texts)
    passage_by_hash, symbol_spans = {}, set()
    for level in recompress(hashes, offsets):
        for symbol_hash, start, stop in zip(
            level.names.T.tolist(), level.starts, level.stops, strict=True
        ):
            assert (
                passage_by_hash.setdefault(tuple(symbol_hash), words[start:stop])
                == words[start:stop]
            )
            symbol_spans.add((start, stop))
    assert {
        span for span in zip(offsets, offsets[1:]) if span[1] - span[0] > 1
    } <= symbol_spans


@settings(deadline=None)
@given(SMALL_VOCAB_DOCS)
def test_identical_contexts_produce_identical_symbols(texts):
    words, hashes, offsets = flat([*texts, ["b", *texts[0][3:], "a"]])
    letters = "".join(words)
    text_ids = batches.counts_to_group_ids(np.diff(offsets))

    def in_one_text(low, high):
        return low >= 0 and high <= len(words) and text_ids[low] == text_ids[high - 1]

    for level in recompress(hashes, offsets):
        symbols = set(
            zip(level.names[0], level.starts, level.lows, level.highs, strict=True)
        )
        for symbol_hash, start, low, high in filter(
            lambda symbol: in_one_text(*symbol[2:]), symbols
        ):
            for shift in (
                match.start() - low
                for match in re.finditer(f"(?={letters[low:high]})", letters)
            ):
                shifted = (symbol_hash, start + shift, low + shift, high + shift)
                assert shifted in symbols or not in_one_text(*shifted[2:])


def test_anchors_in_random_text_are_sparse_and_mostly_unique():
    rng = random.Random(0)
    _, hashes, offsets = flat([prose(rng, 400).split() for _ in range(50)])
    anchors, first_starts, last_starts = window_anchors(hashes, offsets, 20)
    assert set(
        batches.concat_ranges(first_starts, last_starts - first_starts + 1)
    ) == set(window_starts(offsets, 20))
    assert 0.99 * len(anchors) < len(set(anchors)) < len(hashes) / 5


def test_handles_edge_case_rows(spark, corpus):
    documents = corpus["documents"]
    duplicates = [
        (None, documents[7][1], None, None),
        documents[8],
        (9, documents[10][1], None, None),
    ]
    assert_matches_brute_force(table(spark, "documents", documents + duplicates), 20)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_removes_periodic_overlapping_and_frequent_repeats(spark, as_if_large, window):
    rng = random.Random(window)
    source = prose(rng, 400).split()
    texts = [
        "a " * 300,
        "a b " * 90,
        "a a b " * 50 + "a " * 21,
        "A " * 20,
        "x\ty\n" * 9 + "x",
    ]
    texts += [" ".join(rng.choices("01", k=900)) for _ in range(6)]
    for length in [19, 20, 21, 39, 40, 41, *(rng.randint(10, 200) for _ in range(60))]:
        start = rng.randrange(200)
        texts.append(
            f"{prose(rng, rng.randint(0, 30))} {' '.join(source[start : start + length])} end"
        )
    texts += [" ".join(source)] * 40 + [
        " ".join([*source[:i], "new", *source[i:]]) for i in (5, 150, 150)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(make_texts_df(spark, texts), window)


def test_query_matches_reference_sql(spark, supplied):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{supplied}/documents.parquet").create_view("documents")
        expected = conn.execute(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_rows(queries.repeated_passages(spark, supplied), expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
