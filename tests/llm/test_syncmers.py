"""Test anchor extraction against the closed syncmer definition, and the properties that matching relies on."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkwalk.llm import revisions, syncmers
from linkwalk.runtime.session import create_local_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table


def chained_hash(symbols):
    """Reproduce Spark's ``xxhash64`` over several strings, using each hash as the seed for the next."""
    value = 42
    for symbol in symbols:
        value = xxh64_intdigest(symbol.encode(), value)
    return value - 2**64 * (value >= 2**63)


def closed_syncmer_positions(symbols, k, s):
    hashes = [chained_hash(symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    windows = [hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ] or [0]


@pytest.mark.parametrize(
    ("k", "s", "symbol"),
    [(6, 2, syncmers.WORD_PATTERN), (12, 4, syncmers.CHARACTER_PATTERN)],
)
def test_anchors_match_closed_syncmer_positions(spark, corpus, k, s, symbol):
    docs_df = table(spark, "documents", corpus["documents"][:40] + EDGE_CASE_DOCUMENTS)
    fingerprinted_df = syncmers.fingerprint_documents(docs_df, k, s, symbol)
    plan = fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    fingerprints_by_text = {}
    for text, positions, hashes in collect_rows(
        fingerprinted_df.select("text", "anchors.position", "fingerprint")
    ):
        assert positions == closed_syncmer_positions(
            re.findall(symbol, text or ""), k, s
        )
        assert fingerprints_by_text.setdefault(text or "", hashes) == hashes


def test_shared_passage_matches_at_expected_offset_in_any_context(spark):
    rng = random.Random(3)
    passages = [" ".join(f"p{pair_id}x{i}" for i in range(9)) for pair_id in range(100)]
    contexts = [(5, "en"), (22, "de")]
    pairs = [
        [f"{prose(rng, n, lang)} {p} {prose(rng, 9, lang)}" for n, lang in contexts]
        for p in passages
    ]
    left, right = (syncmers.extract_anchors(F.col(name)) for name in "ab")
    texts_df = create_local_dataframe(spark, pairs, "a string, b string")
    for (matches,) in collect_rows(
        texts_df.select(syncmers.matching_positions(left, right))
    ):
        assert {match["right"] - match["left"] for match in matches} == {17}


def test_jaccard_similarity_and_hex_encoding(spark):
    hashes_df = create_local_dataframe(
        spark,
        [([1, -1, 255], [255, 7]), ([5], [5]), ([5], [6])],
        "a array<long>, b array<long>",
    )
    result_df = hashes_df.select(
        syncmers.jaccard_similarity(F.col("a"), F.col("b")), syncmers.as_hex(F.col("a"))
    )
    assert collect_rows(result_df) == [
        (0.25, f"{1:016}{'f' * 16}{255:016x}"),
        (1.0, f"{5:016}"),
        (0.0, f"{5:016}"),
    ]


@pytest.mark.parametrize("joins", ["spark", "as_if_large"])
def test_pairs_each_document_with_next_despite_column_name_collisions(
    spark, request, corpus, monkeypatch, joins
):
    request.getfixturevalue(joins)
    monkeypatch.setattr(revisions, "MAX_SPLITTERS", 4)
    rows = [row for row in corpus["documents"] if row[0] != 1006]
    colliding_columns = dict.fromkeys(
        "key range host is_guest edited next_text anchors".split(), F.lit("x")
    )
    docs_df = table(spark, "documents", rows).withColumns(colliding_columns)
    result_df = revisions.compare_with_edits(
        docs_df, lambda _, next_text: next_text, range_bytes=10_000
    )
    sorted_rows = sorted((row[0] is not None, row[0], row[1] or "") for row in rows)
    expected = [
        (row[1], next_row[2], True)
        for row, next_row in pairwise([*sorted_rows, sorted_rows[0]])
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "edited", "near_edited = near_next"), expected
    )
