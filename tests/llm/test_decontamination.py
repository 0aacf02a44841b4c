"""Check the shift-table contamination search against SQL and a brute-force scan."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwalk.llm import queries
from linkwalk.llm.decontamination import BenchmarkIndex, find_contamination
from linkwalk.runtime.lineage import AppendOnlyTable
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import prose, table, make_texts_df


@pytest.mark.parametrize("tables", ["corpus_folder", "supplied"])
def test_contamination_query_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.execute(queries.CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(queries.contamination(spark, folder), expected)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=9), max_size=5),
    st.lists(
        st.text("abc", max_size=30).map(lambda text: text * 9), min_size=1, max_size=5
    ),
    st.integers(1, 7),
)
def test_search_finds_every_match(items, texts, window):
    item_texts = pa.array([" ".join(item) for item in items], pa.string())
    ids = pa.array([str(item_id) for item_id in range(len(items))], pa.string())
    index = BenchmarkIndex.build(pa.table({"item_id": ids, "text": item_texts}), window)
    for text, result in zip(
        texts,
        index.search(pa.array([", ".join(t).upper() for t in texts])),
        strict=True,
    ):
        hits = [
            (str(item_id), start + offset)
            for item_id, item in enumerate(items)
            for length in [min(window, len(item))]
            for start in range(len(text) - length + 1)
            for offset in range(length)
            if text[start : start + length] in item
        ]
        expected = [
            len(text),
            sorted({pos for _, pos in hits}),
            sorted({item_id for item_id, _ in hits}),
        ]
        assert list(result.as_py().values()) == expected


def test_shift_table_skips_most_positions():
    items = pa.table({"item_id": ["0"], "text": [prose(random.Random(0), 300)]})
    (patterns,) = BenchmarkIndex.build(items, 13).tables
    assert np.median(patterns.shifts) == 11
    assert (
        len(patterns.possible_ends(np.random.default_rng(0).integers(0, 100, 50_000)))
        < 300
    )


def test_contamination_threshold_is_five_percent(spark):
    docs = make_texts_df(spark, ["leak" + " pad" * 19, "leak" + " pad" * 20, None])
    result_df = find_contamination(docs, table(spark, "benchmark", [(1, "Leak!")]))
    assert_rows(
        result_df.select("doc_id", "hit_words", "contaminated"),
        [(0, [0], True), (1, [0], False), (2, [], False)],
    )


def test_result_is_independent_of_benchmark_block_size(spark, corpus):
    docs, items = (
        table(spark, name, corpus[name]) for name in ("documents", "benchmark")
    )
    assert_rows(
        find_contamination(docs, items, block_bytes=400),
        collect_rows(find_contamination(docs, items)),
    )


def test_only_hits_are_written_between_scans(spark, as_if_large, corpus, monkeypatch):
    written_columns = []
    original_append = AppendOnlyTable.append

    def spy_append(self, rows):
        written_columns.append(rows.columns)
        original_append(self, rows)

    monkeypatch.setattr(AppendOnlyTable, "append", spy_append)
    docs, items = (
        table(spark, name, corpus[name]) for name in ("documents", "benchmark")
    )
    multi_scan_df = find_contamination(docs, items, block_bytes=200, scan_bytes=1)
    assert len(written_columns) >= 4 and all(
        cols == ["_row", "hit_words", "item_ids"] for cols in written_columns
    )
    assert_rows(multi_scan_df, collect_rows(find_contamination(docs, items)))
