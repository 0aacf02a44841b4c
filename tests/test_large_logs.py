"""Tests that queries on a link log treated as large return the same rows without row-level merging or counting."""

from unittest.mock import Mock

import pytest

from linkwalk import Graph, Walk, graph_from_edges
from linkwalk.operators.prepare import drop_sinks
from linkwalk.queries.catalog import QUERIES
from linkwalk.ranking.terrain import RankingGraph
from linkwalk.runtime.session import TILE_ROWS, scoped_settings
from tests.compare import assert_rows, collect_rows
from tests.samples import make_edges_df, write_tables

# Synthetic data: two groups whose members share the same out-links, so scores converge in a few iterations.
# Page 1 ranks highest in its group. Includes duplicate edges, a sink and invalid rows.
LINKS = [
    *(
        (src, dst, 20.0 if dst == 1 else None)
        for src in range(1, 6)
        for dst in (1, 1, 2, 3, 4, 5)
    ),
    *((src, dst, 2.0) for src in (7, 8) for dst in (7, 8)),
    *((2, 9, 0.0), (9, 1, -1.0), (None, 1, 1.0), (3, 4, float("nan"))),
]
CLOSED_LINKS = [link for link in LINKS if link[1] != 9]


@pytest.fixture
def assert_same_when_large(spark, tmp_path, monkeypatch):
    def assert_same_results(query_name, links=LINKS, **tables):
        folder = write_tables(
            tmp_path, edges=[(*link, None) for link in links], **tables
        )
        expected = collect_rows(QUERIES[query_name](spark, folder))
        for expensive_method in ("materialized", "vertex_totals"):
            monkeypatch.setattr(
                Graph, expensive_method, Mock(side_effect=AssertionError)
            )
        with scoped_settings(spark, {TILE_ROWS.key: 10}):
            assert_rows(QUERIES[query_name](spark, folder), expected)
        return expected

    return assert_same_results


def test_link_spam_audit(assert_same_when_large):
    link_farm = [
        (src, dst, 20.0 if dst == 1 else 1.0)
        for src in range(2, 18)
        for dst in (1, 1, 0)
    ]
    links = [*link_farm, (1, 0, 1.0), (0, 0, 1.0)]
    trusted = [(0, "trusted", 1.0), (99, "trusted", 1.0)]
    rows = assert_same_when_large("link_spam_audit", links, jump_targets=trusted)
    assert [page for page, *_, is_suspect, _ in rows if is_suspect] == [1]


@pytest.mark.parametrize("key", [int, str])
def test_pruning_returns_same_edges_and_totals(spark, monkeypatch, key):
    links = [
        (key(src), key(dst), weight)
        for src, dst, weight in [*LINKS, (6, 9, 1.0)]
        if src
    ]
    graph = graph_from_edges(make_edges_df(spark, links), stored=True)
    edges = collect_rows(drop_sinks(graph).edges)
    totals = collect_rows(RankingGraph(drop_sinks(graph)).vertices)
    monkeypatch.setattr(Graph, "materialized", Mock(side_effect=AssertionError))
    with scoped_settings(spark, {TILE_ROWS.key: 10}):
        pruned = drop_sinks(graph)
        assert_rows(pruned.edges, edges)
        assert_rows(RankingGraph.for_walks(pruned, [Walk()]).vertices, totals)


def test_rank_graph(assert_same_when_large):
    assert_same_when_large("rank_graph")


def test_link_rank_resume(assert_same_when_large):
    assert_same_when_large("link_rank_resume", CLOSED_LINKS)


def test_club_score_inequality(assert_same_when_large):
    assert_same_when_large(
        "club_score_inequality", CLOSED_LINKS, vertices=[(1, None, "a"), (2, None, "a")]
    )


def test_rank_graph_requests(assert_same_when_large):
    requests = [
        (1, "uniform", 0.5, 1),
        (2, "in_degree_teleport", 0.8, 3),
        (3, "in_degree", None, None),
    ]
    assert_same_when_large("rank_graph_requests", run_requests=requests)


def test_link_rank_to_accuracy(assert_same_when_large):
    assert_same_when_large("link_rank_to_accuracy", CLOSED_LINKS)


def test_jump_model_agreement(assert_same_when_large):
    assert_same_when_large(
        "jump_model_agreement", [link for link in LINKS if link[0] not in (7, 8)]
    )


def test_pruning_effect(assert_same_when_large):
    assert_same_when_large("pruning_effect", CLOSED_LINKS, vertices=[(9, None, None)])


def test_degree_score_profile(assert_same_when_large):
    assert_same_when_large("degree_score_profile", CLOSED_LINKS)


def test_degree_teleport_rank(assert_same_when_large):
    assert_same_when_large(
        "degree_teleport_rank", [link for link in LINKS if link[0] not in (7, 8)]
    )


def test_jump_sweep(assert_same_when_large):
    assert_same_when_large("jump_sweep")
