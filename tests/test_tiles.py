"""Tests comparing tiled ranking, used for large graphs, with the reference implementation."""

from unittest.mock import Mock

import pytest

import linkwalk
from linkwalk import Walk
from linkwalk.ranking import power, terrain
from linkwalk.runtime import lineage
from linkwalk.runtime.session import TILE_ROWS, create_local_dataframe, scoped_settings
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows
from tests.samples import SPIDER_TRAP_EDGES, make_small_graph

IRREGULAR_EDGES = [(n, (n * n + 3) % 23, float(n % 3)) for n in range(20)] + [
    (0, n, 1.0) for n in range(4, 30)
]


def force_tiling(spark):
    return scoped_settings(spark, {TILE_ROWS.key: 10})


def make_irregular_graph(spark, id_type="long"):
    edges_df = create_local_dataframe(
        spark, IRREGULAR_EDGES, "src long, dst long, weight double"
    )
    return linkwalk.graph_from_edges(
        edges_df.withColumns(
            {column: edges_df[column].cast(id_type) for column in ("src", "dst")}
        )
    )


def test_large_graph_is_ranked_without_exploding_contributions(spark, monkeypatch):
    monkeypatch.setattr(terrain, "packed_links", Mock(side_effect=AssertionError))
    monkeypatch.setattr(
        power,
        "keep_and_measure",
        checkpoint_spy := Mock(wraps=lineage.keep_and_measure),
    )
    with force_tiling(spark):
        ranking = linkwalk.link_rank_no_inlinks(
            make_irregular_graph(spark), max_iterations=3
        )
    expected = plain.walk(
        plain.Network.of(IRREGULAR_EDGES), limit=3, spread="no_inlinks"
    )
    assert_rows(ranking.with_outcome(), expected.rows())
    # Expect two exchanges: scores to tiles and partial sums to blocks. Edges are not shuffled.
    assert (
        checkpoint_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )


@pytest.mark.parametrize("kind", ["int", "string"])
def test_tiling_preserves_scores_and_iteration_trace(spark, kind):
    vertices_df = spark.range(33).selectExpr(
        f"CAST(id AS {kind}) AS id",
        "nullif(id % 4, 0) AS liked",
        "0 AS unliked",
        "id / 528 AS given",
    )
    graph = linkwalk.Graph(
        make_irregular_graph(spark, kind).edges,
        vertices_df.selectExpr("*", "given < 0.058 AS inside"),
    )
    walk_options = [
        {},
        {"damping": 0.5},
        {"jump": "liked", "start": "given"},
        {"jump": "unliked"},
        {"weight": "degree", "correction": "none"},
        {"within": "inside"},
    ]
    walks = {
        i: Walk(max_iterations=2, **kwargs) for i, kwargs in enumerate(walk_options)
    }
    with force_tiling(spark):
        tiled_rankings = linkwalk.rank_many(graph, walks)
    for i, ranking in linkwalk.rank_many(graph, walks).items():
        assert_rows(tiled_rankings[i].scores, collect_rows(ranking.scores))
        assert_rows(tiled_rankings[i].trace, collect_rows(ranking.trace))


def test_skewed_source_vertex_is_split_across_tiles(spark):
    edges_df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS src", "id AS dst"
    )
    ranking_graph = terrain.RankingGraph(linkwalk.graph_from_edges(edges_df))
    with scoped_settings(
        spark, {TILE_ROWS.key: 2_600}
    ), ranking_graph.layout() as layout:
        tile_sizes = [
            n for (n,) in layout.tiles.selectExpr("length(sources) div 4").collect()
        ]
    assert sum(tile_sizes) == 20_000 and max(tile_sizes) < 1.5 * 2_600


def test_tiled_ranking_accelerates_slow_convergence(spark):
    with force_tiling(spark):
        ranking = linkwalk.rank_to_accuracy(
            make_small_graph(spark, SPIDER_TRAP_EDGES), 1e-8, 0.99
        )
    exact_scores = {0: 50 / 6833, 1: 133 / 13666, 2: 6650 / 6833, 3: 133 / 13666}
    assert dict(ranking.scores.collect()) == pytest.approx(exact_scores, rel=1e-8)
    assert ranking.iterations < 20


def test_personalized_rank_reuses_tiles_across_topics(spark, monkeypatch):
    monkeypatch.setattr(
        terrain, "tiled_links", tiled_links_spy := Mock(wraps=terrain.tiled_links)
    )
    topics = {f"topic {n}": {n % 4: 1.0, (n + 1) % 4: float(n + 1)} for n in range(11)}
    rows = [
        (topic, *target)
        for topic, weights in topics.items()
        for target in weights.items()
    ]
    targets_df = create_local_dataframe(
        spark, rows, "topic string, id long, weight double"
    )
    with force_tiling(spark):
        scores_df = linkwalk.personalized_rank(
            make_small_graph(spark, SPIDER_TRAP_EDGES), targets_df, max_iterations=2
        )
    reference_runs = {
        topic: plain.walk(plain.Network.of(SPIDER_TRAP_EDGES), limit=2, jump=weights)
        for topic, weights in topics.items()
    }
    assert_rows(
        scores_df,
        [row for topic, run in reference_runs.items() for row in run.rows(topic)],
    )
    assert tiled_links_spy.call_count == 1
