"""Tests for the ranking models on graphs small enough to solve by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import linkwalk
from linkwalk import Tolerance, Walk
from linkwalk.operators.messages import contribution_scores, edge_contributions
from linkwalk.operators.prepare import drop_sinks
from linkwalk.ranking.baskets import top_basket_items
from linkwalk.ranking.power import MAX_CONCURRENT_RUNS
from linkwalk.ranking.walk import RankingError
from linkwalk.runtime.session import create_local_dataframe
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows, collect_rows
from tests.samples import (
    IRREGULAR_EDGES,
    SPIDER_TRAP_EDGES,
    make_edges_df,
    make_small_graph,
)


def approx_scores_by_key(scores):
    return pytest.approx(
        [score for _, score in sorted(as_dict(scores).items())], abs=1e-6
    )


def test_each_damping_factor_converges_independently(spark):
    rankings = linkwalk.rank_many(
        make_small_graph(spark, SPIDER_TRAP_EDGES),
        {d: Walk(d) for d in (0.8, 0.85, 0.9)},
    )
    assert [ranking.iterations for ranking in rankings.values()] == [21, 24, 28]
    assert approx_scores_by_key(rankings[0.8].scores) == [
        0.101353,
        0.128380,
        0.641887,
        0.128380,
    ]
    assert approx_scores_by_key(rankings[0.9].scores) == [
        0.060242,
        0.078315,
        0.783129,
        0.078315,
    ]
    first_residuals = [step.l2 for step in rankings[0.8].steps[:3]]
    assert first_residuals == pytest.approx([0.2, 0.109949, 0.063703], abs=1e-6)


def test_degree_models_do_not_follow_links(spark):
    graph = make_small_graph(spark, SPIDER_TRAP_EDGES)
    in_ranking = linkwalk.in_degree_rank(graph)
    out_ranking = linkwalk.out_degree_rank(graph)
    assert approx_scores_by_key(in_ranking.scores) == [
        0.128230,
        0.201416,
        0.468938,
        0.201416,
    ]
    assert approx_scores_by_key(out_ranking.scores) == [
        0.468938,
        0.201416,
        0.128230,
        0.201416,
    ]
    assert (in_ranking.iterations, in_ranking.mass) == (
        20,
        pytest.approx(8.1149e-9, rel=1e-4),
    )


def test_single_mapreduce_iteration(spark):
    graph = make_small_graph(spark, SPIDER_TRAP_EDGES)
    messages = edge_contributions(graph, 0.85)
    assert approx_scores_by_key(messages.drop("dst")) == [
        0.320833,
        0.4625,
        0.8875,
        0.4625,
    ]
    scores = contribution_scores(graph, messages, 0.85).drop("n_messages")
    assert approx_scores_by_key(scores) == [0.430625, 0.703333, 1.457708, 0.703333]


def test_sinks_are_dropped_only_once(spark):
    graph, labels = linkwalk.prepare_graph(
        make_small_graph(spark, IRREGULAR_EDGES, isolated="f")
    )
    assert as_dict(labels) == dict(zip("abcdef", range(6), strict=True))
    assert_rows(graph.vertices, [(0,), (1,), (2,), (3,)])
    assert_rows(graph.edges, [(0, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0), (2, 1, 1.0)])


def test_mapreduce_rank_ignores_weights_and_leaks_mass_at_sinks(spark):
    ranking = linkwalk.mapreduce_rank(make_small_graph(spark, IRREGULAR_EDGES))
    assert approx_scores_by_key(ranking.scores) == [
        0.0375,
        0.159076,
        0.107068,
        0.107068,
    ]
    assert (ranking.iterations, ranking.converged) == (10, True)


def test_mass_drift_is_reported_or_raises(spark):
    graph = make_small_graph(spark, IRREGULAR_EDGES)
    ranking = linkwalk.link_rank_no_inlinks(drop_sinks(graph), max_iterations=10)
    assert approx_scores_by_key(ranking.scores) == [
        0.019467,
        0.145141,
        0.117062,
        0.068265,
    ]
    assert (ranking.converged, ranking.mass) == (
        False,
        pytest.approx(0.349935, abs=1e-6),
    )
    with pytest.raises(RankingError, match="instead of 1"):
        linkwalk.rank_graph(
            graph, max_iterations=3, correction="no_inlinks", normalize=False
        )


def test_single_step_does_not_normalize_input_scores(spark):
    scores = create_local_dataframe(spark, [(0, 3.0)], "id long, score double")
    next_scores = linkwalk.link_rank_step(
        make_small_graph(spark, SPIDER_TRAP_EDGES), scores, damping=0.8
    )
    assert approx_scores_by_key(next_scores) == [0.05, 0.85, 0.85, 0.85]


def test_rank_many_handles_more_runs_than_concurrency_limit(spark):
    dampings = np.linspace(0, 1, MAX_CONCURRENT_RUNS + 2).tolist()
    rankings = linkwalk.rank_many(
        make_small_graph(spark, SPIDER_TRAP_EDGES), {d: Walk(d, 2) for d in dampings}
    )
    for damping, ranking in rankings.items():
        assert_rows(
            ranking.with_outcome(),
            plain.walk(plain.Network.of(SPIDER_TRAP_EDGES), damping, 2).rows(),
        )


def test_runs_sharing_iterations_stop_independently(spark):
    limits = {0.99: 1, 0.9: 2, 0.6: 5}
    rankings = linkwalk.rank_many(
        make_small_graph(spark, IRREGULAR_EDGES),
        {d: Walk(d, n) for d, n in limits.items()},
    )
    for d, ranking in rankings.items():
        assert_rows(
            ranking.with_outcome(),
            plain.walk(plain.Network.of(IRREGULAR_EDGES), d, limits[d]).rows(),
        )


def test_splitting_hubs_preserves_scores(spark, as_if_large):
    edges = [(0, leaf, leaf % 3) for leaf in range(1, 90)] + [
        (leaf, leaf % 7) for leaf in range(60)
    ]
    ranking = linkwalk.link_rank(make_small_graph(spark, edges), max_iterations=6)
    assert_rows(
        ranking.with_outcome(), plain.walk(plain.Network.of(edges), limit=6).rows()
    )


def test_source_with_multiple_adjacency_lists(spark):
    edges = [(0, leaf, 1 + leaf % 5) for leaf in range(9000)]
    ranking = linkwalk.link_rank(
        make_small_graph(spark, edges, directed=False), max_iterations=3
    )
    expected = plain.walk(plain.Network.of(edges, directed=False), limit=3)
    assert_rows(ranking.with_outcome(), expected.rows())


def test_large_basket_is_ranked_without_generating_pairs(spark):
    large_df = spark.range(60_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_local_dataframe(
        spark, [(1, 7), (1, 8), (2, 7), (2, -1)], "basket long, item long"
    )
    top_items = sorted(
        collect_rows(top_basket_items(large_df.union(small_df), 2, max_iterations=3))
    )
    assert [(position, item, degree) for position, item, _, degree in top_items] == [
        (1, 7, 60_000),
        (2, 8, 59_999),
    ]


def test_rejects_duplicate_vertex_ids(spark):
    vertices_df = create_local_dataframe(spark, [(0,), (0,)], "id long")
    with pytest.raises(RankingError, match="unique"):
        linkwalk.link_rank(
            linkwalk.graph_from_edges(
                make_edges_df(spark, SPIDER_TRAP_EDGES), vertices_df
            )
        )


def test_weight_column_is_optional(spark):
    edges_df = make_edges_df(spark, SPIDER_TRAP_EDGES).select(
        F.col("src").cast("int"), F.col("dst").cast("int")
    )
    ranking = linkwalk.link_rank(
        linkwalk.graph_from_edges(edges_df), 0.8, max_iterations=1
    )
    assert approx_scores_by_key(ranking.scores) == [0.15, 0.216667, 0.416667, 0.216667]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Walk(damping=-0.1),
        lambda: Walk(damping=1.1),
        lambda: Walk(damping=float("nan")),
        lambda: Walk(max_iterations=0),
        lambda: Walk(correction="absorbing"),
        lambda: Walk.named("Traditional"),
        lambda: Walk.to_accuracy(1e-6, damping=1),
        lambda: Walk.to_accuracy(0),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()


def test_relative_tolerance_scales_with_previous_score_only():
    tolerance = Tolerance(rtol=0.5, atol=0)
    assert tolerance.is_moving(change=1, old=1) and not tolerance.is_moving(
        change=1, old=2
    )
    assert not Tolerance(total=0.01).is_met(n_moving=0, l1=0.01)
