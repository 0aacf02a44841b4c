"""Tests for ranking, search and per-iteration shuffles on a large graph stored in stripes."""

import pytest

from linkwalk import (
    StoredGraph,
    TopicRankings,
    Walk,
    edge_input,
    prepare_store,
    rank_many,
)
from linkwalk.ranking import links, power, stripes
from linkwalk.runtime import files, lineage
from linkwalk.runtime.session import TILE_ROWS, scoped_settings
from tests import brute_force as plain
from tests.compare import assert_rows, collect_rows
from tests.samples import SPIDER_TRAP_EDGES, make_edges_df
from tests.test_tile_traffic import get_shuffle_columns
from tests.test_topics import make_topic_targets_df

HUB_EDGES = [(0, n, 1.0 + n % 2) for n in range(14, 30)]
IRREGULAR_EDGES = [
    *HUB_EDGES,
    *((n, (n * n + 3) % 23, float(n % 3)) for n in range(1, 20)),
    (4, 40, 5e-324),
    (41, 0, 1.0),
]


def make_striped_graph(spark, store_dir, edges, id_type="long"):
    edges_df = make_edges_df(spark, edges)
    source = edge_input(
        edges_df.withColumns(
            {column: edges_df[column].cast(id_type) for column in ("src", "dst")}
        )
    )
    with scoped_settings(spark, {TILE_ROWS.key: 3}):
        prepare_store(source, str(store_dir), prune=False)
    return StoredGraph(spark, str(store_dir))


def find_nearest_seeds(edges, seeds):
    """Map each reachable vertex to its BFS depth and nearest seed, breaking ties by smallest seed ID."""
    visited = {seed: (0, seed) for seed in seeds}
    while frontier := [
        (visited[src], dst)
        for src, dst, weight in edges
        if weight and src in visited and dst not in visited
    ]:
        visited |= {
            vertex: (depth + 1, seed)
            for (depth, seed), vertex in sorted(frontier, reverse=True)
        }
    return visited


def test_topic_refresh_on_large_store_does_not_explode_edges(
    spark, as_if_large, tmp_path, monkeypatch
):
    stored_graph = make_striped_graph(spark, tmp_path / "graph", IRREGULAR_EDGES)
    network = plain.Network.of(IRREGULAR_EDGES)
    monkeypatch.delattr(links.Links, "_unpack")
    topics = {
        "hub": {0: 1.0, 2: 2.0},
        "tied": {10: 1.0, 13: 1.0, 4: 3.0},
        "dead end": {29: 1.0},
    }
    rankings = TopicRankings(spark, str(tmp_path / "topics"))
    checkpoint_dir = lineage.checkpoint_folder(spark)
    existing_checkpoints = set(files.list_names(spark, checkpoint_dir))
    rankings.refresh(
        stored_graph, make_topic_targets_df(spark, topics | {"void": {99: 1.0}}), 0.1
    )
    assert set(files.list_names(spark, checkpoint_dir)) <= existing_checkpoints
    expected = [
        (
            *row,
            *find_nearest_seeds(IRREGULAR_EDGES, teleport_weights).get(
                row[1], (None, None)
            ),
        )
        for topic, teleport_weights in topics.items()
        for row in plain.walk(network, 0.1, jump=teleport_weights).rows(topic)
    ]
    assert_rows(rankings.scores(), expected)


def test_iteration_shuffles_only_partial_sums_between_stripes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stripes, "_BLOCKS_PER_TASK", 4)
    monkeypatch.setattr(stripes, "_TASKS_PER_STRIPE", 2)
    stored_graph = make_striped_graph(spark, tmp_path, IRREGULAR_EDGES)
    iteration_shuffles = []

    def record_shuffles(parts, *metrics):
        iteration_shuffles.append(
            [
                list(get_shuffle_columns(part._jdf.queryExecution().executedPlan()))
                for part in parts
            ]
        )
        return lineage.keep_in_parts(parts, *metrics)

    monkeypatch.setattr(power, "keep_in_parts", record_shuffles)
    walks = {damping: Walk(damping, 3) for damping in (0.85, 0.5)}
    walks |= {
        "messages": Walk.by_messages(0.85, 2),
        "teleport": Walk.named("in_degree_teleport", 0.85, 2),
    }
    striped_rankings = rank_many(stored_graph, walks)
    for name, ranking in rank_many(stored_graph.graph(), walks).items():
        assert_rows(striped_rankings[name].scores, collect_rows(ranking.scores))
        assert_rows(striped_rankings[name].trace, collect_rows(ranking.trace))
    assert (
        iteration_shuffles[-1]
        == [[{"_task", "block", "_length", "_reached_score_0", "_sums_score_0"}]] * 3
    )


def test_striped_ranking_accelerates_slow_convergence(spark, tmp_path):
    stored_graph = make_striped_graph(spark, tmp_path, SPIDER_TRAP_EDGES)
    exact_scores = plain.compute_exact_scores(plain.Network.of(SPIDER_TRAP_EDGES), 0.99)
    (ranking,) = rank_many(stored_graph, {0: Walk.to_accuracy(1e-8, 0.99)}).values()
    assert dict(ranking.scores.collect()) == pytest.approx(exact_scores, rel=1e-8)
    assert ranking.iterations < 20
