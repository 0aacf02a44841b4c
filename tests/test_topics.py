"""Tests for topic rankings and searches that reuse a stored graph's packed links."""

import pytest

from linkwalk import TopicRankings, edge_input, prepare_store
from linkwalk.cli import main
from linkwalk.ranking import terrain
from linkwalk.ranking.models import estimate_top_ranked
from linkwalk.runtime.session import TASK_ROWS, create_local_dataframe, scoped_settings
from tests import brute_force as plain
from tests.compare import as_dict, assert_rows
from tests.samples import SPIDER_TRAP_EDGES, make_edges_df


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Return a factory that builds a graph store, then removes ``packed_links`` so any repacking fails."""

    def make_store(edges):
        with scoped_settings(spark, {TASK_ROWS.key: 12}):
            stored_graph = prepare_store(
                edge_input(make_edges_df(spark, edges)),
                str(tmp_path / "graph"),
                prune=False,
            )
        monkeypatch.delattr(terrain, "packed_links")
        return stored_graph

    return make_store


def make_topic_targets_df(spark, topics):
    rows = [
        (topic, vertex, weight)
        for topic, weights in topics.items()
        for vertex, weight in weights.items()
    ]
    return create_local_dataframe(spark, rows, "topic string, id bigint, weight double")


def test_refresh_ranks_only_new_and_changed_topics(spark, store, tmp_path):
    stored_graph = store(SPIDER_TRAP_EDGES)
    topics_dir = str(tmp_path / "topics")
    initial_topics = {
        "": {0: 1.0},
        "edited": {1: 1.0, 2: 1.0},
        "withdrawn": {3: 1.0},
        "void": {99: 1.0},
    }
    updated_topics = {
        "": {0: 1.0},
        "edited": {1: 3.0, 2: 1.0},
        "a/new=one": {2: 1.0},
        "void": {99: 1.0},
    }
    with pytest.raises(FileNotFoundError):
        TopicRankings(spark, topics_dir).scores()
    target_dfs = [
        make_topic_targets_df(spark, topics)
        for topics in (initial_topics, updated_topics, updated_topics)
    ]
    assert [
        TopicRankings(spark, topics_dir).refresh(stored_graph, df, 0.1)
        for df in target_dfs
    ] == [4, 2, 0]

    rankings = TopicRankings(spark.newSession(), topics_dir)
    assert as_dict(rankings.topics()) == {"": 1, "void": 1, "edited": 2, "a/new=one": 2}
    network = plain.Network.of(SPIDER_TRAP_EDGES)
    reference_runs = {
        topic: plain.walk(network, 0.1, jump=updated_topics[topic])
        for topic in updated_topics.keys() - {"void"}
    }
    expected = [row for topic, run in reference_runs.items() for row in run.rows(topic)]
    assert_rows(rankings.scores().drop("depth", "nearest_seed"), expected)


def test_changing_damping_invalidates_all_topics(spark, store, tmp_path):
    store(SPIDER_TRAP_EDGES)
    make_topic_targets_df(spark, {"trap": {2: 1.0}}).write.parquet(
        str(tmp_path / "targets")
    )
    cli_args = [
        str(tmp_path / "graph"),
        str(tmp_path / "topics"),
        "--targets",
        str(tmp_path / "targets"),
    ]
    for damping in ("0.01", "0.001"):
        main(["rank-topics", *cli_args, "--damping", damping])
    assert as_dict(TopicRankings(spark, cli_args[1]).topics()) == {"trap": 2}


def test_estimates_top_ranked_vertices_from_stored_graph(store):
    exact_scores = plain.compute_exact_scores(plain.Network.of(SPIDER_TRAP_EDGES), 0.5)
    assert_rows(
        estimate_top_ranked(store(SPIDER_TRAP_EDGES), 1, damping=0.5),
        [(1, 2, exact_scores[2])],
        rel=0.04,
    )
